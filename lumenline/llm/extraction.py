"""Main text of web pages: a recurrent network labels every block with the whole page as its context.

A page is cut into its leaf blocks in order. A block's vector holds its tag path (names, classes and ids of the
elements around it, hashed), its hashed words and a few measures. A bidirectional LSTM reads the
sequence and labels each block as content or not. It is trained here, on page layouts
that :func:`sample_pages` makes up from common element names.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lumenline.llm.words import word_blocks

PATH_DIMS, WORD_DIMS, MEASURES = 96, 16, 5
INPUTS = PATH_DIMS + WORD_DIMS + MEASURES
HIDDEN = 16
TRAINING_PAGES = 1200
# A task holds about so many bytes of pages as blocks at a time, and lays out about so many blocks side by side; a larger page goes alone.
PAGE_BYTES, PLACES = 4 << 20, 20_000
# Steps whose inputs are weighted at once.
_STRETCH = 1024

# Elements whose text is never shown as text.
_SILENT = "script|style|noscript|template|svg|iframe|object|select|textarea|math"
# Of these, only svg and math can close themselves; in the others HTML ignores the slash.
_CLOSED = r"""<(?:svg|math)(?=[\s/])(?:[^<>"']|"[^"]*"|'[^']*')*/>"""
_DROPPED = re.compile(rf"(?is)<!--.*?(?:-->|\Z)|{_CLOSED}|<({_SILENT})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|<[a-z/!?][^<>]*\Z")
_TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""")
_NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
# Elements within a line of text; all others begin and end a block.
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
                    "sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


@lru_cache(maxsize=100_000)
def _path_slots(name: str, attributes: str) -> tuple[int, ...]:
    """Slots of an element's name and of the words in its class, id and role."""
    words = [f"<{name}>"]
    for found in _NAMES.findall(attributes):
        words += re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", "".join(found)).lower())
    return tuple(zlib.crc32(w.encode()) % PATH_DIMS for w in words)


def page_blocks(page: str) -> list[tuple[str, list[int], float]]:
    """Text, path slots and share of linked characters of each block that has text, in page order."""
    page = _DROPPED.sub("", page)
    blocks: list[tuple[str, list[int], float]] = []
    open_tags: list[tuple[str, tuple[int, ...]]] = []
    parts: list[str] = []
    linked = at = 0

    def close() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                path = [slot for _, slots in open_tags for slot in slots]
                blocks.append((text, path, min(1.0, linked / len(text))))
            parts.clear()
        linked = 0

    def leave(name: str) -> None:
        for i in range(len(open_tags) - 1, -1, -1):
            if open_tags[i][0] == name:
                del open_tags[i:]
                return

    for tag in _TAG.finditer(page):
        if tag.start() > at:
            parts.append(page[at:tag.start()])
            if any(name == "a" for name, _ in open_tags[-3:]):
                linked += tag.start() - at
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if name == "br":
            parts.append(" ")
            continue
        if name not in _INLINE:
            close()
            if not tag[1] and any(n == "p" for n, _ in open_tags[-4:]):
                leave("p")  # a block ends the paragraph before it
        if tag[1]:
            leave(name)
        elif name not in _VOID and not tag[3].endswith("/"):
            open_tags.append((name, _path_slots(name, tag[3]) if name not in _INLINE or tag[3] else ()))
    parts.append(page[at:])
    close()
    return blocks


def block_vectors(pages: list[list[tuple[str, list[int], float]]]) -> np.ndarray:
    """One row of ``INPUTS`` numbers for every block of all pages."""
    blocks = [b for page in pages for b in page]
    x = np.zeros((len(blocks), INPUTS), dtype=np.float32)
    if not blocks:
        return x
    rows = np.repeat(np.arange(len(blocks)), [len(b[1]) for b in blocks])
    x[rows, np.array([s for b in blocks for s in b[1]], dtype=np.int64)] = 1
    at = 0
    for found in word_blocks(pa.array([b[0] for b in blocks], pa.string())):
        n = len(found.counts)
        slots = (found.hashes() % np.uint64(WORD_DIMS)).astype(np.int64)
        bags = np.bincount(found.owner * WORD_DIMS + slots, minlength=n * WORD_DIMS).reshape(n, WORD_DIMS)
        x[at:at + n, PATH_DIMS:PATH_DIMS + WORD_DIMS] = bags / np.maximum(found.counts, 1)[:, None]
        x[at:at + n, -1] = np.log1p(found.counts) / 5
        at += n
    x[:, -2] = [b[2] for b in blocks]
    x[:, -3] = [min(1.0, 10 * sum(b[0].count(c) for c in ".,;!?") / len(b[0])) for b in blocks]
    x[:, -4] = np.concatenate([np.arange(len(p)) / max(1, len(p)) for p in pages])
    x[:, -5] = 1
    return x


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(x: np.ndarray, w: np.ndarray, u: np.ndarray, there: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """One direction of the LSTM over (time, page, input); rows that are not ``there`` pass the state on."""
    steps, n, _ = x.shape
    h = c = np.zeros((n, HIDDEN), dtype=x.dtype)
    out, saved = np.empty((steps, n, HIDDEN), dtype=x.dtype), []
    for t in range(steps):
        if t % _STRETCH == 0:
            given = x[t:t + _STRETCH] @ w
        z = given[t % _STRETCH] + h @ u
        i, f, o = (_squash(z[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
        g = np.tanh(z[:, 3 * HIDDEN:])
        new = f * c + i * g
        m = there[t]
        if keep:
            saved.append((h, c, i, f, o, g, new))
        c = np.where(m, new, c)
        h = np.where(m, o * np.tanh(new), h)
        out[t] = h
    return out, saved


def _learn(x: np.ndarray, u: np.ndarray, there: np.ndarray, saved: list, error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the input and state weights, by backpropagation through time."""
    dz = np.zeros((*x.shape[:2], 4 * HIDDEN), dtype=x.dtype)
    du = np.zeros_like(u)
    dh = dc = np.zeros(error.shape[1:], dtype=x.dtype)
    for t in range(len(x) - 1, -1, -1):
        h, c, i, f, o, g, new = saved[t]
        m = there[t]
        dh = dh + error[t]
        top = np.tanh(new)
        dn = np.where(m, dh * o * (1 - top ** 2) + dc, 0)
        dz[t] = np.concatenate([dn * g * i * (1 - i), dn * c * f * (1 - f), np.where(m, dh * top, 0) * o * (1 - o), dn * i * (1 - g ** 2)], axis=1)
        du += h.T @ dz[t]
        dh = np.where(m, 0, dh) + dz[t] @ u.T
        dc = np.where(m, dn * f, dc)
    return np.tensordot(x, dz, axes=([0, 1], [0, 1])), du


class BlockLabeller:
    """A bidirectional LSTM with a logistic output for every block."""

    def __init__(self, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        make = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = [make(INPUTS, 4 * HIDDEN), make(HIDDEN, 4 * HIDDEN), make(INPUTS, 4 * HIDDEN), make(HIDDEN, 4 * HIDDEN),
                        make(2 * HIDDEN, 1), np.zeros((1, 1), np.float32)]

    @staticmethod
    def _lay_out(x: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Blocks of several pages side by side: (time, page, input), with the place of each block."""
        page = np.repeat(np.arange(len(sizes)), sizes)
        time = np.arange(len(x)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        laid = np.zeros((int(sizes.max()), len(sizes), INPUTS), dtype=np.float32)
        laid[time, page] = x
        there = np.zeros((*laid.shape[:2], 1), dtype=bool)
        there[time, page] = True
        return laid, there, time, page

    def label(self, x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Probability that each block is content, for pages of ``sizes`` blocks each (none is 0)."""
        w, u, v, s, out, bias = self.weights
        laid, there, time, page = self._lay_out(x, sizes)
        ahead, _ = _read(laid, w, u, there, False)
        back, _ = _read(laid[::-1], v, s, there[::-1], False)
        return _squash(np.concatenate([ahead, back[::-1]], axis=2)[time, page] @ out + bias)[:, 0]

    def fit(self, x: np.ndarray, sizes: np.ndarray, y: np.ndarray, passes: int = 6, batch: int = 40, rate: float = 0.01) -> None:
        """Adam on the log-loss of every block."""
        first = np.concatenate(([0], np.cumsum(sizes)))
        mean, square = ([np.zeros_like(p) for p in self.weights] for _ in range(2))
        rng, step = np.random.default_rng(4), 0
        for _ in range(passes):
            order = rng.permutation(len(sizes))
            for s in range(0, len(order), batch):
                some = order[s:s + batch]
                rows = np.concatenate([np.arange(first[i], first[i + 1]) for i in some])
                w, u, v, q, out, bias = self.weights
                laid, there, time, page = self._lay_out(x[rows], sizes[some])
                ahead, saved = _read(laid, w, u, there, True)
                back, saved_back = _read(laid[::-1], v, q, there[::-1], True)
                both = np.concatenate([ahead, back[::-1]], axis=2)
                seen = both[time, page]
                miss = ((_squash(seen @ out + bias)[:, 0] - y[rows]) / len(rows))[:, None].astype(np.float32)
                error = np.zeros_like(both)
                error[time, page] = miss @ out.T
                slopes = [*_learn(laid, u, there, saved, error[:, :, :HIDDEN]),
                          *_learn(laid[::-1], q, there[::-1], saved_back, error[::-1, :, HIDDEN:]), seen.T @ miss, miss.sum(keepdims=True)]
                step += 1
                for p, slope, m, r in zip(self.weights, slopes, mean, square):
                    m += 0.1 * (slope - m)
                    r += 0.01 * (slope ** 2 - r)
                    p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(r / (1 - 0.99 ** step)) + 1e-6)


# Names of elements around the main text, and around all else, as pages commonly have them.
_CONTENT = ["article", "article", "article", "main", "main>article", "div.content", "div.post-content", "div.entry-content", "div.article-body", "section.story",
            "div#content", "div.main-content>article", "div.page>article", "article.post>div.body"]
_OTHER = ["nav", "nav.menu", "header", "header.site-header", "footer", "footer.site-footer", "aside", "aside.sidebar", "div.sidebar", "div.menu",
          "div.nav", "ul.menu", "div.ad", "div.ads", "div.advert", "div.advertisement", "div.banner", "div.promo", "div.sponsored", "div.cookie-notice", "div.notice",
          "div.consent", "div.cookie-banner", "form", "form.search", "form.newsletter", "div.comments", "section.comments", "div#comments>div.comment", "ul.comments",
          "ol.comment-list", "div.comment", "div.related", "div.share", "div.social", "div.breadcrumbs", "div.popup", "div.newsletter", "div.footer", "div.header",
          "div.disclaimer", "div.alert", "div.widget", "div.pagination", "div.copyright"]


def sample_pages(pages: int, seed: int = 1) -> tuple[list[str], list[list[int]]]:
    """Made-up pages for training, and for each of their blocks 1 if it is content."""
    rng = np.random.default_rng(seed)
    pick = lambda of: of[int(rng.integers(len(of)))]

    def words(most: int) -> str:
        n = int(rng.integers(1, most + 1))
        text = " ".join("".join(chr(97 + c) for c in rng.integers(0, 26, int(rng.integers(2, 9)))) for _ in range(n))
        return text.capitalize() + pick([".", ".", "", "!"])

    def wrap(path: str, inner: str) -> str:
        for element in reversed(path.split(">")):
            name, kind, value = re.fullmatch(r"(\w+)([.#]?)(.*)", element).groups()
            inner = f"<{name}" + {"": "", ".": f' class="{value}"', "#": f' id="{value}"'}[kind] + f">{inner}</{name}>"
        return inner

    def other(labels: list[int]) -> str:
        path, items = pick(_OTHER), int(rng.integers(1, 6))
        labels += [0] * items
        style = rng.integers(4)
        if style == 0:
            return wrap(path, "<ul>" + "".join(f'<li><a href="/x">{words(3)}</a></li>' for _ in range(items)) + "</ul>")
        if style == 1:
            return wrap(path, "".join(f"<p>{words(60)}</p>" for _ in range(items)))
        labels[len(labels) - items + 1:] = []
        return wrap(path, words(25))

    made, truth = [], []
    for _ in range(pages):
        labels = [0]
        page = f"<html><head><title>{words(10)}</title></head><body>"
        page += "".join(other(labels) for _ in range(int(rng.integers(0, 5))))
        inner = ""
        if rng.random() < 0.8:
            inner += f"<h1>{words(10)}</h1>"
            labels.append(1)
        for _ in range(int(rng.integers(1, 12))):
            kind = rng.random()
            if kind < 0.08:
                inner += other(labels)
                continue
            labels.append(1)
            name = "p" if kind < 0.8 else pick(["h2", "h3", "li", "blockquote", "pre", "td"])
            inner += f"<{name}>{words(pick([4, 30, 120]))}</{name}>"
        page += wrap(pick(_CONTENT), inner) + "".join(other(labels) for _ in range(int(rng.integers(0, 5)))) + "</body></html>"
        made.append(page)
        truth.append(labels)
    return made, truth


def trained_labeller(pages: int = TRAINING_PAGES) -> BlockLabeller:
    made, truth = sample_pages(pages)
    blocks = [page_blocks(p) for p in made]
    model = BlockLabeller()
    model.fit(block_vectors(blocks), np.array([len(b) for b in blocks]), np.array([y for page in truth for y in page], dtype=np.float32))
    return model


def _page_groups(sizes: list[int], most: int, total: int, by_longest: bool = False) -> Iterator[tuple[int, int]]:
    """Ranges of at most ``most`` consecutive pages whose sizes stay within ``total``, or one larger page.

    With ``by_longest`` every page counts as much as the longest of its range.
    """
    start = held = longest = 0
    for i, size in enumerate(sizes):
        longest = max(longest, size)
        held = longest * (i + 1 - start) if by_longest else held + size
        if i > start and (held > total or i - start >= most):
            yield start, i
            start, held, longest = i, size, size
    if start < len(sizes):
        yield start, len(sizes)


def page_texts(pages: list[str | None], model: BlockLabeller) -> list[str]:
    """The content blocks of each page, joined by a space."""
    blocks = [page_blocks(p or "") for p in pages]
    texts = [""] * len(pages)
    # Pages with similar numbers of blocks lie side by side.
    order = sorted((i for i, p in enumerate(blocks) if p), key=lambda i: len(blocks[i]))
    for start, stop in _page_groups([len(blocks[i]) for i in order], 50, PLACES, by_longest=True):
        chosen = [blocks[i] for i in order[start:stop]]
        content = model.label(block_vectors(chosen), np.array([len(p) for p in chosen])) >= 0.5
        first = 0
        for i, page in zip(order[start:stop], chosen):
            texts[i] = " ".join(b[0] for b, y in zip(page, content[first:first + len(page)]) if y)
            first += len(page)
    return texts


def _extract(batches: Iterator[pa.RecordBatch], model: BlockLabeller) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        sizes = pc.fill_null(pc.binary_length(whole.column(whole.num_columns - 1)), 0).to_pylist()
        for start, stop in _page_groups(sizes, 200, PAGE_BYTES):
            batch = whole.slice(start, stop - start)
            texts = page_texts(batch.column(batch.num_columns - 1).to_pylist(), model)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=[*batch.schema.names[:-1], "_text"])


def extract_text(pages: DataFrame, model: BlockLabeller, html_col: str = "html") -> DataFrame:
    """``pages`` without ``html_col``, with _text: the content blocks, joined by a space, empty if there are none.

    Character references are decoded and white space in a block becomes one space. Null pages are empty.
    """
    rest = pages.drop(html_col)
    schema = StructType([*rest.schema.fields, StructField("_text", StringType())])
    return pages.select(*(F.col(f"`{c}`") for c in rest.columns), F.col(html_col).cast("string").alias("_html")).mapInArrow(
        lambda batches: _extract(batches, model), schema)
