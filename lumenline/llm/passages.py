"""Remove passages that repeat anywhere in the corpus, found by super-k-mer partitioning.

A window is ``length`` consecutive words. Its minimiser is the smallest hash among its ``MINI`` word runs;
equal windows have equal minimisers. First, minimisers are counted: a window whose minimiser occurs once
occurs once itself. Of the rest, consecutive windows that share a minimiser travel as one packed string to
the minimiser's bucket, which hashes, sorts and counts the windows and flags those that repeat.
A minimiser with more than ``COMMON`` places would fill one bucket. Its windows travel as single hashes
instead, each different one once per block of texts, and are counted exactly as well.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenline.llm.blocks import ANSWERED, ANSWER_SCHEMA, SENT, SENT_SCHEMA, add_up, answers_of, send_keys, text_blocks, to_table, totals
from lumenline.llm.words import WordBlock, window_hashes, word_blocks

MINI = 8
COMMON = 400
MINIMISERS, PACKED, SINGLE = 1, 2, 3

_CLEANED = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary())])


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` consecutive values."""
    span, best = 1, values
    while span * 2 <= width:
        best = pick(best[:-span], best[span:])
        span *= 2
    return pick(best[:len(values) - width + 1], best[width - span:]) if span < width else best


class _Windows:
    """The windows of a block's texts, their minimisers, and the word runs that are some window's minimiser."""

    def __init__(self, block: WordBlock, length: int) -> None:
        self.block, self.length = block, length
        words = block.hashes()
        grams = window_hashes(words, MINI)
        span = length - MINI + 1
        n = max(0, len(words) - length + 1)
        owner = block.owner
        inside = owner[length - 1:] == owner[:n] if n else np.zeros(0, dtype=bool)
        self.starts = np.flatnonzero(inside)
        if not n:
            self.minis = self.chosen = np.zeros(0, dtype=np.uint64)
            return
        minis = _sliding(grams, span, np.minimum)[:n]
        self.minis = minis[self.starts]
        # A run of words is chosen if a window of its text around it has it as its minimum.
        padded = np.zeros(n + 2 * (span - 1), dtype=np.uint64)
        padded[span - 1:span - 1 + n] = np.where(inside, minis, 0)
        self.chosen = grams[_sliding(padded, span, np.maximum) == grams]
        self.hashes = lambda: window_hashes(words, length)[self.starts]


def _windows(table: pa.Table, length: int) -> list[_Windows]:
    # The line end after each text gives every word a byte behind it.
    texts = pc.binary_join_element_wise(table["text"].cast(pa.large_string()), pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string()))
    return [_Windows(b, length) for b in word_blocks(texts, fold_case=False)]


def _in_order(texts: pa.Table) -> pa.Table:
    """A block's texts in an order of their own: each read of a shuffled block may bring its rows in another one."""
    return texts.sort_by([("id", "ascending"), ("text", "ascending")])


def _send_minimisers(table: pa.Table, length: int, buckets: int) -> pa.Table:
    chosen = np.concatenate([w.chosen for w in _windows(table, length)])
    values, counts = np.unique(chosen, return_counts=True)
    return to_table(send_keys(table["block"][0].as_py(), MINIMISERS, values, counts, buckets), SENT_SCHEMA)


def _places(windows: list[_Windows], answers: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """How many places each window's minimiser has, by part of the block."""
    values = np.unique(np.concatenate([w.chosen for w in windows]))
    counts = answers_of(answers, MINIMISERS)
    return [counts[np.searchsorted(values, w.minis)] if len(w.minis) else np.zeros(0, np.int64) for w in windows]


def _runs(w: _Windows, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of the runs of consecutive windows that share a repeated, not too common minimiser."""
    fit = np.flatnonzero((counts > 1) & (counts <= COMMON))
    if not len(fit):
        return fit, fit
    breaks = np.flatnonzero((w.minis[fit[1:]] != w.minis[fit[:-1]]) | (w.starts[fit[1:]] != w.starts[fit[:-1]] + 1))
    return fit[np.concatenate(([0], breaks + 1))], fit[np.concatenate((breaks, [len(fit) - 1]))]


def _bucket(minis: np.ndarray, buckets: int) -> np.ndarray:
    return (minis % np.uint64(buckets)).astype(np.int64)


def _send_windows(texts: pa.Table, answers: pa.Table, length: int, buckets: int) -> pa.Table:
    if not len(texts):
        return SENT_SCHEMA.empty_table()
    number = texts["block"][0].as_py()
    windows = _windows(_in_order(texts), length)
    packs: dict[int, list[bytes]] = {}
    single = [np.zeros(0, dtype=np.uint64)]
    for w, counts in zip(windows, _places(windows, answers)):
        first, last = _runs(w, counts)
        data = w.block.data
        begin = w.block.starts[w.starts[first]].tolist()
        end = w.block.ends[w.starts[last] + length - 1].tolist()
        for b, s, e in zip(_bucket(w.minis[first], buckets).tolist(), begin, end):
            packs.setdefault(b, []).append(data[s:e].tobytes())
        if (counts > COMMON).any():
            single.append(w.hashes()[counts > COMMON])
    rows = [(b, PACKED, number, b"".join(p), np.array([len(x) for x in p], dtype=np.int64).tobytes()) for b, p in packs.items()]
    values, counts = np.unique(np.concatenate(single), return_counts=True)
    return to_table(rows + send_keys(number, SINGLE, values, counts, buckets), SENT_SCHEMA)


def _count_windows(table: pa.Table, length: int) -> pa.Table:
    """One bucket: how often each window occurs, in the order in which the blocks sent them."""
    if table["kind"][0].as_py() == SINGLE:
        return add_up(table)
    hashes = []
    for packed, sizes in zip(table["keys"].to_pylist(), table["counts"].to_pylist()):
        ends = np.concatenate(([0], np.cumsum(np.frombuffer(sizes, dtype=np.int64))))
        strings = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(packed)])
        own = []
        for block in word_blocks(strings, fold_case=False):
            owner = block.owner
            found = window_hashes(block.hashes(), length)
            own.append(found[owner[length - 1:] == owner[:len(found)]])
        hashes.append(np.concatenate(own))
    _, places, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    counts = np.minimum(counts, 2)[places]
    ends = np.cumsum([0, *map(len, hashes)])
    return to_table([(b, PACKED, table["bucket"][0].as_py(), len(h), counts[s:e].astype(np.uint8).tobytes(), 0, 0)
                     for b, h, s, e in zip(table["block"].to_pylist(), hashes, ends[:-1], ends[1:])], ANSWER_SCHEMA)


def _remove(texts: pa.Table, answers: pa.Table, length: int, buckets: int) -> pa.Table:
    if not len(texts):
        return _CLEANED.empty_table()
    texts = _in_order(texts)
    windows = _windows(texts, length)
    places = _places(windows, answers)
    single = [w.hashes() if (c > COMMON).any() else None for w, c in zip(windows, places)]
    common = np.unique(np.concatenate([np.zeros(0, np.uint64), *(h[c > COMMON] for h, c in zip(single, places) if h is not None)]))
    common_counts = answers_of(answers, SINGLE)
    packed = {b: np.frombuffer(c, dtype=np.uint8) for k, b, c in zip(*(answers[x].to_pylist() for x in ("kind", "bucket", "counts"))) if k == PACKED}
    used = dict.fromkeys(packed, 0)
    n_words, n_removed, kept = [], [], []
    for w, counts, hashes in zip(windows, places, single):
        repeated = np.zeros(len(w.starts), dtype=bool)
        first, last = _runs(w, counts)
        for b, s, e in zip(_bucket(w.minis[first], buckets).tolist(), first.tolist(), (last + 1).tolist()):
            at = used[b]
            repeated[s:e] = packed[b][at:at + e - s] > 1
            used[b] = at + e - s
        if hashes is not None:
            hot = counts > COMMON
            repeated[hot] = common_counts[np.searchsorted(common, hashes[hot])] > 1
        block = w.block
        change = np.zeros(len(block.starts) + 1, dtype=np.int64)
        found = w.starts[repeated]
        change[found] += 1
        np.subtract.at(change, found + length, 1)
        stays = np.cumsum(change[:-1]) == 0
        left = np.concatenate(([0], np.cumsum(stays)))[block.first]
        n_words.append(block.counts)
        n_removed.append(block.counts - np.diff(left))
        # The bytes of the words that stay, each with the byte behind it, which becomes a space.
        data = block.data.copy()
        data[block.ends[stays]] = 32
        edge = np.zeros(len(data) + 1, dtype=np.int8)
        edge[block.starts[stays]] += 1
        edge[np.minimum(block.ends[stays] + 1, len(data))] -= 1
        mask = np.cumsum(edge[:-1], dtype=np.int8) > 0
        body = data[mask].tobytes()
        sizes = np.concatenate(([0], np.cumsum((block.ends - block.starts + 1)[stays])))[left].tolist()
        kept += [body[s:max(s, e - 1)] for s, e in zip(sizes[:-1], sizes[1:])]
    return pa.Table.from_arrays([texts["id"], pa.array(np.concatenate(n_words)), pa.array(np.concatenate(n_removed)),
                                 pa.array(kept, pa.binary())], schema=_CLEANED)


def _digests(table: pa.Table) -> pa.Table:
    return table.set_column(3, "kept", pa.array([hashlib.sha256(t).hexdigest() for t in table["kept"].to_pylist()], pa.string()))


def without_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text",
                    digest: bool = False) -> DataFrame:
    """One row per row of ``docs``: id, n_words, n_removed and text (or kept_sha256, its digest in hex).

    A word goes if a window of ``length`` words around it also starts at any other place, in the same text or
    another, the first place included. All windows are judged on the texts as given. The words that stay are
    joined by one space. Null texts are empty; rows that share an id are separate texts.
    """
    texts, blocks = text_blocks(docs, id_col, text_col)
    minimisers = totals(texts.groupBy("block").applyInArrow(lambda t: _send_minimisers(t, length, blocks), SENT))
    sent = texts.groupBy("block").cogroup(minimisers.groupBy("block")).applyInArrow(
        lambda t, a: _send_windows(t, a, length, blocks), SENT)
    flags = sent.groupBy("kind", "bucket").applyInArrow(lambda t: _count_windows(t, length), ANSWERED)
    answers = minimisers.unionByName(flags)
    last = "kept_sha256" if digest else "text"
    if digest:
        cleaned = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
            lambda t, a: _digests(_remove(t, a, length, blocks)), "id long, n_words long, n_removed long, kept string")
    else:
        cleaned = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
            lambda t, a: _remove(t, a, length, blocks), "id long, n_words long, n_removed long, kept binary")
    return cleaned.select(F.col("id").alias(id_col), "n_words", "n_removed", F.col("kept").cast("string").alias(last))
