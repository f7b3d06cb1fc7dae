"""Token counts, whitened vectors and ranked search on small rows made up for these tests."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lumenline.llm import search, tokencounts, whitening


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


ODD_TEXTS = [
    None, "", " ", "\n\n  \t", "It's 'tis don't I'LL we'll''s  a b  c", "x<|endoftext|>  y <|endoftext|><|endoftext|>", "a" * 5000,
    "  1234 ½ ٣٤ ", "naïve café 日本語 한국어 👩‍👩‍👧 \U000323b0\U00011db0a", "same words here", "same words here", "tail  \n"]


def test_token_counts_equal_the_library(spark, tokenizer_file, monkeypatch):
    # Small slices and parts, so that every way of cutting the work is taken.
    monkeypatch.setattr(tokencounts, "SLICE", 60)
    monkeypatch.setattr(tokencounts, "PART", 7)
    monkeypatch.setattr(tokencounts, "BUCKET", 500)
    library = Tokenizer.from_file(tokenizer_file)
    rows = [(i, t, i) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", 0), (3, "id again", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words long").repartition(3)
    got = tokencounts.token_counts(docs, tokenizer_file).collect()
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t, _ in rows]
    assert Counter(map(tuple, got)) == Counter(want)
    assert tokencounts.token_counts(docs.limit(0), tokenizer_file).count() == 0


@given(st.text(alphabet=st.sampled_from("aZ'stre 1,\n\t é!<|>"), max_size=60))
@settings(max_examples=300, deadline=None)
def test_pre_tokens_are_those_of_the_library(text):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    splitter = _splitter(os.path.join(folder, "byte_bpe_50k.json"))
    want = Counter(text[s:e] for _, (s, e) in splitter.library.pre_tokenize_str(text))
    assert splitter.frequencies(text) == want


_made = {}


def _splitter(path):
    if path not in _made:
        with open(path, encoding="utf-8") as file:
            _made[path] = tokencounts.PreTokenizer(file.read())
    return _made[path]


def test_all_characters_are_split_as_by_the_library(tokenizer_file):
    splitter = _splitter(tokenizer_file)
    for c in range(0x80, 0x30000):
        if not 0xD800 <= c < 0xE000:
            text = "a{0}a1{0}1!{0}! {0}  ".format(chr(c))
            assert splitter.frequencies(text).total() == len(splitter.library.pre_tokenize_str(text)), hex(c)


def _whitened(rows):
    """Exact deviations, and whitened coordinates by a plain covariance."""
    good = [(i, v) for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    width = max(len(v) for _, v in good)
    x = [[math.floor(1024 * c) + 100000 for c in [*v, *[0.0] * (width - len(v))]] for _, v in good]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    deviations = [sum((n * a - s) ** 2 for a, s in zip(row, sums)) for row in x]
    centred = (np.array([[n * a - s for a, s in zip(row, sums)] for row in x], dtype=object) / n).astype(float)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    return good, deviations, centred, values[::-1], axes[:, ::-1]


@pytest.mark.parametrize("scale", [1.0, 3e9])
def test_whitening(spark, scale, monkeypatch):
    monkeypatch.setattr(whitening, "ROWS", 64)
    rng = np.random.default_rng(4)
    made = (rng.normal(size=(150, 5)) * [5, 3, 2, 1, 0.5] * scale).tolist()
    rows = [(i, v) for i, v in enumerate(made)] + [(0, made[0]), (None, made[1]), (200, None), (201, [1.0, None, 0.0, 0.0, 0.0]), (202, [math.nan] * 5),
                                                   (203, [-math.inf, 0.0, 0.0, 0.0, 0.0]), (204, made[2][:3]), (205, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "vec_id AS n", "0 AS w").repartition(3)
    got = whitening.whiten(table, components=3).collect()
    good, deviations, centred, values, axes = _whitened(rows)
    assert len(got) == 3 * len(good) and {r._n for r in got} == {len(good)}
    assert Counter((r.vec_id, int(r._deviation)) for r in got if r._component == 1) == Counter(zip((i for i, _ in good), deviations))
    assert {r._component: pytest.approx(r._explained) for r in got} == dict(enumerate(values[:3] / values.sum(), 1))
    for k in (1, 2, 3):
        own = sorted(((r._deviation, r._whitened) for r in got if r._component == k))
        want = np.array([w for _, w in sorted(zip(deviations, centred @ axes[:, k - 1] / np.sqrt(values[k - 1])))])
        found = np.array([w for _, w in own])
        assert min(abs(found - want).max(), abs(found + want).max()) < 1e-9
    assert 0 <= got[0]._identity_error < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [])], [(1, [0.5, 0.5]), (2, [0.5, 0.5])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0
    line = whitening.whiten(spark.createDataFrame([(1, [0.0, 1.0]), (2, [1.0, 2.0])], schema)).collect()
    assert sorted(abs(r._whitened) for r in line) == pytest.approx([1, 1]) and {r._component for r in line} == {1}


def test_common_bits_are_exact_products():
    rng = np.random.default_rng(0)
    x = rng.integers(0, 1 << 13, (100, 4))
    shared = np.zeros((25, 4, 4), dtype=np.int64)
    whitening.add_products(whitening.bit_planes(x, 13), shared)
    assert (sum(s << k for k, s in enumerate(shared)) == x.T @ x).all()


def _terms(text):
    plain = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", plain))


def _ranked(docs, queries, k):
    held = [(i, _terms(t)) for i, t in docs]
    n, total = sum(bool(t) for _, t in held), sum(t.total() for _, t in held)
    df = Counter(w for _, t in held for w in t)
    wanted = {}
    for q, text in queries:
        if q is not None:
            wanted.setdefault(q, set()).update(_terms(text))
    found = []
    for q, terms in wanted.items():
        scores = []
        for i, t in held:
            m = 100 - 90 + 90 * t.total() * n // max(total, 1)
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * t[w] // (1000 * t[w] + 8 * m))
                                for w in terms if w in t), i))
        found += [(q, r, i, -s) for r, (s, i) in enumerate(sorted(x for x in scores if x[0] and x[1] is not None)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("passes, postings", [(10**6, 10**6), (40, 50)])
def test_search_equals_scoring_everything(spark, passes, postings, monkeypatch):
    for name, value in (("STEP", 2), ("PART", 20), ("PASS_TERMS", passes), ("POSTINGS", postings)):
        monkeypatch.setattr(search, name, value)
    rng = np.random.default_rng(6)
    words = [f"w{i}" for i in range(40)] + ["Éa", "éa", "ÀB", "日本"]
    def text(n):
        return ", ".join(words[min(int(k), 43)] for k in rng.zipf(1.4, n))
    docs = [(i, text(int(rng.integers(1, 60)))) for i in range(300)]
    docs += [(i, docs[0][1]) for i in range(400, 440)] + [(5, docs[6][1]), (None, docs[0][1]), (500, None), (501, ""), (502, "--- !"), (503, "W1-w1_W2 " * 50)]
    queries = [(i, text(8).upper()) for i in range(12)] + [(3, "w39 w38"), (20, None), (21, "unheard"), (None, "w1"), (22, "w1 w2 w3"), (23, docs[0][1])]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS item_id", "2 AS score").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string").selectExpr("*", "1 AS doc_id")
    got = search.ranked_search(table, asked, k=10).collect()
    assert sorted(map(tuple, got)) == _ranked(docs, queries, 10)


def test_search_without_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.ranked_search(docs.limit(0), queries).count() == 0
    assert search.ranked_search(docs, queries.limit(0)).count() == 0
