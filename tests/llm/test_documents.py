"""Corpus operators on small rows made up for these tests, against plain-Python versions of the same rules."""

import hashlib
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lumenline.llm import blocks, decontamination, mixing, nearcopies, passages, scoring, sharding

SCHEMA = "doc_id long, text string, source string, n long, target string, component string"
WORD = "[^\x20\x09-\x0D]+"


def prose(seed: int, n: int) -> str:
    """Made-up words without meaning."""
    return " ".join(hashlib.md5(f"{seed}/{i}".encode()).hexdigest()[:5] for i in range(n))


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 120)
    texts = [base, base.upper(), base.replace(" ", "\t\n"), base + " tail", prose(2, 80), prose(2, 79) + " changed", "", None, "one", "One",
             "two words", "again " * 90, "again " * 400, prose(3, 60) + " " + base[:400], "\u00e9t\u00e9 \u00a0 x", prose(4, 3000)]
    found = [(i, t, [None, "b", "a", "é"][i % 4], i, "x", "y") for i, t in enumerate(texts)]
    return [*found, (None, base, "a", 1, "x", "y"), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def folded(text):
    return re.findall(WORD, (text or "").translate({65 + i: 97 + i for i in range(26)}))


def test_near_copies_match_all_pairs(rows, docs):
    sets = {}
    for i, text, *_ in rows:
        if i is not None:
            w = folded(text)
            sets[i] = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    top = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                    top[a] = top[b] = min(top[a], top[b])
    got = nearcopies.near_copies(docs, words_per_shingle=3, similarity=0.85).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None} == {
        i: (len(s), top[i], top[i] == i) for i, s in sets.items()}
    assert all(r.kept and r.component_id is None for r in got if r.doc_id is None)


def test_near_copies_of_one_large_group_match_all_pairs(spark):
    """Texts that differ from one base in a growing number of words: some pairs are links, and most are just below."""
    base = prose(9, 150).split()
    texts = [" ".join(f"new{i}" if k % 150 in {(7 * i + 31 * j) % 150 for j in range(i % 7)} else w for k, w in enumerate(base))
             for i in range(120)]
    sets = [{tuple(w[k:k + 3]) for k in range(len(w) - 2)} for w in map(str.split, texts)]
    top = list(range(len(sets)))
    for _ in range(10):
        for a in range(len(sets)):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    top[a] = top[b] = min(top[a], top[b])
    assert 1 < len(set(top)) < len(top)
    got = nearcopies.near_copies(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), words_per_shingle=3, similarity=0.85)
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(top))


def test_passages_match_direct_count(rows, docs):
    texts = [re.findall(WORD, t or "") for _, t, *_ in rows]
    seen = Counter(tuple(w[k:k + 35]) for w in texts for k in range(len(w) - 34))
    want = Counter()
    for (i, *_), w in zip(rows, texts):
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(k, k + 35)}
        want[(i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))] += 1
    got = passages.without_repeats(docs, length=35)
    assert Counter(map(tuple, got.collect())) == want
    digests = passages.without_repeats(docs, length=35, digest=True)
    assert Counter(map(tuple, digests.collect())) == Counter(
        {(i, n, g, hashlib.sha256(t.encode()).hexdigest()): c for (i, n, g, t), c in want.items()})


def test_common_passages_are_counted_as_single_windows(spark, monkeypatch):
    shared = prose(9, 50)
    many = spark.createDataFrame([(i, f"{prose(100 + i, 5)} {shared} {prose(900 + i, 5)}") for i in range(passages.COMMON + 50)], "doc_id long, text string")
    assert {(r.n_words, r.n_removed) for r in passages.without_repeats(many, length=35).collect()} == {(60, 50)}


def test_passages_do_not_depend_on_the_order_of_a_block():
    """A shuffled block is read once to send its windows and again to remove words; its rows may come in another order."""
    base, part = prose(31, 60), prose(35, 34)
    texts = [base, f"{prose(32, 40)} {part} {prose(33, 40)}", f"{base} tail", f"{prose(34, 50)} {part}", part, base]
    block = pa.table({"block": pa.array([0] * 6, pa.int32()), "id": [5, 3, 4, 1, 2, 5], "text": texts})
    minimisers = blocks.add_up(passages._send_minimisers(block, 35, 1))
    flags = passages._count_windows(passages._send_windows(block, minimisers, 35, 1), 35)
    answers = pa.concat_tables([minimisers, flags])
    for order in ([0, 1, 2, 3, 4, 5], [5, 4, 3, 2, 1, 0], [3, 0, 4, 2, 5, 1]):
        left = passages._remove(block.take(order), answers, 35, 1)
        assert sorted(zip(*(left[c].to_pylist() for c in ("id", "n_words", "n_removed")))) == [
            (1, 84, 0), (2, 34, 0), (3, 114, 0), (4, 61, 60), (5, 60, 60), (5, 60, 60)]


def test_scores_sum_the_automaton(rows, docs):
    import math
    texts = [(i, [*folded(t), "\n"]) for i, t, *_ in rows]
    words, pairs = Counter(), Counter()
    for i, w in texts:
        if i != 4:
            words.update(w)
            pairs.update(zip(["\n", *w], w))
    n, m = sum(words.values()), scoring.BACKOFF
    own = lambda w: (words[w] + 1) / (n + len(words) + 1)
    want = sorted((str(i), len(w), sum(words[x] > 0 for x in w), round(sum(math.log10(own(x)) for x in w), 6),
                   round(sum(math.log10((pairs[v, x] + m * own(x)) / (words[v] + m)) for v, x in zip(["\n", *w], w)), 6)) for i, w in texts)
    got = scoring.backoff_scores(docs, F.col("id") == 4).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in got) == want
    assert {r.train_tokens for r in got} == {n} and [r.doc_id for r in got if r.held_out] == [4]


def test_mix_comes_near_its_targets(spark):
    table = spark.createDataFrame([(i, "w " * (1 + i * 7 % 40), "abc"[min(i % 7, 2)], i, "x", "y") for i in range(700)], SCHEMA)
    got = mixing.mix_sources(table).collect()
    sizes, taken, goal = Counter(), Counter(), {}
    for r in got:
        assert 0 <= r._copies <= 2 and r._size == len(r.text.split())
        sizes[r.source] += r._size
        taken[r.source] += r._size * r._copies
        goal[r.source] = r._target
    total = sum(sizes.values())
    assert abs(sum(goal.values()) - 1.5 * total) < 1e-6
    assert all(goal[s] <= 2 * sizes[s] and abs(taken[s] - goal[s]) <= 40 for s in sizes)
    assert Counter(got) == Counter(mixing.mix_sources(table.repartition(5)).collect())
    assert mixing.repeated(mixing.mix_sources(table)).count() == sum(r._copies for r in got)


def test_mix_and_shards_take_odd_rows(rows, docs, empty):
    mixed = mixing.mix_sources(docs)
    assert mixed.count() == len(rows) and mixed.where("text IS NULL AND (_size <> 0)").count() == 0
    placed = sharding.assign_shards(docs, 4).collect()
    assert len(placed) == len(rows)
    assert mixing.mix_sources(empty).count() == sharding.assign_shards(empty, 4).count() == 0
    assert nearcopies.near_copies(empty).count() == passages.without_repeats(empty).count() == 0
    assert scoring.backoff_scores(empty, F.lit(False)).count() == 0


def test_shards_are_even_gapless_and_keep_equal_texts(spark):
    table = spark.createDataFrame([(i, prose(i if i % 5 else i // 50, 5 + i % 30), "a", i, "x", "y") for i in range(2000)], SCHEMA)
    got = sharding.assign_shards(table, 8).collect()
    load, slots, homes = Counter(), {}, {}
    for r in got:
        assert r._size == len(r.text.encode()) + 16
        load[r._shard] += r._size
        slots.setdefault(r._shard, []).append(r._slot)
        homes.setdefault(r.text, set()).add(r._shard)
    assert len(load) == 8 and max(load.values()) - min(load.values()) < 0.01 * sum(load.values()) / 8 + 200
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_leaks_with_other_numbers_are_found(spark):
    items = spark.createDataFrame([
        (1, "A train leaves Paris and travels 60 km in 2 hours before it stops for 2 long breaks near the old bridge."), (2, "too short"), (3, None)],
        "item_id long, text string")
    leaked = "Intro words here. A train leaves Berlin and travels 90 miles in 3 hours before it stops for 3 long breaks near the old bridge. More words."
    table = spark.createDataFrame([
        (10, leaked), (11, leaked.lower().replace("berlin", "Berlin")), (12, "A train of thought leaves nobody behind, whatever the old bridge is."),
        (13, None), (14, ""), (None, leaked), (10, leaked)], "doc_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.leaked_items(table, items).collect()}
    assert got == {(10, 1), (11, 1)}
    inconsistent = leaked.replace("for 3 long", "for 8 long")
    clash = decontamination.leaked_items(spark.createDataFrame([(1, inconsistent)], "doc_id long, text string"), items)
    assert clash.count() == 0


def test_leaks_with_one_clashing_value_are_found_by_their_other_windows(spark):
    story = prose(21, 30)
    item = f"{story} it takes 2 hours and then {prose(22, 12)} they want 2 breaks before {prose(23, 30)}"
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    table = spark.createDataFrame([
        (1, item), (2, item.replace("2 hours", "3 hours").replace("2 breaks", "5 breaks")), (3, item.replace("2 breaks", "5 breaks")),
        (4, item[len(story) + 1:].replace("2 hours", "3 hours").replace("2 breaks", "5 breaks"))], "doc_id long, text string")
    got = {r.doc_id: r for r in decontamination.leaked_items(table, items).collect()}
    assert set(got) == {1, 2, 3}
    # An unchanged value is evidence; only the windows around changed ones are left out.
    assert got[2].matched < got[3].matched < got[1].matched == got[1].windows


def test_items_without_template_windows_are_found_word_for_word(spark):
    items = spark.createDataFrame([
        (1, "What is 12 * 7?"), (2, "Paris"), (3, "1 2 3 4 5 6 7 8"), (4, ""), (5, None), (6, "9 9 9 9 9 9 9"), (7, "Who wrote Faust?")],
        "item_id long, text string")
    table = spark.createDataFrame([
        (1, "Quiz night. What is 12 * 7? Nobody knew."), (2, "What is 12 * 8?"), (3, "We went to Paris."), (4, "paris!"), (5, "0 1 2 3 4 5 6 7 8 9"),
        (6, "1 2 3 4 5 0 4 5 6 7 8"), (7, "9 9 9 9 9 9"), (8, " ".join(["9"] * 40)), (9, "i know who wrote faust"), (10, ""), (11, None), (None, "Paris"),
        (4, "paris!")], "doc_id long, text string")
    got = [(r.doc_id, r.item_id) for r in decontamination.leaked_items(table, items).collect()]
    assert sorted(got) == [(1, 1), (4, 2), (5, 3), (8, 6), (9, 7)]
    assert decontamination.leaked_items(table.limit(0), items).count() == decontamination.leaked_items(table, items.limit(0)).count() == 0
