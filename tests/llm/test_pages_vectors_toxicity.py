"""URL rules, page text, vector links and toxicity on small rows made up for these tests."""

import itertools
import math
import tracemalloc

import numpy as np
import pytest

from lumenline.llm import components, extraction, toxicity, urlfilter, vectors
from lumenline.llm.components import component_labels


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block")], "host string, path string, verdict string")
    urls = {
        "http://EXAMPLE.org/es/x?y": ("example.org", "/es/x", "example.org/es/", "block"),
        "https://a.b.example.org/en/17#t": ("a.b.example.org", "/en/17", "example.org/en/1", "block"),
        "https://notexample.org/en/17": ("notexample.org", "/en/17", "org/", "allow"),
        "https://example.org?/es/": ("example.org", "", None, "allow"), "example.org/es/": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "x://org.example/": ("org.example", "/", None, "allow"), "": ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate([*urls, "http://EXAMPLE.org/es/x?y"])], "page_id long, url string, rule string")
    got = urlfilter.judge_urls(pages, rules).collect()
    assert len(got) == len(urls) + 1
    assert all((r._host, r._path, r._rule, r._verdict) == urls[r.url] for r in got)


def test_very_long_hosts_and_empty_tables(spark):
    rules = spark.createDataFrame([("a.b", "/x", "block"), ("b", None, "allow")], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://" + "a." * 50_000 + "b/xy"), (2, "http://b/x"), (3, "http://.b/"), (4, "http://c./")], "page_id long, url string")
    assert {r.page_id: r._rule for r in urlfilter.judge_urls(pages, rules).collect()} == {1: "a.b/x", 2: "b", 3: "b", 4: None}
    assert urlfilter.judge_urls(pages.limit(0), rules).count() == 0
    assert {r._verdict for r in urlfilter.judge_urls(pages, rules.limit(0), otherwise="block").collect()} == {"block"}


@pytest.fixture(scope="module")
def labeller():
    return extraction.trained_labeller()


def test_labeller_on_unseen_layouts(labeller):
    made, truth = extraction.sample_pages(200, seed=77)
    blocks = [extraction.page_blocks(p) for p in made]
    assert [len(b) for b in blocks] == [len(t) for t in truth]
    found = labeller.label(extraction.block_vectors(blocks), np.array([len(b) for b in blocks])) >= 0.5
    assert (found == np.array([y for t in truth for y in t])).mean() > 0.97


def test_main_text(spark, labeller):
    page = ('<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li><a href="/a">Home</a></li></ul></nav>'
            '<article><h1>A  &amp; B</h1><p>One <b>bo</b>ld\n word.<br>Two<!-- <p>no</p> --><p>Th&eacute; end.</p></article><footer>&copy; us</footer></body></html>')
    table = spark.createDataFrame([(1, page, "t"), (2, None, "t"), (3, "", "t"), (4, "<<<p", "t")], "page_id long, html string, text string")
    got = {r.page_id: r._text for r in extraction.extract_text(table, labeller).collect()}
    assert got[1] == "A & B One bold word. Two Thé end." and got[2] == got[3] == ""


def test_pages_with_very_many_blocks_go_alone_and_stay_small(labeller):
    long = "<body><article><ul>" + "".join(f"<li>Item {i}.</li>" for i in range(50_000)) + "</ul></article></body>"
    short = "<body><nav><a href='/'>Home</a></nav><article><p>The story, told in full.</p></article></body>"
    groups = list(extraction._page_groups([3] * 60 + [50_000], 50, extraction.PLACES, by_longest=True))
    assert groups == [(0, 50), (50, 60), (60, 61)]
    assert list(extraction._page_groups([], 50, 10)) == [] and list(extraction._page_groups([20, 1, 9, 1], 50, 10)) == [(0, 1), (1, 3), (3, 4)]
    tracemalloc.start()
    texts = extraction.page_texts([short] * 60 + [long, None], labeller)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300e6
    assert texts[:60] == extraction.page_texts([short], labeller) * 60 and texts[-1] == ""
    # Blocks are labelled alike whether their page is read in one stretch or in many.
    blocks = extraction.page_blocks(long)[:3000]
    whole = labeller.label(extraction.block_vectors([blocks]), np.array([3000]))
    beside = labeller.label(extraction.block_vectors([blocks, blocks[:5]]), np.array([3000, 5]))
    assert np.allclose(whole, beside[:3000], atol=1e-5)


@pytest.mark.parametrize("icon", ['<svg class="logo"/>', "<math />", '<SVG title="a > b" />', "<svg-icon name='x'></svg-icon>",
                                  '<svg><path d="M0"/><text>no</text></svg>'])
def test_icons_do_not_hide_what_follows(icon):
    page = f"<body><header>{icon}</header><article><p>The story.</p></article><footer><svg><text>no</text></svg>End</footer></body>"
    assert [b[0] for b in extraction.page_blocks(page)] == ["The story.", "End"]


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(30, 8))
    made = [(b + rng.normal(size=8) * s).tolist() for b in base for s in (0, 0, 0.05, 0.3)]
    odd = [None, [], [0.0] * 8, [math.nan] * 8, [math.inf] + [1.0] * 7, [None] + [1.0] * 7, [2 * x for x in made[0]]]
    rows = [(i, v) for i, v in enumerate(made + odd)] + [(None, made[0])]
    good = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    links = {i: {j for j in good if i in good and j != i and good[i] @ good[j] >= 0.95} for i, _ in rows if i is not None}
    top = {i: i for i in links}
    for _ in range(9):
        for i, others in links.items():
            for j in others:
                top[i] = top[j] = min(top[i], top[j])
    got = vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(got) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got if r.vec_id is not None} == {
        i: (len(o), top[i], top[i] == i) for i, o in links.items()}
    assert vectors.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    assert {tuple(r) for r in component_labels(links).collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


def test_few_links_are_followed_without_shuffles(spark, monkeypatch):
    rng = np.random.default_rng(4)
    links = spark.createDataFrame([(int(a), int(b)) for a, b in rng.integers(-300, 300, (250, 2))], "a long, b long")
    few = component_labels(links)
    plan = few._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    monkeypatch.setattr(components, "ONE_TASK", 0)
    assert sorted(map(tuple, few.collect())) == sorted(map(tuple, component_labels(links).collect()))


def test_chain_marginals_match_enumeration():
    rng = np.random.default_rng(1)
    odds, moves, start = rng.uniform(0.1, 9, 7), rng.uniform(0.2, 3, (2, 2)), np.array([1.0, 0.5])
    first = np.array([0, 4])
    want, total = np.zeros(7), 0.0
    for path in itertools.product((0, 1), repeat=7):
        weight = np.prod([odds[t] if s else 1.0 for t, s in enumerate(path)])
        weight *= np.prod([start[path[t]] if t in first else moves[path[t - 1], path[t]] for t in range(7)])
        want += weight * np.array(path)
        total += weight
    assert np.allclose(toxicity.chain_marginals(odds, first, moves, start), want / total)


def test_toxic_spans_and_held_out_scores(spark):
    # The insults are made-up words, each with several endings.
    rng = np.random.default_rng(2)
    plain = ["".join(chr(97 + c) for c in rng.integers(0, 26, 6)) for _ in range(300)]
    def text(bad):
        words = [plain[i] for i in rng.integers(0, 300, 40)]
        for _ in range(4 * bad):
            words[int(rng.integers(40))] = "zorgul" + plain[int(rng.integers(300))][:2]
        return " ".join(words)
    rows = [(i, text(i % 4 == 0), i % 4 == 0) for i in range(600)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, None, "x"), (900, "", "x"), (901, "Zorgulxx zorgulab é zorgulba.", "x")], "doc_id long, text string, _id string")
    labels = spark.createDataFrame([(i, int(b)) for i, _, b in rows], "doc_id long, toxic int")
    model = toxicity.train_on(docs, labels, labels.doc_id < 400)
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    held = [(got[i]._score >= 0.7) == bad for i, _, bad in rows if i >= 400]
    assert sum(held) / len(held) > 0.97 and got[900]._score < 0.5 and got[None]._score < 0.5
    spans = got[901]._spans
    assert spans and spans[0].start == 0 and spans[-1].end == len("Zorgulxx zorgulab é zorgulba.")


def test_scores_keep_the_real_ratio_of_labels_in_a_bounded_sample(spark, monkeypatch):
    """Texts that tell nothing about their label: the score is the share of toxic rows, however few are read."""
    monkeypatch.setattr(toxicity, "TOXIC_ROWS", 30)
    monkeypatch.setattr(toxicity, "CLEAN_ROWS", 60)
    orders = itertools.permutations("one two three four five six seven".split())
    docs = spark.createDataFrame([(i, " ".join(next(orders))) for i in range(1000)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 10 = 0) AS toxic")
    model = toxicity.train_on(docs, labels, labels.doc_id.isNotNull())
    scores = [r._score for r in toxicity.score_toxicity(docs, model).collect()]
    assert abs(np.mean(scores) - 0.1) < 0.02
