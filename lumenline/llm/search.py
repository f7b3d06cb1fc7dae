"""Exact ranked search for a set of queries over all documents, by the Best Position Algorithm.

One pass over the texts keeps, for every document, its length and the counts of the queries' terms. Each task then
holds some million of these counts as one list per term, sorted by impact (what the term adds to a score).
A query reads its lists from the top. A document met in one list is looked up directly in all others, and
the places so reached are marked. The first unmarked place of each list bounds what unmet documents can still
score; that is further down than the last place read. Reading stops when this bound lies strictly below the
lowest score kept, so ties are never lost.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from lumenline.llm.storing import stored

# Terms as bytes: ASCII letters and digits, and all characters beyond ASCII.
TERMS = re.compile(rb"[0-9a-z\x80-\xff]+")
_GAP = re.compile(rb"[^0-9a-z\x80-\xff]")
# Longer texts are split in parts of about this many bytes, so that few terms exist at a time.
PART = 1 << 20
# Different terms that are searched for in one pass; more queries take more passes.
PASS_TERMS = 200_000
# Counts of terms that are sorted into lists at a time.
POSTINGS = 1 << 21
# Places read from each list before the bound is looked at again, at first.
STEP = 32


def term_counts(text: str | None) -> Counter:
    """Terms of a whole text with their counts; only A-Z are lower-cased."""
    data, found, at = (text or "").encode().lower(), Counter(), 0
    while at < len(data):
        gap = _GAP.search(data, at + PART)
        end = gap.start() if gap else len(data)
        found.update(TERMS.findall(data, at, end))
        at = end
    return found


def _matches(batches: Iterator[pa.RecordBatch], places: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, terms, counts = [], [], []
        for text in batch.column(1):
            found = term_counts(text.as_py())
            held = found.keys() & places.keys()
            sizes.append(found.total())
            terms.append([places[t] for t in held])
            counts.append([found[t] for t in held])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                                          pa.array(counts, pa.list_(pa.int64()))], names=["id", "size", "terms", "counts"])


class ImpactLists:
    """One list of documents per term, in falling order of impact, with direct access by document."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray) -> None:
        order = np.lexsort((docs, terms))
        terms, self.docs, self.impacts = terms[order], docs[order], impacts[order]
        self.terms, first = np.unique(terms, return_index=True)
        self.first = np.append(first, len(terms))
        # Both orders are kept: places by document, and from them places by impact.
        self.sorted = np.lexsort((-self.impacts, terms))
        self.rank = np.empty(len(terms), dtype=np.int64)
        self.rank[self.sorted] = np.arange(len(terms))

    def ranges(self, wanted: np.ndarray) -> list[tuple[int, int]]:
        at = np.searchsorted(self.terms, wanted)
        return [(int(self.first[k]), int(self.first[k + 1])) for k, t in zip(at, wanted) if k < len(self.terms) and self.terms[k] == t]

    def best(self, wanted: np.ndarray, k: int, ids: np.ndarray, above: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The ``k`` best (-score, id) among these documents and those in ``above``, which is sorted."""
        lists = self.ranges(wanted)
        marked = [np.zeros(e - s, dtype=bool) for s, e in lists]
        best = [0] * len(lists)
        met = np.zeros(len(ids), dtype=bool)
        read, step = 0, STEP
        while lists:
            fresh = np.unique(np.concatenate([self.docs[self.sorted[s + read:min(e, s + read + step)]] for s, e in lists]))
            fresh = fresh[~met[fresh]]
            met[fresh] = True
            scores = np.zeros(len(fresh), dtype=np.int64)
            bound = 0
            for i, (s, e) in enumerate(lists):
                places = s + np.searchsorted(self.docs[s:e], fresh)
                held = places < e
                held[held] = self.docs[places[held]] == fresh[held]
                scores[held] += self.impacts[places[held]]
                marked[i][self.rank[places[held]] - s] = True
                ahead = marked[i][best[i]:]
                gap = int(ahead.argmin()) if len(ahead) else 0
                best[i] += len(ahead) if len(ahead) and ahead[gap] else gap
                if best[i] < e - s:
                    bound += int(self.impacts[self.sorted[s + best[i]]])
            if len(above) == k:
                good = scores >= -above[-1][0]
            else:
                good = scores > 0
            if good.sum() > k:
                good &= scores >= np.partition(scores[good], -k)[-k]
            above = sorted([*above, *zip((-scores[good]).tolist(), ids[fresh[good]].tolist())])[:k]
            if not bound or (len(above) == k and bound < -above[-1][0]):
                break
            read, step = read + step, 2 * step
        return above


def _search(batches: Iterator[pa.RecordBatch], queries: list[np.ndarray], weights: np.ndarray, documents: int, words: int,
            k: int) -> Iterator[pa.RecordBatch]:
    best: list[list] = [[] for _ in queries]

    def take(held: list[pa.RecordBatch]) -> None:
        table = pa.Table.from_batches(held).combine_chunks()
        sizes = np.asarray(table["size"]).astype(object)
        length = (100 - 90 + 90 * sizes * documents // max(words, 1)).astype(np.int64)
        terms, counts = table["terms"].combine_chunks(), np.asarray(table["counts"].combine_chunks().flatten())
        docs = np.repeat(np.arange(len(table)), np.diff(np.asarray(terms.offsets)))
        terms = np.asarray(terms.flatten())
        impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length[docs]))
        lists, ids = ImpactLists(terms, docs, impacts), np.asarray(table["id"])
        for q, wanted in enumerate(queries):
            best[q] = lists.best(wanted, k, ids, best[q])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column(2).flatten())
        if size >= POSTINGS:
            take(held)
            held, size = [], 0
    if held:
        take(held)
    rows = [(q, i, -s) for q, found in enumerate(best) for s, i in found]
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 3, names=["q", "id", "score"])


def _first(rows: DataFrame, k: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc("id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_pass(docs: DataFrame, items: list[Row], k: int) -> DataFrame:
    """Results for a bounded number of queries: one pass over the texts, one over their matches."""
    spark = docs.sparkSession
    terms = [sorted(set().union(*(term_counts(t) for t in r.texts))) for r in items]
    places = {t: i for i, t in enumerate(sorted(set().union(*terms)))}
    found = stored(docs.mapInArrow(lambda b: _matches(b, places), "id long, size long, terms array<int>, counts array<long>"), "term-counts")
    documents, words = found.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    weights = np.zeros(len(places), dtype=np.int64)
    for term, held in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1)))
    queries = [np.array([places[t] for t in own], dtype=np.int64) for own in terms]
    best = found.where("id IS NOT NULL").mapInArrow(lambda b: _search(b, queries, weights, documents, words, k), "q long, id long, score long")
    # First within parts, so that no task meets all tasks' results for a query.
    best = _first(best.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(64))), k, "q", "part").drop("rank")
    names = spark.createDataFrame([(i, r.item) for i, r in enumerate(items)], "n long, item long")
    return _first(best, k, "q").join(F.broadcast(names), F.col("q") == F.col("n")).select("item", "rank", "id", "score")


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` highest-scoring rows of ``docs`` for each query id: item, rank (from 1), id and score (above 0).

    Equal scores are ranked by ascending id. Each row of ``docs`` is a document of its own, also where ids repeat; rows
    without an id count in all statistics but are never listed. Rows that repeat a query id are one query with
    the terms of all of them; rows without a query id are left out. Null and empty texts hold no terms.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    items = queries.select(F.col(query_id_col).cast("long").alias("item"), F.col(query_text_col).cast("string").alias("text")).where(
        "item IS NOT NULL AND text IS NOT NULL")
    # No text has more terms than half its bytes, rounded up.
    size = items.agg(F.sum((F.octet_length("text") + 1) / 2)).first()[0] or 0
    passes = max(1, math.ceil(size / PASS_TERMS))
    found = None
    for p in range(passes):
        own = items.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == p).groupBy("item").agg(F.collect_set("text").alias("texts"))
        part = _search_pass(texts, own.orderBy("item").collect(), k)
        found = part if found is None else found.unionByName(part)
    return found
