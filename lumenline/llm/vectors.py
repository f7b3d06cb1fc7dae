"""Near copies among embeddings by an inverted multi-index.

Each half of the vectors has its own codebook; a vector's cell is the pair of its nearest codes. A query
visits cells in the order of how far a vector in them must at least lie from it, and stops at a reach within
which the sample's own links keep the target recall. Without enough links in the sample the reach is the
distance that the similarity allows, which misses nothing. Visited cells are verified with cosines in
double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenline.llm.components import component_labels
from lumenline.llm.placing import looked_up
from lumenline.session import checkpoint_dir

# Vectors from which the codebooks are fitted, at most: those whose ids have the lowest hashes.
SAMPLE = 8000
# Vectors that a cell should hold on average; the codebooks grow with the square root of the rest.
PER_CELL = 100
MOST_CODES = 1024
# Rows of a cell that one task compares with as many queries.
PART = 1500
# Part of the links that a query's visits must find, and the links that a sample needs to tell its reach.
RECALL, ENOUGH_LINKS = 0.999, 200


def fit_codes(half: np.ndarray, codes: int, rounds: int = 12) -> np.ndarray:
    """k-means centres of one half of the sampled vectors."""
    rng = np.random.default_rng(11)
    centres = half[rng.permutation(len(half))[:codes]].copy()
    for _ in range(rounds):
        near = (((half ** 2).sum(axis=1)[:, None] - 2 * half @ centres.T) + (centres ** 2).sum(axis=1)).argmin(axis=1)
        counts = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, half)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return np.unique(centres, axis=0)


def least_distances(half: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest code, and how far from the row any point that prefers each code must lie, squared."""
    squares = np.maximum(((half ** 2).sum(axis=1)[:, None] - 2 * half @ codes.T) + (codes ** 2).sum(axis=1), 0)
    near = squares.argmin(axis=1)
    gaps = np.sqrt(np.maximum(((codes[:, None] - codes[None]) ** 2).sum(axis=2), 1e-300))
    ahead = np.maximum(squares - squares[np.arange(len(half)), near][:, None], 0) / (2 * gaps[near])
    ahead[np.arange(len(half)), near] = 0
    return near, ahead ** 2


def needed_reach(sample: np.ndarray, codes: tuple[np.ndarray, np.ndarray], similarity: float) -> float:
    """How far visits must go to find ``RECALL`` of the links, each of the sample's taken as far apart as allowed."""
    half = codes[0].shape[1]
    one, first = least_distances(sample[:, :half], codes[0])
    two, second = least_distances(sample[:, half:], codes[1])
    # Unit vectors with cosine c are sqrt(2 - 2c) apart; the small addition covers rounding.
    most = 2 - 2 * similarity + 1e-9
    needed = []
    for s in range(0, len(sample), 1000):
        cosines = sample[s:s + 1000] @ sample.T
        q, x = np.nonzero((cosines >= similarity) & (cosines < 1 - 1e-6))
        needed.append((first[s + q, one[x]] + second[s + q, two[x]]) * most / (2 - 2 * cosines[q, x]))
    needed = np.concatenate(needed)
    return most if len(needed) < ENOUGH_LINKS else min(most, max(float(np.quantile(needed, RECALL)), 4 * most / sample.shape[1]))


def visited_cells(first: np.ndarray, second: np.ndarray, radius: float) -> np.ndarray:
    """Cells that a query must visit, nearest first: sequences of both halves, merged while the sum is in reach."""
    one, two = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    a, b = first[one], second[two]
    one, a = one[a <= radius], a[a <= radius]
    ends = np.searchsorted(b, radius - a, side="right")
    rows = np.repeat(np.arange(len(one)), ends)
    columns = np.arange(len(rows)) - np.repeat(np.cumsum(ends) - ends, ends)
    order = np.argsort(a[rows] + b[columns], kind="stable")
    return one[rows][order] * len(second) + two[columns][order]


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Unit vectors in double precision; shorter ones are filled up with zeros."""
    found = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors.to_pylist()):
        own = np.frombuffer(v, dtype=np.float64)
        found[i, :len(own)] = own
    found /= np.abs(found).max(axis=1, keepdims=True)
    return found / np.sqrt((found ** 2).sum(axis=1, keepdims=True))


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids and vectors as bytes, without vectors that have no direction."""
    for batch in batches:
        ids, vectors = [], []
        for i, v in zip(batch.column(0).to_pylist(), batch.column(1)):
            if i is None or not v.is_valid or v.values.null_count or not len(v.values):
                continue
            own = np.asarray(v.values, dtype=np.float64)
            if np.isfinite(own).all() and own.any():
                ids.append(i)
                vectors.append((own + 0.0).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(vectors, pa.binary())], names=["id", "v"])


def _tiles(batches: Iterator[pa.RecordBatch], codes: tuple[np.ndarray, np.ndarray], radius: float) -> Iterator[pa.RecordBatch]:
    """Each vector as a member of its cell and as a query to all cells that it must visit."""
    half = codes[0].shape[1]
    for whole in batches:
        for at in range(0, whole.num_rows, 2000):
            batch = whole.slice(at, 2000)
            v = _matrix(batch.column(2), half + codes[1].shape[1])
            one, first = least_distances(v[:, :half], codes[0])
            two, second = least_distances(v[:, half:], codes[1])
            visits = [visited_cells(a, b, radius) for a, b in zip(first, second)]
            own = np.arange(len(v))
            rows = np.concatenate((own, np.repeat(own, [len(x) for x in visits])))
            cells = np.concatenate((one * len(codes[1]) + two, *visits))
            for s in range(0, len(rows), 20_000):
                part = pa.array(rows[s:s + 20_000])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cells[s:s + 20_000]), pa.array(np.arange(s, s + len(part)) >= len(v)),
                     *(batch.column(i).take(part) for i in range(3))], names=["cell", "asker", "id", "copies", "v"])


def _verify(table: pa.Table, width: int, similarity: float) -> pa.Table:
    """One tile: each query's number of links, and links enough to connect all that are linked."""
    asker = np.asarray(table["asker"])
    ids, copies = np.asarray(table["id"]), np.asarray(table["copies"])
    vectors = _matrix(table["v"].combine_chunks(), width)
    q, m = np.flatnonzero(asker), np.flatnonzero(~asker)
    nodes, counts, ends_a, ends_b = [], [], [], []
    if len(q) and len(m):
        group = {int(i): int(i) for i in ids}

        def top(i: int) -> int:
            while group[i] != i:
                group[i] = i = group[group[i]]
            return i

        for s in range(0, len(q), 500):
            some = q[s:s + 500]
            linked = (vectors[some] @ vectors[m].T >= similarity) & (ids[some][:, None] != ids[m])
            found = linked @ copies[m]
            nodes += ids[some][found > 0].tolist()
            counts += found[found > 0].tolist()
            for r, c in zip(*np.nonzero(linked)):
                a, b = top(int(ids[some[r]])), top(int(ids[m[c]]))
                if a != b:
                    group[max(a, b)] = min(a, b)
                    ends_a.append(int(ids[some[r]]))
                    ends_b.append(int(ids[m[c]]))
    return pa.table({"a": pa.array(nodes + ends_a, pa.int64()), "b": pa.array([None] * len(nodes) + ends_b, pa.int64()),
                     "n": pa.array(counts + [0] * len(ends_a), pa.int64())})


def linked_vectors(table: DataFrame, similarity: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per row of ``table``: id, n_links, component_id and kept (it is its component's smallest id).

    Vectors are linked when their cosine is at least ``similarity``. A vector that is null, empty or zero, or has
    null or non-finite components, is linked with nothing. Rows that repeat an id count once; a null id has
    no component and is kept. Copies of a vector are compared once and counted each.
    """
    spark = table.sparkSession
    checkpoint_dir(spark)
    given = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    usable = given.mapInArrow(_usable, "id long, v binary").distinct().checkpoint()
    classes = usable.groupBy("v").agg(F.min("id").alias("head"), F.count("*").alias("copies")).checkpoint()
    different, longest = classes.agg(F.count("*"), F.max(F.length("v"))).first()
    if not different:
        return given.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                            F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    width = max(2, longest // 8)
    sample = _matrix(pa.array([bytes(r[0]) for r in classes.orderBy(F.xxhash64("head"), "head").limit(SAMPLE).select("v").collect()]), width)
    n_codes = int(min(MOST_CODES, max(1, (different / PER_CELL) ** 0.5), len(sample)))
    codes = fit_codes(sample[:, :width // 2], n_codes), fit_codes(sample[:, width // 2:], n_codes)

    radius = needed_reach(sample, codes, similarity)
    tiles = classes.select("head", "copies", "v").mapInArrow(
        lambda batches: _tiles(batches, codes, radius), "cell long, asker boolean, id long, copies long, v binary")
    sizes = tiles.groupBy("cell").agg(F.sum(F.when(F.col("asker"), 0).otherwise(1)).alias("members"),
                                      F.sum(F.when(F.col("asker"), 1).otherwise(0)).alias("askers")).where("members > 0").select(
        F.col("cell").alias("_cell"), F.ceil(F.col("members") / PART).cast("int").alias("down"),
        F.ceil(F.col("askers") / PART).cast("int").alias("across")).checkpoint()
    # A large cell is a grid of parts: a member goes to one row of it, a query to one column.
    spot = F.xxhash64("id")
    parts = F.when(F.col("asker"), F.transform(F.sequence(F.lit(0), F.col("down") - 1), lambda i: i * F.col("across") + F.pmod(spot, F.col("across")))
                   ).otherwise(F.transform(F.sequence(F.lit(0), F.col("across") - 1), lambda i: F.pmod(spot, F.col("down")) * F.col("across") + i))
    found = tiles.join(looked_up(sizes), F.col("cell") == F.col("_cell")).withColumn("part", F.explode(parts)).select(
        "cell", "part", "asker", "id", "copies", "v").groupBy("cell", "part").applyInArrow(
        lambda t: _verify(t, width, similarity), "a long, b long, n long").checkpoint()
    labels = component_labels(found.where("b IS NOT NULL").select("a", "b"))
    links = found.where("b IS NULL").groupBy(F.col("a").alias("_a")).agg(F.sum("n").alias("others"))

    heads = classes.join(links, F.col("head") == F.col("_a"), "left").join(labels, F.col("head") == F.col("node"), "left").select(
        "v", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "head").alias("component"))
    known = usable.join(heads, "v").groupBy(F.col("id").alias("_id")).agg(F.max("n_links").alias("n_links"), F.min("component").alias("component"))
    return given.select("id").join(known, F.col("id") == F.col("_id"), "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"), F.expr("id <=> coalesce(component, id)").alias("kept"))
