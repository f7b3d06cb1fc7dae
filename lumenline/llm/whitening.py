"""Whitened embeddings from an exact integer covariance.

Entries become whole numbers. Every dimension's numbers, less its smallest one, are cut into bit planes, and each
plane is packed across rows into 64-bit words. The bits that two planes have in common, weighted by the planes'
powers of two, add up to the exact products of all pairs of dimensions. Products are centred as integers, so a
large common offset costs no digit; only then does the eigendecomposition of the small matrix begin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# An entry c counts as floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 1024, 100_000
# Larger entries would not be exact as whole numbers.
LARGEST = 2.0 ** 42
# Rows whose planes are packed and compared at a time: a multiple of 64.
ROWS = 4096


def whole_numbers(column: pa.Array, width: int) -> np.ndarray:
    """One row of numbers per vector; shorter vectors are filled up with entries of zero."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    entries = np.zeros((len(column), width))
    sizes = np.diff(np.asarray(column.offsets))
    entries[np.arange(width) < sizes[:, None]] = np.asarray(column.flatten(), dtype=np.float64)
    if len(entries) and np.abs(entries).max() >= LARGEST:
        raise OverflowError(f"vector entries must lie below {LARGEST:.0f}")
    return np.floor(SCALE * entries).astype(np.int64) + OFFSET


def bit_planes(x: np.ndarray, planes: int) -> np.ndarray:
    """Non-negative numbers, one row per vector, as words of shape (planes, dimensions, rows / 64)."""
    words = -(-len(x) // 64)
    bits = np.zeros((planes, x.shape[1], 64 * words), dtype=np.uint8)
    for p in range(planes):
        bits[p, :, :len(x)] = (x.T >> p) & 1
    return np.packbits(bits, axis=2).view(np.uint64)


def add_products(planes: np.ndarray, shared: np.ndarray) -> None:
    """Add to ``shared[s]`` the common bits of all planes whose weights multiply to 2**s, for each pair of dimensions."""
    for p in range(len(planes)):
        for q in range(p, len(planes)):
            common = np.bitwise_count(planes[p][:, None] & planes[q][None]).sum(axis=2, dtype=np.int64)
            shared[p + q] += common if p == q else common + common.T


def _extremes(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    low, high, sums, n = None, None, [0] * width, 0
    for batch in batches:
        if batch.num_rows:
            x = whole_numbers(batch.column(0), width)
            low = x.min(axis=0) if low is None else np.minimum(low, x.min(axis=0))
            high = x.max(axis=0) if high is None else np.maximum(high, x.max(axis=0))
            sums = [a + int(b) for a, b in zip(sums, x.sum(axis=0))]
            n += len(x)
    if n:
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(width)), pa.array(np.full(width, n)), pa.array(low), pa.array(high), pa.array(sums, pa.decimal128(38, 0))],
            names=["i", "n", "low", "high", "total"])


def _scatter(batches: Iterator[pa.RecordBatch], low: np.ndarray, planes: int) -> Iterator[pa.RecordBatch]:
    width = len(low)
    shared = np.zeros((2 * planes - 1, width, width), dtype=np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            add_products(bit_planes(whole_numbers(batch.column(0).slice(at, ROWS), width) - low, planes), shared)
    i, j = np.triu_indices(width)
    total = np.zeros(len(i), dtype=object)
    for s, common in enumerate(shared):
        total += common[i, j].astype(object) << s
    yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.tolist(), pa.decimal128(38, 0))], names=["i", "j", "total"])


def _project(batches: Iterator[pa.RecordBatch], n: int, sums: list[int], axes: np.ndarray, largest: int) -> Iterator[pa.RecordBatch]:
    """Each vector's exact squared deviation and its whitened coordinates."""
    # Python's own integers where 64 bits could overflow.
    kind = np.int64 if largest ** 2 * len(sums) < 1 << 63 else object
    centre = np.array(sums, dtype=kind)
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            apart = whole_numbers(part.column(1), len(sums)).astype(kind) * n - centre
            found = (apart.astype(np.float64) / n) @ axes
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array((apart * apart).sum(axis=1).tolist(), pa.decimal128(38, 0)),
                pa.array(list(found), pa.list_(pa.float64()))], names=["id", "deviation", "w"])


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector and component: its id, _component (from 1, by falling variance) and _whitened.

    _n is the number of usable vectors and _deviation the exact sum over dimensions of (n * x - S)^2, with the whole numbers
    x and their sums S. _explained is the component's share of all variance. _identity_error is the largest entry by
    which the covariance of the returned coordinates differs from the identity.

    Null vectors and those with null or non-finite entries are left out; shorter vectors count as filled up with
    zeros. Repeated rows count each time, null ids are ids like any other. Components without variance have no
    rows, so a table of equal vectors, or an empty one, gives none. Only matrices of dimensions by dimensions reach the driver.
    """
    spark = vectors.sparkSession
    entries = F.col(vector_col).cast("array<double>")
    usable = vectors.select(F.col(id_col).alias("id"), entries.alias("v")).where(
        "v IS NOT NULL AND forall(v, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < double('Infinity'))")
    id_type = vectors.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, _component int, _n long, _deviation decimal(38,0), _whitened double, _explained double, _identity_error double"
    width = usable.agg(F.max(F.size("v"))).first()[0]
    if not width:
        return spark.createDataFrame([], schema)
    found = usable.select("v").mapInArrow(lambda b: _extremes(b, width), "i long, n long, low long, high long, total decimal(38,0)")
    found = found.groupBy("i").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), F.sum("total").alias("total"))
    rows = sorted(found.collect())
    n, low, high, sums = rows[0].n, np.array([r.low for r in rows]), [r.high for r in rows], [int(r.total) for r in rows]
    reach = max(h - int(m) for h, m in zip(high, low))
    planes = max(1, reach.bit_length())

    products = usable.select("v").mapInArrow(lambda b: _scatter(b, low, planes), "i long, j long, total decimal(38,0)")
    covariance = np.zeros((width, width))
    rest = [s - n * int(m) for s, m in zip(sums, low)]
    for i, j, total in products.groupBy("i", "j").agg(F.sum("total")).collect():
        covariance[i, j] = covariance[j, i] = (n * int(total) - rest[i] * rest[j]) / n ** 2
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    kept = int((values[:components] > width * np.finfo(float).eps * max(values[0], 0)).sum())
    if not kept:
        return spark.createDataFrame([], schema)
    scaled = axes[:, :kept] / np.sqrt(values[:kept])

    projected = usable.mapInArrow(lambda b: _project(b, n, sums, scaled, n * reach), f"id {id_type}, deviation decimal(38,0), w array<double>")
    pairs = [(i, j) for i in range(kept) for j in range(i, kept)]
    measured = projected.agg(*(F.covar_pop(F.col("w")[i], F.col("w")[j]) for i, j in pairs)).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(measured, pairs))
    shares = F.array(*(F.lit(float(v)) for v in values[:kept] / np.trace(covariance)))
    return projected.select("id", "deviation", F.posexplode("w").alias("k", "whitened")).select(
        F.col("id").alias(id_col), (F.col("k") + 1).alias("_component"), F.lit(n).cast("long").alias("_n"), F.col("deviation").alias("_deviation"),
        F.col("whitened").alias("_whitened"), shares[F.col("k")].alias("_explained"), F.lit(float(error)).alias("_identity_error"))
