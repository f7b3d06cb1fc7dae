"""Near copies of whole texts: MinHash samples folded into odd sketches, links confirmed on full sets.

A text is the set of its distinct word shingles. Each set gets ``SAMPLES`` MinHash values. They serve
twice: in bands, whose equal values bring candidates together, and folded into an odd sketch, a
bitmap in which each sample flips one bit. The bits in which two sketches differ estimate, with most
precision at high similarity, how many samples differ, so that few pairs need their whole texts read.
A second bitmap, in which every shingle flips a bit, tells short texts apart that differ by a few words.
Every reported link was confirmed on the full shingle sets.

Work follows the number of different sets: equal sets are one class from the start. In a band's
bucket, members meet one of them at a time; only the few that are still in different components after
that meet all others, so a large group of near copies never makes all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenline.llm.components import component_labels, gathered
from lumenline.llm.words import WordBlock, mix, window_hashes, word_blocks
from lumenline.session import checkpoint_dir

BANDS, ROWS = 25, 5
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
_LANES = SKETCH_BITS // 64
_SKETCHES = [f"{sketch}{k}" for sketch in "sw" for k in range(_LANES)]
# Standard deviations of the similarity estimate that a pair may fall short by and still be confirmed.
_MARGIN = 4.0

_rng = np.random.default_rng(20240229)
_A = (_rng.integers(0, 1 << 31, SAMPLES, dtype=np.uint64) * 2 + 1).astype(np.uint32)[:, None]
_B = _rng.integers(0, 1 << 32, SAMPLES, dtype=np.uint64).astype(np.uint32)[:, None]
_SAMPLE_SEED = np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)
_BAND_SEED = np.arange(1, BANDS + 1, dtype=np.uint64)


def shingle_sets(block: WordBlock, words_per_shingle: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text of a block; a shorter text is one shingle of all its words."""
    words = block.hashes()
    runs = window_hashes(words, words_per_shingle)
    for start, end in zip(block.first[:-1].tolist(), block.first[1:].tolist()):
        if end - start >= words_per_shingle:
            found = np.sort(runs[start:end - words_per_shingle + 1])
            if len(found) > 1:
                found = found[np.concatenate(([True], found[1:] != found[:-1]))]
            yield found
        elif end > start:
            yield window_hashes(words[start:end], end - start) + np.uint64(end - start)
        else:
            yield words[:0]


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The ``SAMPLES`` MinHash values of a set that is not empty."""
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    best = None
    for at in range(0, len(folded), 2048):
        part = (folded[at:at + 2048] * _A + _B).min(axis=1)
        best = part if best is None else np.minimum(best, part)
    return best


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """One bitmap per row of samples, as 64-bit lanes: each sample flips the bit that its value and place pick."""
    n = len(samples)
    spots = (mix(samples.astype(np.uint64) + _SAMPLE_SEED) % np.uint64(SKETCH_BITS)).astype(np.int64)
    flips = np.bincount((spots + np.arange(n)[:, None] * SKETCH_BITS).ravel(), minlength=n * SKETCH_BITS) & 1
    return np.packbits(flips.astype(np.uint8).reshape(n, SKETCH_BITS), axis=1).view(np.int64)


def set_sketch(shingles: np.ndarray) -> np.ndarray:
    """The bitmap in which every shingle of a set flips one bit. Two sets' bitmaps differ in at most as many bits as the sets in shingles."""
    flips = np.bincount((shingles % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def set_condition(similarity: float) -> str:
    """SQL that holds unless the whole sets' bitmaps show that the sets l and r differ in too many shingles."""
    most = f"((l.n + r.n) * {(1 - similarity) / (1 + similarity)!r}D)"
    odd = f"((1 - exp(-{most} / {SKETCH_BITS / 2})) / 2)"
    return (f"{_flips('w')} <= {most} + 0.000001D AND "
            f"{_flips('w')} <= {SKETCH_BITS} * {odd} + {_MARGIN} * sqrt({SKETCH_BITS} * {odd} * (1 - {odd})) + 1")


def _flips(sketch: str) -> str:
    return "(" + " + ".join(f"bit_count(l.{sketch}{k} ^ r.{sketch}{k})" for k in range(_LANES)) + ")"


def most_flips(similarity: float) -> int:
    """Differing sketch bits up to which a pair may still have the similarity."""
    low = similarity - _MARGIN * math.sqrt(similarity * (1 - similarity) / SAMPLES + 0.0002)
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-4 * SAMPLES * (1 - low) / SKETCH_BITS)))


def _signatures(batches: Iterator[pa.RecordBatch], words_per_shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in word_blocks(batch.column(1)):
            sets = list(shingle_sets(block, words_per_shingle))
            n = len(sets)
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            sums = np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
            more = np.array([mix(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
            samples = np.zeros((n, SAMPLES), dtype=np.uint32)
            for i, s in enumerate(sets):
                if len(s):
                    samples[i] = min_hashes(s)
            bands = window_hashes_of_bands(samples)
            lanes = np.concatenate([odd_sketches(samples), np.stack([set_sketch(s) for s in sets])], axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.rows[0], n), pa.array(sizes), pa.array(sums.view(np.int64)),
                 pa.array(more.view(np.int64)),
                 pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), pa.array(bands.ravel())),
                 *(pa.array(np.ascontiguousarray(lanes[:, k])) for k in range(2 * _LANES))],
                names=["id", "n", "sum_a", "sum_b", "bands", *_SKETCHES])


def window_hashes_of_bands(samples: np.ndarray) -> np.ndarray:
    """One 64-bit value per band of each row of samples; the band's number is part of it."""
    parts = samples.reshape(len(samples), BANDS, ROWS).astype(np.uint64)
    total = np.broadcast_to(_BAND_SEED, parts.shape[:2]).copy()
    for k in range(ROWS):
        total = mix(total + parts[:, :, k])
    return total.view(np.int64)


def _sets(batches: Iterator[pa.RecordBatch], words_per_shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in word_blocks(batch.column(1)):
            sets = list(shingle_sets(block, words_per_shingle))
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            values = np.concatenate(sets).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.rows[0], len(sets)), pa.ListArray.from_arrays(ends, pa.array(values))],
                names=["id", "shingles"])


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 5,
                similarity: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: id, n_shingles, component_id and kept (it is its component's first id).

    Two texts are linked when their shingle sets have at least ``similarity`` of their union in common.
    Letters A-Z count as lower case. A text without words is linked with nothing. Rows that share an id
    are one document; a row whose id is null is linked with nothing, has no component and is kept.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = texts.mapInArrow(
        lambda batches: _signatures(batches, words_per_shingle),
        "id long, n long, sum_a long, sum_b long, bands array<long>, " + ", ".join(f"{s} long" for s in _SKETCHES)).checkpoint()

    same_set = ["n", "sum_a", "sum_b"]
    classes = signed.where("n > 0 AND id IS NOT NULL").groupBy(same_set).agg(F.min("id").alias("first_id"))
    member = signed.select("id", *same_set).join(classes, same_set, "left")
    # One row stands for each different set; rows that repeat it stay out of the search.
    heads = signed.join(classes, same_set).where("id = first_id").dropDuplicates(["id", *same_set])

    spread = heads.select("id", F.explode("bands").alias("band"))
    shared = spread.groupBy("band").agg(F.count("*").alias("size")).where("size > 1").select("band")
    met = spread.join(shared, "band").select("band", "id").checkpoint()
    sketches = heads.select("id", "n", *_SKETCHES).join(met.select("id").distinct(), "id", "left_semi").checkpoint()
    sets = texts.join(met.select("id").distinct(), "id", "left_semi").mapInArrow(
        lambda batches: _sets(batches, words_per_shingle), "id long, shingles array<long>").checkpoint()
    labels = component_labels(_links(met, sketches, sets, similarity))

    found = member.join(labels, member.first_id == labels.node, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "first_id", "id"))
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                        F.col("id").eqNullSafe(component).alias("kept"))


def _links(rows: DataFrame, sketches: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Confirmed links enough to connect all sets that are linked and share a band's bucket.

    In every turn a bucket's members meet one of them, the pivot, and each confirms its most similar pivot only.
    What is in one component then needs no further pairs. Turns go on until few members are outside the main component of
    their bucket, or a turn hardly helps; these last members meet all others, so that no link is missed. The turns pass on
    bands and ids only; sketches join the pairs that need them.
    """
    links = rows.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    few, before, turn = rows.count(), math.inf, 0
    mixed = gathered(rows, few).withColumns({"component": F.col("id"), "outside": F.lit(True)})
    while True:
        pivots = mixed.groupBy("band").agg(F.min_by(
            F.struct("id", "component"), F.struct("outside", F.xxhash64("id", "band", F.lit(turn)), "id")).alias("pivot"))
        pairs = mixed.join(pivots, "band").where("component <> pivot.component").select(F.col("pivot.id").alias("a"), F.col("id").alias("b")).distinct()
        # The pivots' sketches come first: their copies lie together and shrink to little when they are shuffled.
        known = pairs.join(sketches.alias("l"), F.expr("a = l.id")).join(sketches.alias("r"), F.expr("b = r.id"))
        nearest = known.where(_alike(similarity)).groupBy("b").agg(F.min_by("a", F.struct(F.expr(_flips("s")), F.col("a"))).alias("a"))
        links = links.union(_confirmed(nearest.select("a", "b"), sets, similarity)).checkpoint()

        named = mixed.drop("component", "outside").join(component_labels(links), F.col("id") == F.col("node"), "left").drop(
            "node").withColumn("component", F.coalesce("component", "id"))
        mains = named.groupBy("band", "component").agg(F.count("*").alias("size")).groupBy("band").agg(
            F.max_by("component", F.struct("size", "component")).alias("main"), F.sum("size").alias("members"),
            F.count("*").alias("parts")).where("parts > 1").drop("parts")
        found = named.join(mains, "band").withColumn("outside", F.expr("component <> main")).checkpoint()
        left = found.where("outside").agg(F.sum("members")).first()[0] or 0
        mixed = gathered(found.drop("main", "members"), few)
        if left <= few or left > 0.5 * before:
            break
        before, turn = left, turn + 1
    # Here pairs are many and nearly all fail, so sketches are compared within the join.
    last = mixed.join(sketches, "id")
    rest = last.where("outside").alias("l").join(last.alias("r"), F.expr(
        f"l.band = r.band AND l.component <> r.component AND {_alike(similarity)}")).select(
        F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b")).distinct()
    return links.union(_confirmed(rest, sets, similarity))


def _alike(similarity: float) -> str:
    """SQL that holds for sets l and r whose sizes and sketches allow the similarity."""
    return (f"least(l.n, r.n) >= {similarity!r} * greatest(l.n, r.n) - 0.000001 "
            f"AND {_flips('s')} <= {most_flips(similarity)} AND {set_condition(similarity)}")


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets are as similar as asked."""
    first = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    second = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(first, "a").join(second, "b").withColumn(
        "both", F.size(F.array_intersect("x", "y"))).where(
        # In whole thousandths, so that a pair exactly at the threshold counts.
        F.expr(f"1000 * both >= {round(similarity * 1000)} * (size(x) + size(y) - both)")).select("a", "b").distinct()
