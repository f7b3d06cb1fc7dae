"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from lumenline.llm.placing import looked_up, running_totals
from lumenline.llm.words import word_blocks
from lumenline.session import checkpoint_dir

# Offsets tried per source; the one whose words come nearest the target is used.
DRAWS = 16


@F.arrow_udf(LongType())
def word_count(text: pa.Array) -> pa.Array:
    """Words of each text, 0 for null."""
    return pa.array(np.concatenate([np.zeros(0, np.int64), *(block.counts for block in word_blocks(text))]))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Targets of the sources (columns source, source_size): ``share`` of all words, dealt by weight.

    Sources take the weights in turn, in code point order, null last. No target exceeds ``most`` times its
    source: with the sources in order of how soon they fill up, the level at which the rest is dealt
    is the highest that any prefix of full sources leaves.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("place", F.row_number().over(everything) - 1).withColumns({
        "weight": F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("place") % len(weights) + 1).cast("int")),
        "most": F.col("source_size") * F.lit(float(most))})
    order = [F.col("most") / F.col("weight"), F.col("place")]
    filled = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    still = Window.orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = (F.sum("source_size").over(whole) * F.lit(float(share)) - F.coalesce(F.sum("most").over(filled), F.lit(0.0))
             ) / F.sum("weight").over(still)
    return ranked.withColumn("level", level).withColumn("level", F.max("level").over(whole)).select(
        F.col("source").alias("_s"), "source_size", F.least("most", F.col("weight") * F.col("level")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                source_col: str = "source", text_col: str = "text", id_col: str = "doc_id", seed: int = 7) -> DataFrame:
    """``docs`` with _size, _source_size, _target and _copies: how often the mix takes each row.

    A source's rows lie on a line, each as long as its expected copies (target by source size). One random
    offset is added, and a row is taken once for every whole number its stretch crosses. Rows lie in
    order of size, so that the words taken stay near the target, and not only the rows. Null and
    empty texts have size 0; a source without words gets no copies. Same rows and seed, same result.
    """
    checkpoint_dir(docs.sparkSession)
    sized = docs.withColumns({"_size": word_count(F.col(text_col)), "_source": F.col(source_col).cast("string")})
    sums = sized.groupBy("_source").agg(F.sum("_size").alias("source_size"), F.count("*").alias("rows")).checkpoint()
    rows = sums.agg(F.sum("rows")).first()[0] or 0
    targets = source_targets(sums.select(F.col("_source").alias("source"), "source_size"), weights, share, most)
    lines = targets.select("_s", F.col("source_size").alias("_source_size"), F.col("target").alias("_target"), F.when(
        F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("_rate")).checkpoint()

    size_class = F.floor(F.log2(F.col("_size") + 1.0) * 2)
    placed = running_totals(sized, ["_source"], F.lit(1).cast("long"), F.col(id_col),
                            [F.col("_size"), F.col(id_col)], rows, size_class)
    placed = placed.join(looked_up(lines), F.col("_source").eqNullSafe(F.col("_s"))).drop("_s")

    def copies(offset: Column) -> Column:
        start = F.col("_before") * F.col("_rate") + offset
        return F.least(F.floor((F.col("_before") + 1) * F.col("_rate") + offset) - F.floor(start), F.ceil("_rate"))

    def drawn(k) -> Column:
        return F.pmod(F.xxhash64(F.coalesce("_source", F.lit("")), F.lit(seed), F.lit(k)), F.lit(1 << 20)) / F.lit(float(1 << 20))

    tried = placed.groupBy("_source").agg(
        F.first("_target").alias("goal"), *(F.sum(F.col("_size") * copies(drawn(k))).alias(f"t{k}") for k in range(DRAWS)))
    nearest = F.array_min(F.array(*(F.struct(F.abs(F.col(f"t{k}") - F.col("goal")).alias("miss"), drawn(k).alias("offset"))
                                    for k in range(DRAWS))))["offset"]
    offsets = tried.select(F.col("_source").alias("_s"), nearest.alias("_offset")).checkpoint()
    return placed.join(looked_up(offsets), F.col("_source").eqNullSafe(F.col("_s"))).withColumn(
        "_copies", copies(F.col("_offset")).cast("long")).drop("_source", "_s", "_offset", "_rate", "_before")


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: every row of :func:`mix_sources` as often as it is taken, without the added columns."""
    plain = [c for c in mixed.columns if c not in ("_size", "_source_size", "_target", "_copies")]
    return mixed.where("_copies > 0").withColumn("_n", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(plain)
