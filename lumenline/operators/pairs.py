"""What each of many holders lacks of a common list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def missing_pairs(holders: DataFrame, listed: DataFrame, held: DataFrame, holder_key: str, key: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """For each row of ``holders``, the rows of ``listed`` whose ``key`` it does not hold according to ``held``.

    The list is cut into ``buckets`` by hash, and its rows are numbered within each. What a holder has of a bucket is a
    set of these numbers; its complement is spread out only after all shuffles, so the pairs themselves, as many as
    holders times rows, never travel. A bucket's rows are held as one array: take more buckets for a list of many millions.
    A NULL key is held by nobody.
    """
    bucketed = listed.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    # Sorted, so that the numbers are the same whenever an array is made anew.
    groups = bucketed.groupBy("_bucket").agg(F.sort_array(F.collect_list(F.struct(*listed.columns))).alias("_rows"))
    places = groups.select("_bucket", F.posexplode("_rows").alias("_place", "_row")).select("_bucket", "_place", F.col(f"_row.{key}").alias(key))
    had = held.select(holder_key, key).join(places, key).groupBy(holder_key, "_bucket").agg(F.collect_set("_place").alias("_had"))
    asked = holders.select(holder_key, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("_bucket"))
    every = F.sequence(F.lit(0), F.size("_rows") - 1)
    lacking = F.when(F.col("_had").isNull(), every).otherwise(F.array_except(every, "_had"))
    return (asked.join(had, [holder_key, "_bucket"], "left").join(groups, "_bucket")
            .select(holder_key, F.explode(F.transform(lacking, lambda i: F.get("_rows", i))).alias("_row"))
            .select(holder_key, *(F.col(f"_row.{c}").alias(c) for c in listed.columns)))
