"""Running totals over large groups, without a window over a whole group."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A lookup table is broadcast only up to this many rows; beyond it, Spark joins it by shuffling.
BROADCAST_ROWS = 100_000


def looked_up(small: DataFrame) -> DataFrame:
    """``small`` as the side of a join: broadcast when its counted rows are few enough."""
    return F.broadcast(small) if small.count() <= BROADCAST_ROWS else small


def running_totals(rows: DataFrame, group: list[str], weight: Column, key: Column, order: list[Column],
                   total_rows: int, classes: Column | None = None) -> DataFrame:
    """Add ``_before``: the weights of the rows that come earlier in the same group.

    Each group is cut into bins: by ``classes`` (an int that orders the rows coarsely), then by the hash
    of ``key``. Bins are summed first and the sums accumulated; then each bin is accumulated by itself.
    Their number grows with the square root of ``total_rows``, so neither step meets a whole group.
    Bins depend on the rows' own values only; a task that runs again gives the same result.
    """
    bins = max(1, math.ceil(math.sqrt(total_rows) / (16 if classes is not None else 1)))
    rows = rows.withColumns({
        "_class": F.lit(0) if classes is None else classes.cast("int"),
        "_bin": F.pmod(F.xxhash64(key), F.lit(bins)), "_weight": weight})
    keys = [*group, "_class", "_bin"]
    sums = rows.groupBy(keys).agg(F.sum("_weight").alias("_sum"))
    earlier = Window.partitionBy(group or [F.lit(0)]).orderBy("_class", "_bin").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_offset", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
    sums = sums.select(*(F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)), "_offset")
    matched = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    joined = rows.join(sums, matched).drop(*(f"_k{i}" for i in range(len(keys))))
    inside = Window.partitionBy(keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return joined.withColumn("_before", F.col("_offset") + F.coalesce(F.sum("_weight").over(inside), F.lit(0))).drop(
        "_class", "_bin", "_weight", "_offset")
