"""Multiset (bag) operators whose tasks hold little memory, also when one group of identical rows is huge."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies are produced in chunks of at most this many rows, so no task builds a
# large array when a group must be repeated many times.
DEFAULT_CHUNK = 4096
# Different rows that one task compares, on average at most: a few hundred MB for rows of some 20 columns.
ROWS_PER_TASK = 1_250_000


def replicate(df: DataFrame, count_col: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Repeat each row ``count_col`` times (rows with a count of 0 or NULL vanish).

    The repeat is split into chunks that are shuffled apart before they are
    expanded, so a single row asking for millions of copies is spread over many
    tasks and never held as one array.
    """
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    chunked = (df.where(n > 0)
               .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                          F.floor((n - 1) / F.lit(chunk)).cast("long"))))
               .withColumn("_n", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * F.lit(chunk))))
    spread = chunked.repartition(*[F.col(c) for c in cols], F.col("_chunk"))
    return (spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"))))
            .select(*cols))


def bag_difference(left: DataFrame, right: DataFrame, cols: list[str], chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Rows of ``left`` not matched one for one by rows of ``right`` on ``cols``.

    A row present k times in ``left`` and m times in ``right`` comes out max(k - m, 0) times; NULL equals NULL. The same
    result as ``exceptAll``, from one aggregation over both sides. Rows are shuffled before they are counted: most differ,
    so a task that counted the rows of its file part first would hold nearly all of them, unpacked. The tasks grow in
    number with the rows, which are counted first, not in size. A huge group of
    copies is one running number in its task, and the surviving copies are re-created in shuffled chunks.
    """
    counted = left.select(*cols, F.lit(1).alias("_n")).unionByName(right.select(*cols, F.lit(-1).alias("_n")))
    tasks = max(left.sparkSession.sparkContext.defaultParallelism, math.ceil(counted.count() / ROWS_PER_TASK))
    counted = counted.repartition(tasks, *cols)
    return replicate(counted.groupBy(*cols).agg(F.sum("_n").alias("_keep")), "_keep", chunk).select(*cols)
