"""The recurring POS import as a restartable Structured Streaming job.

Newly landed feed files are read as streams and conformed; each micro-batch
appends the rows of (vendor, period) pairs the fact table does not hold yet and
whose period is in the calendar, stamped with the process date. The fact table
itself is the only state: no watermark applies, because a backfilled week can
be of any age. Rows of a pair that is already loaded - including one loaded by
an earlier micro-batch - are refused and written to a refused-rows folder.

Replaying a micro-batch after a failure appends nothing twice. The pairs that were
loaded before a batch are kept under its id, so a replay refuses the same rows as
the first try. A trigger takes all files that have landed: a pair is never split
over two batches by a limit on their number.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenline import schemas
from lumenline.plans import pos
from lumenline.session import checkpoint_dir, work_dir
from lumenline.sinks.writes import append
from lumenline.sources.tables import read_if_present


def _stream(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    return (spark.readStream.schema(schema)
            # Matches landed files and whole table folders alike.
            .parquet(os.path.join(folder, f"{name}*.parquet")))


def _facts_now(spark: SparkSession, base_facts: str, target: str) -> DataFrame:
    """The facts as they stand: the base table plus what the stream appended (one table when they coincide)."""
    facts = pos.read_facts(spark, base_facts)
    if base_facts.rstrip("/") == target.rstrip("/"):
        return facts
    appended = read_if_present(spark, target, schemas.POS_FACTS)
    return facts if appended is None else facts.unionByName(appended.select(*pos.FACT_COLUMNS))


def process_batch(batch: DataFrame, batch_id: int, spark: SparkSession, base_facts: str, calendar_path: str,
                  target: str, refused: str) -> None:
    """Append the new pairs of one micro-batch, one write per feed, and keep the refused rows.

    The loaded pairs are read once, before any write of the batch, so rows of a
    pair loaded by an earlier batch are refused while all rows of a new pair in
    this batch are appended together. Refused rows carry their reason: the pair is
    ``loaded`` already, or its period is an ``unknown_period`` to the calendar.
    """
    batch = batch.persist()
    try:
        calendar = spark.read.schema(schemas.FISCAL_WEEKS).parquet(calendar_path)
        # Only the pairs this batch touches are looked up, so partitioned facts are pruned. The
        # result is checkpointed to the shared folder: if an executor is lost later in the batch,
        # it is read back as it was before this batch's appends, never recomputed after them.
        now = pos.held_keys(_facts_now(spark, base_facts, target), batch).checkpoint()
        kept = f"{refused.rstrip('/')}-held/batch_id={batch_id}"
        first_try = read_if_present(spark, f"{kept}/_SUCCESS", now.schema) is None
        if first_try:
            now.write.mode("overwrite").parquet(kept)
        before = spark.read.schema(now.schema).parquet(kept)
        for feed in pos.FEEDS:
            rows = batch.where(F.col("feed") == feed)
            accepted = (rows.join(pos.process_dates(calendar), "forecastperiod")
                        .join(now, pos.KEY, "left_anti").select(*pos.FACT_COLUMNS))
            append(accepted, target, partition_by=pos.PARTITION_COLUMNS, allow_empty=True)
        late = batch.join(before, pos.KEY, "left_semi").withColumn("reason", F.lit("loaded"))
        unknown = (batch.join(before, pos.KEY, "left_anti").join(calendar, "forecastperiod", "left_anti")
                   .withColumn("reason", F.lit("unknown_period")))
        (late.unionByName(unknown).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .parquet(os.path.join(refused, f"batch_id={batch_id}")))
    finally:
        batch.unpersist()


def run_pos_stream(spark: SparkSession, feeds_dir: str, base_facts: str, calendar_path: str, target: str,
                   refused: str, checkpoint: str, available_now: bool = True):
    """Start the import stream over the feed files in ``feeds_dir``; returns the started query.

    With ``available_now`` the stream processes what has landed and stops, which
    suits a scheduled run; restarting with the same ``checkpoint`` resumes where
    it stopped without reloading anything.
    """
    checkpoint_dir(spark)
    ca = pos.conform_ca(_stream(spark, feeds_dir, "pos_feed_ca", schemas.POS_FEED_CA)).withColumn("feed", F.lit("ca"))
    us = (pos.conform_us(_stream(spark, feeds_dir, "pos_feed_us", schemas.POS_FEED_US))
          .withColumn("feed", F.when(F.col("payment_vendor_nbr") == pos.US_DI_VENDOR, F.lit("us_di"))
                      .otherwise(F.lit("us_dom"))))
    feeds = ca.unionByName(us)
    writer = (feeds.writeStream
              .foreachBatch(lambda df, bid: process_batch(df, bid, spark, base_facts, calendar_path, target,
                                                          refused))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def pos_incremental_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the import stream over the feeds under ``base_dir`` into a fresh target; return what it appended."""
    root = work_dir(spark, "pos-stream")
    target = os.path.join(root, "facts")
    query = run_pos_stream(spark, base_dir, os.path.join(base_dir, "pos_facts.parquet"),
                           os.path.join(base_dir, "fiscal_weeks.parquet"), target,
                           os.path.join(root, "refused"), os.path.join(root, "checkpoint"))
    query.awaitTermination()
    appended = read_if_present(spark, target, schemas.POS_FACTS)
    if appended is None:
        return spark.createDataFrame([], schemas.POS_FACTS)
    return appended.select(*pos.FACT_COLUMNS)
