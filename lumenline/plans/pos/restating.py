"""Restate loaded POS weeks whose rows no longer match the retailer's current extract.

The once-only load refuses late and corrected rows. This job compares every loaded (vendor, week) with
the feeds and replaces those that differ, whole. Weeks are compared by the number of their rows and two
sums of row hashes, so only one small row per week is shuffled, however large the weeks are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenline.plans.pos import (CONFIGURED_VENDORS, FACT_VALUE_COLUMNS, KEY, PARTITION_COLUMNS, PROCESS_DAY_OFFSET, _vendor_weeks,
                                 held_keys, read_facts, rows_of_weeks, tagged_feeds)
from lumenline.session import work_dir
from lumenline.sinks.writes import replace_partitions
from lumenline.sources.tables import Tables


def _fingerprints(rows: DataFrame, name: str) -> DataFrame:
    """One value per (vendor, period) that is equal for equal bags of rows; two bags share it only by chance of 1 in 2^120."""
    # A hash skips nulls, so where they stand is hashed too.
    columns = [c for c in FACT_VALUE_COLUMNS if c not in KEY]
    values = [*(F.col(c) for c in columns), *(F.isnull(c) for c in columns)]
    return rows.groupBy(*KEY).agg(F.struct(
        F.count(F.lit(1)), F.sum(F.xxhash64(*values).cast("decimal(20,0)")),
        F.sum(F.xxhash64(F.lit(1), *reversed(values)).cast("decimal(20,0)"))).alias(name))


def restated_rows(feed_ca: DataFrame, feed_us: DataFrame, facts: DataFrame, calendar: DataFrame, pairs: DataFrame | None = None,
                  vendors=CONFIGURED_VENDORS) -> DataFrame:
    """All feed rows of each loaded (vendor, week) that has feed rows and differs from them, as fact rows.

    The comparison covers every fact column but the process date, repeated rows and NULLs included. ``pairs``
    (payment_vendor_nbr, forecastperiod) limits the weeks that are considered. Loaded weeks that the feeds do
    not hold are left as they are.
    """
    weeks = _vendor_weeks(calendar, vendors)
    if pairs is not None:
        weeks = weeks.join(pairs.select(*KEY).distinct(), KEY, "left_semi")
    weeks = weeks.join(held_keys(facts, weeks), KEY, "left_semi").select(
        F.col("payment_vendor_nbr").alias("feed_vendor"), F.col("forecastperiod").alias("_gap_period"),
        F.col("forecastweeklong").alias("feed_week"), F.date_add("reportendingdate", PROCESS_DAY_OFFSET).alias("processtime"))
    current = rows_of_weeks(tagged_feeds(feed_ca, feed_us), weeks)
    wanted = _fingerprints(current, "_wanted")
    stored = _fingerprints(facts.join(wanted.select(*KEY), KEY, "left_semi"), "_stored")
    changed = wanted.join(stored, KEY).where("_wanted <> _stored").select(*KEY)
    return current.join(changed, KEY, "left_semi").select(*current.columns)


def pos_restate_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows that replace each loaded week which differs from the retailer's current extract."""
    t = Tables(spark, base_dir)
    return restated_rows(t.pos_feed_ca, t.pos_feed_us, t.pos_facts, t.fiscal_weeks)


def _week_totals(rows: DataFrame, suffix: str) -> DataFrame:
    return rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias(f"rows_{suffix}"), F.sum("sales_amount").alias(f"net_sales_{suffix}"))


def run_restate_weeks(spark: SparkSession, tables_dir: str, facts_path: str, pairs: DataFrame | None = None) -> list[dict]:
    """Replace the weeks that differ in the fact folder at ``facts_path`` and report each one's rows and net sales before and after.

    The new rows are written to the shared work folder first, so replacing them never reads the folder that it changes.
    Only the restated weeks' partitions get new files. Running the job again changes nothing.
    """
    t = Tables(spark, tables_dir)
    facts = read_facts(spark, facts_path)
    path = work_dir(spark, "restated-weeks")
    rows = restated_rows(t.pos_feed_ca, t.pos_feed_us, facts, t.fiscal_weeks, pairs)
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    after = _week_totals(rows, "after")
    before = _week_totals(facts.join(after.select(*KEY), KEY, "left_semi"), "before")
    report = [r.asDict() for r in before.join(after, KEY).orderBy(*KEY).collect()]
    if report:
        replace_partitions(rows, facts_path, PARTITION_COLUMNS)
    return report
