"""Writing forms of the POS jobs: weekly load, backfill and the import stream."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from lumenline.plans import pos, sql_text
from lumenline.sources.tables import Tables
from lumenline.streaming import pos_stream
from tests.helpers import assert_same


def _partitioned_copy(spark, base, scratch):
    """A writable fact folder partitioned by vendor and period, holding the given facts."""
    target = os.path.join(scratch, "facts")
    pos.read_facts(spark, os.path.join(base, "pos_facts.parquet")).write.partitionBy(
        *pos.PARTITION_COLUMNS).parquet(target)
    return target


def _bag(df):
    return sorted(tuple(r) for r in df.select(*pos.FACT_COLUMNS).collect())


def test_stream_matches_sql(spark, sf001):
    df = pos_stream.pos_incremental_stream(spark, sf001)
    assert_same(df.select(*pos.FACT_COLUMNS), sf001, sql_text(pos_stream.__file__, "streamed_rows"))


def test_stream_restart_and_late_rows(spark, tiny, scratch):
    """A restart resumes from the checkpoint; rows landing later for a loaded pair are refused."""
    feeds = os.path.join(scratch, "landing")
    os.makedirs(feeds)
    for name in ("pos_feed_ca", "pos_feed_us"):
        shutil.copy(os.path.join(tiny, f"{name}.parquet"), os.path.join(feeds, f"{name}.parquet"))
    base_facts = os.path.join(tiny, "pos_facts.parquet")
    calendar = os.path.join(tiny, "fiscal_weeks.parquet")
    target, refused, ckpt = (os.path.join(scratch, n) for n in ("facts", "refused", "ckpt"))

    def run():
        q = pos_stream.run_pos_stream(spark, feeds, base_facts, calendar, target, refused, ckpt)
        q.awaitTermination()

    run()
    first = pos.read_facts(spark, target).count()
    assert first > 0
    run()
    assert pos.read_facts(spark, target).count() == first
    # A later landing of US rows whose pairs are loaded by now: refused, nothing appended.
    loaded = pos.loaded_keys(pos.read_facts(spark, target))
    us = spark.read.parquet(os.path.join(tiny, "pos_feed_us.parquet"))
    late = (us.withColumn("forecastperiod", F.substring("short_week", -6, 6))
            .join(loaded, pos.KEY, "left_semi").drop("forecastperiod").limit(5))
    late_dir = os.path.join(scratch, "late")
    late.coalesce(1).write.parquet(late_dir)
    part = [f for f in os.listdir(late_dir) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(late_dir, part), os.path.join(feeds, "pos_feed_us_late.parquet"))
    run()
    assert pos.read_facts(spark, target).count() == first
    assert spark.read.parquet(refused).where(F.col("batch_id") > 0).count() == 5


def test_command_line_weekly_load(spark, sf001, scratch, capsys):
    from lumenline.__main__ import main

    target = _partitioned_copy(spark, sf001, scratch)
    assert main(["weekly-load", "--tables", sf001, "--facts", target]) == 0
    out = capsys.readouterr().out
    assert '"feed": "us_di"' in out
    report = os.path.join(scratch, "report")
    assert main(["report", "--tables", sf001, "--job", "pos_missing_weeks", "--out", report]) == 0
    assert spark.read.parquet(report).count() == pos.pos_missing_weeks(spark, sf001).count()


def test_command_line_backfill_and_uploads(spark, tiny, scratch, capsys):
    import json

    from lumenline.__main__ import main

    target = _partitioned_copy(spark, tiny, scratch)
    assert main(["backfill", "--tables", tiny, "--facts", target]) == 0
    result = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert result["rows_appended"] == pos.pos_backfill(spark, tiny).count()
    out = os.path.join(scratch, "snapshots")
    assert main(["uploads", "--tables", tiny, "--out", out, "--user", "7"]) == 0
    outcomes = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert {r["outcome"] for r in outcomes} <= {"not_admitted", "empty", "aborted", "loaded"}
    assert os.path.exists(os.path.join(out, "weekly_ad.parquet"))


def test_stream_reads_table_folders_and_stays_true_on_replay(spark, tiny, scratch):
    """Tables cut into many files load whole; a batch run again refuses what it refused before."""
    feeds = os.path.join(scratch, "landing")
    for name in ("pos_feed_ca", "pos_feed_us"):
        spark.read.parquet(os.path.join(tiny, f"{name}.parquet")).repartition(40).write.parquet(os.path.join(feeds, f"{name}.parquet"))
    base_facts, calendar = (os.path.join(tiny, f"{n}.parquet") for n in ("pos_facts", "fiscal_weeks"))
    target, refused, ckpt = (os.path.join(scratch, n) for n in ("facts", "refused", "ckpt"))
    pos_stream.run_pos_stream(spark, feeds, base_facts, calendar, target, refused, ckpt).awaitTermination()
    loaded, late = pos.read_facts(spark, target).count(), spark.read.parquet(refused).count()
    assert loaded == pos_stream.pos_incremental_stream(spark, tiny).count() > 0
    tagged = pos.tagged_feeds(*(spark.read.parquet(os.path.join(feeds, f"{n}.parquet")) for n in ("pos_feed_ca", "pos_feed_us")))
    assert loaded + late == tagged.count()
    pos_stream.process_batch(tagged, 0, spark, base_facts, calendar, target, refused)
    assert (pos.read_facts(spark, target).count(), spark.read.parquet(refused).count()) == (loaded, late)
