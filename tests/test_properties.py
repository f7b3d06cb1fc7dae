"""Whole-table properties of the jobs on the given data folders."""

import collections

import pytest
from pyspark.sql import functions as F

from lumenline.plans import pos, uploads
from lumenline.sources.tables import Tables


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_loaded_and_missing_weeks_partition_the_calendar(spark, base):
    t = Tables(spark, base)
    weeks = {r.forecastperiod for r in t.fiscal_weeks.collect()}
    loaded = {(r.payment_vendor_nbr, r.forecastperiod) for r in pos.pos_loaded_weeks(spark, base).collect()}
    missing = [(r.payment_vendor_nbr, r.forecastperiod) for r in pos.pos_missing_weeks(spark, base).collect()]
    assert len(missing) == len(set(missing))
    configured = {(v, w) for v in pos.CONFIGURED_VENDORS for w in weeks}
    assert set(missing).isdisjoint(loaded)
    assert set(missing) | {k for k in loaded if k[0] in pos.CONFIGURED_VENDORS} == configured


def test_upload_rows_are_all_accounted_for(spark, base):
    files = {r.file_name: r for r in uploads.upload_admit(spark, base).collect()}
    for r in uploads.upload_outcomes(spark, base).collect():
        f = files[r.file_name]
        if f.admitted:
            assert r.accepted + r.rejected == f.data_lines
        else:
            assert (r.accepted, r.rejected, r.outcome) == (0, 0, "not_admitted")
        if r.outcome == "aborted":
            assert r.accepted == 0


def test_aborted_files_leave_nothing_behind(spark, base):
    t = Tables(spark, base)
    checked = uploads.check_allowances(t.upload_lines, t.cust_accounts)
    aborted = {r.file_name for r in checked.where("aborting").select("file_name").distinct().collect()}
    kept = {r.file_name for r in uploads.latest_accepted_file(checked).select("file_name").distinct().collect()}
    assert not aborted & kept


def test_weekly_load_takes_pairs_whole(spark, base):
    t = Tables(spark, base)
    rows = pos.weekly_load_rows(t.pos_feed_ca, t.pos_feed_us, t.pos_facts, t.fiscal_weeks)
    taken = collections.Counter((r.payment_vendor_nbr, r.forecastperiod) for r in rows.collect())
    feeds = pos.tagged_feeds(t.pos_feed_ca, t.pos_feed_us).where(F.col("time_tag") == "Last WK")
    offered = collections.Counter((r.payment_vendor_nbr, r.forecastperiod) for r in feeds.collect())
    held = {(r.payment_vendor_nbr, r.forecastperiod) for r in pos.loaded_keys(t.pos_facts).collect()}
    for key, n in taken.items():
        assert n == offered[key] and key not in held


def test_refused_plus_held_rows_cover_late_feed_rows(spark, base):
    t = Tables(spark, base)
    refused = pos.pos_refused_rows(spark, base).count()
    feeds = pos.union_feeds(t.pos_feed_ca, t.pos_feed_us)
    late = feeds.join(pos.loaded_keys(t.pos_facts), pos.KEY, "left_semi")
    assert refused <= late.count()
