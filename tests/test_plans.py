"""Plan shape: filters reach the Parquet scans, columns are pruned, and no plan runs Python per row."""

import contextlib
import io

import pytest

from lumenline.operators import bags
from lumenline.operators.bags import bag_difference
from lumenline.plans import inventory, pos, purchasing, reports, uploads
from lumenline.plans.pos import stores


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_weekly_load_pushes_the_time_tag(spark, sf001):
    plan = _plan(pos.pos_weekly_load(spark, sf001))
    assert "EqualTo(h_tt_time_calculations,Last WK)" in plan
    assert "EqualTo(time_calculations,Last WK)" in plan
    # the fact table is read for its two key columns only
    assert "ReadSchema: struct<forecastperiod:string,payment_vendor_nbr:bigint>" in plan


@pytest.fixture()
def large_tables(spark):
    """Plans as for tables that are too large to be broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_bag_difference_counts_rows_after_the_shuffle(spark):
    rows = spark.createDataFrame([("x", 1)], "a string, b long")
    plan = _plan(bag_difference(rows, rows, ["a", "b"])).split("\n\n")[0]
    assert plan.rindex("Exchange") > plan.rindex("HashAggregate")


def test_bag_difference_takes_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(bags, "ROWS_PER_TASK", 10)
    rows = spark.range(300).selectExpr("id AS a", "id % 7 AS b")
    assert ", 37), REPARTITION_BY_NUM" in _plan(bag_difference(rows, rows.where("a < 70"), ["a", "b"]))


@pytest.mark.parametrize("job", [pos.pos_refused_rows, pos.pos_weekly_load, stores.pos_refused_summary])
def test_rows_of_a_week_do_not_meet_in_one_task(spark, sf001, large_tables, job):
    plan = _plan(job(spark, sf001))
    assert "SortMergeJoin LeftSemi" not in plan and "SortMergeJoin LeftAnti" not in plan


def test_uploads_push_the_layout(spark, sf001):
    plan = _plan(uploads.load_ad_spend(spark, sf001))
    assert "PushedFilters" in plan and "ad_spend" in plan


def _jobs():
    jobs = []
    for module in (pos, uploads, reports, inventory, purchasing):
        for name in sorted(dir(module)):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (callable(fn) and getattr(fn, "__module__", "") == module.__name__ and code is not None
                    and code.co_varnames[:2] == ("spark", "base_dir")):
                jobs.append(fn)
    return jobs


@pytest.mark.parametrize("job", _jobs(), ids=lambda f: f.__name__)
def test_no_python_in_plans(spark, tiny, job):
    plan = _plan(job(spark, tiny))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
