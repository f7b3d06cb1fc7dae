"""Operators on small made-up rows, checked against plain-Python versions."""

import collections
import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lumenline.operators.bags import bag_difference, replicate
from lumenline.operators.listing import first_rows, lookup_by_keys, sorted_listing
from lumenline.operators.pairs import missing_pairs
from lumenline.operators.validation import Rule, apply_policy

SCHEMA = "a string, b long"
rows = st.lists(st.tuples(st.sampled_from(["x", "y", None]), st.sampled_from([1, 2, None])), max_size=40)


@settings(max_examples=15, deadline=None)
@given(left=rows, right=rows)
def test_bag_difference_is_multiset_minus(spark, left, right):
    l_df = spark.createDataFrame(left, SCHEMA)
    r_df = spark.createDataFrame(right, SCHEMA)
    got = collections.Counter(tuple(r) for r in bag_difference(l_df, r_df, ["a", "b"], chunk=2).collect())
    assert got == collections.Counter(left) - collections.Counter(right)


def test_bag_difference_hot_group(spark):
    # one group of copies holds most rows
    left = [("hot", 1)] * 5000 + [("cold", 2)] * 3
    right = [("hot", 1)] * 1234 + [("cold", 2)] * 5
    got = collections.Counter(tuple(r) for r in bag_difference(
        spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA), ["a", "b"], chunk=100).collect())
    assert got == {("hot", 1): 5000 - 1234}


def test_replicate_counts(spark):
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", None), ("d", 10)], "k string, n long")
    got = collections.Counter(r.k for r in replicate(df, "n", chunk=4).collect())
    assert got == {"a": 3, "d": 10}


def test_apply_policy_abort_and_skip(spark):
    df = spark.createDataFrame([("f1", 1, 5), ("f1", 2, -1), ("f1", 3, None), ("f2", 1, 4), ("f2", 2, None)],
                               "file_name string, line_no long, v long")
    rules = [Rule("missing", F.col("v").isNull(), aborts=False), Rule("negative", F.col("v") < 0)]
    got = {(r.file_name, r.line_no): (r.status, r.reason) for r in apply_policy(df, rules).collect()}
    assert got == {("f1", 1): ("aborted", None), ("f1", 2): ("rejected", "negative"),
                   ("f1", 3): ("rejected", "missing"), ("f2", 1): ("accepted", None),
                   ("f2", 2): ("rejected", "missing")}


@pytest.mark.parametrize("buckets", [1, 4, 64])
def test_missing_pairs_are_all_pairs_without_the_held_ones(spark, buckets):
    holders = [None, *range(7), 3]
    listed = [(m, f"M{m}") for m in range(9)] + [(2, "again"), (2, "M2"), (None, "no key")]
    held = [(u, m) for u in range(6) for m in range(12) if u * m % 3 == 0] + [(1, 3), (None, 1), (2, None)]
    got = missing_pairs(spark.createDataFrame([(u,) for u in holders], "u long"), spark.createDataFrame(listed, "m long, name string"),
                        spark.createDataFrame(held, "u long, m long"), "u", "m", buckets)
    assert got.columns == ["u", "m", "name"]
    known = {h for h in held if None not in h}
    assert collections.Counter(map(tuple, got.collect())) == collections.Counter((u, m, n) for u in holders for m, n in listed if (u, m) not in known)


def test_listing_helpers(spark):
    df = spark.createDataFrame([("b", 1), (None, 2), ("a", None), ("a", 3)], "s string, n long")
    assert [tuple(r) for r in sorted_listing(df, [("s", "asc"), ("n", "desc")]).collect()] == [
        ("a", None), ("a", 3), ("b", 1), (None, 2)]
    assert [tuple(r) for r in first_rows(df, 2, ["n"]).collect()] == [("a", None), ("b", 1)]
    keys = spark.createDataFrame([("a",), ("a",)], "s string")
    assert lookup_by_keys(df, keys, ["s"]).count() == 2


def test_filter_weeks(spark, tiny):
    from lumenline.plans import pos
    from lumenline.sources.tables import Tables

    t = Tables(spark, tiny)
    rows = pos.conform_ca(t.pos_feed_ca)
    label = rows.where(F.col("feed_week").isNotNull()).first().feed_week
    by_list = pos.filter_weeks(rows, label).count()
    by_frame = pos.filter_weeks(rows, spark.createDataFrame([(label,), (label,)], "feed_week string")).count()
    assert by_list == by_frame == rows.where(F.col("feed_week") == label).count() > 0


changes = st.lists(st.tuples(st.sampled_from(["add", "edit", "delete", "bogus"]), st.integers(0, 5),
                             st.integers(0, 99)), max_size=25)


policy_rows = st.lists(st.tuples(st.sampled_from(["f1", "f2", "f3"]), st.sampled_from([None, -1, 0, 5])),
                       max_size=30)


@settings(max_examples=15, deadline=None)
@given(policy_rows)
def test_apply_policy_matches_simulation(spark, data):
    rows = [(f, i, v) for i, (f, v) in enumerate(data)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, v long")
    rules = [Rule("missing", F.col("v").isNull(), aborts=False), Rule("negative", F.col("v") < 0),
             Rule("zero", F.col("v") == 0, aborts=False)]
    got = {r.line_no: (r.status, r.reason) for r in apply_policy(df, rules).collect()}

    def reason(v):
        if v is None:
            return "missing"
        if v < 0:
            return "negative"
        if v == 0:
            return "zero"
        return None

    aborted = {f for f, _, v in rows if reason(v) == "negative"}
    want = {i: ("rejected" if reason(v) else ("aborted" if f in aborted else "accepted"), reason(v))
            for f, i, v in rows}
    assert got == want
