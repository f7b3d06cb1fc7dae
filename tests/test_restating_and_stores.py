"""Restated weeks, store reports, forecasts and supply: against SQL, and by hand on small rows made up for these tests."""

import datetime
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lumenline.plans import pos
from lumenline.plans.inventory import supply, valuation
from lumenline.plans.pos import advertising, forecasting, restating, stores
from lumenline.schemas import FISCAL_WEEKS, POS_FACTS
from lumenline.sources.tables import Tables

JOBS = [(stores, "pos_week_sales", "store_week_sales"), (stores, "pos_refused_summary", "refused_sales_by_store"),
        (stores, "pos_store_stockouts", "store_stockouts"), (stores, "pos_comparable_sales", "comparable_store_sales"),
        (restating, "pos_restate_weeks", "restated_rows"), (supply, "item_weeks_of_supply", "item_weeks_of_supply"),
        (supply, "replenishment_plan", "items_to_buy"), (valuation, "stock_value_layers", "stock_layers"),
        (advertising, "ad_sales_lift", "advertised_weeks")]


def _fact(period, sku="a", store="1", units=1, returns=0, stock=None, model=None, vendor=40070002, sales=0):
    given = {"processtime": datetime.date(2025, 1, 1), "forecastperiod": period, "payment_vendor_nbr": vendor, "sku": sku, "storenumber": store,
             "model_number": model, "str_oh_units_wkly": stock, "sales_units_before_returns": units, "return_units": returns, "sales_amount": sales}
    return tuple(Decimal(given[f]) if given.get(f) is not None and "decimal" in t else given.get(f)
                 for f, t in ((f.name, f.dataType.simpleString()) for f in POS_FACTS.fields))


def _facts(spark, rows):
    return spark.createDataFrame(rows, POS_FACTS)


def test_stockouts_by_hand(spark):
    rows = [_fact("202501", units=99), _fact("202503", units=6), _fact("202505", units=2, stock=0), _fact("202505", units=None, stock=-1),
            _fact("202505", "b", units=5), _fact("202505", "c", units=5, stock=0), _fact("202505", "c", units=5, stock=3),
            _fact("202505", "d", units=1, returns=-1, stock=0), _fact("202503", "e", units=5, stock=0), _fact("202505", None, stock=0),
            _fact("202505", store=None, stock=0), _fact("202505", "f", units=4, stock=0), _fact("202505", "f", units=4, stock=None)]
    got = {tuple(r) for r in stores.store_stockouts(_facts(spark, rows), weeks=2).collect()}
    assert got == {(40070002, "1", "a", "202505", 4.0), (40070002, "1", "f", "202505", 4.0)}


def test_models_fit_items_without_case_and_spaces(spark):
    facts = _facts(spark, [_fact("202501", model=" lt-1 ", units=4), _fact("202502", model="LT-1", units=2), _fact("202502", model="LT-1", vendor=30050001, units=5),
                           _fact("202502", model="none", units=7), _fact("202502", model=None, units=1)])
    items = spark.createDataFrame([(1, "LT-1", Decimal(10), Decimal(-2)), (2, "lt-1", Decimal(-4), Decimal(0)), (3, "x", Decimal(1), Decimal(1))],
                                  "inventory_item_id long, item_number string, available_qty decimal(28,4), open_po_qty decimal(28,4)")
    got = {r.inventory_item_id: (r.weekly_units, r.weeks_of_supply) for r in supply.weeks_of_supply(items, facts).collect()}
    assert got == {1: (8.0, 1.0), 2: (8.0, -0.5), 3: (0.0, None)}
    known = items.withColumn("organization_id", F.lit(103))
    assert {(r.model_number, r.net_units) for r in supply.unmatched_models(known, facts).collect()} == {("none", 7), (None, 1)}


def _files(folder):
    return {os.path.join(where, f): os.stat(os.path.join(where, f)).st_mtime_ns for where, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_restating_replaces_only_weeks_that_differ(spark, request, which, scratch):
    base = request.getfixturevalue(which)
    target = os.path.join(scratch, "facts")
    t = Tables(spark, base)
    t.pos_facts.write.partitionBy(*pos.PARTITION_COLUMNS).parquet(target)
    wanted = sorted(map(str, restating.pos_restate_weeks(spark, base).collect()))
    one = restating.pos_restate_weeks(spark, base).select(*pos.KEY).distinct().orderBy(*pos.KEY).limit(1)
    files = _files(target)
    first = restating.run_restate_weeks(spark, base, target, pairs=spark.createDataFrame(one.collect(), one.schema))
    assert len(first) == 1
    folder = f"payment_vendor_nbr={first[0]['payment_vendor_nbr']}/forecastperiod={first[0]['forecastperiod']}/"
    assert {k: v for k, v in _files(target).items() if folder not in k} == {k: v for k, v in files.items() if folder not in k}
    rest = restating.run_restate_weeks(spark, base, target)
    weeks = {(r["payment_vendor_nbr"], r["forecastperiod"]) for r in first + rest}
    now = pos.read_facts(spark, target).collect()
    assert sorted(str(r) for r in now if (r.payment_vendor_nbr, r.forecastperiod) in weeks) == wanted
    assert sum(r["rows_after"] for r in first + rest) == len(wanted)
    before = t.pos_facts.select(*pos.FACT_COLUMNS).collect()
    assert sorted(str(r) for r in now if (r.payment_vendor_nbr, r.forecastperiod) not in weeks) == sorted(
        str(r) for r in before if (r.payment_vendor_nbr, r.forecastperiod) not in weeks)
    assert restating.run_restate_weeks(spark, base, target) == []


def _calendar(spark, periods):
    day = datetime.date(2024, 1, 7)
    return spark.createDataFrame([(p, p, day, day) for p in periods], FISCAL_WEEKS)


def test_forecasts(spark, sf001):
    t = Tables(spark, sf001)
    rows = forecasting.demand_forecast(t.pos_facts, t.fiscal_weeks).collect()
    keys = {(r.payment_vendor_nbr, r.sku, r.forecastperiod) for r in rows}
    assert len(keys) == len(rows) and all(abs(r.forecast_units) < 1e12 for r in rows)
    weekly = {(r[0], r[1], r[2]): float(r[3]) for r in t.pos_facts.groupBy("payment_vendor_nbr", "sku", "forecastperiod").agg(
        F.coalesce(F.sum(stores.net_units()), F.lit(0))).collect()}
    periods = {}
    for v, _, p in weekly:
        periods.setdefault(v, set()).add(p)
    error = plain = 0.0
    for r in rows:
        loaded = sorted(periods[r.payment_vendor_nbr])
        if r.forecastperiod > loaded[-1]:
            assert r.actual_units is None
            continue
        assert r.forecastperiod in loaded[-4:]
        value = weekly.get((r.payment_vendor_nbr, r.sku, r.forecastperiod), 0.0)
        assert float(r.actual_units) == value
        mean = sum(weekly.get((r.payment_vendor_nbr, r.sku, p), 0.0) for p in loaded[:-4]) / len(loaded[:-4])
        error += (value - r.forecast_units) ** 2
        plain += (value - mean) ** 2
    assert error <= 1.25 * plain
    # Other sales in the test weeks change no forecast for them.
    first = {v: sorted(p)[-4] for v, p in periods.items()}
    late = F.lit(False)
    for v, p in first.items():
        late |= (F.col("payment_vendor_nbr") == v) & (F.col("forecastperiod") >= p)
    changed = t.pos_facts.withColumn("sales_units_before_returns", F.when(late, F.col("sales_units_before_returns") * 7 + 3).otherwise(
        F.col("sales_units_before_returns")).cast("decimal(18,4)"))
    again = {(r.payment_vendor_nbr, r.sku, r.forecastperiod): r.forecast_units for r in forecasting.demand_forecast(changed, t.fiscal_weeks).collect()}
    assert set(again) == keys
    assert all(again[r.payment_vendor_nbr, r.sku, r.forecastperiod] == pytest.approx(r.forecast_units) for r in rows if r.actual_units is not None)


def test_forecasts_follow_a_season_and_short_histories(spark):
    periods = [f"{y}{w:02d}" for y in (2022, 2023, 2024) for w in range(1, 53)]
    # Twice the units in the last quarter of every year.
    rows = [_fact(p, s, units=n * (20 if int(p[4:]) > 39 else 10)) for p in periods[:-2] for s, n in (("a", 1), ("b", 3))]
    rows += [_fact("202448", "new", units=5), _fact("202401", None, units=5), _fact("202301", "a", vendor=7, units=3)]
    got = forecasting.demand_forecast(_facts(spark, rows), _calendar(spark, periods)).collect()
    by = {(r.payment_vendor_nbr, r.sku, r.forecastperiod): r for r in got}
    assert {p for v, s, p in by if v == 40070002 and s == "a"} == set(periods[-6:])
    for p in periods[-6:]:
        assert by[40070002, "b", p].forecast_units == pytest.approx(60, rel=0.15)
    assert by[40070002, "new", "202447"].forecast_units == 0 and by[40070002, "new", "202448"].actual_units == 5
    assert by[7, "a", "202301"].forecast_units == 0 and by[7, "a", "202302"].forecast_units == 3
    assert forecasting.demand_forecast(_facts(spark, []), _calendar(spark, periods)).count() == 0


def test_stock_comes_from_the_newest_receipts(spark):
    stock = spark.createDataFrame([(i, 103, "FG", "ONHAND", Decimal(q)) for i, q in ((1, 7), (1, 5), (2, 4), (3, -1), (4, 2), (5, 3))] + [(1, 103, "FG", "ONHAND", None)],
                                  "inventory_item_id long, organization_id long, sub_inventory_code string, balance_type string, quantity decimal(18,4)")
    day = datetime.datetime(2025, 3, 1, 8)
    headers = spark.createDataFrame([(1, day, "USD"), (2, day + datetime.timedelta(hours=2), "CAD"), (3, day - datetime.timedelta(days=9), None)],
                                    "po_header_id long, creation_date timestamp_ntz, currency_code string")
    lines = spark.createDataFrame([(h, n, i, None if p is None else Decimal(p), None if q is None else Decimal(q)) for h, n, i, p, q in (
        (1, 10, 1, 2, 3), (1, 11, 1, 3, 4), (2, 12, 1, 5, 2), (3, 13, 1, None, 2), (9, 14, 1, 7, 50), (3, 15, 2, 1, 4), (3, 16, 2, 1, 9), (1, 17, 3, 1, 9),
        (1, 18, 5, 1, None), (1, 19, 5, 4, 1), (1, 20, None, 4, 1))], "po_header_id long, po_line_id long, item_id long, unit_price decimal(18,4), quantity_received decimal(18,4)")
    got = {tuple(r) for r in valuation.value_layers(stock, lines, headers).collect()}
    assert got == {(1, 12, 2, 5, "CAD", 10), (1, 11, 4, 3, "USD", 12), (1, 10, 3, 2, "USD", 6), (1, 13, 2, None, None, None), (1, 14, 1, 7, None, 7),
                   (2, 16, 4, 1, None, 4), (4, None, 2, None, None, None), (5, 19, 1, 4, "USD", 4), (5, None, 2, None, None, None)}


def test_lift_counts_vendors_with_enough_weeks(spark):
    weeks = spark.createDataFrame([(f"20250{k}", "w", datetime.date(2025, 1, 7 * k - 6), datetime.date(2025, 1, 7 * k)) for k in range(1, 5)]
                                  + [("202505", "w", datetime.date(2025, 2, 2), datetime.date(2025, 2, 8))], FISCAL_WEEKS)
    ads = spark.createDataFrame([(i, c, Decimal(a), d) for i, c, a, d in (
        (1, 1, 5, datetime.date(2025, 2, 8)), (1, 2, 5, datetime.date(2025, 2, 2)), (2, 1, 1, datetime.date(2025, 2, 3)), (1, 1, 1, datetime.date(2025, 1, 2)), (1, 1, 9, None))],
        "inventory_item_id long, cust_account_id long, weekly_ad_amount decimal(18,4), date_from date")
    items = spark.createDataFrame([(1, 101, "LT-1"), (1, 103, "LT-9"), (2, 101, "LT-2")], "inventory_item_id long, organization_id long, item_number string")
    facts = _facts(spark, [*(_fact(f"20250{k}", model="lt-1 ", units=k) for k in range(1, 5)), _fact("202505", model="LT-1", units=9, returns=-1),
                           _fact("202505", model="LT-1", units=None), _fact("202505", model="LT-1", units=100, vendor=30050001)])
    got = {(r[0], r[1]): tuple(r[2:]) for r in advertising.sales_lift(ads, weeks, items, facts).collect()}
    assert got == {(1, "202505"): (10, 8, Decimal("2.5"), Decimal("5.5")), (2, "202505"): (1, 0, 0, 0), (1, "202501"): (1, None, None, None)}
    assert {r.ad_spend for r in advertising.sales_lift(ads, weeks, items, facts, customers=[2]).collect()} == {5}
