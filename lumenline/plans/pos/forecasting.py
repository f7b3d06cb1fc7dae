"""Forecast weekly units per vendor and SKU, with a test on the last loaded weeks.

A SKU is forecast as its share of the vendor's units over recent weeks, times what the vendor is expected to sell in the
week in question. The share evens out weeks that were loaded twice or that moved all SKUs alike. Two things are
open: how many recent weeks count, and whether the vendor's week follows the same season of earlier years or
its typical week. Each vendor takes the choice that did best on the four weeks before those being forecast.

One aggregate over the facts gives every series its sums; all else works on a few rows per vendor, or one row per
series and week. No series is ever gathered in one place, so neither their number nor a hot SKU matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenline.plans.pos.stores import net_units
from lumenline.sources.tables import Tables

# Recent weeks that a share may be taken over; the last choice is all weeks.
MEMORIES = (13, 26, 100_000)
# Weeks in a fiscal year.
YEAR = 52


def _numbered(calendar: DataFrame) -> DataFrame:
    return calendar.select("forecastperiod", F.row_number().over(Window.orderBy("forecastperiod")).alias("number"))


def vendor_weeks(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each vendor's loaded periods: place (1 is the latest), number in the calendar, and units of all SKUs."""
    totals = facts.groupBy("payment_vendor_nbr", "forecastperiod").agg(
        F.coalesce(F.sum(F.when(F.col("sku").isNotNull(), net_units())), F.lit(0)).cast("double").alias("total"))
    order = Window.partitionBy("payment_vendor_nbr").orderBy(F.desc("forecastperiod"))
    return totals.withColumn("place", F.row_number().over(order)).join(_numbered(calendar), "forecastperiod", "left")


def expected_factors(weeks: DataFrame, calendar: DataFrame, horizon: int) -> DataFrame:
    """For every week to forecast and each choice: the factor that turns a series' units over recent weeks into its forecast.

    Test weeks are forecast from the weeks before all of them, the weeks they are chosen by from those before these, and
    future weeks from all. ``known`` is the number of latest weeks that a forecast must not look at.
    """
    latest = weeks.groupBy("payment_vendor_nbr").agg(F.max("forecastperiod").alias("_latest"))
    numbered = _numbered(calendar).agg(F.sort_array(F.collect_list(F.struct("forecastperiod", "number")))).scalar()
    latest = latest.withColumn("_calendar", numbered)
    coming = F.slice(F.filter("_calendar", lambda w: w["forecastperiod"] > F.col("_latest")), 1, horizon)
    future = latest.select("payment_vendor_nbr", F.posexplode(coming).alias("_ahead", "_week")).select(
        "payment_vendor_nbr", "_week.forecastperiod", "_week.number", (-1 - F.col("_ahead")).alias("place"), F.lit(0).alias("known"))
    tested = weeks.where(F.col("place") <= 2 * horizon).select(
        "payment_vendor_nbr", "forecastperiod", "number", "place", F.when(F.col("place") > horizon, 2 * horizon).otherwise(horizon).alias("known"))
    past = weeks.select("payment_vendor_nbr", F.col("place").alias("_place"), F.col("number").alias("_number"), "total")
    pairs = tested.union(future).join(past, "payment_vendor_nbr", "left")
    earlier = F.col("_place") > F.col("known")
    # The same week of earlier years with its neighbours: a single odd week is no season.
    season = F.median(F.when(earlier & F.pmod(F.col("number") - F.col("_number"), F.lit(YEAR)).isin(YEAR - 1, 0, 1)
                             & (F.col("number") - F.col("_number") > YEAR // 2), F.col("total")))
    factors = []
    for memory in MEMORIES:
        total = F.when(earlier & (F.col("_place") <= F.col("known") + memory), F.col("total"))
        typical = F.median(total)
        for expected in (typical, F.coalesce(season, typical)):
            # Without units to share, a series keeps its own mean.
            factors.append(F.coalesce(F.when((F.sum(total) > 0) & (expected > 0), expected / F.sum(total)), 1 / F.nullif(F.count(total), F.lit(0)), F.lit(0.0)))
    return pairs.groupBy("payment_vendor_nbr", "forecastperiod", "place", "known").agg(F.array(*factors).alias("factors"))


def demand_forecast(facts: DataFrame, calendar: DataFrame, horizon: int = 4) -> DataFrame:
    """Forecast and, where loaded, actual units of every (vendor, SKU) in the last ``horizon`` loaded weeks and as many future ones.

    Forecasts for loaded weeks rest only on weeks before the first of them. Rows without a SKU are no series; a row with unknown
    units adds nothing; a series without sales in a loaded week has 0 there.
    """
    weeks = vendor_weeks(facts, calendar)
    units = facts.where("sku IS NOT NULL").join(weeks.select("payment_vendor_nbr", "forecastperiod", "place"), ["payment_vendor_nbr", "forecastperiod"])
    sums = [F.coalesce(F.sum(F.when((F.col("place") > known) & (F.col("place") <= known + memory), net_units())), F.lit(0)).cast("double")
            for known in (0, horizon, 2 * horizon) for memory in MEMORIES]
    actual = [F.coalesce(F.sum(F.when(F.col("place") == p, net_units())), F.lit(0)).cast("decimal(28,4)") for p in range(1, 2 * horizon + 1)]
    series = units.groupBy("payment_vendor_nbr", "sku").agg(F.array(*sums).alias("_sums"), F.array(*actual).alias("_actual"))
    first = (F.col("known") / horizon).cast("int") * len(MEMORIES)
    forecasts = [F.get("_sums", first + k // 2) * F.get("factors", F.lit(k)) for k in range(2 * len(MEMORIES))]
    rows = series.join(expected_factors(weeks, calendar, horizon), "payment_vendor_nbr").select(
        "payment_vendor_nbr", "sku", "forecastperiod", "place", "known",
        F.when(F.col("place") > 0, F.get("_actual", F.col("place") - 1)).alias("actual_units"), F.array(*forecasts).alias("_forecasts"))
    errors = [F.sum(F.pow(F.col("actual_units").cast("double") - F.get("_forecasts", F.lit(k)), F.lit(2))) for k in range(2 * len(MEMORIES))]
    # Errors of one block of weeks choose for the next one.
    chosen = rows.where("place > 0").groupBy("payment_vendor_nbr", (F.col("known") - horizon).alias("known")).agg(F.array(*errors).alias("_errors"))
    chosen = chosen.select("payment_vendor_nbr", "known", (F.array_position("_errors", F.array_min("_errors")) - 1).cast("int").alias("_choice"))
    return rows.where(F.col("place") <= horizon).join(chosen, ["payment_vendor_nbr", "known"], "left").select(
        "payment_vendor_nbr", "sku", "forecastperiod", "actual_units",
        F.get("_forecasts", F.coalesce("_choice", F.lit(2 * len(MEMORIES) - 2))).alias("forecast_units"))


def pos_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly net units per vendor and SKU for the next four fiscal weeks, with a test on the last four loaded ones."""
    t = Tables(spark, base_dir)
    return demand_forecast(t.pos_facts, t.fiscal_weeks)
