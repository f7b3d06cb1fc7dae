"""What ad spend brought: units sold in advertised weeks against the weeks before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenline.functions.columns import comparable_number
from lumenline.plans.pos import KEY
from lumenline.plans.pos.stores import net_units
from lumenline.plans.uploads import MASTER_ORG
from lumenline.schemas import QTY_SUM
from lumenline.sources.tables import Tables

# Periods before an advertised one that its sales are compared with.
BASELINE_PERIODS = 4


def period_days(calendar: DataFrame) -> DataFrame:
    """Every day of every fiscal week, so that dates find their week by equality."""
    return calendar.where("reportstartingdate <= reportendingdate").select(
        "forecastperiod", F.explode(F.sequence("reportstartingdate", "reportendingdate")).alias("day"))


def compared_periods(facts: DataFrame, before: int = BASELINE_PERIODS) -> DataFrame:
    """For each vendor and ``target`` period with at least ``before`` earlier ones, that period (``back`` is 0) and those just before it."""
    order = Window.partitionBy("payment_vendor_nbr").orderBy("forecastperiod")
    places = facts.select(*KEY).distinct().withColumn("_place", F.row_number().over(order))
    targets = places.where(F.col("_place") > before).select(
        "payment_vendor_nbr", F.col("forecastperiod").alias("target"), "_place", F.explode(F.sequence(F.lit(0), F.lit(before))).alias("back"))
    return targets.withColumn("_place", F.col("_place") - F.col("back")).join(places, ["payment_vendor_nbr", "_place"]).drop("_place")


def sales_lift(ads: DataFrame, calendar: DataFrame, items: DataFrame, facts: DataFrame, customers: Sequence[int] | None = None,
               before: int = BASELINE_PERIODS) -> DataFrame:
    """Ad spend per item and period with the item's units then, its mean units over the ``before`` periods before, and the difference.

    Spend is that of all customers, or of ``customers``. Vendors without rows in the period or without enough earlier periods do
    not count; where none counts, the units are NULL.
    """
    if customers is not None:
        ads = ads.where(F.col("cust_account_id").isin(*customers))
    spend = ads.join(period_days(calendar), F.col("date_from") == F.col("day")).groupBy("inventory_item_id", "forecastperiod").agg(
        F.sum("weekly_ad_amount").cast(QTY_SUM).alias("ad_spend"))
    numbers = items.where(F.col("organization_id") == MASTER_ORG).groupBy("inventory_item_id").agg(F.min(comparable_number("item_number")).alias("_model"))

    # Facts shrink to one row per model and period before periods are compared.
    sold = facts.groupBy(comparable_number("model_number").alias("_model"), *KEY).agg(F.sum(net_units()).alias("_units"))
    periods = compared_periods(facts, before)
    around = sold.join(periods, KEY).groupBy("_model", F.col("target").alias("forecastperiod")).agg(
        F.sum(F.when(F.col("back") == 0, F.col("_units"))).alias("_now"), F.sum(F.when(F.col("back") > 0, F.col("_units"))).alias("_before"))
    counted = periods.select(F.col("target").alias("forecastperiod")).distinct().withColumn("_counts", F.lit(True))

    found = spend.join(numbers, "inventory_item_id", "left").join(around, ["_model", "forecastperiod"], "left").join(counted, "forecastperiod", "left")
    zero = F.lit(0).cast(QTY_SUM)
    mean = (F.coalesce(F.col("_before").cast(QTY_SUM), zero) / F.lit(before).cast("decimal(4,0)")).cast(QTY_SUM)
    return found.select(
        "inventory_item_id", "forecastperiod", "ad_spend", F.when(F.col("_counts"), F.coalesce(F.col("_now").cast(QTY_SUM), zero)).alias("units"),
        F.when(F.col("_counts"), mean).alias("baseline_units")).withColumn("lift_units", (F.col("units") - F.col("baseline_units")).cast(QTY_SUM))


def ad_sales_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each advertised item's POS units in the weeks of its ads against the four weeks before."""
    t = Tables(spark, base_dir)
    return sales_lift(t.weekly_ad, t.fiscal_weeks, t.item_master, t.pos_facts)
