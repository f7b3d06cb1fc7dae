"""How long stock and open orders last at the rate that stores sell, and what to buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenline.functions.columns import comparable_number
from lumenline.plans.inventory import APPROVED, WAREHOUSE_ORG, availability
from lumenline.plans.pos.stores import latest_periods, net_units
from lumenline.sources.tables import Tables


def model_demand(facts: DataFrame, weeks: int = 13) -> DataFrame:
    """Net units of each model (``_model``, as compared) over every vendor's latest ``weeks`` periods, and units a week.

    Weekly units are taken per vendor, over the periods that it has, and added up.
    """
    recent = facts.join(latest_periods(facts, weeks), ["payment_vendor_nbr", "forecastperiod"])
    per_vendor = recent.groupBy(comparable_number("model_number").alias("_model"), "payment_vendor_nbr").agg(
        F.coalesce(F.sum(net_units()), F.lit(0)).alias("_units"), F.max("periods").alias("_periods"))
    return per_vendor.groupBy("_model").agg(
        F.sum("_units").cast("decimal(28,4)").alias("net_units"), F.sum(F.col("_units").cast("double") / F.col("_periods")).alias("weekly_units"))


def weeks_of_supply(available: DataFrame, facts: DataFrame, weeks: int = 13) -> DataFrame:
    """``available`` (rows of the availability plan) with weekly demand and the weeks that stock and open orders last.

    A model number that fits several items counts for each of them. The weeks can be negative; they are NULL without demand.
    """
    demand = model_demand(facts, weeks).select("_model", "weekly_units")
    supplied = available.withColumn("_model", comparable_number("item_number")).join(demand, "_model", "left")
    rate = F.coalesce("weekly_units", F.lit(0.0))
    return supplied.select(
        "inventory_item_id", "item_number", "available_qty", "open_po_qty", rate.alias("weekly_units"),
        F.when(rate > 0, (F.col("available_qty") + F.col("open_po_qty")).cast("double") / rate).alias("weeks_of_supply"))


def unmatched_models(items: DataFrame, facts: DataFrame, weeks: int = 13) -> DataFrame:
    """POS model numbers that fit no warehouse item, with their net units over the same periods; NULL is one of them."""
    known = items.where(F.col("organization_id") == WAREHOUSE_ORG).select(comparable_number("item_number").alias("_model"))
    return model_demand(facts, weeks).join(known, "_model", "left_anti").withColumnRenamed("_model", "model_number")


def replenishment(supply: DataFrame, lines: DataFrame, headers: DataFrame, cover_weeks: float = 12) -> DataFrame:
    """What to buy so that every item with demand lasts ``cover_weeks``, from its last supplier at the last price.

    The last purchase is the newest line with a price, not cancelled, of an approved order. Shortages are rounded up to
    whole units, except for what lies within a hundredth above one.
    """
    short = cover_weeks * F.col("weekly_units") - F.col("available_qty").cast("double") - F.col("open_po_qty").cast("double")
    wanted = supply.where("weekly_units > 0").withColumn("order_qty", F.ceil(short - 0.01).cast("long")).where("order_qty >= 1")
    approved = headers.where(F.col("authorization_status") == APPROVED).select(
        "po_header_id", F.col("creation_date").alias("_ordered"), "vendor_id", "vendor_name", "vendor_site_code", "currency_code")
    bought = lines.where("item_id IS NOT NULL AND unit_price IS NOT NULL AND NOT (cancel_flag <=> 'Y')").select(
        F.col("item_id").alias("inventory_item_id"), "po_header_id", "po_line_id", "unit_price").join(approved, "po_header_id")
    details = ["vendor_id", "vendor_name", "vendor_site_code", "currency_code", "unit_price"]
    last = bought.groupBy("inventory_item_id").agg(F.max_by(F.struct(*details), F.struct("_ordered", "po_line_id")).alias("_last"))
    return wanted.join(last, "inventory_item_id", "left").select(
        "inventory_item_id", "item_number", "weekly_units", "order_qty", *(F.col(f"_last.{c}").alias(c) for c in details),
        (F.col("order_qty").cast("decimal(19,0)") * F.col("_last.unit_price")).cast("decimal(38,4)").alias("order_amount"))


def item_weeks_of_supply(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many weeks each warehouse item's available stock and open orders last at its recent POS demand."""
    t = Tables(spark, base_dir)
    return weeks_of_supply(availability(t.item_master, t.stock_balances, t.po_lines, t.po_headers), t.pos_facts)


def unmatched_pos_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """POS model numbers that match no warehouse item, with their units."""
    t = Tables(spark, base_dir)
    return unmatched_models(t.item_master, t.pos_facts)


def replenishment_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """What to buy now: items that won't last the next twelve weeks, with quantity, last supplier and expected cost."""
    t = Tables(spark, base_dir)
    return replenishment(item_weeks_of_supply(spark, base_dir), t.po_lines, t.po_headers)
