"""Stock quantities and the item availability picture.

On-hand and reserved quantities are sums over stock balance rows per item,
organization and sub-inventory; available is on hand minus reserved. Open PO
quantity is what approved, open lines still expect. Every quantity is
aggregated (partial aggregation before the shuffle, so a hot item is combined
map-side) before it is joined to the item list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenline.functions.columns import item_type_label
from lumenline.schemas import QTY_SUM
from lumenline.sources.tables import Tables

GROUP = ["inventory_item_id", "organization_id", "sub_inventory_code"]
ONHAND = "ONHAND"
RESERVED = "RESERVED"
# Organization and sub-inventory the availability picture reports.
WAREHOUSE_ORG = 103
FINISHED_GOODS = "FG"
# Authorization status of a purchase order whose open lines count as incoming stock.
APPROVED = "APPROVED"
# Stands in for a missing update time when balances are ordered by recency.
_NEVER = "0001-01-01 00:00:00"


def _qty(balance_type: str) -> F.Column:
    return F.when(F.col("balance_type") == balance_type, F.coalesce(F.col("quantity"), F.lit(0)))


def quantity_by_type(balances: DataFrame, balance_type: str, name: str) -> DataFrame:
    """Sum of one balance type per item, organization and sub-inventory (NULL quantity as 0)."""
    return (balances.where(F.col("balance_type") == balance_type)
            .groupBy(*GROUP)
            .agg(F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast(QTY_SUM).alias(name)))


def available_quantities(balances: DataFrame) -> DataFrame:
    """On hand, reserved and available per group present in either, in one aggregation pass."""
    return (balances.where(F.col("balance_type").isin(ONHAND, RESERVED))
            .groupBy(*GROUP)
            .agg(F.coalesce(F.sum(_qty(ONHAND)), F.lit(0)).cast(QTY_SUM).alias("onhand_qty"),
                 F.coalesce(F.sum(_qty(RESERVED)), F.lit(0)).cast(QTY_SUM).alias("allocated_qty"))
            .withColumn("available_qty", (F.col("onhand_qty") - F.col("allocated_qty")).cast(QTY_SUM)))


def open_line_filter() -> F.Column:
    """Lines not cancelled (NULL flag allowed) and not closed (closed code NULL or 'OPEN')."""
    return (~F.coalesce(F.col("cancel_flag") == "Y", F.lit(False))
            & (F.col("closed_code").isNull() | (F.col("closed_code") == "OPEN")))


def open_po_quantities(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Per item, quantity still to be received on open lines of approved POs (never below 0 per line)."""
    approved = headers.where(F.col("authorization_status") == APPROVED).select("po_header_id")
    outstanding = F.greatest(F.coalesce(F.col("quantity"), F.lit(0)) - F.coalesce(F.col("quantity_received"),
                                                                                    F.lit(0)), F.lit(0))
    return (lines.where(open_line_filter() & F.col("item_id").isNotNull())
            .join(approved, "po_header_id", "left_semi")
            .groupBy("item_id").agg(F.sum(outstanding).cast(QTY_SUM).alias("open_po_qty")))


def availability(items: DataFrame, balances: DataFrame, lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Warehouse items with FG on hand, reserved, available, open PO quantity and a locator when stocked.

    The locator is the smallest non-NULL locator of the item's FG on-hand rows,
    shown only when on hand is above 0.
    """
    fg = balances.where((F.col("organization_id") == WAREHOUSE_ORG) & (F.col("sub_inventory_code") == FINISHED_GOODS)
                        & F.col("balance_type").isin(ONHAND, RESERVED))
    stock = (fg.groupBy("inventory_item_id")
             .agg(F.coalesce(F.sum(_qty(ONHAND)), F.lit(0)).cast(QTY_SUM).alias("onhand_qty"),
                  F.coalesce(F.sum(_qty(RESERVED)), F.lit(0)).cast(QTY_SUM).alias("allocated_qty"),
                  F.min(F.when(F.col("balance_type") == ONHAND, F.col("locator"))).alias("_locator")))
    incoming = open_po_quantities(lines, headers).withColumnRenamed("item_id", "inventory_item_id")
    zero = F.lit(0).cast(QTY_SUM)
    return (items.where(F.col("organization_id") == WAREHOUSE_ORG)
            .select("inventory_item_id", "item_number", "description")
            .join(stock, "inventory_item_id", "left")
            .join(incoming, "inventory_item_id", "left")
            .select("inventory_item_id", "item_number", "description",
                    F.coalesce("onhand_qty", zero).alias("onhand_qty"),
                    F.coalesce("allocated_qty", zero).alias("allocated_qty"),
                    (F.coalesce("onhand_qty", zero) - F.coalesce("allocated_qty", zero)).cast(QTY_SUM)
                    .alias("available_qty"),
                    F.coalesce("open_po_qty", zero).alias("open_po_qty"),
                    F.when(F.col("onhand_qty") > 0, F.col("_locator")).alias("stock_locator")))


def default_locators(items: DataFrame, balances: DataFrame) -> DataFrame:
    """Item attributes with the item's default stock locator in the warehouse.

    The default locator is the locator of the item's most recently updated
    warehouse on-hand balance in sub-inventory FG (a missing update time counts
    as oldest; ties go to the higher balance id); items without one are left
    out. Type codes get their labels.
    """
    latest = (balances.where((F.col("organization_id") == WAREHOUSE_ORG) & (F.col("balance_type") == ONHAND)
                             & (F.col("sub_inventory_code") == FINISHED_GOODS) & F.col("locator").isNotNull())
              .groupBy("inventory_item_id")
              .agg(F.max_by("locator", F.struct(F.coalesce("last_update_date", F.lit(_NEVER).cast("timestamp_ntz")),
                                                 "balance_id")).alias("default_locator")))
    return (items.where(F.col("organization_id") == WAREHOUSE_ORG)
            .join(latest, "inventory_item_id")
            .select("inventory_item_id", "item_number", "description", "inventory_item_status_code", "item_type",
                    item_type_label("item_type").alias("item_type_label"), "primary_uom_code", "unit_weight",
                    "unit_volume", "unit_length", "unit_width", "unit_height", "box_label", "mp_uom",
                    "default_locator"))


def active_statuses(statuses: DataFrame) -> DataFrame:
    """Item status codes with no disable date, by code."""
    return (statuses.where(F.col("disable_date").isNull())
            .select("inventory_item_status_code", "description")
            .orderBy(F.col("inventory_item_status_code").asc_nulls_last()))


def organizations_with_units(organizations: DataFrame, operating_units: DataFrame) -> DataFrame:
    """Organizations with the name of their operating unit."""
    units = operating_units.select(F.col("organization_id").alias("operating_unit"),
                                   F.col("name").alias("operating_unit_name"))
    return (organizations.join(units, "operating_unit")
            .select("organization_id", "organization_code", "operating_unit", "operating_unit_name")
            .orderBy("organization_id"))


# Jobs of (spark, base_dir).

def inv_on_hand_qty(spark: SparkSession, base_dir: str) -> DataFrame:
    """On-hand quantity per item, organization and sub-inventory."""
    return quantity_by_type(Tables(spark, base_dir).stock_balances, ONHAND, "onhand_qty")


def inv_allocated_qty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reserved quantity per item, organization and sub-inventory."""
    return quantity_by_type(Tables(spark, base_dir).stock_balances, RESERVED, "allocated_qty")


def inv_available_qty(spark: SparkSession, base_dir: str) -> DataFrame:
    """On hand, reserved and available (on hand minus reserved) per item, organization and sub-inventory."""
    return available_quantities(Tables(spark, base_dir).stock_balances)


def inv_open_po_qty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity still to be received per item on open lines of approved purchase orders."""
    t = Tables(spark, base_dir)
    return open_po_quantities(t.po_lines, t.po_headers)


def item_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock picture per warehouse item: FG on hand, reserved, available, open PO quantity and a locator."""
    t = Tables(spark, base_dir)
    return availability(t.item_master, t.stock_balances, t.po_lines, t.po_headers)


def item_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warehouse item attributes with the default stock locator of each item."""
    t = Tables(spark, base_dir)
    return default_locators(t.item_master, t.stock_balances)
