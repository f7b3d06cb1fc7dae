"""What the stock on hand was bought for, taken to come from the newest purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenline.plans.inventory import ONHAND, quantity_by_type
from lumenline.schemas import MONEY, QTY_SUM
from lumenline.sources.tables import Tables


def value_layers(balances: DataFrame, lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Each item's stock split over its receipts, newest order first, with their prices; what no receipt covers has no line.

    Receipts are first added up by day of order. Only the days that the stock reaches back to are then looked at line by
    line, each by itself, so an item with a long history or very many orders is never sorted as one group.
    """
    stock = quantity_by_type(balances, ONHAND, "onhand_qty").groupBy("inventory_item_id").agg(F.sum("onhand_qty").alias("_stock")).where("_stock > 0")
    ordered = headers.select("po_header_id", "currency_code", F.col("creation_date").alias("_ordered"))
    receipts = (lines.where("item_id IS NOT NULL AND quantity_received > 0")
                .select(F.col("item_id").alias("inventory_item_id"), "po_header_id", "po_line_id", "unit_price", "quantity_received")
                .join(stock, "inventory_item_id").join(ordered, "po_header_id", "left")
                # Lines without a known order are taken last.
                .withColumn("_day", F.coalesce(F.to_date("_ordered"), F.to_date(F.lit("0001-01-01")))))

    days = receipts.groupBy("inventory_item_id", "_day").agg(F.sum("quantity_received").alias("_received"))
    newer = Window.partitionBy("inventory_item_id").orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_newer", F.coalesce(F.sum("_received").over(newer), F.lit(0)))
    reached = receipts.join(days.select("inventory_item_id", "_day", "_newer"), ["inventory_item_id", "_day"]).where("_newer < _stock")
    in_day = Window.partitionBy("inventory_item_id", "_day").orderBy(
        F.col("_ordered").desc_nulls_last(), F.desc("po_line_id")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_stock") - F.col("_newer") - F.coalesce(F.sum("quantity_received").over(in_day), F.lit(0))
    covered = reached.withColumn("_left", left).where("_left > 0").select(
        "inventory_item_id", "po_line_id", F.least("_left", "quantity_received").cast(MONEY).alias("layer_qty"), "unit_price", "currency_code")

    received = days.groupBy("inventory_item_id").agg(F.sum("_received").alias("_all"))
    bare = stock.join(received, "inventory_item_id", "left").withColumn("layer_qty", F.col("_stock") - F.coalesce("_all", F.lit(0))).where("layer_qty > 0")
    return covered.select(
        "inventory_item_id", "po_line_id", F.col("layer_qty").cast(QTY_SUM).alias("layer_qty"), "unit_price", "currency_code",
        # Eighteen digits each, so that the product keeps all its decimals.
        (F.col("layer_qty") * F.col("unit_price")).cast("decimal(38,8)").alias("layer_value")).unionByName(bare.select(
            "inventory_item_id", F.lit(None).cast("long").alias("po_line_id"), F.col("layer_qty").cast(QTY_SUM).alias("layer_qty"),
            F.lit(None).cast(MONEY).alias("unit_price"), F.lit(None).cast("string").alias("currency_code"), F.lit(None).cast("decimal(38,8)").alias("layer_value")))


def stock_value_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stock on hand valued at what was paid for it, newest purchases first."""
    t = Tables(spark, base_dir)
    return value_layers(t.stock_balances, t.po_lines, t.po_headers)
