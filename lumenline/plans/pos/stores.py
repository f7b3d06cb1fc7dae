"""What the loaded POS facts say about stores: weekly sales, sales against last year, refused rows and stock-outs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenline.plans.pos import KEY, refused_rows
from lumenline.sources.tables import Tables

STORE = [*KEY, "storenumber"]


def net_units() -> Column:
    """Units sold less units returned (returns are negative); NULL where either is unknown."""
    return F.col("sales_units_before_returns") + F.col("return_units")


def _amounts() -> list[Column]:
    return [F.sum("sales_amount").cast("decimal(28,4)").alias("net_sales"), F.sum(net_units()).cast("decimal(28,4)").alias("net_units")]


def week_sales(facts: DataFrame) -> DataFrame:
    """Net sales and net units per vendor, period and store; unknown values add nothing, repeated rows count each time."""
    return facts.groupBy(*STORE).agg(*_amounts())


def refused_summary(feed_ca: DataFrame, feed_us: DataFrame, facts: DataFrame) -> DataFrame:
    """How many rows the once-only load refuses per vendor, period and store, and the sales they hold."""
    return refused_rows(feed_ca, feed_us, facts).groupBy(*STORE).agg(F.count(F.lit(1)).alias("refused_rows"), *_amounts())


def latest_periods(facts: DataFrame, weeks: int) -> DataFrame:
    """Each vendor's latest ``weeks`` different periods with their ``place`` (1 is the latest) and their number, ``periods``."""
    vendor = Window.partitionBy("payment_vendor_nbr")
    places = facts.select(*KEY).distinct().withColumn("place", F.row_number().over(vendor.orderBy(F.desc("forecastperiod"))))
    return places.where(F.col("place") <= weeks).withColumn("periods", F.count(F.lit(1)).over(vendor))


def store_stockouts(facts: DataFrame, weeks: int = 13) -> DataFrame:
    """SKUs that a store had none of in the vendor's latest period, although they sold there over its latest ``weeks`` periods.

    A store is out of a SKU if its latest stock figures are known for at least one row and none is above zero.
    weekly_units are the net units per period over these periods.
    """
    recent = facts.where("storenumber IS NOT NULL AND sku IS NOT NULL").join(latest_periods(facts, weeks), KEY)
    stock = F.when(F.col("place") == 1, F.col("str_oh_units_wkly"))
    totals = recent.groupBy("payment_vendor_nbr", "storenumber", "sku").agg(
        F.max("forecastperiod").alias("forecastperiod"), F.max(stock).alias("_most"), F.sum(net_units()).alias("_units"), F.max("periods").alias("_periods"))
    # Without known stock in the latest period the largest figure is NULL, and the row is left out.
    return totals.where("_most <= 0 AND _units > 0").select(
        "payment_vendor_nbr", "storenumber", "sku", "forecastperiod", (F.col("_units").cast("double") / F.col("_periods")).alias("weekly_units"))


def comparable_sales(facts: DataFrame) -> DataFrame:
    """Sales of each vendor's week against the same week a year earlier, over the stores that have rows in both."""
    stores = facts.where("forecastperiod RLIKE '^[0-9]{6}$'").groupBy(*STORE).agg(F.sum("sales_amount").alias("_sales"))
    # The same rows a year later, as each period's prior year.
    later = F.format_string("%04d%s", F.substring("forecastperiod", 1, 4).cast("int") + 1, F.substring("forecastperiod", 5, 2))
    both = stores.select(*STORE, F.col("_sales").alias("_now"), F.lit(None).cast("decimal(28,4)").alias("_prior"), F.lit(1).alias("_side")).union(
        stores.select("payment_vendor_nbr", later, "storenumber", F.lit(None), "_sales", F.lit(2)))
    sides = both.groupBy(*STORE).agg(F.sum("_now").alias("_now"), F.sum("_prior").alias("_prior"), F.sum("_side").alias("_sides"))
    shared = (F.col("_sides") == 3) & F.col("storenumber").isNotNull()
    # A period counts if the vendor has rows of it and of the year before, in whatever stores.
    weeks = sides.groupBy(*KEY).agg(
        F.count_if(shared).alias("comparable_stores"), F.sum(F.when(shared, F.col("_now"))).cast("decimal(28,4)").alias("net_sales"),
        F.sum(F.when(shared, F.col("_prior"))).cast("decimal(28,4)").alias("prior_net_sales"),
        F.bool_or(F.col("_sides") != 2).alias("_has"), F.bool_or(F.col("_sides") != 1).alias("_had"))
    return weeks.where("_has AND _had").drop("_has", "_had").withColumn("sales_ratio", F.when(
        F.col("prior_net_sales") > 0, F.col("net_sales").cast("double") / F.col("prior_net_sales").cast("double")))


def pos_week_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales and net units per vendor, fiscal week and store."""
    return week_sales(Tables(spark, base_dir).pos_facts)


def pos_refused_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refused late rows per vendor, fiscal week and store, to decide which weeks to restate."""
    t = Tables(spark, base_dir)
    return refused_summary(t.pos_feed_ca, t.pos_feed_us, t.pos_facts)


def pos_store_stockouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores out of a SKU that sells there, with the weekly units at risk."""
    return store_stockouts(Tables(spark, base_dir).pos_facts)


def pos_comparable_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales against the same fiscal week a year earlier, counting only stores that reported in both."""
    return comparable_sales(Tables(spark, base_dir).pos_facts)
