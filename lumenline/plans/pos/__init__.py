"""Weekly point-of-sale (POS) ingestion.

Three retailer feeds (Canada, US direct import, US domestic) arrive as weekly
extracts with their own column names. The jobs here conform them to the 18
columns of the fact table, append each (vendor, fiscal period) exactly once,
stamp the process date from the fiscal calendar, and find and fill weeks that
were never loaded.

Plan shape for the load, at any scale: scan (columns pruned, time-tag filter
pushed to Parquet) -> project -> union -> join with the small set of new
(vendor, period) keys -> append partitioned by vendor and period. The set of
loaded keys is a distinct over two columns of the fact table; it is reduced
map-side before any shuffle, and its size is bounded by vendors x calendar
weeks, so the join against it becomes a broadcast at run time. No fact row
passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenline.functions.columns import fiscal_period, measure, net_sales, prefixed_upc
from lumenline.operators.bags import bag_difference
from lumenline.schemas import POS_FACTS
from lumenline.sources.tables import Tables, read_if_present

# Payment vendor numbers of the three feeds, as configured for the retailer.
CA_VENDOR = 30050001
US_DI_VENDOR = 40070002
US_DOM_VENDOR = 40070003
CONFIGURED_VENDORS = (CA_VENDOR, US_DI_VENDOR, US_DOM_VENDOR)
# Feed names used in outcomes, in load order.
FEEDS = ("ca", "us_di", "us_dom")
# The time tag the source puts on the rows of the latest week.
LAST_WEEK_TAG = "Last WK"
# Days between a fiscal week's report end date and its process date.
PROCESS_DAY_OFFSET = 2

KEY = ["payment_vendor_nbr", "forecastperiod"]
MEASURES = ["store_weeks", "str_oh_units_wkly", "sales_units_before_returns", "return_units",
            "sales_amount", "sales_amount_before_returns", "return_amount"]
# The conformed columns, in fact-table order without processtime.
FACT_VALUE_COLUMNS = ["forecastperiod", "payment_vendor_nbr", "merch_vendor_nbr", "merch_vendor", "week",
                      "category", "sku", "upc", "storenumber", "model_number"] + MEASURES
FACT_COLUMNS = ["processtime"] + FACT_VALUE_COLUMNS


def _conformed(period, vendor, merch_nbr, merch_vendor, week, category, sku, upc, store, model,
               store_weeks, onhand, units, return_units, gross, returns, time_tag, feed_week) -> list:
    gross_dec = measure(gross)
    returns_dec = measure(returns)
    return [
        fiscal_period(period).alias("forecastperiod"),
        F.col(vendor).alias("payment_vendor_nbr"),
        F.col(merch_nbr).alias("merch_vendor_nbr"),
        F.col(merch_vendor).alias("merch_vendor"),
        F.col(week).alias("week"),
        F.col(category).alias("category"),
        F.col(sku).alias("sku"),
        prefixed_upc(upc).alias("upc"),
        F.col(store).alias("storenumber"),
        F.col(model).alias("model_number"),
        measure(store_weeks).alias("store_weeks"),
        measure(onhand).alias("str_oh_units_wkly"),
        measure(units).alias("sales_units_before_returns"),
        measure(return_units).alias("return_units"),
        net_sales(gross_dec, returns_dec).alias("sales_amount"),
        gross_dec.alias("sales_amount_before_returns"),
        returns_dec.alias("return_amount"),
        F.col(time_tag).alias("time_tag"),
        F.col(feed_week).alias("feed_week"),
    ]


def conform_ca(feed_ca: DataFrame) -> DataFrame:
    """Canadian feed rows in the common columns, plus their time tag and week-filter label."""
    return feed_ca.select(*_conformed(
        "h_sw_short_week", "h_v_payment_vendor_nbr", "h_v_merch_vendor_nbr", "h_v_vendor", "h_w_week",
        "d_mph_merch_dept", "d_v_article_nbr", "d_mph_upc", "d_mlh_store_nbr", "d_mph_model_number",
        "m_store_weeks", "m_str_oh_units_wkly", "m_sales_units_before_returns", "m_return_units",
        "m_sales_amount_before_returns", "m_return_amount", "h_tt_time_calculations", "h_w_week"))


def conform_us(feed_us: DataFrame) -> DataFrame:
    """US feed rows (both programs) in the common columns, plus time tag and week-filter label."""
    return feed_us.select(*_conformed(
        "short_week", "payment_vendor_nbr", "merch_vendor_nbr", "merch_vendor2", "week1",
        "category_2", "sku_nbr", "upc_cd", "d_store_nbr", "model_number",
        "store_weeks", "str_oh_units_wkly", "sales_units_before_returns", "m_ty_return_units_sum",
        "sales__before_returns", "m_ty_returns_sum", "time_calculations", "week"))


def union_feeds(feed_ca: DataFrame, feed_us: DataFrame) -> DataFrame:
    """All conformed rows of the three feeds, matched by column name, repeats kept."""
    return conform_ca(feed_ca).unionByName(conform_us(feed_us))


FEED_VENDORS = {"ca": CA_VENDOR, "us_di": US_DI_VENDOR, "us_dom": US_DOM_VENDOR}


def feed_rows(feed_ca: DataFrame, feed_us: DataFrame, feed: str) -> DataFrame:
    """Conformed rows of one configured feed with ``feed`` and ``feed_vendor`` columns.

    Every Canadian row belongs to the Canadian vendor; a US feed is the US rows
    whose payment vendor is that program's (a filter Parquet applies while scanning).
    """
    vendor = FEED_VENDORS[feed]
    if feed == "ca":
        rows = conform_ca(feed_ca)
    else:
        rows = conform_us(feed_us.where(F.col("payment_vendor_nbr") == vendor))
    return rows.withColumns({"feed": F.lit(feed), "feed_vendor": F.lit(vendor).cast("long")})


def tagged_feeds(feed_ca: DataFrame, feed_us: DataFrame) -> DataFrame:
    """Conformed rows of all configured feeds; rows of other US vendors are left out."""
    ca = feed_rows(feed_ca, feed_us, "ca")
    us = (conform_us(feed_us.where(F.col("payment_vendor_nbr").isin(US_DI_VENDOR, US_DOM_VENDOR)))
          .withColumns({"feed": F.when(F.col("payment_vendor_nbr") == US_DI_VENDOR, F.lit("us_di"))
                        .otherwise(F.lit("us_dom")),
                        "feed_vendor": F.col("payment_vendor_nbr")}))
    return ca.unionByName(us)


def filter_weeks(rows: DataFrame, labels) -> DataFrame:
    """Feed rows whose week-filter label is one of ``labels``: a list of texts or a DataFrame with ``feed_week``.

    A DataFrame of labels is applied as a semi join, so any number of weeks can
    be asked for without building a long predicate.
    """
    if isinstance(labels, DataFrame):
        return rows.join(labels.select("feed_week").distinct(), "feed_week", "left_semi")
    if isinstance(labels, str):
        labels = [labels]
    return rows.where(F.col("feed_week").isin(*labels))


def loaded_keys(facts: DataFrame) -> DataFrame:
    """Distinct (vendor, period) pairs the fact table holds.

    Partial aggregation runs before the shuffle, so only a handful of rows per
    task move, whatever the size of the fact table.
    """
    return facts.select(*KEY).distinct()


def held_keys(facts: DataFrame, candidates: DataFrame) -> DataFrame:
    """The (vendor, period) pairs among ``candidates`` that the fact table already holds.

    The facts are semi-joined to the candidate pairs before they are reduced, so
    on a fact folder partitioned by vendor and period, dynamic partition pruning
    reads only the partitions of the candidate periods instead of the whole table.
    The pairs are few and a pair's rows many, so the pairs go to the rows: shuffled
    by pair, all rows of a week would meet in one task.
    """
    return F.broadcast(facts.select(*KEY).join(F.broadcast(candidates.select(*KEY).distinct()), KEY, "left_semi").distinct())


def process_dates(calendar: DataFrame) -> DataFrame:
    """Each calendar period with its process date: the report end date plus two days."""
    return calendar.select("forecastperiod",
                           F.date_add("reportendingdate", PROCESS_DAY_OFFSET).alias("processtime"))


def appendable(rows: DataFrame, facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rows whose (vendor, period) is in the calendar and not yet in the facts, stamped with the process date.

    A pair is taken whole or not at all, so rows of an already loaded week
    never trickle in.
    """
    return (rows
            .join(process_dates(calendar), "forecastperiod")
            .join(held_keys(facts, rows), KEY, "left_anti"))


def weekly_load_rows(feed_ca: DataFrame, feed_us: DataFrame, facts: DataFrame, calendar: DataFrame,
                     with_feed: bool = False, feed: str | None = None) -> DataFrame:
    """The rows the weekly load appends: last week of each feed (or of ``feed``), once per (vendor, period)."""
    rows = tagged_feeds(feed_ca, feed_us) if feed is None else feed_rows(feed_ca, feed_us, feed)
    last = rows.where(F.col("time_tag") == LAST_WEEK_TAG)
    out = appendable(last, facts, calendar)
    return out.select(*FACT_COLUMNS, *(["feed"] if with_feed else []))


def load_outcomes(feed_ca: DataFrame, feed_us: DataFrame, facts: DataFrame, calendar: DataFrame,
                  feed: str | None = None) -> DataFrame:
    """Per feed (or for ``feed`` only, reading no other): last-week rows, distinct periods, rows appended and the outcome word.

    Outcomes: ``empty`` (no last-week rows), ``loaded`` (rows appended),
    ``exists`` (every pair already loaded) or ``unknown_period``.
    """
    spark = feed_ca.sparkSession
    rows = tagged_feeds(feed_ca, feed_us) if feed is None else feed_rows(feed_ca, feed_us, feed).withColumn("feed", F.lit(feed))
    # Rows are counted per pair before anything is joined, so the joins see one row per pair.
    counted = rows.where(F.col("time_tag") == LAST_WEEK_TAG).groupBy("feed", *KEY).agg(F.count(F.lit(1)).alias("_n"))
    held = held_keys(facts, counted).withColumn("_held", F.lit(True))
    known = calendar.select("forecastperiod").distinct().withColumn("_known", F.lit(True))
    per_pair = (counted.join(held, KEY, "left").join(known, "forecastperiod", "left")
                .withColumn("_held", F.coalesce("_held", F.lit(False)))
                .withColumn("_known", F.coalesce("_known", F.lit(False))))
    per_feed = per_pair.groupBy("feed").agg(
        F.sum("_n").alias("last_week_rows"),
        F.size(F.collect_set("forecastperiod")).alias("periods"),
        F.sum(F.when(~F.col("_held") & F.col("_known"), F.col("_n")).otherwise(0)).alias("appended_rows"),
        F.bool_and("_held").alias("_all_held"))
    feeds = spark.createDataFrame([(f, i) for i, f in enumerate(FEEDS) if feed in (None, f)],
                                  "feed string, _order int")
    return (feeds.join(per_feed, "feed", "left")
            .select("feed",
                    F.coalesce("last_week_rows", F.lit(0)).cast("long").alias("last_week_rows"),
                    F.coalesce("periods", F.lit(0)).cast("long").alias("periods"),
                    F.coalesce("appended_rows", F.lit(0)).cast("long").alias("appended_rows"),
                    F.when(F.coalesce("last_week_rows", F.lit(0)) == 0, "empty")
                    .when(F.col("appended_rows") > 0, "loaded")
                    .when(F.col("_all_held"), "exists")
                    .otherwise("unknown_period").alias("outcome"),
                    "_order")
            .orderBy("_order").drop("_order"))


def batch_keys(feed_ca: DataFrame, feed_us: DataFrame, facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every (vendor, period) of the conformed feeds with its row count and status.

    Status: ``unknown_period`` (NULL or not in the calendar), ``exists`` (already
    loaded) or ``new``.
    """
    counts = union_feeds(feed_ca, feed_us).groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows"))
    known = calendar.select("forecastperiod").distinct().withColumn("_known", F.lit(True))
    held = held_keys(facts, counts).withColumn("_held", F.lit(True))
    return (counts.join(known, "forecastperiod", "left").join(held, KEY, "left")
            .select("payment_vendor_nbr", "forecastperiod", "rows",
                    F.when(F.col("_known").isNull(), "unknown_period")
                    .when(F.col("_held"), "exists").otherwise("new").alias("status")))


def refused_rows(feed_ca: DataFrame, feed_us: DataFrame, facts: DataFrame) -> DataFrame:
    """Feed rows of already loaded (vendor, period) pairs that the facts do not hold.

    A bag difference on the 17 conformed columns with NULL equal to NULL: these
    are late or restated rows that the once-only load refuses. Both sides are cut
    to the pairs they share before they are compared.
    """
    feeds = union_feeds(feed_ca, feed_us).select(*FACT_VALUE_COLUMNS)
    held = held_keys(facts, feeds)
    return bag_difference(feeds.join(held, KEY, "left_semi"), facts.join(held, KEY, "left_semi"), FACT_VALUE_COLUMNS)


def _vendor_weeks(calendar: DataFrame, vendors) -> DataFrame:
    """Every calendar week for every configured vendor (a generator, not a join)."""
    return calendar.withColumn("payment_vendor_nbr",
                               F.explode(F.array(*[F.lit(v).cast("long") for v in vendors])))


def loaded_weeks(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Calendar weeks for which each vendor has facts."""
    return (loaded_keys(facts).join(calendar, "forecastperiod")
            .select("payment_vendor_nbr", "forecastperiod", "forecastweeklong", "reportstartingdate",
                    "reportendingdate"))


def missing_weeks(facts: DataFrame, calendar: DataFrame, vendors=CONFIGURED_VENDORS) -> DataFrame:
    """Calendar weeks without facts for each configured vendor, newest first; future weeks included."""
    weeks = _vendor_weeks(calendar, vendors)
    return (weeks.join(held_keys(facts, weeks), KEY, "left_anti")
            .select("payment_vendor_nbr", "forecastperiod", "forecastweeklong", "reportstartingdate",
                    "reportendingdate")
            .orderBy(F.col("forecastperiod").desc_nulls_last(), F.col("payment_vendor_nbr").asc()))


def latest_period(facts: DataFrame, vendors=CONFIGURED_VENDORS) -> DataFrame:
    """Highest loaded period of each configured vendor, NULL when it has none."""
    spark = facts.sparkSession
    vendor_list = spark.createDataFrame([(v,) for v in vendors], "payment_vendor_nbr long")
    latest = (facts.where(F.col("payment_vendor_nbr").isin(*vendors))
              .groupBy("payment_vendor_nbr").agg(F.max("forecastperiod").alias("latest_period")))
    return vendor_list.join(latest, "payment_vendor_nbr", "left")


def latest_week(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Calendar row of the highest period loaded for any vendor."""
    top = facts.agg(F.max("forecastperiod").alias("forecastperiod"))
    return calendar.join(top, "forecastperiod").select(
        "forecastperiod", "forecastweeklong", "reportstartingdate", "reportendingdate")


def _fill_candidates(feed_ca: DataFrame, feed_us: DataFrame, facts: DataFrame, calendar: DataFrame,
                     vendors=CONFIGURED_VENDORS) -> tuple[DataFrame, DataFrame]:
    weeks = _vendor_weeks(calendar, vendors)
    gaps = (weeks.join(held_keys(facts, weeks), KEY, "left_anti")
            .select(F.col("payment_vendor_nbr").alias("feed_vendor"), F.col("forecastperiod").alias("_gap_period"),
                    F.col("forecastweeklong").alias("feed_week"),
                    F.date_add("reportendingdate", PROCESS_DAY_OFFSET).alias("processtime")))
    return tagged_feeds(feed_ca, feed_us), gaps


def backfill_rows(feed_ca: DataFrame, feed_us: DataFrame, facts: DataFrame, calendar: DataFrame,
                  vendors=CONFIGURED_VENDORS) -> DataFrame:
    """Feed rows that fill missing (vendor, week) pairs, matched on the calendar's long week label.

    Any time tag and short week qualify: vendor, period and process date are always the missing
    week's, so writing the rows closes the gap and touches no other week.
    """
    return rows_of_weeks(*_fill_candidates(feed_ca, feed_us, facts, calendar, vendors))


def rows_of_weeks(feeds: DataFrame, weeks: DataFrame) -> DataFrame:
    """Fact rows for all feed rows of the given weeks (``feed_vendor``, ``feed_week``, ``_gap_period``, ``processtime``)."""
    return feeds.join(weeks, ["feed_vendor", "feed_week"]).withColumns({
        "forecastperiod": F.col("_gap_period"), "payment_vendor_nbr": F.col("feed_vendor")}).select(*FACT_COLUMNS)


def backfill_plan(feed_ca: DataFrame, feed_us: DataFrame, facts: DataFrame, calendar: DataFrame,
                  vendors=CONFIGURED_VENDORS) -> DataFrame:
    """Each vendor's missing weeks with the number of feed rows that could fill them."""
    feeds, gaps = _fill_candidates(feed_ca, feed_us, facts, calendar, vendors)
    counts = feeds.groupBy("feed_vendor", "feed_week").agg(F.count(F.lit(1)).alias("feed_rows"))
    return (gaps.join(counts, ["feed_vendor", "feed_week"], "left")
            .select(F.col("feed_vendor").alias("payment_vendor_nbr"), F.col("_gap_period").alias("forecastperiod"),
                    F.col("feed_week").alias("forecastweeklong"),
                    F.coalesce("feed_rows", F.lit(0)).cast("long").alias("feed_rows"),
                    (F.coalesce("feed_rows", F.lit(0)) > 0).alias("fillable")))


# Jobs of (spark, base_dir): read the tables under base_dir and return the lazy result.

def pos_conform_ca(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every Canadian feed row in the common POS columns, with its time tag and week-filter label."""
    return conform_ca(Tables(spark, base_dir).pos_feed_ca)


def pos_conform_us(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of both US feeds in the common POS columns, with its time tag and week-filter label."""
    return conform_us(Tables(spark, base_dir).pos_feed_us)


def pos_union_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """All conformed rows of the three feeds in one table, repeats kept."""
    t = Tables(spark, base_dir)
    return union_feeds(t.pos_feed_ca, t.pos_feed_us)


def pos_weekly_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows this week's load appends: each feed's last week, once per vendor and period, with the process date."""
    t = Tables(spark, base_dir)
    return weekly_load_rows(t.pos_feed_ca, t.pos_feed_us, t.pos_facts, t.fiscal_weeks)


def pos_load_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed: last-week rows, periods, rows the load appends and the outcome word."""
    t = Tables(spark, base_dir)
    return load_outcomes(t.pos_feed_ca, t.pos_feed_us, t.pos_facts, t.fiscal_weeks)


def pos_batch_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (vendor, period) in the feeds with its row count and whether it is new, loaded or unknown."""
    t = Tables(spark, base_dir)
    return batch_keys(t.pos_feed_ca, t.pos_feed_us, t.pos_facts, t.fiscal_weeks)


def pos_refused_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late or restated feed rows of already loaded pairs that the once-only load refuses."""
    t = Tables(spark, base_dir)
    return refused_rows(t.pos_feed_ca, t.pos_feed_us, t.pos_facts)


def pos_loaded_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar weeks each vendor already has facts for."""
    t = Tables(spark, base_dir)
    return loaded_weeks(t.pos_facts, t.fiscal_weeks)


def pos_missing_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar weeks without facts for each configured vendor, newest first, future weeks included."""
    t = Tables(spark, base_dir)
    return missing_weeks(t.pos_facts, t.fiscal_weeks)


def pos_latest_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest loaded period of each configured vendor, NULL when it has none."""
    return latest_period(Tables(spark, base_dir).pos_facts)


def pos_latest_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar label and dates of the latest period loaded for any vendor."""
    t = Tables(spark, base_dir)
    return latest_week(t.pos_facts, t.fiscal_weeks)


def pos_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows that fill every missing (vendor, week) the feeds can supply, matched on the long week label."""
    t = Tables(spark, base_dir)
    return backfill_rows(t.pos_feed_ca, t.pos_feed_us, t.pos_facts, t.fiscal_weeks)


def pos_backfill_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vendor's missing weeks with how many feed rows could fill them."""
    t = Tables(spark, base_dir)
    return backfill_plan(t.pos_feed_ca, t.pos_feed_us, t.pos_facts, t.fiscal_weeks)


# Writing forms: append to a fact table folder partitioned by vendor and period.

PARTITION_COLUMNS = ["payment_vendor_nbr", "forecastperiod"]


def read_facts(spark: SparkSession, facts_path: str) -> DataFrame:
    """The fact table at ``facts_path`` (one file or a folder partitioned by vendor and period).

    A path nothing has been written to yet reads as an empty table, so the first
    load into a new folder works like any other.
    """
    facts = read_if_present(spark, facts_path, POS_FACTS)
    if facts is None:
        return spark.createDataFrame([], POS_FACTS)
    return facts.select(*FACT_COLUMNS)
