"""Inquiry reports on customer terms, ad spend and items.

Reports are joins of a fact-like table (ad spend, allowances, credits) with
small dimensions (customers, items). Dimensions are read with their declared
schemas and filtered to one organization before the join, so Spark's size
check broadcasts them when they are small and falls back to a sort-merge join
when they are not. Sorted reports state their NULL order explicitly.

The LED expense, competitor price and credit tables are the ones the latest
upload leaves: the accepted rows of the last file, in file-name order, that
has any accepted row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenline.functions.columns import fraction_to_percent, item_type_label, percent_text, report_time
from lumenline.operators.pairs import missing_pairs
from lumenline.plans.uploads import (MASTER_ORG, WAREHOUSE_ORG, check_comp_shop, check_item_credits,
                                     check_led_expense, latest_accepted_file)
from lumenline.sources.tables import Tables

ITEMS_PER_PAGE = 20


def org_items(items: DataFrame, org: int) -> DataFrame:
    """Item rows of one organization."""
    return items.where(F.col("organization_id") == org)


def ad_spend_rows(weekly_ad: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Stored ad spend with customer and master item, newest first."""
    master = org_items(items, MASTER_ORG).select("inventory_item_id", "item_number", "description")
    cust = customers.select(F.col("customer_id").alias("cust_account_id"), "customer_number", "customer_name")
    return (weekly_ad.join(cust, "cust_account_id").join(master, "inventory_item_id")
            .select("customer_number", "customer_name", "item_number", "description", "weekly_ad_amount",
                    "date_from", "date_to")
            .orderBy(F.col("date_from").desc_nulls_first(), F.col("customer_name").asc_nulls_last(),
                     F.col("item_number").asc_nulls_last()))


def allowance_rows(allowance: DataFrame, customers: DataFrame) -> DataFrame:
    """Allowance and commission of each customer as percentages, missing rates as 0, by name."""
    return (allowance.join(customers.select("customer_id", "customer_number", "customer_name"), "customer_id")
            .select("customer_id", "customer_number", "customer_name",
                    fraction_to_percent("allowance").alias("allowance_pct"),
                    fraction_to_percent("commission").alias("commission_pct"),
                    report_time("creation_date").alias("creation_date"))
            .orderBy(F.col("customer_name").asc_nulls_last()))


def customers_lacking_allowance(allowance: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers with no allowance row, by name."""
    return (customers.join(allowance.select("customer_id"), "customer_id", "left_anti")
            .select("customer_id", "customer_number", "customer_name")
            .orderBy(F.col("customer_name").asc_nulls_last()))


def allowance_texts(allowance: DataFrame, customers: DataFrame) -> DataFrame:
    """Allowance report percentages as text with two decimals and a percent sign."""
    return allowance_rows(allowance, customers).select(
        "customer_id", percent_text("allowance_pct").alias("allowance_text"),
        percent_text("commission_pct").alias("commission_text"))


def master_item_list(items: DataFrame) -> DataFrame:
    """Master-organization items with id and number, by number."""
    return (org_items(items, MASTER_ORG).select("inventory_item_id", "item_number")
            .orderBy(F.col("item_number").asc_nulls_last(), F.col("inventory_item_id").asc_nulls_last()))


def item_page_rows(items: DataFrame, page: int = 1, per_page: int = ITEMS_PER_PAGE) -> DataFrame:
    """Page ``page`` (from 1) of the master item list, with the number of pages on every row.

    The page is a top-k (offset and limit after the sort), so only the first
    ``page * per_page`` rows of each partition travel to the final sort.
    """
    if page < 1:
        raise ValueError("page numbers start at 1")
    listing = master_item_list(items)
    pages = org_items(items, MASTER_ORG).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(per_page)).cast("long").alias("page_count")).scalar()
    return listing.offset((page - 1) * per_page).limit(per_page).withColumn("page_count", pages)


def item_type_rows(items: DataFrame) -> DataFrame:
    """Every item row with its type code and display label."""
    return items.select("inventory_item_id", "organization_id", "item_type",
                        item_type_label("item_type").alias("item_type_label"))


def led_table(upload_lines: DataFrame, items: DataFrame) -> DataFrame:
    """The LED expense table the latest upload leaves: item id and rate."""
    return latest_accepted_file(check_led_expense(upload_lines, items)).select("inventory_item_id", "led_expense")


def comp_shop_table(upload_lines: DataFrame, items: DataFrame) -> DataFrame:
    """The competitor price table the latest upload leaves."""
    return latest_accepted_file(check_comp_shop(upload_lines, items)).select(
        "inventory_item_id", "our_retail", "brand", "price")


def credit_table(upload_lines: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """The customer item credit table the latest upload leaves."""
    return latest_accepted_file(check_item_credits(upload_lines, items, customers)).select(
        "customer_id", "inventory_item_id", "cm")


def led_expense_rows(led: DataFrame, items: DataFrame) -> DataFrame:
    """Warehouse items with their LED expense as a percentage (NULL as 0), by number."""
    return (org_items(items, WAREHOUSE_ORG).join(led, "inventory_item_id")
            .select("inventory_item_id", "item_number", "description",
                    fraction_to_percent("led_expense").alias("led_expense_pct"))
            .orderBy(F.col("item_number").asc_nulls_last()))


def items_lacking_led_expense(led: DataFrame, items: DataFrame) -> DataFrame:
    """Warehouse items whose id is NOT IN the LED table (a NULL id in the table leaves nothing)."""
    spark = items.sparkSession
    return spark.sql(
        "SELECT inventory_item_id, item_number, description FROM {items} "
        "WHERE organization_id = {org} AND NOT EXISTS (SELECT 1 FROM {led} l WHERE l.inventory_item_id = {items}.inventory_item_id) "
        "AND (SELECT count_if(inventory_item_id IS NULL) FROM {led}) = 0",
        items=items, led=led, org=WAREHOUSE_ORG)


def comp_shop_rows(comp: DataFrame, items: DataFrame) -> DataFrame:
    """Warehouse items with our retail price and each competitor's brand and price, by number."""
    return (org_items(items, WAREHOUSE_ORG).join(comp, "inventory_item_id")
            .select("inventory_item_id", "item_number", "our_retail", "brand", "price")
            .orderBy(F.col("item_number").asc_nulls_last()))


def credit_rows(credits: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Credit amounts per customer and master item, with names."""
    master = org_items(items, MASTER_ORG).select("inventory_item_id", "item_number", "description")
    return (credits.join(customers.select("customer_id", "customer_number", "customer_name"), "customer_id")
            .join(master, "inventory_item_id")
            .select("customer_number", "customer_name", "item_number", "description", "cm"))


def items_lacking_credit(credits: DataFrame, items: DataFrame) -> DataFrame:
    """For each customer holding credits, the master items it has no credit for.

    The result is customers x items minus the credits, so its size is set by the customers asked about.
    """
    requested = credits.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    master = org_items(items, MASTER_ORG).select("inventory_item_id", "item_number")
    return missing_pairs(requested, master, credits, "customer_id", "inventory_item_id")


# Jobs of (spark, base_dir).

def ad_spend_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored weekly ad spend with customer and master item, newest first."""
    t = Tables(spark, base_dir)
    return ad_spend_rows(t.weekly_ad, t.cust_accounts, t.item_master)


def allowance_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers' allowance and commission as percentages, missing rates as zero, by name."""
    t = Tables(spark, base_dir)
    return allowance_rows(t.cust_allowance, t.cust_accounts)


def customers_without_allowance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers that have no allowance row, by name."""
    t = Tables(spark, base_dir)
    return customers_lacking_allowance(t.cust_allowance, t.cust_accounts)


def format_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allowance and commission percentages as report text with two decimals and a percent sign."""
    t = Tables(spark, base_dir)
    return allowance_texts(t.cust_allowance, t.cust_accounts)


def item_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Master-organization items with id and number, by number."""
    return master_item_list(Tables(spark, base_dir).item_master)


def item_page(spark: SparkSession, base_dir: str, page: int = 1) -> DataFrame:
    """One page of 20 master items in number order, with the page count."""
    return item_page_rows(Tables(spark, base_dir).item_master, page)


def item_type_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item type codes turned into their display labels."""
    return item_type_rows(Tables(spark, base_dir).item_master)


def led_expense_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warehouse items with the LED expense the latest upload leaves, as a percentage, by number."""
    t = Tables(spark, base_dir)
    return led_expense_rows(led_table(t.upload_lines, t.item_master), t.item_master)


def items_without_led_expense(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warehouse items that have no LED expense row."""
    t = Tables(spark, base_dir)
    return items_lacking_led_expense(led_table(t.upload_lines, t.item_master), t.item_master)


def comp_shop_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warehouse items with our retail price and each competitor's brand and price, by number."""
    t = Tables(spark, base_dir)
    return comp_shop_rows(comp_shop_table(t.upload_lines, t.item_master), t.item_master)


def item_credit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit amounts per customer and master item with names, from the latest credit upload."""
    t = Tables(spark, base_dir)
    return credit_rows(credit_table(t.upload_lines, t.item_master, t.cust_accounts), t.cust_accounts,
                       t.item_master)


def items_without_credit(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each customer holding credits, the master items it has no credit for."""
    t = Tables(spark, base_dir)
    return items_lacking_credit(credit_table(t.upload_lines, t.item_master, t.cust_accounts), t.item_master)
