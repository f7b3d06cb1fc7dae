"""Validated bulk loads of uploaded CSV files.

Each layout has its own fields, key lookups and error policy:

* ad spend: resolve item and customer, refuse stored duplicates; any bad row
  aborts its file; accepted rows are appended to ``weekly_ad``;
* allowances: an unknown customer or a bad rate aborts; the table is replaced;
* LED expense: unknown items are skipped, a bad rate aborts; the table is replaced;
* competitor prices: unknown items are skipped, blank prices become 0, a
  non-numeric price aborts; the table is replaced;
* item credits: unknown item, unknown customer or bad amount aborts; the table is replaced;
* PO price changes: a bad cost aborts; accepted rows are staged, and checked
  against open PO lines when applied;
* item descriptions and dimensions: rows with unknown items or bad values are
  reported and skipped; the rest update every organization's item row.

Every key lookup is one join against the whole dimension (reduced to one row
per key first), never a lookup per row. Each load returns every row with its
``status`` and ``reason``; writing the accepted rows is a separate step
(``lumenline.sinks.writes``) so a preview is the same plan without the write.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenline.functions.columns import is_plain_number, parse_percent, parse_upload_date, plain_number
from lumenline.operators.validation import Rule, apply_policy
from lumenline.plans.inventory import open_line_filter
from lumenline.schemas import MONEY, RATE
from lumenline.sources.tables import Tables
from lumenline.sources.uploads import (LITERAL_LAYOUTS, NA_LAYOUTS, NA_TOKENS, admit_files, field,
                                       parse_uploads)

# Organization whose item rows the loads resolve item numbers in (the item master).
MASTER_ORG = 101
# Organization of the warehouse, whose item rows the LED and competitor reports show.
WAREHOUSE_ORG = 103


def literal_rows(upload_lines: DataFrame, layout: str) -> DataFrame:
    """Parsed rows of one layout whose loader keeps tokens such as NA as text."""
    return parse_uploads(upload_lines, LITERAL_LAYOUTS).where(F.col("layout") == layout)


def na_rows(upload_lines: DataFrame, layout: str) -> DataFrame:
    """Parsed rows of one item layout, missing-value tokens as NULL."""
    return parse_uploads(upload_lines, NA_LAYOUTS, NA_TOKENS).where(F.col("layout") == layout)


def item_lookup(items: DataFrame, org: int = MASTER_ORG, name: str = "inventory_item_id") -> DataFrame:
    """One id per exact item number of one organization (the lowest if several)."""
    return (items.where(F.col("organization_id") == org)
            .groupBy("item_number").agg(F.min("inventory_item_id").alias(name)))


def customer_lookup(customers: DataFrame, name: str = "customer_id") -> DataFrame:
    """One id per exact customer number (the lowest if several)."""
    return customers.groupBy("customer_number").agg(F.min("customer_id").alias(name))


def _resolve_item(rows: DataFrame, pos: int, items: DataFrame, name: str = "inventory_item_id") -> DataFrame:
    return (rows.withColumn("_item_text", field(pos))
            .join(item_lookup(items, name=name).withColumnRenamed("item_number", "_item_text"), "_item_text", "left")
            .drop("_item_text"))


def _resolve_customer(rows: DataFrame, pos: int, customers: DataFrame, name: str = "customer_id") -> DataFrame:
    return (rows.withColumn("_cust_text", field(pos))
            .join(customer_lookup(customers, name).withColumnRenamed("customer_number", "_cust_text"),
                  "_cust_text", "left")
            .drop("_cust_text"))


def _not_plain(pos: int) -> F.Column:
    """The field is present but is not a plain decimal number."""
    return field(pos).isNotNull() & ~is_plain_number(field(pos))


def _missing_or_not_plain(pos: int) -> F.Column:
    return field(pos).isNull() | ~is_plain_number(field(pos))


def check_ad_spend(upload_lines: DataFrame, items: DataFrame, customers: DataFrame,
                   weekly_ad: DataFrame, with_status: bool = True) -> DataFrame:
    """Ad-spend rows with resolved ids, parsed amount and dates, and their status and reason."""
    rows = literal_rows(upload_lines, "ad_spend")
    rows = _resolve_item(rows, 1, items)
    rows = _resolve_customer(rows, 2, customers, "cust_account_id")
    rows = rows.select("file_name", "line_no", "fields", "width_ok", "inventory_item_id", "cust_account_id",
                       plain_number(field(4), MONEY).alias("weekly_ad_amount"),
                       parse_upload_date(field(5)).alias("date_from"),
                       parse_upload_date(field(6)).alias("date_to"))
    keys = ["inventory_item_id", "cust_account_id", "date_from"]
    stored = stored_keys(weekly_ad, rows, keys).withColumn("_stored", F.lit(True))
    rows = rows.join(stored, keys, "left")
    rules = [
        Rule("width", ~F.col("width_ok")),
        Rule("unknown_item", F.col("inventory_item_id").isNull()),
        Rule("unknown_customer", F.col("cust_account_id").isNull()),
        Rule("conflict", F.col("_stored")),
        Rule("bad_amount", _missing_or_not_plain(4)),
    ]
    return apply_policy(rows, rules, with_status=with_status).select(
        "file_name", "line_no", "inventory_item_id", "cust_account_id", "weekly_ad_amount", "date_from",
        "date_to", "status", "reason", "aborting")


def check_allowances(upload_lines: DataFrame, customers: DataFrame, with_status: bool = True) -> DataFrame:
    """Allowance rows with customer id, rates, status and reason; every failed check aborts the file."""
    rows = _resolve_customer(literal_rows(upload_lines, "allowance"), 2, customers)
    rules = [
        Rule("width", ~F.col("width_ok")),
        Rule("unknown_customer", F.col("customer_id").isNull()),
        Rule("bad_rate", _not_plain(3) | _not_plain(4)),
    ]
    return apply_policy(rows, rules, with_status=with_status).select(
        "file_name", "line_no", "customer_id",
        plain_number(field(3), RATE).alias("allowance"), plain_number(field(4), RATE).alias("commission"),
        "status", "reason", "aborting")


def check_led_expense(upload_lines: DataFrame, items: DataFrame, with_status: bool = True) -> DataFrame:
    """LED expense rows with item id, rate, status and reason; only a bad rate aborts the file."""
    rows = _resolve_item(literal_rows(upload_lines, "led_expense"), 1, items)
    rules = [
        Rule("width", ~F.col("width_ok"), aborts=False),
        Rule("unknown_item", F.col("inventory_item_id").isNull(), aborts=False),
        Rule("bad_rate", _not_plain(2)),
    ]
    return apply_policy(rows, rules, with_status=with_status).select(
        "file_name", "line_no", "inventory_item_id", plain_number(field(2), RATE).alias("led_expense"),
        "status", "reason", "aborting")


def check_comp_shop(upload_lines: DataFrame, items: DataFrame, with_status: bool = True) -> DataFrame:
    """Competitor price rows with item id, prices (blank as 0), brand, status and reason; only a bad price aborts."""
    rows = _resolve_item(literal_rows(upload_lines, "comp_shop"), 1, items)
    rules = [
        Rule("width", ~F.col("width_ok"), aborts=False),
        Rule("unknown_item", F.col("inventory_item_id").isNull(), aborts=False),
        Rule("bad_price", _not_plain(2) | _not_plain(4)),
    ]
    zero = F.lit(0).cast(MONEY)
    return apply_policy(rows, rules, with_status=with_status).select(
        "file_name", "line_no", "inventory_item_id",
        F.coalesce(plain_number(field(2), MONEY), zero).alias("our_retail"),
        field(3).alias("brand"),
        F.coalesce(plain_number(field(4), MONEY), zero).alias("price"),
        "status", "reason", "aborting")


def check_item_credits(upload_lines: DataFrame, items: DataFrame, customers: DataFrame,
                       with_status: bool = True) -> DataFrame:
    """Item credit rows with ids, amount, status and reason; the item is checked before the customer; all abort."""
    rows = _resolve_item(literal_rows(upload_lines, "item_credit"), 2, items)
    rows = _resolve_customer(rows, 1, customers)
    rules = [
        Rule("width", ~F.col("width_ok")),
        Rule("unknown_item", F.col("inventory_item_id").isNull()),
        Rule("unknown_customer", F.col("customer_id").isNull()),
        Rule("bad_amount", _missing_or_not_plain(3)),
    ]
    return apply_policy(rows, rules, with_status=with_status).select(
        "file_name", "line_no", "customer_id", "inventory_item_id", plain_number(field(3), MONEY).alias("cm"),
        "status", "reason", "aborting")


def check_po_prices(upload_lines: DataFrame, with_status: bool = True) -> DataFrame:
    """PO price change rows as staged: text keys, numeric cost, status and reason; keys are checked later."""
    rows = literal_rows(upload_lines, "po_price")
    rules = [
        Rule("width", ~F.col("width_ok")),
        Rule("bad_cost", _missing_or_not_plain(4)),
    ]
    return apply_policy(rows, rules, with_status=with_status).select(
        "file_name", "line_no", field(1).alias("po_number"), field(2).alias("vendor_site"),
        field(3).alias("item_number"), plain_number(field(4), MONEY).alias("factory_cost"),
        "status", "reason", "aborting")


def check_item_descriptions(upload_lines: DataFrame, items: DataFrame, with_status: bool = True) -> DataFrame:
    """Description rows with status and reason; accepted rows count the item rows they update."""
    rows = na_rows(upload_lines, "item_description").withColumn("item_number", field(1))
    counts = items.groupBy("item_number").agg(F.count(F.lit(1)).alias("_item_rows"))
    rows = rows.join(counts, "item_number", "left")
    rules = [
        Rule("width", ~F.col("width_ok"), aborts=False),
        Rule("unknown_item", F.col("_item_rows").isNull(), aborts=False),
        Rule("blank_description", field(2).isNull(), aborts=False),
    ]
    return apply_policy(rows, rules, with_status=with_status).select(
        "file_name", "line_no", "item_number", field(2).alias("description"), "status", "reason",
        F.when(F.col("status") == "accepted", F.col("_item_rows")).otherwise(F.lit(0)).cast("long")
        .alias("rows_updated"),
        "aborting")


DIMENSION_FIELDS = ["mp_uom", "unit_weight", "unit_volume", "unit_length", "unit_height", "unit_width",
                    "box_label"]
_DIMENSION_NUMBERS = {"unit_weight": 3, "unit_volume": 4, "unit_length": 5, "unit_height": 6, "unit_width": 7}


def check_item_dimensions(upload_lines: DataFrame, items: DataFrame, with_status: bool = True) -> DataFrame:
    """Dimension rows in the template's field order with status and reason."""
    rows = na_rows(upload_lines, "item_dimension").withColumn("item_number", field(1))
    known = items.select("item_number").distinct().withColumn("_known", F.lit(True))
    rows = rows.join(known, "item_number", "left")
    bad_number = None
    for pos in _DIMENSION_NUMBERS.values():
        bad_number = _not_plain(pos) if bad_number is None else bad_number | _not_plain(pos)
    rules = [
        Rule("width", ~F.col("width_ok"), aborts=False),
        Rule("unknown_item", F.col("_known").isNull(), aborts=False),
        Rule("bad_number", bad_number, aborts=False),
    ]
    values = [field(2).alias("mp_uom")]
    values += [plain_number(field(pos), MONEY).alias(name) for name, pos in _DIMENSION_NUMBERS.items()]
    values.append(field(8).alias("box_label"))
    return apply_policy(rows, rules, with_status=with_status).select("file_name", "line_no", "item_number", *values, "status", "reason",
                                            "aborting")


def dimension_updates(checked: DataFrame, items: DataFrame) -> DataFrame:
    """Item rows (every organization) after applying accepted dimension rows in file and line order.

    For each item number and field the last non-NULL uploaded value wins; a
    blank cell keeps the previous value. The per-item reduction is an
    aggregate (partial on the map side), so a hot item does not land in one task.
    """
    order = F.struct("file_name", "line_no")
    latest = (checked.where(F.col("status") == "accepted")
              .groupBy("item_number")
              .agg(*[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(f"_new_{c}")
                     for c in DIMENSION_FIELDS]))
    return (items.join(latest, "item_number")
            .select("inventory_item_id", "organization_id", "item_number",
                    *[F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) for c in DIMENSION_FIELDS]))


def apply_po_price_checks(staged: DataFrame, headers: DataFrame, lines: DataFrame, items: DataFrame) -> DataFrame:
    """Check staged PO price rows against PO, site and open lines; count the lines each valid row updates.

    Open lines: cancel flag not 'Y' (NULL allowed) and closed code NULL or 'OPEN'.
    Every lookup is aggregated to one row per key before it is joined.
    """
    po_known = headers.select("po_number").distinct().withColumn("_po", F.lit(True))
    site_known = (headers.select("po_number", F.col("vendor_site_code").alias("vendor_site")).distinct()
                  .withColumn("_site", F.lit(True)))
    is_open = (~F.coalesce(F.col("cancel_flag") == "Y", F.lit(False))
               & (F.col("closed_code").isNull() | (F.col("closed_code") == "OPEN")))
    master = (items.where(F.col("organization_id") == MASTER_ORG)
              .select(F.col("inventory_item_id").alias("item_id"), "item_number").distinct())
    open_lines = (lines.where(is_open).select("po_header_id", "item_id")
                  .join(headers.select("po_header_id", "po_number",
                                       F.col("vendor_site_code").alias("vendor_site")), "po_header_id")
                  .join(master, "item_id")
                  .groupBy("po_number", "vendor_site", "item_number").agg(F.count(F.lit(1)).alias("_open")))
    rows = (staged.join(po_known, "po_number", "left")
            .join(site_known, ["po_number", "vendor_site"], "left")
            .join(open_lines, ["po_number", "vendor_site", "item_number"], "left"))
    message = (F.when(F.col("_po").isNull(), "PO not found")
               .when(F.col("_site").isNull(), "Invalid vendor site")
               .when(F.col("_open").isNull(), "Item not on an open line")
               .when(F.col("factory_cost") <= 0, "Cost must be greater than zero"))
    return (rows.withColumn("error_message", message)
            .select("file_name", "line_no", "po_number", "vendor_site", "item_number", "factory_cost",
                    F.when(F.col("error_message").isNull(), "S").otherwise("E").alias("status"),
                    "error_message",
                    F.when(F.col("error_message").isNull(), F.col("_open")).otherwise(F.lit(0)).cast("long")
                    .alias("lines_updated")))


def latest_accepted_file(checked: DataFrame) -> DataFrame:
    """Accepted rows of the last file, in file-name order, that has any accepted row.

    This is what a replacing load leaves in its table after all files ran in
    name order: aborted or wholly skipped files leave the table unchanged.
    """
    accepted = checked.where(F.col("status") == "accepted")
    last = accepted.agg(F.max("file_name").alias("file_name"))
    return accepted.join(last, "file_name")


def resolve_item_numbers(upload_lines: DataFrame, items: DataFrame) -> DataFrame:
    """Every item number text used in uploads with each matching master id, NULL when none matches."""
    lit_rows = parse_uploads(upload_lines, LITERAL_LAYOUTS)
    na = parse_uploads(upload_lines, NA_LAYOUTS, NA_TOKENS)
    texts = (lit_rows.select(F.when(F.col("layout").isin("item_credit", "po_price"), field(2))
                             .otherwise(F.when(F.col("layout").isin("ad_spend", "led_expense", "comp_shop"),
                                               field(1))).alias("item_number"))
             .unionByName(na.select(field(1).alias("item_number")))
             .where(F.col("item_number").isNotNull()).distinct())
    ids = (items.where(F.col("organization_id") == MASTER_ORG)
           .select("item_number", "inventory_item_id").distinct())
    return texts.join(ids, "item_number", "left")


def resolve_customer_numbers(upload_lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Every customer number text used in uploads with each matching id, NULL when none matches."""
    rows = parse_uploads(upload_lines, ("ad_spend", "allowance", "item_credit"))
    texts = (rows.select(F.when(F.col("layout") == "item_credit", field(1)).otherwise(field(2))
                         .alias("customer_number"))
             .where(F.col("customer_number").isNotNull()).distinct())
    ids = customers.select("customer_number", "customer_id").distinct()
    return texts.join(ids, "customer_number", "left")


def percent_values(upload_lines: DataFrame) -> DataFrame:
    """Every uploaded rate text (allowance, commission, LED expense) with its numeric value."""
    rows = parse_uploads(upload_lines, ("allowance", "led_expense"))
    texts = (rows.select(F.explode(F.when(F.col("layout") == "allowance", F.array(field(3), field(4)))
                                   .otherwise(F.array(field(2)))).alias("rate_text"))
             .where(F.col("rate_text").isNotNull()).distinct())
    return texts.select("rate_text", parse_percent("rate_text").alias("value"))


def row_reasons(upload_lines: DataFrame, items: DataFrame, customers: DataFrame, weekly_ad: DataFrame) -> DataFrame:
    """Every row of every layout with the first check it fails (NULL if none) and whether that aborts its file."""
    checked = {
        "ad_spend": check_ad_spend(upload_lines, items, customers, weekly_ad, with_status=False),
        "allowance": check_allowances(upload_lines, customers, with_status=False),
        "led_expense": check_led_expense(upload_lines, items, with_status=False),
        "comp_shop": check_comp_shop(upload_lines, items, with_status=False),
        "item_credit": check_item_credits(upload_lines, items, customers, with_status=False),
        "po_price": check_po_prices(upload_lines, with_status=False),
        "item_description": check_item_descriptions(upload_lines, items, with_status=False),
        "item_dimension": check_item_dimensions(upload_lines, items, with_status=False),
    }
    reasons = None
    for layout, rows in checked.items():
        part = rows.select(F.lit(layout).alias("layout"), "file_name", "line_no", "reason", "aborting")
        reasons = part if reasons is None else reasons.unionByName(part)
    return reasons


def rejects_by_reason(upload_lines: DataFrame, items: DataFrame, customers: DataFrame, weekly_ad: DataFrame,
                      headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Rejected rows per layout, file and reason, with the first line to look at.

    A row counts once, under the first check it fails. Price changes that were staged but fail against their purchase order
    count with that message. Rows that were only given up with their file have no fault and are left out.
    """
    columns = ["layout", "file_name", "line_no", "reason"]
    staged = check_po_prices(upload_lines).where(F.col("status") == "accepted")
    priced = apply_po_price_checks(staged, headers, lines, items).select(
        F.lit("po_price").alias("layout"), "file_name", "line_no", F.col("error_message").alias("reason"))
    rejected = row_reasons(upload_lines, items, customers, weekly_ad).select(*columns).unionByName(priced).where("reason IS NOT NULL")
    return rejected.groupBy("layout", "file_name", "reason").agg(
        F.count(F.lit(1)).alias("rejected_rows"), F.min("line_no").alias("first_line_no"))


def file_outcomes(upload_lines: DataFrame, items: DataFrame, customers: DataFrame,
                  weekly_ad: DataFrame) -> DataFrame:
    """Per uploaded file: admitted or not, the outcome of its layout's load, accepted and rejected rows.

    The rows' reasons are aggregated per file directly: a file with an aborting
    reason accepts nothing; otherwise its rows without a reason are accepted.
    """
    reasons = row_reasons(upload_lines, items, customers, weekly_ad)
    per_file = reasons.groupBy("file_name").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("_clean"),
        F.count(F.lit(1)).alias("_rows"),
        F.bool_or("aborting").alias("_aborted"))
    accepted = F.when(F.coalesce(F.col("_aborted"), F.lit(False)), F.lit(0)).otherwise(F.coalesce("_clean", F.lit(0)))
    files = admit_files(upload_lines).join(per_file, "file_name", "left")
    return files.select(
        "file_name", "layout",
        F.when(~F.col("admitted"), "not_admitted").when(F.col("data_lines") == 0, "empty")
        .when(F.coalesce(F.col("_aborted"), F.lit(False)), "aborted").otherwise("loaded").alias("outcome"),
        F.when(F.col("admitted"), accepted).otherwise(F.lit(0)).cast("long").alias("accepted"),
        F.when(F.col("admitted"), F.coalesce("_rows", F.lit(0)) - accepted).otherwise(F.lit(0)).cast("long")
        .alias("rejected"))


def ad_spend_conflict_rows(upload_lines: DataFrame, items: DataFrame, customers: DataFrame,
                           weekly_ad: DataFrame) -> DataFrame:
    """Well-formed, resolved ad-spend rows whose (item, customer, date_from) is already stored."""
    rows = literal_rows(upload_lines, "ad_spend").where("width_ok")
    rows = _resolve_item(rows, 1, items)
    rows = _resolve_customer(rows, 2, customers, "cust_account_id")
    rows = (rows.where(F.col("inventory_item_id").isNotNull() & F.col("cust_account_id").isNotNull())
            .select("file_name", "line_no", "inventory_item_id", "cust_account_id",
                    parse_upload_date(field(5)).alias("date_from")))
    keys = ["inventory_item_id", "cust_account_id", "date_from"]
    return rows.join(stored_keys(weekly_ad, rows, keys), keys, "left_semi").select("file_name", "line_no", *keys)


def stored_keys(stored: DataFrame, asked: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct keys of a large stored table that a small batch asks about.

    The stored table is semi-joined to the batch's keys first (the batch side is
    small, so it is broadcast and the stored table is not shuffled), then reduced.
    """
    wanted = asked.select(*keys).where(F.col(keys[-1]).isNotNull()).distinct()
    return stored.select(*keys).join(wanted, keys, "left_semi").distinct()


def audit_stamp(df: DataFrame, user_id: int, as_of, insert: bool = True) -> DataFrame:
    """Audit columns of a write: inserts set created and last-updated, updates only last-updated."""
    stamp = F.lit(as_of).cast("timestamp_ntz")
    cols = {"last_updated_by": F.lit(user_id).cast("long"), "last_update_date": stamp}
    if insert:
        cols.update({"created_by": F.lit(user_id).cast("long"), "creation_date": stamp})
    return df.withColumns(cols)


def priced_lines(checked: DataFrame, headers: DataFrame, lines: DataFrame, items: DataFrame) -> DataFrame:
    """PO lines after setting ``unit_price`` to the factory cost of valid staged rows.

    A valid row updates every open line of its PO, site and item; when several
    rows hit one line, the last in (file_name, line_no) order wins.
    """
    valid = checked.where(F.col("status") == "S").select("file_name", "line_no", "po_number", "vendor_site",
                                                          "item_number", "factory_cost")
    master = (items.where(F.col("organization_id") == MASTER_ORG)
              .select(F.col("inventory_item_id").alias("item_id"), "item_number").distinct())
    targets = (lines.where(open_line_filter()).select("po_line_id", "po_header_id", "item_id")
               .join(headers.select("po_header_id", "po_number", F.col("vendor_site_code").alias("vendor_site")),
                     "po_header_id")
               .join(master, "item_id")
               .join(valid, ["po_number", "vendor_site", "item_number"])
               .groupBy("po_line_id")
               .agg(F.max_by("factory_cost", F.struct("file_name", "line_no")).alias("_new_price")))
    return (lines.join(targets, "po_line_id", "left")
            .select(*[F.coalesce(F.col("_new_price"), F.col("unit_price")).alias("unit_price")
                      if c == "unit_price" else F.col(c) for c in lines.columns]))


def described_items(checked: DataFrame, items: DataFrame) -> DataFrame:
    """Item rows of every organization after applying accepted descriptions; the last row per item wins."""
    latest = (checked.where(F.col("status") == "accepted").groupBy("item_number")
              .agg(F.max_by("description", F.struct("file_name", "line_no")).alias("_new_description")))
    return (items.join(latest, "item_number", "left")
            .select(*[F.coalesce(F.col("_new_description"), F.col("description")).alias("description")
                      if c == "description" else F.col(c) for c in items.columns]))


# Jobs of (spark, base_dir).

def upload_admit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every uploaded file with its layout, whether its extension is admitted, and its line counts."""
    return admit_files(Tables(spark, base_dir).upload_lines)


def upload_parse_literal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data lines of admitted files of the six literal layouts split into text fields, with the width check."""
    return parse_uploads(Tables(spark, base_dir).upload_lines, LITERAL_LAYOUTS)


def upload_parse_na(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data lines of admitted item-description and item-dimension files split into fields, NA tokens as NULL."""
    return parse_uploads(Tables(spark, base_dir).upload_lines, NA_LAYOUTS, NA_TOKENS)


def _drop_internal(df: DataFrame) -> DataFrame:
    return df.drop("aborting")


def load_ad_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ad-spend upload row with resolved ids, parsed values, status and reason."""
    t = Tables(spark, base_dir)
    return _drop_internal(check_ad_spend(t.upload_lines, t.item_master, t.cust_accounts, t.weekly_ad))


def load_allowances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every allowance upload row with customer id, rates, status and reason."""
    t = Tables(spark, base_dir)
    return _drop_internal(check_allowances(t.upload_lines, t.cust_accounts))


def load_led_expense(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every LED expense upload row with item id, rate, status and reason."""
    t = Tables(spark, base_dir)
    return _drop_internal(check_led_expense(t.upload_lines, t.item_master))


def load_comp_shop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every competitor price upload row with item id, prices, brand, status and reason."""
    t = Tables(spark, base_dir)
    return _drop_internal(check_comp_shop(t.upload_lines, t.item_master))


def load_item_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every item credit upload row with ids, amount, status and reason."""
    t = Tables(spark, base_dir)
    return _drop_internal(check_item_credits(t.upload_lines, t.item_master, t.cust_accounts))


def stage_po_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every PO price change upload row as staged, with status and reason."""
    return _drop_internal(check_po_prices(Tables(spark, base_dir).upload_lines))


def apply_po_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every staged PO price change checked against its PO, site and open lines, with the lines it updates."""
    t = Tables(spark, base_dir)
    staged = check_po_prices(t.upload_lines).where(F.col("status") == "accepted")
    return apply_po_price_checks(staged, t.po_headers, t.po_lines, t.item_master).select(
        "file_name", "line_no", "status", "error_message", "lines_updated")


def apply_item_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every description upload row with status, reason and the item rows it updates."""
    t = Tables(spark, base_dir)
    return _drop_internal(check_item_descriptions(t.upload_lines, t.item_master))


def apply_item_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item rows of every organization after applying the accepted dimension uploads."""
    t = Tables(spark, base_dir)
    return dimension_updates(check_item_dimensions(t.upload_lines, t.item_master), t.item_master)


def resolve_item_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every item number used in uploads with its master item ids, NULL when none matches."""
    t = Tables(spark, base_dir)
    return resolve_item_numbers(t.upload_lines, t.item_master)


def resolve_customer_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer number used in uploads with its customer ids, NULL when none matches."""
    t = Tables(spark, base_dir)
    return resolve_customer_numbers(t.upload_lines, t.cust_accounts)


def parse_percent_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every uploaded rate text with its numeric value."""
    return percent_values(Tables(spark, base_dir).upload_lines)


def upload_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per uploaded file: admitted or not, its load's outcome, and its accepted and rejected rows."""
    t = Tables(spark, base_dir)
    return file_outcomes(t.upload_lines, t.item_master, t.cust_accounts, t.weekly_ad)


def ad_spend_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploaded ad-spend rows whose item, customer and start date are already stored."""
    t = Tables(spark, base_dir)
    return ad_spend_conflict_rows(t.upload_lines, t.item_master, t.cust_accounts, t.weekly_ad)


def upload_rejects_by_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected upload rows per layout, file and reason, for the people who fix the files."""
    t = Tables(spark, base_dir)
    return rejects_by_reason(t.upload_lines, t.item_master, t.cust_accounts, t.weekly_ad, t.po_headers, t.po_lines)
