"""Purchase order inquiry: PO list, display status, header totals and line detail.

Header totals aggregate the lines per PO before joining the header, so the
join sees one row per PO however many lines it has. Line detail joins each
line to at most one master item row (the item side is reduced to one row per
id first), so lines are neither lost nor multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lumenline.functions.columns import report_time, title_case
from lumenline.sources.tables import Tables

MASTER_ORG = 101
AMOUNT = DecimalType(38, 8)
# PO kinds left out of the PO list (the first is spelled as the source spells it).
EXCLUDED_KINDS = ("QUOTAION", "EXP")
# Authorization states of POs still being entered, left out of the PO list.
IN_ENTRY = ("INCOMPLETE", "IN PROCESS")
CLOSED_CODES = ("CLOSED", "FINALLY CLOSED")


def status_text(headers: DataFrame) -> F.Column:
    """Authorization status in title case ('Incomplete' when NULL), then Closed, Cancelled and On Hold flags."""
    base = title_case(F.coalesce(F.col("authorization_status"), F.lit("INCOMPLETE")))
    return F.concat(base,
                    F.when(F.col("closed_code").isin(*CLOSED_CODES), F.lit(", Closed")).otherwise(F.lit("")),
                    F.when(F.col("cancel_flag") == "Y", F.lit(", Cancelled")).otherwise(F.lit("")),
                    F.when(F.col("user_hold_flag") == "Y", F.lit(", On Hold")).otherwise(F.lit("")))


def statuses(headers: DataFrame) -> DataFrame:
    """Display status of every purchase order."""
    return headers.select("po_header_id", status_text(headers).alias("po_status"))


def listed_pos(headers: DataFrame) -> DataFrame:
    """POs that are neither quotations nor expense orders and are past entry, newest first.

    A NULL kind or status drops the PO, as an SQL NOT IN does.
    """
    return (headers.where(~F.col("attribute2").isin(*EXCLUDED_KINDS) & ~F.col("authorization_status").isin(*IN_ENTRY))
            .select("po_header_id", "po_number", report_time("creation_date").alias("creation_date"))
            .orderBy(F.col("creation_date").desc_nulls_first(), F.col("po_number").desc_nulls_first()))


def header_totals(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per PO with lines, the sum of unit price x quantity with supplier, site, type and status.

    A line with a NULL price or quantity adds nothing; the total is NULL when every line does.
    """
    totals = (lines.groupBy("po_header_id")
              .agg(F.sum(F.col("unit_price") * F.col("quantity")).cast(AMOUNT).alias("total_amount")))
    return (headers.join(totals, "po_header_id")
            .select("po_header_id", "po_number", "vendor_name", "vendor_site_code", "type_lookup_code",
                    status_text(headers).alias("po_status"), "currency_code",
                    report_time("creation_date").alias("creation_date"), "total_amount"))


def line_detail(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Every PO line with item number, the description to show, unit, price, quantity and amount.

    The description is the line's own when it has no item, the item is not a
    master item, or the item allows description edits; otherwise the item's.
    The amount treats a NULL price or quantity as 0.
    """
    # Item rows equal in (id, organization) are copies, so a distinct leaves one row per id.
    master = (items.where(F.col("organization_id") == MASTER_ORG)
              .select(F.col("inventory_item_id").alias("item_id"), "item_number",
                      F.col("description").alias("_item_description"),
                      F.col("allow_item_desc_update_flag").alias("_allow_edit"))
              .distinct())
    zero = F.lit(0)
    own_text = (F.col("item_id").isNull() | F.col("item_number").isNull()
                | F.coalesce(F.col("_allow_edit") == "Y", F.lit(False)))
    return (lines.join(master, "item_id", "left")
            .select("po_line_id", "po_header_id", "line_num", "item_number",
                    F.when(own_text, F.col("item_description")).otherwise(F.col("_item_description"))
                    .alias("description"),
                    "unit_meas_lookup_code", "unit_price", "quantity",
                    (F.coalesce(F.col("unit_price"), zero) * F.coalesce(F.col("quantity"), zero)).cast(AMOUNT)
                    .alias("amount")))


def inventory_orgs(lines: DataFrame, org_parameters: DataFrame) -> DataFrame:
    """Each PO line with the inventory organization of its operating unit.

    ``org_parameters`` maps an operating unit (``org_id``) to the organization
    whose item rows apply (``inventory_organization_id``); it has one row per
    unit, so the join neither drops nor repeats lines.
    """
    return (lines.select("po_line_id", "po_header_id", "item_id", "org_id")
            .join(org_parameters.select("org_id", "inventory_organization_id"), "org_id", "left"))


def effective_categories(categories: DataFrame, category_sets: DataFrame, set_name: str, as_of) -> DataFrame:
    """Categories of the named category set whose disable date is NULL or after ``as_of``."""
    chosen = category_sets.where(F.col("category_set_name") == set_name).select("structure_id")
    return (categories.join(chosen, "structure_id", "left_semi")
            .where(F.col("disable_date").isNull() | (F.col("disable_date") > F.lit(as_of)))
            .select("category_id", "category", "structure_id", report_time("disable_date").alias("disable_date")))


# Jobs of (spark, base_dir).

def po_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display status of each purchase order from its approval state and flags."""
    return statuses(Tables(spark, base_dir).po_headers)


def po_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase orders past entry that are neither quotations nor expense orders, newest first."""
    return listed_pos(Tables(spark, base_dir).po_headers)


def po_header_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per purchase order with lines, the total of price times quantity with supplier, site, type and status."""
    t = Tables(spark, base_dir)
    return header_totals(t.po_headers, t.po_lines)


def po_line_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every purchase order line with item number, the description to show, unit, price, quantity and amount."""
    t = Tables(spark, base_dir)
    return line_detail(t.po_lines, t.item_master)
