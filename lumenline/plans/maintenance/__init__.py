"""Keyed maintenance of customer terms: allowances, LED expense, competitor prices and item credits.

A maintenance job takes the current table and a batch of changes typed into
forms (rates in percent), checks the form rules, and returns the table after
the batch. Adds are accepted only for keys without a row, edits and deletes
only for keys with one (see ``lumenline.operators.changes``). Competitor
prices are keyed on item and brand, NULL brand equal to NULL brand, so an edit
touches one brand only and a delete removes rows of this table only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenline.functions.columns import percent_to_fraction
from lumenline.operators.validation import below, broken_rules, not_flag, text_length_between
from lumenline.schemas import MONEY

# Smallest price or credit amount a form accepts.
MIN_PRICE = 0.01


# Form rules: each form's fields and the rules they must keep.
def form_rules(form: str) -> dict[str, Column]:
    """The rules of one entry form, by name; a rule's column is true when the row breaks it."""
    c = F.col
    rules = {
        "allowance": {"customer_id required": c("customer_id").isNull(),
                      "allowance >= 0": below(c("allowance_pct"), 0),
                      "commission >= 0": below(c("commission_pct"), 0)},
        # An LED expense may be a credit, so any rate will do.
        "led_expense": {"item required": c("inventory_item_id").isNull()},
        "comp_shop": {"item required": c("inventory_item_id").isNull(),
                      "our retail >= 0.01": below(c("our_retail"), MIN_PRICE),
                      "price >= 0.01": below(c("price"), MIN_PRICE)},
        "item_credit": {"customer_id required": c("customer_id").isNull(),
                        "item required": c("inventory_item_id").isNull(),
                        "credit >= 0.01": below(c("cm"), MIN_PRICE)},
        "user": {"user name length 3-50": text_length_between(c("user_name"), 3, 50),
                 "active flag Y/N": not_flag(c("active_flag"))},
        "role": {"role name length 2-50": text_length_between(c("role_name"), 2, 50)},
        "module": {"module name length 2-50": text_length_between(c("module_name"), 2, 50)},
        "module_access": {"module required": c("module_id").isNull(),
                          "read flag Y/N": not_flag(c("read_access")),
                          "write flag Y/N": not_flag(c("write_access"))},
        "item": {"item number length 1-50": text_length_between(c("item_number"), 1, 50)},
        "wishlist": {"wishlist name length 1-150": text_length_between(c("name"), 1, 150)},
    }
    return rules[form]


def check_form(rows: DataFrame, form: str, record_key: Column) -> DataFrame:
    """Each form row with the names of the rules it breaks (an empty list when it keeps them all)."""
    return rows.select(F.lit(form).alias("form"), record_key.cast("string").alias("record_key"),
                       broken_rules(form_rules(form)).alias("broken_rules"))
