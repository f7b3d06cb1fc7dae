"""Marketing wishlists: lists of master items kept by users.

New lists get ids after the highest id in use (``number_after_max``); items
are added only when they are not on the list yet. The complement "items not on
a list" is as large as lists x items, so it is computed only for the lists
asked about and spread over buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenline.functions.columns import report_time
from lumenline.operators.pairs import missing_pairs

MASTER_ORG = 101


def items_not_on(requested: DataFrame, lines: DataFrame, items: DataFrame) -> DataFrame:
    """For each requested wishlist, the master items not on it."""
    master = items.where(F.col("organization_id") == MASTER_ORG).select("inventory_item_id", "item_number")
    return missing_pairs(requested.select("wishlist_id").distinct(), master, lines, "wishlist_id", "inventory_item_id")


def lists_of_users(headers: DataFrame, requested_users: DataFrame) -> DataFrame:
    """Wishlists of the requested users, by id."""
    return (headers.join(requested_users.select("user_id").distinct(), "user_id", "left_semi")
            .select("wishlist_id", "name", "user_id", report_time("creation_date").alias("creation_date"))
            .orderBy("wishlist_id"))
