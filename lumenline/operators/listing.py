"""Listings: sorted with an explicit NULL order, the first rows of a total order, and key lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sorted_listing(df: DataFrame, keys: list[tuple[str, str]]) -> DataFrame:
    """Sort on (column, 'asc' | 'desc') keys with NULL as the largest value: last ascending, first descending."""
    order: list[Column] = [F.col(c).asc_nulls_last() if d == "asc" else F.col(c).desc_nulls_first()
                           for c, d in keys]
    return df.orderBy(*order)


def first_rows(df: DataFrame, n: int = 10, order: list | None = None) -> DataFrame:
    """The first ``n`` rows in a total order (all columns when none is given), as a top-k."""
    return df.orderBy(*(order or df.columns)).limit(n)


def lookup_by_keys(df: DataFrame, keys: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key is among a batch of requested keys (a semi join; one key is a ``where``)."""
    return df.join(keys.select(*key).distinct(), key, "left_semi")
