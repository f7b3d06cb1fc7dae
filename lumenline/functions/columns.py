"""Scalar column functions shared by the jobs.

Each function takes and returns a ``Column`` built only from Spark's built-in
expressions, so it runs inside whole-stage code generation with no Python
on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from lumenline.schemas import MONEY

# A plain decimal number: optional sign, digits, then optionally a point and digits.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fiscal_period(short_week) -> Column:
    """Fiscal period of a short week label: its last six characters (``Wk 48 - 202548`` -> ``202548``)."""
    return F.substring(_col(short_week), -6, 6)


def prefixed_upc(upc) -> Column:
    """The feed UPC with one ``0`` put in front; this is a prefix, not padding. NULL stays NULL."""
    return F.concat(F.lit("0"), _col(upc))


def measure(c) -> Column:
    """A feed measure as decimal(18,4), rounded half up.

    NaN, infinities and values too large for the column become NULL, so one
    broken measure does not stop a whole load.
    """
    return nan_to_null(c).try_cast(MONEY)


def net_sales(gross, returns) -> Column:
    """Sales before returns plus the (negative) return amount; NULL if either is NULL."""
    return (_col(gross) + _col(returns)).try_cast(MONEY)


def is_plain_number(c) -> Column:
    """True when the text is a plain decimal number; NULL text gives false."""
    return F.coalesce(_col(c).rlike(PLAIN_NUMBER), F.lit(False))


def plain_number(c, dtype: DataType = MONEY) -> Column:
    """The text as a decimal when it is a plain decimal number, else NULL (rounded half up)."""
    return F.when(is_plain_number(c), _col(c).try_cast(dtype))


def parse_upload_date(c) -> Column:
    """An uploaded date written ``M/d/yyyy`` or ``yyyy-MM-dd``; anything else is NULL."""
    c = _col(c)
    return F.coalesce(F.try_to_date(c, "M/d/yyyy"), F.try_to_date(c, "yyyy-MM-dd"))


def parse_percent(c, dtype: DecimalType = DecimalType(18, 6)) -> Column:
    """A rate written as a fraction (``0.035``) or a percentage (``4.75%``) as a number.

    With a ``%`` the rest, trimmed, is divided by 100; otherwise the trimmed text is
    read as is. Text that is not a plain decimal number, or is too large, gives NULL.
    The value is rounded once, half up: a percentage before it is divided, which then is exact.
    """
    c = _col(c)
    pct = F.trim(F.regexp_replace(c, "%", ""))
    plain = F.trim(c)
    percent, fraction = DecimalType(36, dtype.scale - 2), DecimalType(38, dtype.scale)
    return (F.when(c.contains("%"), F.when(pct.rlike(PLAIN_NUMBER), pct.try_cast(percent) / F.lit(100)))
            .otherwise(F.when(plain.rlike(PLAIN_NUMBER), plain.try_cast(fraction)))
            .try_cast(dtype))


def fraction_to_percent(c, dtype: DecimalType = DecimalType(12, 4)) -> Column:
    """A stored fraction shown as a percentage, NULL as 0."""
    return F.coalesce(_col(c) * F.lit(100), F.lit(0)).cast(dtype)


def percent_to_fraction(c, dtype: DecimalType = DecimalType(9, 6)) -> Column:
    """A percentage typed into a form stored as a fraction."""
    return (_col(c) / F.lit(100)).cast(dtype)


def percent_text(c) -> Column:
    """A percentage as report text: two decimals, half up, a point, no separators, then ``%``."""
    return F.concat(_col(c).cast(DecimalType(38, 2)).cast("string"), F.lit("%"))


def money_text(c) -> Column:
    """An amount as report text: ``$`` then two decimals, no thousands separator."""
    return F.concat(F.lit("$"), _col(c).cast(DecimalType(38, 2)).cast("string"))


def title_case(c) -> Column:
    """Each word's first letter upper case and the rest lower case."""
    return F.initcap(_col(c))


def item_type_label(c) -> Column:
    """Display label of an item type code; codes match exactly, others give NULL."""
    c = _col(c)
    return (F.when(c == "FG", "Finished Goods").when(c == "K", "Kit")
            .when(c == "P", "Parts").when(c == "SA", "Sample"))


def empty_to_null(c) -> Column:
    """The empty string as NULL, as the source database stores it."""
    return F.nullif(_col(c), F.lit(""))


def nan_to_null(c) -> Column:
    """NaN as NULL before a write."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def report_time(c) -> Column:
    """A stored wall-clock time (no zone) as a report timestamp in the session time zone."""
    return _col(c).cast("timestamp")


def run_date_text(c) -> Column:
    """A run or report date as ``MM/dd/yyyy``."""
    return F.date_format(_col(c), "MM/dd/yyyy")


def date_range_text(start, end) -> Column:
    """A from-to date range as ``MM/dd/yyyy - MM/dd/yyyy``."""
    return F.concat_ws(" - ", run_date_text(start), run_date_text(end))


def minute_text(c) -> Column:
    """A timestamp to the minute, ``yyyy-MM-dd HH:mm``."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm")


def blank_zero_money_text(c) -> Column:
    """An amount as report text, blank when it is zero or missing."""
    c = _col(c)
    return F.when(c.isNull() | (c == 0), F.lit("")).otherwise(money_text(c))


def comparable_number(number: str) -> Column:
    """An item or model number as POS rows and items are matched: case and outer spaces play no part."""
    return F.lower(F.trim(number))
