"""Uploaded CSV files: the extension check and splitting lines into text fields.

Uploads arrive as raw lines (file name, line number, layout, text). Splitting is
done by Spark's regular-expression functions on every line at once; no Python
runs per row. Columns are bound by position, never by header names, and every
field stays text so that item numbers keep their leading zeros.

CSV rules: fields are separated by commas; a field may be enclosed in double
quotes, inside which commas are literal and a doubled quote is one quote;
spaces at the start of a field are dropped (a quote after them still opens a
quoted field) and all other spaces are kept; an empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of fields each upload layout must have.
LAYOUT_WIDTHS = {
    "ad_spend": 6,
    "allowance": 4,
    "led_expense": 2,
    "comp_shop": 4,
    "item_credit": 3,
    "po_price": 4,
    "item_description": 2,
    "item_dimension": 8,
}
# Layouts whose loaders keep tokens such as NA as text, and those that treat them as missing.
LITERAL_LAYOUTS = ("ad_spend", "allowance", "led_expense", "comp_shop", "item_credit", "po_price")
NA_LAYOUTS = ("item_description", "item_dimension")
# Texts read as missing values by the item loaders (the usual CSV reader defaults); matched exactly.
NA_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
             "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
# The one admitted file extension, compared ignoring case.
ADMITTED_EXTENSION = "csv"

# One field after a separating comma: leading spaces, then a closed quoted field
# (with any text after the closing quote), a quoted field left open to the end of
# the line, or plain text up to the next comma. A comma is put in front of every
# line so that each match consumes at least one character.
# The inside of a quoted field. Possessive, so that a long field costs no recursion and an open quote no retries.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD = f', *({_QUOTED}"[^,]*|{_QUOTED}$|[^,]*)'
_QUOTED_BODY = r'^"([^"]*+(?:""[^"]*+)*+)'
_AFTER_QUOTE = f'^{_QUOTED}"(.*)$'


def is_admitted(file_name) -> Column:
    """True when the text after the last '.' of the name is 'csv' in any case; a name without '.' fails."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    return name.contains(".") & (F.lower(F.substring_index(name, ".", -1)) == ADMITTED_EXTENSION)


def _unquote(raw: Column) -> Column:
    body = F.replace(F.regexp_extract(raw, _QUOTED_BODY, 1), F.lit('""'), F.lit('"'))
    text = F.when(raw.startswith('"'), F.concat(body, F.regexp_extract(raw, _AFTER_QUOTE, 1))).otherwise(raw)
    return F.nullif(text, F.lit(""))


def split_fields(line, na_tokens: tuple | None = None) -> Column:
    """The CSV fields of a line as array<string>; with ``na_tokens`` those exact texts become NULL."""
    line = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    fields = F.transform(raw, _unquote)
    if na_tokens:
        tokens = [t for t in na_tokens if t != ""]
        fields = F.transform(fields, lambda x: F.when(~x.isin(*tokens), x))
    return fields


def admit_files(upload_lines: DataFrame) -> DataFrame:
    """One row per uploaded file: layout, whether its extension is admitted, its lines and data lines."""
    return (upload_lines.groupBy("file_name")
            .agg(F.max("layout").alias("layout"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count(F.when((F.col("line_no") != 1) & (F.col("line") != ""), 1)).alias("data_lines"))
            .select("file_name", "layout", is_admitted("file_name").alias("admitted"), "lines", "data_lines"))


def parse_uploads(upload_lines: DataFrame, layouts, na_tokens: tuple | None = None) -> DataFrame:
    """Data lines of admitted files of the given layouts, split into fields, with a width check.

    The header (line 1) and empty lines are skipped. A comma-only line gives
    all-NULL fields; a line of the wrong width is kept and flagged.
    """
    widths = F.create_map(*[x for k in layouts for x in (F.lit(k), F.lit(LAYOUT_WIDTHS[k]))])
    fields = split_fields("line", na_tokens)
    return (upload_lines
            .where(F.col("layout").isin(*layouts) & (F.col("line_no") != 1) & (F.col("line") != "")
                   & is_admitted("file_name"))
            .select("file_name", "line_no", "layout", fields.alias("fields"))
            .withColumn("width_ok", F.coalesce(F.size("fields") == widths[F.col("layout")], F.lit(False))))


def field(i: int) -> Column:
    """Field ``i`` (from 1) of the parsed ``fields`` column; NULL when the line is shorter."""
    return F.try_element_at(F.col("fields"), F.lit(i))
