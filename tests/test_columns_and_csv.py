"""Column functions and CSV splitting on made-up values, including odd ones."""

import csv
import datetime
import io
import os
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lumenline.functions import columns as C
from lumenline.sources.landing import read_landing_zone
from lumenline.sources.uploads import NA_TOKENS, is_admitted, parse_uploads, split_fields


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first().y


def test_fiscal_period_and_upc(spark):
    assert _one(spark, C.fiscal_period, "Wk 48 - 202548") == "202548"
    assert _one(spark, C.fiscal_period, "2548") == "2548"
    assert _one(spark, C.fiscal_period, None) is None
    assert _one(spark, C.prefixed_upc, "12345678901") == "012345678901"
    assert _one(spark, C.prefixed_upc, "0012") == "00012"
    assert _one(spark, C.prefixed_upc, None) is None


def test_measures_round_half_up_and_nan(spark):
    assert _one(spark, C.measure, 2.00005, "double") == Decimal("2.0001")
    assert _one(spark, C.measure, float("nan"), "double") is None
    df = spark.createDataFrame([(10.0, -2.5), (None, 1.0)], "g double, r double")
    got = [r.n for r in df.select(C.net_sales(C.measure("g"), C.measure("r")).alias("n")).collect()]
    assert got == [Decimal("7.5000"), None]


def test_plain_numbers(spark):
    cases = {"12": Decimal("12.0000"), "-3.5": Decimal("-3.5000"), "+0.12345": Decimal("0.1235"),
             "12..5": None, "$15.00": None, "1,200.00": None, "abc": None, " 5": None, "5.": None, None: None}
    for text, want in cases.items():
        assert _one(spark, C.plain_number, text) == want, text


def test_parse_percent(spark):
    cases = {"4.75%": Decimal("0.047500"), "0.035": Decimal("0.035000"), " 3 % ": Decimal("0.030000"),
             "x": None, "1.5%%": Decimal("0.015000"), "": None,
             # Rounded once: no nines carried up in between.
             "0.0000004999999": Decimal("0"), "0.00004999999%": Decimal("0"), "0.0000005": Decimal("0.000001"), "0.00005%": Decimal("0.000001")}
    for text, want in cases.items():
        assert _one(spark, C.parse_percent, text) == want, text


def test_parse_upload_date(spark):
    cases = {"5/4/2025": datetime.date(2025, 5, 4), "12/28/2025": datetime.date(2025, 12, 28),
             "2025-01-24": datetime.date(2025, 1, 24), "2025/02/30": None, "13/45/2025": None, "TBD": None}
    for text, want in cases.items():
        assert _one(spark, C.parse_upload_date, text) == want, text


def test_text_formats(spark):
    assert _one(spark, C.percent_text, Decimal("3.5"), "decimal(12,4)") == "3.50%"
    assert _one(spark, C.percent_text, Decimal("2.675"), "decimal(12,4)") == "2.68%"
    assert _one(spark, C.percent_text, Decimal("-0.004"), "decimal(12,4)") == "0.00%"
    assert _one(spark, C.money_text, Decimal("1234.5"), "decimal(18,4)") == "$1234.50"
    assert _one(spark, C.blank_zero_money_text, Decimal("0"), "decimal(18,4)") == ""
    assert _one(spark, C.item_type_label, "SA") == "Sample"
    assert _one(spark, C.item_type_label, "fg") is None
    assert _one(spark, C.title_case, "REQUIRES REAPPROVAL") == "Requires Reapproval"
    assert _one(spark, C.run_date_text, datetime.date(2025, 3, 7), "date") == "03/07/2025"


def test_admission(spark):
    names = {"a.csv": True, "a.CSV": True, "a.txt": False, "a.csv.bak": False, "csv": False, "b.Csv": True}
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    got = {r.file_name: r.ok for r in df.select("file_name", is_admitted("file_name").alias("ok")).collect()}
    assert got == names


# Made-up lines covering quoting, spaces and empty fields.
ODD_LINES = [
    ('a,"b, c",d', ["a", "b, c", "d"]),
    ('  "q ""x"" y" ,z', ['q "x" y ', "z"]),
    (",,,", [None, None, None, None]),
    ("NA,N/A, null ", ["NA", "N/A", "null "]),
    ('"", ""', [None, None]),
    ("one", ["one"]),
    ('"open, to the end', ["open, to the end"]),
]


def test_split_odd_lines(spark):
    df = spark.createDataFrame([(line,) for line, _ in ODD_LINES], "line string")
    got = [list(r.f) for r in df.select(split_fields("line").alias("f")).collect()]
    assert got == [want for _, want in ODD_LINES]


def test_split_na_tokens(spark):
    df = spark.createDataFrame([('NA,"NA", NA ,#N/A,none,None,"null"',)], "line string")
    got = list(df.select(split_fields("line", NA_TOKENS).alias("f")).first().f)
    assert got == [None, None, "NA ", None, "none", None, None]


field_text = st.text(alphabet=st.sampled_from(list('ab ,"xyz1.')), max_size=8)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(field_text, min_size=1, max_size=5), min_size=1, max_size=30))
def test_split_matches_csv_module(spark, records):
    lines = []
    for rec in records:
        buf = io.StringIO()
        csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(rec)
        lines.append(buf.getvalue())
    lines = [ln for ln in lines if ln != ""]
    if not lines:
        return
    df = spark.createDataFrame([(ln,) for ln in lines], "line string")
    got = [list(r.f) for r in df.select(split_fields("line").alias("f")).collect()]
    want = [[x if x != "" else None for x in next(csv.reader([ln], skipinitialspace=True))] for ln in lines]
    assert got == want


def test_landing_zone_round_trip(spark, scratch):
    folder = os.path.join(scratch, "landing", "2025")
    os.makedirs(folder)
    # made-up upload files: a Windows line-ending file, a trailing newline and a refused extension
    with open(os.path.join(folder, "led_expense_20250101_0000001.csv"), "w", newline="") as fh:
        fh.write("ITEM_NUMBER,LED_EXPENSE\r\n000123,0.015\r\n\r\n,\r\n")
    with open(os.path.join(folder, "comp_shop_20250102_0000002.CSV"), "w") as fh:
        fh.write('ITEM_NUMBER,OUR_RETAIL,BRAND,PRICE\nAB-1,9.99,"Rival, Inc.",\n')
    with open(os.path.join(folder, "comp_shop_20250103_0000003.txt"), "w") as fh:
        fh.write("ITEM_NUMBER,OUR_RETAIL,BRAND,PRICE\nAB-2,1,B,2\n")
    lines = read_landing_zone(spark, os.path.join(scratch, "landing"))
    got = sorted(tuple(r) for r in lines.collect())
    assert got == [
        ("comp_shop_20250102_0000002.CSV", 1, "comp_shop", "ITEM_NUMBER,OUR_RETAIL,BRAND,PRICE"),
        ("comp_shop_20250102_0000002.CSV", 2, "comp_shop", 'AB-1,9.99,"Rival, Inc.",'),
        ("comp_shop_20250103_0000003.txt", 1, "comp_shop", "ITEM_NUMBER,OUR_RETAIL,BRAND,PRICE"),
        ("comp_shop_20250103_0000003.txt", 2, "comp_shop", "AB-2,1,B,2"),
        ("led_expense_20250101_0000001.csv", 1, "led_expense", "ITEM_NUMBER,LED_EXPENSE"),
        ("led_expense_20250101_0000001.csv", 2, "led_expense", "000123,0.015"),
        ("led_expense_20250101_0000001.csv", 3, "led_expense", ""),
        ("led_expense_20250101_0000001.csv", 4, "led_expense", ","),
    ]
    parsed = {(r.file_name, r.line_no): (list(r.fields), r.width_ok)
              for r in parse_uploads(lines, ("led_expense", "comp_shop")).collect()}
    assert parsed == {
        ("led_expense_20250101_0000001.csv", 2): (["000123", "0.015"], True),
        ("led_expense_20250101_0000001.csv", 4): ([None, None], True),
        ("comp_shop_20250102_0000002.CSV", 2): (["AB-1", "9.99", "Rival, Inc.", None], True),
    }


def test_broken_measures_become_null(spark):
    for value in (float("inf"), float("-inf"), 1e20):
        assert _one(spark, C.measure, value, "double") is None


def test_more_text_formats(spark):
    df = spark.createDataFrame([(datetime.date(2025, 3, 2), datetime.date(2025, 3, 8),
                                 datetime.datetime(2025, 3, 2, 14, 5, 59), "")],
                               "a date, b date, t timestamp_ntz, s string")
    row = df.select(C.date_range_text("a", "b").alias("r"), C.minute_text("t").alias("m"),
                    C.empty_to_null("s").alias("e")).first()
    assert (row.r, row.m, row.e) == ("03/02/2025 - 03/08/2025", "2025-03-02 14:05", None)


def test_query_with_binds(spark):
    from lumenline.sources.external import query_with_binds

    items = spark.createDataFrame([(1, "A"), (2, "B")], "ID long, Item_Number string")
    got = query_with_binds(spark, "SELECT ID, Item_Number FROM {items} WHERE ID = :wanted", {"wanted": 2},
                           items=items)
    assert got.columns == ["id", "item_number"]
    assert [tuple(r) for r in got.collect()] == [(2, "B")]


rate_texts = st.builds(lambda sign, whole, frac, pct, pad: f"{pad}{sign}{whole}{frac}{pct}{pad}",
                       st.sampled_from(["", "-", "+"]), st.integers(0, 999).map(str),
                       st.one_of(st.just(""), st.integers(0, 99999).map(lambda n: f".{n}")),
                       st.sampled_from(["", "%", " %"]), st.sampled_from(["", " "]))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(rate_texts, st.sampled_from(["x", "1..2", "%", "$1"])), min_size=1, max_size=40))
def test_parse_percent_matches_decimal_arithmetic(spark, texts):
    import re
    from decimal import ROUND_HALF_UP

    def want(text):
        body = text.replace("%", "").strip() if "%" in text else text.strip()
        if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", body):
            return None
        value = Decimal(body) / 100 if "%" in text else Decimal(body)
        return value.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)

    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r.y for r in df.select(C.parse_percent("x").alias("y")).collect()]
    assert got == [want(t) for t in texts]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(st.one_of(st.sampled_from(list(NA_TOKENS) + [" NA", "NA ", "na"]), field_text),
                         min_size=1, max_size=6), min_size=1, max_size=30))
def test_split_with_tokens_matches_csv_module(spark, records):
    lines = []
    for rec in records:
        buf = io.StringIO()
        csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(rec)
        if buf.getvalue():
            lines.append(buf.getvalue())
    if not lines:
        return
    df = spark.createDataFrame([(ln,) for ln in lines], "line string")
    got = [list(r.f) for r in df.select(split_fields("line", NA_TOKENS).alias("f")).collect()]
    want = [[None if x in NA_TOKENS else x for x in next(csv.reader([ln], skipinitialspace=True))] for ln in lines]
    assert got == want
