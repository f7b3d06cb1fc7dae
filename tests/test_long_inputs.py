"""Inputs of a size that small samples do not have. All rows are made up."""

import csv

from lumenline.functions.columns import parse_percent
from lumenline.sources.uploads import split_fields


def test_long_and_open_quoted_fields(spark):
    lines = ['a,"' + "x" * 100_000 + '",b', 'a,"' + 'say ""hi"" ' * 5000 + '",b', 'x,"say ""hi"" now,1', '"open', 'x,"a""b"']
    got = [r[0] for r in spark.createDataFrame([(s,) for s in lines], "line string").select(split_fields("line")).collect()]
    assert got == [next(csv.reader([s])) for s in lines]


def test_rates_too_large_are_null(spark):
    rows = spark.createDataFrame([("1234567890123",), ("0.5",)], "t string").select(parse_percent("t")).collect()
    assert rows[0][0] is None and float(rows[1][0]) == 0.5
