"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import collections
import os

import duckdb

from lumenline.schemas import TABLES

DUCK_TO_SPARK = {
    "VARCHAR": "string", "BIGINT": "bigint", "INTEGER": "int", "DATE": "date", "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp", "DOUBLE": "double", "VARCHAR[]": "array<string>",
}


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(base_dir: str, sql: str):
    rel = duck(base_dir).sql(sql)
    types = [str(t) for t in rel.types]
    return rel.columns, [DUCK_TO_SPARK.get(t, t.lower().replace("decimal", "decimal")) for t in types], rel.fetchall()


def _norm(v, digits=None):
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    if digits and isinstance(v, float):
        return f"{v:.{digits}g}"
    return v


def assert_same(df, base_dir: str, sql: str, ordered: bool = False, digits: int | None = None):
    """Same column names, types and rows (as a multiset, or in order when asked).

    ``digits`` compares doubles to so many digits, where both engines add them up in an order of their own.
    """
    cols, types, expected = duck_rows(base_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    spark_types = [f.dataType.simpleString() for f in df.schema.fields]
    assert spark_types == types, list(zip(cols, spark_types, types))
    got = [tuple(_norm(v, digits) for v in r) for r in df.collect()]
    expected = [tuple(_norm(v, digits) for v in r) for r in expected]
    assert len(got) == len(expected), (len(got), len(expected))
    if ordered:
        assert got == expected
    else:
        diff_a = collections.Counter(got) - collections.Counter(expected)
        diff_b = collections.Counter(expected) - collections.Counter(got)
        assert not diff_a and not diff_b, (list(diff_a.items())[:5], list(diff_b.items())[:5])
