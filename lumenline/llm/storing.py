"""Intermediate rows in the session's shared work folder, so that nothing before them is computed twice."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lumenline.session import work_dir


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written as Parquet under ``spark.checkpoint.dir`` and read again: a lost executor does not change them."""
    path = work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
