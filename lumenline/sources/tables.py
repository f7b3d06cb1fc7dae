"""Read the back-office tables with their declared schemas.

A table lives at ``<base_dir>/<name>.parquet``: one Parquet file or a folder of
them (for example a fact table partitioned by vendor and period). Reading with
a declared schema keeps column types fixed whatever the files hold, lets the
scan prune columns and push filters, and never triggers schema inference.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lumenline import schemas


def table_path(base_dir: str, name: str) -> str:
    """Where a table lives under a data folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table by name with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).pos_facts``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)


def read_if_present(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet data at ``path`` read with ``schema``, or None when nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
