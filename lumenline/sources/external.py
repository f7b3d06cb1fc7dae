"""Reading query results from other databases, and SQL with bound values.

Point-of-sale feeds can come straight from a retailer's warehouse; the reader
splits the scan over ``num_partitions`` ranges of a numeric or date column so
the source is read in parallel, and pushes filters and column pruning into the
source query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_external_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                        lower_bound=None, upper_bound=None, num_partitions: int | None = None,
                        properties: dict | None = None, fetch_size: int = 10000) -> DataFrame:
    """A table or ``(subquery) alias`` of a JDBC source, read in parallel ranges when a column is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions or 1))
    return lower_case_columns(reader.load())


def query_with_binds(spark: SparkSession, text: str, binds: dict | None = None, **frames: DataFrame) -> DataFrame:
    """Run SQL with named bind values (``:name``) over the given DataFrames (``{name}``), columns lower-cased."""
    return lower_case_columns(spark.sql(text, args=binds or None, **frames))


def lower_case_columns(df: DataFrame) -> DataFrame:
    """The same rows with lower-case column names."""
    return df.toDF(*[c.lower() for c in df.columns])
