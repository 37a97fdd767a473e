"""Parquet tables and the lookup dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefeed.schemas import LOOKUP_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def lookup_scan(spark: SparkSession, path: str) -> DataFrame:
    """The wiki lookup with its four text columns, exactly as stored.

    A ``.csv`` path is read as headed CSV with every column as text (no
    inference, no trimming); anything else as Parquet.
    """
    if path.endswith(".csv"):
        df = (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False).csv(path))
    else:
        df = spark.read.parquet(path)
    return df.select(*LOOKUP_COLUMNS)
