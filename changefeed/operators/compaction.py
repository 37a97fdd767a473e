"""Revision tables rewritten into few files per day.

Every micro-batch adds a small file to each revision table.  Compaction rewrites
the tables by UTC day of their write time, drops rows that repeat another in
all columns (a batch appended twice) and publishes all tables together as one
version.  It also keeps how many rows each day holds, so that a reader of the
newest rows opens only the newest days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changefeed.functions.timetext import utc_wall_clock
from changefeed.schemas import partitioned
from changefeed.session import delete_own
from changefeed.sources.versions import newest_version, publish_version

#: Rows per file of a compacted day.
ROWS_PER_FILE = 5_000_000
DAYS = "days"


def compact_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Writes ``tables`` (name to revision log) as the next version under ``root``.

    Returns table_name, day, row_count (before) and kept_count (after) per table
    and day.  Compacting the result again removes nothing, and no current value changes.
    """
    def write(folder: str) -> None:
        counts = []
        for name, log in tables.items():
            day = F.to_date(utc_wall_clock(F.col("batch_written_at")))
            # Equal rows meet in one aggregate; their number is kept beside them only until the days are counted.
            rows = log.groupBy(*log.columns).agg(F.count("*").alias("_copies")).withColumn("day", day)
            counted = f"{folder}/_counted-{name}"
            rows.write.parquet(counted)
            rows = spark.read.schema(rows.schema).parquet(counted)
            (rows.drop("_copies").hint("rebalance", "day").write.option("maxRecordsPerFile", ROWS_PER_FILE)
             .partitionBy("day").parquet(f"{folder}/{name}"))
            counts.append(rows.groupBy("day").agg(F.sum("_copies").alias("row_count"), F.count("*").alias("kept_count"))
                          .select(F.lit(name).alias("table_name"), "day", "row_count", "kept_count"))
        reduce(DataFrame.unionByName, counts).coalesce(1).write.parquet(f"{folder}/{DAYS}")
        for name in tables:
            delete_own(spark, f"{folder}/_counted-{name}")

    return spark.read.parquet(f"{publish_version(spark, root, write)}/{DAYS}")


def read_compacted(spark: SparkSession, root: str, name: str, schema: T.StructType, newest_rows: int | None = None) -> DataFrame:
    """Table ``name`` of the newest version, with the columns of ``schema``.

    With ``newest_rows`` only the newest days that together hold so many rows are
    read: enough for any selection of that many rows by write time, and for the
    newest batch.
    """
    folder = newest_version(spark, root)
    if folder is None:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(partitioned(schema, {"day": T.DateType()})).parquet(f"{folder}/{name}")
    if newest_rows is not None:
        left, first = newest_rows, None
        days = spark.read.parquet(f"{folder}/{DAYS}").filter((F.col("table_name") == name) & F.col("day").isNotNull())
        for r in days.orderBy(F.desc("day")).toLocalIterator():  # one row per day
            left, first = left - r["kept_count"], r["day"]
            if left <= 0:
                break
        if left <= 0:
            rows = rows.filter(F.col("day") >= F.lit(first))
    return rows.drop("day")
