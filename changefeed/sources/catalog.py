"""Catalog tables for the three revision logs.

``create_tables`` idempotently creates a database and the three Parquet
tables at explicit locations, partitioned by ``(run_id, batch_id)`` and
declared with dynamic partition overwrite, so that an ``insertInto`` of a
batch replaces only that batch.  ``append_batch`` writes one batch through
the catalog, which registers the new partition.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.schemas import REVISION_TABLES
from changefeed.sources.sinks import deal_partitions, stamp_batch

PARTITION_COLUMNS = ["run_id", "batch_id"]


def _ddl_type(dt) -> str:
    return dt.simpleString().upper()


def create_tables(spark: SparkSession, database: str, location_root: str) -> DataFrame:
    """Creates the database and the three tables if missing; returns their description."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location_root.rstrip('/')}'")
    for name, (schema, _key) in REVISION_TABLES.items():
        cols = ", ".join(f"`{f.name}` {_ddl_type(f.dataType)}" for f in schema.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({cols}, run_id STRING, batch_id BIGINT) "
            f"USING PARQUET PARTITIONED BY (run_id, batch_id) "
            f"LOCATION '{location_root.rstrip('/')}/{name}' "
            f"OPTIONS (partitionOverwriteMode 'dynamic')")
    return describe_tables(spark, database)


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """One row per table column: table_name, column_name, data_type, is_partition."""
    rows = []
    for t in spark.catalog.listTables(database):
        for c in spark.catalog.listColumns(f"`{database}`.`{t.name}`"):
            rows.append((t.name, c.name, c.dataType, bool(c.isPartition)))
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, is_partition boolean")


def append_batch(batch: DataFrame, database: str, table: str, run_id: str, batch_id: int | None = None,
                 written_at: datetime | str | None = None) -> None:
    """Writes a batch into a catalog table; rewriting a batch id replaces it.

    Without ``batch_id`` the rows must carry a ``batch_id`` column (several
    batches in one write).  Rows already stamped keep their
    ``batch_written_at``.
    """
    schema, _key = REVISION_TABLES[table]
    rows = batch if "batch_written_at" in batch.columns else stamp_batch(batch, written_at)
    rows = rows.withColumn("run_id", F.lit(run_id))
    if batch_id is not None:
        rows = rows.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
    ordered = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], "run_id",
                          F.col("batch_id").cast("bigint"))
    if batch_id is None:  # one file for each small batch, several for a large one
        ordered = deal_partitions(ordered, ["batch_id"])
    ordered.write.insertInto(f"`{database}`.`{table}`", overwrite=True)


def table_counts(spark: SparkSession, database: str) -> DataFrame:
    """Rows and batches of each table."""
    parts = []
    for name in REVISION_TABLES:
        parts.append(spark.table(f"`{database}`.`{name}`").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("run_id", "batch_id").alias("batch_count")).select(
            F.lit(name).alias("table_name"), "row_count", "batch_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
