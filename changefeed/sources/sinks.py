"""Writers: topic publication, revision tables and CSV exports."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed import config
from changefeed.session import delete_own, list_files, path_exists, rename
from changefeed.sources.exports import CSV_FORMAT


def publish_records(records: DataFrame, *, path: str | None = None, brokers: str | None = None,
                    topic: str = config.TOPIC_NAME) -> None:
    """Publishes ``key``/``value`` records to Kafka or to a topic folder.

    Kafka gets compact UTF-8 bytes and the client's own partitioning by key.
    A folder gets Parquet files with the topic record columns; the caller
    supplies ``partition`` and ``offset`` or they are derived here
    (``partition`` from a hash of the key, ``offset`` from ``line_id``).
    """
    if brokers is not None:
        (records.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic)
         .options(**config.KAFKA_PRODUCER_OPTIONS).save())
        return
    if path is None:
        raise ValueError("give either brokers or a path")
    cols = set(records.columns)
    out = records
    if "partition" not in cols:
        out = out.withColumn("partition", F.pmod(F.hash(F.coalesce("key", F.lit(""))), F.lit(config.TOPIC_PARTITIONS)))
    if "offset" not in cols:
        out = out.withColumn("offset", F.col("line_id").cast("bigint"))
    if "topic" not in cols:
        out = out.withColumn("topic", F.lit(topic))
    if "timestamp" not in cols:
        out = out.withColumn("timestamp", F.current_timestamp())
    if "timestampType" not in cols:
        out = out.withColumn("timestampType", F.lit(0))
    out.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
               "topic", F.col("partition").cast("int"), F.col("offset").cast("bigint"),
               "timestamp", F.col("timestampType").cast("int")).write.mode("append").parquet(path)


def stamp_batch(rows: DataFrame, written_at: datetime | str | None = None) -> DataFrame:
    """Adds ``batch_written_at``, one instant shared by every row of the write.

    The instant is taken once on the driver (now, unless given) and written
    as a literal, so every task of the write stamps the same value.
    """
    if written_at is None:
        written_at = datetime.now(timezone.utc)
    if isinstance(written_at, datetime) and written_at.tzinfo is None:
        written_at = written_at.replace(tzinfo=timezone.utc)
    return rows.withColumn("batch_written_at", F.lit(written_at).cast("timestamp"))


# Rows per output file of a revision batch; a usual micro-batch is far
# smaller and gives one file, a backfill batch is spread over several tasks.
ROWS_PER_FILE = 1_000_000


def deal_partitions(rows: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Brings the rows of each partition value together, dealt over all shuffle partitions.

    Writing small partitions takes time per file, not per byte.  Rebalancing
    goes by bytes and would leave thousands of small files to one task, so the
    number of tasks is fixed here.  A value with more than ``ROWS_PER_FILE``
    rows is split over several tasks.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = rows.withColumn("_value", F.xxhash64(*partition_cols))
    large = (keyed.groupBy("_value").agg(F.ceil(F.count(F.lit(1)) / F.lit(ROWS_PER_FILE)).alias("_pieces"))
             .where(F.col("_pieces") > 1))
    piece = F.pmod(F.xxhash64(*rows.columns), F.coalesce("_pieces", F.lit(1)))
    return (keyed.join(F.broadcast(large), "_value", "left").repartition(tasks, F.col("_value"), piece)
            .select(*rows.columns))


def write_partitions(rows: DataFrame, path: str, partition_cols: list[str], deal: bool = False) -> None:
    """Writes ``rows`` so that each partition value replaces what was there.

    Dynamic partition overwrite makes a rewrite of the same partition
    idempotent and leaves every other partition untouched; an empty input
    writes no file.  With ``deal`` the rows are first dealt by partition value
    (see ``deal_partitions``), so that a small one gives one file.
    """
    if deal:
        rows = deal_partitions(rows, partition_cols)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def append_revision_batch(batch: DataFrame, path: str, run_id: str, batch_id: int,
                          written_at: datetime | str | None = None, files: int = 1,
                          preview=None) -> int:
    """Appends one micro-batch of revisions as partition ``(run_id, batch_id)``.

    The batch is materialised once (persist and count) so that the write and
    the optional preview do not recompute the stateful batch.  An empty
    batch writes nothing.  Rewriting the same batch id replaces its rows, so
    a retried batch is stored once.  Rows that carry ``batch_written_at`` keep
    it unless ``written_at`` is given.  The batch is written as ``files`` files,
    or one per ``ROWS_PER_FILE`` rows if it is larger.  Returns the number of
    rows written.
    """
    rows = batch.persist()
    try:
        n = rows.count()
        if n == 0:
            return 0
        stamped = written_at is None and "batch_written_at" in rows.columns
        out = ((rows if stamped else stamp_batch(rows, written_at)).withColumn("run_id", F.lit(run_id))
               .withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")))
        parts = max(int(files), -(-n // ROWS_PER_FILE))
        write_partitions(out.coalesce(parts), path, ["run_id", "batch_id"])
        if preview is not None:
            preview(out)
        return n
    finally:
        rows.unpersist()


def publish_csv_set(spark: SparkSession, datasets: dict[str, DataFrame], exports_root: str, stamp: str) -> str:
    """Writes one headed CSV per dataset and publishes them together.

    The datasets are bounded snapshots (top-N slices of the revision logs),
    so each is written as a single file.

    Each dataset is written to a staging folder first; only when all writes
    have succeeded is the staging folder moved to ``<exports_root>/<stamp>``
    with files named ``<dataset>.csv``.  A failure leaves earlier exports in
    place and publishes nothing.  Returns the published folder.
    """
    staging = f"{exports_root.rstrip('/')}/_staging-{stamp}"
    target = f"{exports_root.rstrip('/')}/{stamp}"
    if path_exists(spark, target):
        raise FileExistsError(target)
    try:
        for name, df in datasets.items():
            df.coalesce(1).write.mode("overwrite").options(**CSV_FORMAT).csv(f"{staging}/{name}")
        for name in datasets:
            parts = list_files(spark, f"{staging}/{name}", ".csv")
            if len(parts) != 1:
                raise OSError(f"expected one CSV part for {name}, found {len(parts)}")
            rename(spark, parts[0], f"{staging}/{name}.csv")
            delete_own(spark, f"{staging}/{name}")
        rename(spark, staging, target)
    except Exception:
        if path_exists(spark, staging):
            delete_own(spark, staging)
        raise
    return target
