"""The ingest side as a stream: captured feed lines to keyed contract messages.

A stream of feed lines (a folder of Parquet line files, or any streaming
DataFrame with ``line_id``, ``received_at`` and ``line``) is filtered to
event lines, normalised and published, keyed by wiki, to Kafka or to a topic
folder.  The whole plan is a projection and a filter: no shuffle, no state,
so it scales with the number of input partitions.  The clock is the
micro-batch's processing time unless a fixed one is given.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed import config
from changefeed.operators.normalize import keyed_messages, normalize_events
from changefeed.schemas import FEED_LINE_SCHEMA
from changefeed.sources.feed import sse_data_lines


def feed_line_stream(spark: SparkSession, path: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of feed lines from a folder of Parquet line files."""
    reader = spark.readStream.schema(FEED_LINE_SCHEMA)
    if file_glob is not None:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.parquet(path)


def keyed_feed(lines: DataFrame, clock: str | datetime | None = None) -> DataFrame:
    """Topic records (``key``, ``value`` as bytes, ``partition``, ``offset``,
    ``timestamp``) of every event line; ``offset`` is the line id."""
    events = sse_data_lines(lines, keep=["line_id", "received_at"], with_raw=True)
    messages = normalize_events(events, clock, keep=["line_id", "received_at"])
    keyed = keyed_messages(messages, keep=["line_id", "received_at"])
    return keyed.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit(config.TOPIC_NAME).alias("topic"),
        F.pmod(F.hash(F.coalesce("key", F.lit(""))), F.lit(config.TOPIC_PARTITIONS)).cast("int").alias("partition"),
        F.col("line_id").cast("bigint").alias("offset"), F.col("received_at").alias("timestamp"),
        F.lit(0).alias("timestampType"))


def start_publisher(lines: DataFrame, checkpoint: str, *, path: str | None = None, brokers: str | None = None,
                    topic: str = config.TOPIC_NAME, trigger: dict | None = None,
                    clock: str | datetime | None = None, query_name: str = "changefeed_publisher"):
    """Starts the publishing stream to a topic folder (``path``) or Kafka."""
    records = keyed_feed(lines, clock)
    if brokers is not None:
        records = records.select("key", "value")
    elif path is None:
        raise ValueError("give either a path or brokers")
    writer = (records.writeStream.queryName(query_name).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"processingTime": config.TRIGGER_INTERVAL})))
    if brokers is not None:
        return (writer.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic)
                .options(**config.KAFKA_PRODUCER_OPTIONS).start())
    return writer.format("parquet").option("path", path).start()
