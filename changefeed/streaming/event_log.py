"""A compact log of accepted events, parsed once for all counting streams.

Each counting query reads its source on its own, so three queries over the
raw topic parse every JSON value three times.  ``start_event_log`` parses the
topic once and appends the accepted events' few counted columns (record
identity, ``event_ts``, ``wiki``, ``bot``) to Parquet files partitioned by
event date; the counting streams then read that log with
``parsed=True``.  The log is also a batch table: every count function takes
it as its events, and date partitions prune time-bounded queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changefeed import config
from changefeed.functions.timetext import utc_wall_clock
from changefeed.operators.contract import COUNTING_FIELDS, accepted_events

EVENT_LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("wiki", T.StringType()),
    T.StructField("bot", T.BooleanType()),
    T.StructField("event_date", T.DateType()),
])


def event_log_rows(records: DataFrame) -> DataFrame:
    """Accepted events reduced to the counted columns plus ``event_date`` (UTC)."""
    events = accepted_events(records, fields=COUNTING_FIELDS)
    return events.select("topic", "partition", "offset", "event_ts", "wiki", "bot",
                         F.to_date(utc_wall_clock(F.col("event_ts"))).alias("event_date"))


def write_event_log(records: DataFrame, path: str) -> None:
    """Batch: appends the accepted events of ``records`` to the log."""
    event_log_rows(records).write.mode("append").partitionBy("event_date").parquet(path)


def start_event_log(records: DataFrame, path: str, checkpoint: str, *, trigger: dict | None = None,
                    query_name: str = "changefeed_event_log"):
    """Streams the accepted events of ``records`` into the log (exactly once)."""
    return (event_log_rows(records).writeStream.queryName(query_name)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": config.TRIGGER_INTERVAL}))
            .partitionBy("event_date").format("parquet").option("path", path).start())


def event_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log as a stream, oldest files first."""
    reader = spark.readStream.schema(EVENT_LOG_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.parquet(path)


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """The log as a batch table."""
    return spark.read.schema(EVENT_LOG_SCHEMA).parquet(path)
