"""A lasting archive of accepted events.

The metric tables hold only counts, and a topic forgets its messages.  The archive
keeps every event once, with its page, user and comment, in folders by UTC day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changefeed.functions.timetext import utc_wall_clock
from changefeed.operators.contract import CHECKED_TEXT, accepted_events
from changefeed.schemas import CONTRACT_SCHEMA
from changefeed.session import path_exists

#: Message fields that the archive keeps as sent; the event time is kept as an instant.
KEPT_FIELDS = [f for f in CONTRACT_SCHEMA.names if f not in ("event_time", "source", "schema_version")]
ARCHIVE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("copy_count", T.LongType()), T.StructField("event_ts", T.TimestampType()), *(CONTRACT_SCHEMA[f] for f in KEPT_FIELDS)])
_KEYED = T.StructType([*ARCHIVE_SCHEMA.fields, T.StructField("event_key", T.StringType()), T.StructField("day", T.DateType())])


def distinct_events(records: DataFrame) -> DataFrame:
    """Accepted events of topic ``records``, those sent several times once.

    Records of one topic with equal bytes are copies.  An event has the identity
    of its first copy, by partition and offset, and their number as copy_count.
    Copies are counted before the shuffle and only one of each is parsed.
    """
    place = F.col("partition").cast("decimal(38,0)") * F.lit("1" + "0" * 19).cast("decimal(20,0)") + F.col("offset")
    once = records.groupBy("topic", "value").agg(F.min("partition").alias("partition"), F.min_by("offset", place).alias("offset"), F.count("*").alias("copy_count"))
    once = once.withColumn("event_key", F.sha2("value", 256))
    events = accepted_events(once, keep=["copy_count", "event_key"], text_only=CHECKED_TEXT)
    return events.select(*ARCHIVE_SCHEMA.names, "event_key", utc_wall_clock(F.col("event_ts")).cast("date").alias("day"))


def archive_events(spark: SparkSession, records: DataFrame, path: str) -> None:
    """Adds the accepted events of ``records`` to the archive at ``path``, but for those it holds already.

    A repeated or overlapping run adds nothing twice.  copy_count is that of the
    run which archived the event.  One run at a time may write to an archive.
    """
    events = distinct_events(records)
    if path_exists(spark, path):
        held = spark.read.schema(_KEYED).parquet(path).select("day", "topic", "event_key")
        events = events.join(held, ["day", "topic", "event_key"], "left_anti")
    events.select(*_KEYED.names).hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive's events and their ``day``; a filter on it reads only those days."""
    return spark.read.schema(_KEYED).parquet(path).drop("event_key")
