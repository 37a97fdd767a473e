"""Jobs over single events of the topic: sessions, archive and repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.operators import archive, contract, repair, sessions
from changefeed.plans.topic_jobs import TOPIC_PARSED_CTE
from changefeed.schemas import RECORD_ID, TOPIC_RECORD_SCHEMA
from changefeed.session import work_dir
from changefeed.sources.sinks import publish_records
from changefeed.sources.tables import read_table


def editor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's sessions across all wikis, half an hour without an event apart."""
    events = contract.accepted_events(read_table(spark, tables_dir, "topic_records"), fields=["user", "bot"], text_only=contract.CHECKED_TEXT)
    return sessions.editor_sessions(events)


def event_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every accepted event once, by UTC day, and returns the archived events."""
    path = f"{work_dir(spark, 'archive')}/events"
    archive.archive_events(spark, read_table(spark, tables_dir, "topic_records"), path)
    return archive.read_archive(spark, path).drop("day")


def replay_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes rejected messages again with their event time repaired, and returns them as published."""
    path = f"{work_dir(spark, 'replayed')}/topic"
    publish_records(repair.repaired_messages(read_table(spark, tables_dir, "topic_records")).withColumn("key", F.col("wiki")), path=path)
    published = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(path)
    events = contract.accepted_events(published, keep=["value"], fields=[])
    return events.select(*RECORD_ID, "wiki", "event_time", contract.decoded_value(F.col("value")).alias("value"))


# Expected-result SQL (DuckDB, tables as views under their names).
_TEXT_FIELD = """CASE WHEN json_type(j, '$.{0}') IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract_string(j, '$.{0}') END AS "{0}\""""

EDITOR_SESSIONS_SQL = TOPIC_PARSED_CTE + f""", edits AS (
  SELECT event_ts, bot, wiki, {_TEXT_FIELD.format("user")} FROM accepted
), marked AS (
  SELECT *, coalesce(event_ts - lag(event_ts) OVER (PARTITION BY "user" ORDER BY event_ts) >= INTERVAL 30 MINUTE, true) AS opens
  FROM edits WHERE length("user") > 0
), numbered AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY "user" ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT "user", min(event_ts) AS session_start, max(event_ts) AS session_end, count(*)::BIGINT AS edit_count,
  count(*) FILTER (WHERE bot)::BIGINT AS bot_edit_count, count(DISTINCT wiki)::BIGINT AS wiki_count
FROM numbered GROUP BY "user", session
"""

EVENT_ARCHIVE_SQL = TOPIC_PARSED_CTE + f""", firsts AS (
  SELECT topic, min("partition") AS "partition", arg_min("offset", ("partition", "offset")) AS "offset", count(*)::BIGINT AS copy_count,
    any_value(event_ts) AS event_ts, j::VARCHAR::JSON AS j
  FROM accepted GROUP BY topic, j::VARCHAR
)
SELECT topic, "partition", "offset", copy_count, event_ts, {", ".join(map(_TEXT_FIELD.format, ["ingest_time", "wiki", "title"]))},
  CASE WHEN json_type(j, '$.namespace_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.namespace_id') AS INTEGER) END AS namespace_id,
  {", ".join(map(_TEXT_FIELD.format, ["event_type", "user"]))},
  CASE WHEN json_type(j, '$.bot') = 'BOOLEAN' THEN json_extract(j, '$.bot')::BOOLEAN END AS bot,
  CASE WHEN json_type(j, '$.minor') = 'BOOLEAN' THEN json_extract(j, '$.minor')::BOOLEAN END AS minor,
  {", ".join(map(_TEXT_FIELD.format, ["comment", "meta_uri"]))}
FROM firsts
"""
