"""Jobs over the topic's contract messages and the wiki lookup."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from changefeed import config
from changefeed.operators import contract, enrich, metrics
from changefeed.schemas import RECORD_ID
from changefeed.session import work_dir
from changefeed.sources.sinks import stamp_batch
from changefeed.sources.tables import lookup_scan as read_lookup
from changefeed.sources.tables import read_table, table_path
from changefeed.sources.topic import stored_topic, topic_stream


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records")


def _lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lookup(spark, table_path(tables_dir, "wiki_lookup"))


def accepted(spark: SparkSession, tables_dir: str, keep: list[str] | None = None,
             fields: list[str] | None = contract.COUNTING_FIELDS) -> DataFrame:
    """Accepted events of the topic (version 1.0, valid event time, non-empty wiki) with event_ts."""
    return contract.accepted_events(_records(spark, tables_dir), keep, fields)


def stream_source(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Reads the topic as a stream from its earliest record into a Parquet
    sink (exactly once, checkpointed) and returns what was delivered."""
    out = work_dir(spark, "stream_source")
    records = topic_stream(spark, path=stored_topic(tables_dir),
                           starting_offsets="earliest", max_per_trigger=max_files_per_trigger)
    q = (records.select("topic", "partition", "offset", "key", "value").writeStream.format("parquet")
         .option("path", f"{out}/records").option("checkpointLocation", f"{out}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{out}/records")


def parse_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record's identity and its 13 parsed contract fields (nulls where unparsable)."""
    return contract.parse_contract(_records(spark, tables_dir))


def filter_schema_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity and wiki of the records whose contract version is 1.0."""
    parsed = contract.parse_contract(_records(spark, tables_dir), fields=["schema_version", "wiki"])
    return contract.filter_schema_version(parsed).select(*RECORD_ID, "wiki")


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's event_time text and its parsed event_ts (null unless in an accepted form)."""
    parsed = contract.parse_contract(_records(spark, tables_dir), fields=["event_time"])
    return contract.with_event_ts(parsed).select(*RECORD_ID, "event_time", "event_ts")


def filter_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity and event_ts of the records whose event time parses."""
    parsed = contract.with_event_ts(contract.parse_contract(_records(spark, tables_dir), fields=["event_time"]))
    return contract.filter_event_time(parsed).select(*RECORD_ID, "event_ts")


def filter_wiki(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity and wiki of the records whose wiki is non-null and non-empty."""
    parsed = contract.parse_contract(_records(spark, tables_dir), fields=["wiki"])
    return contract.filter_wiki(parsed).select(*RECORD_ID, "wiki")


def lookup_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wiki lookup's four text columns, rows as stored."""
    return _lookup(spark, tables_dir)


def lookup_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One lookup row per exact wiki, so that enrichment cannot multiply events."""
    return enrich.lookup_dedup(_lookup(spark, tables_dir))


def enrich_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted event with project_family, language and region from the lookup, defaults where missing."""
    events = accepted(spark, tables_dir)
    return enrich.enrich_lookup(events, _lookup(spark, tables_dir)).select(
        *RECORD_ID, "wiki", "project_family", "language", "region")


def enrichment_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events whose wiki has no lookup row, with the default family, language and region."""
    events = accepted(spark, tables_dir)
    return enrich.unmatched_events(events, _lookup(spark, tables_dir)).select(
        *RECORD_ID, "wiki", "project_family", "language", "region")


def tumbling_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted event's 5-minute window bounds."""
    return metrics.tumbling_window(accepted(spark, tables_dir)).select(*RECORD_ID, "window_start", "window_end")


def throughput_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events and bot events per 5-minute window."""
    return metrics.throughput_by_window(accepted(spark, tables_dir))


def counts_by_wiki(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events per 5-minute window and exact wiki."""
    return metrics.counts_by_wiki(accepted(spark, tables_dir))


def counts_by_project_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events per 5-minute window and project family, after enrichment."""
    return metrics.family_counts(accepted(spark, tables_dir), _lookup(spark, tables_dir))


def unmapped_wikis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wikis of accepted events that the lookup gives no family, with their traffic and the lookup wiki they may stand for."""
    return enrich.unmapped_wikis(accepted(spark, tables_dir), _lookup(spark, tables_dir))


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every rejected record with its reason to a quarantine folder
    and returns the quarantined rows."""
    out = f"{work_dir(spark, 'quarantine')}/rejected"
    rejected = contract.rejected_messages(_records(spark, tables_dir))
    rejected.write.mode("overwrite").partitionBy("reason").parquet(out)
    # A clean topic leaves no file to read a schema from.
    return spark.read.schema(rejected.schema).parquet(out).select(*RECORD_ID, "reason")


def batch_stamp(spark: SparkSession, tables_dir: str,
                written_at: str | datetime | None = config.REPLAY_CLOCK) -> DataFrame:
    """The throughput batch stamped with one write time for all rows."""
    return stamp_batch(metrics.throughput_by_window(accepted(spark, tables_dir)), written_at)


# Expected-result SQL (DuckDB, tables as views under their names) for the jobs
# above whose result is fully determined.  Each builds on the same parse of
# the topic: a value counts only if it is UTF-8 text holding a JSON object.
TOPIC_PARSED_CTE = r"""
WITH rec AS (
  SELECT topic, "partition", "offset", TRY(decode(value)) AS s FROM topic_records
), obj AS (
  SELECT topic, "partition", "offset",
         CASE WHEN json_valid(s) AND json_type(s::JSON) = 'OBJECT' THEN s::JSON END AS j
  FROM rec
), parsed AS (
  SELECT topic, "partition", "offset", j,
    CASE WHEN json_type(j, '$.event_time') = 'VARCHAR' THEN json_extract_string(j, '$.event_time') END AS event_time,
    CASE WHEN json_type(j, '$.schema_version') IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT')
         THEN json_extract_string(j, '$.schema_version') END AS schema_version,
    CASE WHEN json_type(j, '$.wiki') IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT')
         THEN json_extract_string(j, '$.wiki') END AS wiki,
    CASE WHEN json_type(j, '$.bot') = 'BOOLEAN' THEN json_extract(j, '$.bot')::BOOLEAN END AS bot
  FROM obj
), timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?Z')
         THEN TRY_CAST(event_time AS TIMESTAMPTZ) END AS event_ts
  FROM parsed
), accepted AS (
  SELECT *, to_timestamp(floor(epoch_us(event_ts) / 300000000) * 300) AS window_start
  FROM timed WHERE schema_version = '1.0' AND event_ts IS NOT NULL AND length(wiki) > 0 AND json_type(j, '$.wiki') = 'VARCHAR'
)
"""

FILTER_SCHEMA_VERSION_SQL = TOPIC_PARSED_CTE + """
SELECT topic, "partition", "offset", wiki FROM timed WHERE schema_version = '1.0'
"""

PARSE_EVENT_TIME_SQL = TOPIC_PARSED_CTE + """
SELECT topic, "partition", "offset", event_time, event_ts FROM timed
"""

FILTER_EVENT_TIME_SQL = TOPIC_PARSED_CTE + """
SELECT topic, "partition", "offset", event_ts FROM timed WHERE event_ts IS NOT NULL
"""

FILTER_WIKI_SQL = TOPIC_PARSED_CTE + """
SELECT topic, "partition", "offset", wiki FROM timed WHERE length(wiki) > 0
"""

TUMBLING_WINDOW_SQL = TOPIC_PARSED_CTE + """
SELECT topic, "partition", "offset", window_start, window_start + INTERVAL 5 MINUTE AS window_end FROM accepted
"""

THROUGHPUT_BY_WINDOW_SQL = TOPIC_PARSED_CTE + """
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(*)::BIGINT AS edit_count, count(*) FILTER (WHERE bot)::BIGINT AS bot_edit_count
FROM accepted GROUP BY window_start
"""

COUNTS_BY_WIKI_SQL = TOPIC_PARSED_CTE + """
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, wiki, count(*)::BIGINT AS edit_count
FROM accepted GROUP BY window_start, wiki
"""

ENRICHMENT_DEFAULTS_SQL = TOPIC_PARSED_CTE + """
SELECT topic, "partition", "offset", wiki, 'Other' AS project_family, 'unknown' AS language, 'unknown' AS region
FROM accepted a WHERE NOT EXISTS (SELECT 1 FROM wiki_lookup l WHERE l.wiki = a.wiki)
"""

LOOKUP_SCAN_SQL = """
SELECT wiki, project_family, language, region FROM wiki_lookup
"""

REJECTED_MESSAGES_SQL = TOPIC_PARSED_CTE + """
SELECT topic, "partition", "offset",
  CASE WHEN j IS NULL THEN 'not_json'
       WHEN schema_version IS DISTINCT FROM '1.0' THEN 'schema_version'
       WHEN event_ts IS NULL THEN 'event_time'
       ELSE 'wiki' END AS reason
FROM timed
WHERE NOT (j IS NOT NULL AND schema_version = '1.0' AND event_ts IS NOT NULL AND coalesce(length(wiki), 0) > 0 AND json_type(j, '$.wiki') = 'VARCHAR')
"""

BATCH_STAMP_SQL = TOPIC_PARSED_CTE + """
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(*)::BIGINT AS edit_count, count(*) FILTER (WHERE bot)::BIGINT AS bot_edit_count,
       TIMESTAMPTZ '2026-04-01 00:00:00+00' AS batch_written_at
FROM accepted GROUP BY window_start
"""

PARSE_CONTRACT_SQL = r"""
WITH rec AS (
  SELECT topic, "partition", "offset", TRY(decode(value)) AS s FROM topic_records
), obj AS (
  SELECT topic, "partition", "offset",
         CASE WHEN json_valid(s) AND json_type(s::JSON) = 'OBJECT' THEN s::JSON END AS j
  FROM rec
)
SELECT topic, "partition", "offset",
  CASE WHEN json_type(j, '$.event_time') IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract_string(j, '$.event_time') END AS event_time,
  CASE WHEN json_type(j, '$.ingest_time') IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract_string(j, '$.ingest_time') END AS ingest_time,
  CASE WHEN json_type(j, '$.source') IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract_string(j, '$.source') END AS source,
  CASE WHEN json_type(j, '$.schema_version') IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract_string(j, '$.schema_version') END AS schema_version,
  CASE WHEN json_type(j, '$.wiki') IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract_string(j, '$.wiki') END AS wiki,
  CASE WHEN json_type(j, '$.title') IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract_string(j, '$.title') END AS title,
  CASE WHEN json_type(j, '$.namespace_id') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(json_extract_string(j, '$.namespace_id') AS INTEGER) END AS namespace_id,
  CASE WHEN json_type(j, '$.event_type') IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract_string(j, '$.event_type') END AS event_type,
  CASE WHEN json_type(j, '$.user') IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract_string(j, '$.user') END AS "user",
  CASE WHEN json_type(j, '$.bot') = 'BOOLEAN' THEN json_extract(j, '$.bot')::BOOLEAN END AS bot,
  CASE WHEN json_type(j, '$.minor') = 'BOOLEAN' THEN json_extract(j, '$.minor')::BOOLEAN END AS minor,
  CASE WHEN json_type(j, '$.comment') IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract_string(j, '$.comment') END AS comment,
  CASE WHEN json_type(j, '$.meta_uri') IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract_string(j, '$.meta_uri') END AS meta_uri
FROM obj
"""

# The lookup reduced to one row per wiki: of differing rows, the least
# (project_family, language, region) in binary order with nulls first.
LOOKUP_DEDUP_SQL = """
SELECT wiki, project_family, language, region FROM (
  SELECT *, row_number() OVER (PARTITION BY wiki ORDER BY project_family COLLATE "C" ASC NULLS FIRST,
                                                          language COLLATE "C" ASC NULLS FIRST,
                                                          region COLLATE "C" ASC NULLS FIRST) AS rn
  FROM wiki_lookup) WHERE rn = 1
"""

UNMAPPED_WIKIS_SQL = TOPIC_PARSED_CTE + r"""
SELECT wiki, count(*)::BIGINT AS edit_count, max(event_ts) AS last_event_at,
  (SELECT min(l.wiki COLLATE "C") FROM wiki_lookup l
   WHERE l.project_family IS NOT NULL AND lower(regexp_replace(l.wiki, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(a.wiki, '^\s+|\s+$', '', 'g'))) AS similar_wiki
FROM accepted a
WHERE NOT EXISTS (SELECT 1 FROM wiki_lookup l WHERE l.wiki = a.wiki AND l.project_family IS NOT NULL) GROUP BY wiki
"""

ENRICH_LOOKUP_SQL = TOPIC_PARSED_CTE + """, lookup AS (""" + LOOKUP_DEDUP_SQL + """)
SELECT a.topic, a."partition", a."offset", a.wiki,
       coalesce(l.project_family, 'Other') AS project_family,
       coalesce(l.language, 'unknown') AS language,
       coalesce(l.region, 'unknown') AS region
FROM accepted a LEFT JOIN lookup l ON l.wiki = a.wiki
"""

COUNTS_BY_PROJECT_FAMILY_SQL = TOPIC_PARSED_CTE + """, lookup AS (""" + LOOKUP_DEDUP_SQL + """)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       coalesce(l.project_family, 'Other') AS project_family, count(*)::BIGINT AS edit_count
FROM accepted a LEFT JOIN lookup l ON l.wiki = a.wiki
GROUP BY window_start, coalesce(l.project_family, 'Other')
"""
