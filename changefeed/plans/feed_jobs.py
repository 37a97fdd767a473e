"""Jobs over the captured event-stream text: extract, normalise, publish."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed import config
from changefeed.functions import loose_json as lj
from changefeed.functions.timetext import epoch_to_iso as epoch_iso
from changefeed.functions.timetext import iso_millis as iso_ms
from changefeed.functions.timetext import normalize_iso_text as iso_text
from changefeed.operators import normalize
from changefeed.session import work_dir
from changefeed.sources.feed import sse_data_lines as data_lines
from changefeed.sources.sinks import publish_records
from changefeed.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event lines with ``raw``, the payload parsed as a variant."""
    return data_lines(_lines(spark, tables_dir), with_raw=True)


def sse_data_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload text of every event line of the captured feed (line_id, payload)."""
    return data_lines(_lines(spark, tables_dir))


def normalize_events(spark: SparkSession, tables_dir: str,
                     clock: str | datetime | None = config.REPLAY_CLOCK) -> DataFrame:
    """Every event line mapped to the 13 contract fields, with its line_id."""
    return normalize.normalize_events(data_lines(_lines(spark, tables_dir), with_raw=True), clock, keep=["line_id"])


def resolve_event_time(spark: SparkSession, tables_dir: str,
                       clock: str | datetime | None = config.REPLAY_CLOCK) -> DataFrame:
    """The contract event_time text of every event line (meta.dt, else the epoch timestamp, else the clock)."""
    return normalize.normalize_events(data_lines(_lines(spark, tables_dir), with_raw=True), clock,
                                      keep=["line_id"]).select("line_id", "event_time")


def normalize_iso_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For event lines with a usable meta.dt, that text normalised to ISO with a Z (null where the clock would be used)."""
    staged = _raw(spark, tables_dir).withColumn("_dt", normalize.meta_dt_text(F.col("raw")))
    return staged.where(F.col("_dt").isNotNull()).select("line_id", iso_text(F.col("_dt")).alias("iso_text"))


def epoch_to_iso(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For event lines whose timestamp is a number or digit text, the epoch seconds as ISO text with milliseconds."""
    ts = F.variant_get(F.col("raw"), "$.timestamp", "variant")
    kind = lj.json_kind(ts)
    text = F.try_variant_get(ts, "$", "string")
    usable = (kind == "number") | ((kind == "string") & text.rlike(r"^[0-9]+\z"))
    return _raw(spark, tables_dir).where(usable).select("line_id", epoch_iso(ts).alias("iso_text"))


def text_or_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contract text fields wiki, title and event_type of every event line."""
    v = F.col("raw")
    return _raw(spark, tables_dir).select(
        "line_id",
        lj.text_or_default(F.variant_get(v, "$.meta.domain", "variant"), config.UNKNOWN_WIKI, keep_empty=False).alias("wiki"),
        lj.text_or_default(F.variant_get(v, "$.title", "variant"), "").alias("title"),
        lj.text_or_default(F.variant_get(v, "$.type", "variant"), config.UNKNOWN_EVENT_TYPE).alias("event_type"))


def int_or_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contract namespace_id of every event line, from a loosely typed namespace."""
    return _raw(spark, tables_dir).select(
        "line_id", lj.int_or_zero(F.variant_get(F.col("raw"), "$.namespace", "variant")).alias("namespace_id"))


def truthy_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contract bot and minor flags of every event line, by truthiness."""
    v = F.col("raw")
    return _raw(spark, tables_dir).select(
        "line_id", lj.truthy_flag(F.variant_get(v, "$.bot", "variant")).alias("bot"),
        lj.truthy_flag(F.variant_get(v, "$.minor", "variant")).alias("minor"))


def stringify_nullable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contract user and meta_uri of every event line (null stays null, non-text is stringified)."""
    v = F.col("raw")
    return _raw(spark, tables_dir).select(
        "line_id", lj.stringify_nullable(F.variant_get(v, "$.user", "variant")).alias("user"),
        lj.stringify_nullable(F.variant_get(v, "$.meta.uri", "variant")).alias("meta_uri"))


def truncate_comment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contract comment of every event line, long text cut to 2,048 characters plus an ellipsis."""
    return _raw(spark, tables_dir).select(
        "line_id", lj.truncate_comment(F.variant_get(F.col("raw"), "$.comment", "variant")).alias("comment"))


def iso_millis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed line's receive time as UTC ISO text with milliseconds."""
    return _lines(spark, tables_dir).select("line_id", iso_ms(F.col("received_at")).alias("received_iso"))


def ingest_limit(spark: SparkSession, tables_dir: str, n: int = config.INGEST_LIMIT) -> DataFrame:
    """The first ``n`` event lines in arrival order: what an ingest limited to ``n`` messages publishes."""
    return normalize.ingest_limit(data_lines(_lines(spark, tables_dir)), n)


def _publish_feed(spark: SparkSession, tables_dir: str, job: str,
                  clock: str | datetime | None) -> str:
    events = data_lines(_lines(spark, tables_dir), keep=["line_id", "received_at"], with_raw=True)
    messages = normalize.normalize_events(events, clock, keep=["line_id", "received_at"])
    keyed = normalize.keyed_messages(messages, keep=["line_id", "received_at"]).withColumnRenamed(
        "received_at", "timestamp")
    out = f"{work_dir(spark, job)}/topic"
    publish_records(keyed, path=out)
    return out


def keyed_json_sink(spark: SparkSession, tables_dir: str,
                    clock: str | datetime | None = config.REPLAY_CLOCK) -> DataFrame:
    """Publishes every normalised message to a topic folder and returns the
    published key and value as text, by line."""
    out = _publish_feed(spark, tables_dir, "keyed_json_sink", clock)
    return spark.read.parquet(out).select(
        F.col("offset").alias("line_id"), F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"))


def feed_to_topic(spark: SparkSession, tables_dir: str,
                  clock: str | datetime | None = config.REPLAY_CLOCK) -> DataFrame:
    """Feed text to keyed contract messages in a topic folder; returns the
    topic's records (``offset`` is the source line id)."""
    out = _publish_feed(spark, tables_dir, "feed_to_topic", clock)
    return spark.read.parquet(out)


# Expected-result SQL (DuckDB, tables as views under their names) for the jobs
# above whose result is fully determined by simple text rules.
SSE_DATA_LINES_SQL = r"""
WITH t AS (
  SELECT line_id, regexp_replace(line, '^\s+|\s+$', '', 'g') AS s FROM feed_lines
), p AS (
  SELECT line_id, regexp_replace(substr(s, 6), '^\s+|\s+$', '', 'g') AS payload FROM t WHERE starts_with(s, 'data:')
)
SELECT line_id, payload FROM p
WHERE payload <> '' AND payload <> '[DONE]' AND json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
"""

ISO_MILLIS_SQL = """
SELECT line_id, strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS received_iso FROM feed_lines
"""

INGEST_LIMIT_SQL = SSE_DATA_LINES_SQL + """
ORDER BY line_id LIMIT 1000
"""

EVENT_OBJECTS_CTE = SSE_DATA_LINES_SQL.replace("SELECT line_id, payload FROM p", "SELECT line_id, payload::JSON AS j FROM p", 1)

TEXT_OR_DEFAULT_SQL = "WITH e AS (" + EVENT_OBJECTS_CTE + r""")
SELECT line_id,
  CASE WHEN json_type(j, '$.meta') = 'OBJECT' AND json_type(j, '$.meta.domain') = 'VARCHAR'
            AND json_extract_string(j, '$.meta.domain') <> ''
       THEN json_extract_string(j, '$.meta.domain') ELSE 'unknown' END AS wiki,
  CASE WHEN json_type(j, '$.title') = 'VARCHAR' THEN json_extract_string(j, '$.title') ELSE '' END AS title,
  CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN json_extract_string(j, '$.type') ELSE 'unknown' END AS event_type
FROM e
"""

INT_OR_ZERO_SQL = "WITH e AS (" + EVENT_OBJECTS_CTE + r""")
SELECT line_id, coalesce(CASE
    WHEN json_type(j, '$.namespace') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.namespace') AS INTEGER)
    WHEN json_type(j, '$.namespace') = 'DOUBLE' THEN TRY_CAST(trunc(json_extract_string(j, '$.namespace')::DOUBLE) AS INTEGER)
    WHEN json_type(j, '$.namespace') = 'BOOLEAN' THEN CASE WHEN json_extract(j, '$.namespace')::BOOLEAN THEN 1 ELSE 0 END
    WHEN json_type(j, '$.namespace') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.namespace'), '\s*[+-]?[0-9]+\s*')
      THEN TRY_CAST(trim(json_extract_string(j, '$.namespace')) AS INTEGER)
  END, 0)::INTEGER AS namespace_id
FROM e
"""

TRUTHY_FLAG_SQL = "WITH e AS (" + EVENT_OBJECTS_CTE + r""")
SELECT line_id,
  coalesce(CASE json_type(j, '$.bot')
    WHEN 'BOOLEAN' THEN json_extract(j, '$.bot')::BOOLEAN
    WHEN 'UBIGINT' THEN json_extract_string(j, '$.bot')::DOUBLE <> 0
    WHEN 'BIGINT' THEN json_extract_string(j, '$.bot')::DOUBLE <> 0
    WHEN 'DOUBLE' THEN json_extract_string(j, '$.bot')::DOUBLE <> 0
    WHEN 'VARCHAR' THEN length(json_extract_string(j, '$.bot')) > 0
    WHEN 'ARRAY' THEN json_array_length(j, '$.bot') > 0
    WHEN 'OBJECT' THEN len(json_keys(j, '$.bot')) > 0
  END, false) AS bot,
  coalesce(CASE json_type(j, '$.minor')
    WHEN 'BOOLEAN' THEN json_extract(j, '$.minor')::BOOLEAN
    WHEN 'UBIGINT' THEN json_extract_string(j, '$.minor')::DOUBLE <> 0
    WHEN 'BIGINT' THEN json_extract_string(j, '$.minor')::DOUBLE <> 0
    WHEN 'DOUBLE' THEN json_extract_string(j, '$.minor')::DOUBLE <> 0
    WHEN 'VARCHAR' THEN length(json_extract_string(j, '$.minor')) > 0
    WHEN 'ARRAY' THEN json_array_length(j, '$.minor') > 0
    WHEN 'OBJECT' THEN len(json_keys(j, '$.minor')) > 0
  END, false) AS minor
FROM e
"""
