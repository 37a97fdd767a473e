"""Jobs over the topic and the checkpoint log of a stream that read it (``trigger_offsets``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.operators import triggers
from changefeed.plans.topic_jobs import TOPIC_PARSED_CTE
from changefeed.session import work_dir
from changefeed.sources.tables import read_table

#: Watermark delays that are compared, in minutes.
DELAY_CHOICES = [0, 5, 10, 20, 30, 60, 120, 360]


def late_events_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window, the events that the logged stream dropped as late and the watermark that dropped them."""
    return triggers.late_events_by_window(read_table(spark, tables_dir, "topic_records"), read_table(spark, tables_dir, "trigger_offsets"))


def stream_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trigger of the logged stream, what it read, lost and dropped, and which record set its watermark."""
    return triggers.stream_progress(read_table(spark, tables_dir, "topic_records"), read_table(spark, tables_dir, "trigger_offsets"))


def watermark_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the logged stream would have dropped under other watermark delays, with and without events from the future.

    One event dated far ahead moves the watermark past everything that follows.
    Rows with ``future_refused`` show the same delays had events dated over
    an hour after their arrival been refused.  The topic is read once.
    """
    triggers_log = read_table(spark, tables_dir, "trigger_offsets")
    counts, _ = triggers.trigger_counts(read_table(spark, tables_dir, "topic_records"), triggers_log, ahead="1 hour")
    path = work_dir(spark, "trigger-counts")
    counts.write.parquet(path)
    written = spark.read.schema(counts.schema).parquet(path)
    either = [triggers.watermark_delays(kept, triggers_log, DELAY_CHOICES).select(F.lit(refused).alias("future_refused"), "*")
              for refused, kept in ((False, written), (True, written.filter("not is_ahead")))]
    return either[0].unionByName(either[1])


# Expected-result SQL (DuckDB): every record's trigger found by a search over all triggers.
TRIGGERS_CTE = TOPIC_PARSED_CTE + """, read AS (
  SELECT r.*, (SELECT min(t.batch_id) FROM trigger_offsets t
               WHERE t.topic = r.topic AND t."partition" = r."partition" AND t.end_offset > r."offset") AS batch_id
  FROM (SELECT topic, "partition", "offset" FROM topic_records) r
), events AS (
  SELECT batch_id, a."partition", a."offset", event_ts, window_start, window_start + INTERVAL 5 MINUTE AS window_end
  FROM accepted a JOIN read USING (topic, "partition", "offset") WHERE batch_id IS NOT NULL
), tops AS (
  SELECT batch_id, max(event_ts) AS top FROM events GROUP BY batch_id
), marks AS (
  SELECT b.batch_id, max(top) AS top, max(top) - INTERVAL 10 MINUTE AS watermark
  FROM (SELECT DISTINCT batch_id FROM trigger_offsets) b LEFT JOIN tops ON tops.batch_id < b.batch_id GROUP BY b.batch_id
)
"""

LATE_EVENTS_BY_WINDOW_SQL = TRIGGERS_CTE + """
SELECT window_start, window_end, watermark, count(*)::BIGINT AS late_edit_count
FROM events JOIN marks USING (batch_id) WHERE window_end <= watermark GROUP BY ALL
"""

STREAM_PROGRESS_SQL = TRIGGERS_CTE + """, spans AS (
  SELECT batch_id, sum(greatest(end_offset - greatest(coalesce(start, first), first), 0)) AS offsets
  FROM (SELECT *, lag(end_offset) OVER (PARTITION BY topic, "partition" ORDER BY batch_id) AS start FROM trigger_offsets)
  JOIN (SELECT topic, "partition", min("offset") AS first FROM topic_records GROUP BY ALL) USING (topic, "partition") GROUP BY batch_id
)
SELECT m.batch_id, (SELECT count(*) FROM read r WHERE r.batch_id = m.batch_id)::BIGINT AS read_count,
  (coalesce(offsets, 0) - (SELECT count(*) FROM read r WHERE r.batch_id = m.batch_id))::BIGINT AS lost_count,
  (SELECT count(*) FROM events e WHERE e.batch_id = m.batch_id)::BIGINT AS accepted_count, watermark,
  (SELECT min("partition") FROM events e WHERE e.batch_id < m.batch_id AND e.event_ts = m.top)::INT AS watermark_partition,
  (SELECT arg_min("offset", ("partition", "offset")) FROM events e WHERE e.batch_id < m.batch_id AND e.event_ts = m.top) AS watermark_offset,
  (SELECT count(*) FROM events e WHERE e.batch_id = m.batch_id AND e.window_end <= m.watermark)::BIGINT AS late_count
FROM marks m LEFT JOIN spans USING (batch_id)
"""

WATERMARK_DELAYS_SQL = TRIGGERS_CTE + f""", modes AS (
  SELECT unnest([false, true]) AS future_refused
), seen AS (
  SELECT future_refused, batch_id, event_ts, window_start
  FROM accepted JOIN read USING (topic, "partition", "offset") JOIN topic_records r USING (topic, "partition", "offset")
  JOIN modes ON NOT future_refused OR event_ts <= r."timestamp" + INTERVAL 1 HOUR
  WHERE batch_id IS NOT NULL
), reached AS (
  SELECT m.future_refused, b.batch_id, max(s.event_ts) AS top
  FROM modes m CROSS JOIN (SELECT DISTINCT batch_id FROM trigger_offsets) b
  LEFT JOIN (SELECT future_refused, batch_id, max(event_ts) AS event_ts FROM seen GROUP BY ALL) s
    ON s.future_refused = m.future_refused AND s.batch_id < b.batch_id GROUP BY ALL
), judged AS (
  SELECT future_refused, delay_minutes, window_start,
    coalesce(window_start + INTERVAL 5 MINUTE <= top - to_minutes(delay_minutes), false) AS late
  FROM seen JOIN reached USING (future_refused, batch_id) CROSS JOIN (SELECT unnest({DELAY_CHOICES}) AS delay_minutes)
)
SELECT future_refused, delay_minutes, count(*)::BIGINT AS accepted_count, count(*) FILTER (WHERE late)::BIGINT AS late_edit_count,
  count(DISTINCT window_start) FILTER (WHERE late)::BIGINT AS late_window_count
FROM judged GROUP BY ALL
"""
