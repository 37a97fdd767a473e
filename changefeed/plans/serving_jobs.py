"""Jobs over the revision tables: serving, exports and analytics."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changefeed import config
from changefeed.functions.kpi import bot_percentage, human_edit_count as humans
from changefeed.functions.timetext import csv_timestamp_text, time_label
from changefeed.operators import analytics, reconcile, revisions as rev
from changefeed.operators.ranking import dense_rank_by_time
from changefeed.schemas import THROUGHPUT_SCHEMA, partitioned
from changefeed.session import work_dir
from changefeed.sources.exports import read_published
from changefeed.sources.sinks import publish_csv_set, write_partitions
from changefeed.sources.tables import read_table

REVISION_TABLE_NAMES = ["throughput_revisions", "wiki_revisions", "family_revisions"]


def _t(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "throughput_revisions")


def _w(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "wiki_revisions")


def _f(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "family_revisions")


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each revision table, repeats included."""
    return rev.row_counts({n: read_table(spark, tables_dir, n) for n in REVISION_TABLE_NAMES})


def snapshot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The throughput revision log with its five columns."""
    return _t(spark, tables_dir).select("window_start", "window_end", "edit_count", "bot_edit_count",
                                        "batch_written_at")


def current_value_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current count of every window and wiki in the by-wiki revision log."""
    return rev.current_wiki_counts(_w(spark, tables_dir))


def top_n_per_window(spark: SparkSession, tables_dir: str, n: int = config.TOP_PER_WINDOW) -> DataFrame:
    """The top ``n`` wikis of every window by current count."""
    return rev.top_n_per_window(rev.current_wiki_counts(_w(spark, tables_dir)), "wiki", n)


def current_family_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current count per window and project family, with the time it was written."""
    return (rev.current_values(_f(spark, tables_dir), ["project_family"], ["edit_count"])
            .select("window_start", "window_end", "project_family", "edit_count", "batch_written_at"))


def top_families_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All project families of every window, ranked by current count."""
    current = rev.current_values(_f(spark, tables_dir), ["project_family"], ["edit_count"])
    return rev.top_n_per_window(current, "project_family", 2**31 - 1)


def metric_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows of the three metric tables side by side, with the gaps between their current counts."""
    return reconcile.metric_reconciliation(_t(spark, tables_dir), _w(spark, tables_dir), _f(spark, tables_dir))


def hourly_wiki_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each wiki's events per clock hour beside those of the same hour of the day before."""
    return analytics.hourly_trend(rev.current_wiki_counts(_w(spark, tables_dir)), "wiki")


def snapshot_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replays the throughput log as batches into a table partitioned by batch.

    Rows sharing ``batch_written_at`` form a batch whose id is its rank by
    write time.  Every batch is written as its own partition with dynamic
    overwrite, so writing a batch again replaces it: the log's twice-appended
    batches are stored once.  The whole replay is one write.
    """
    out = f"{work_dir(spark, 'snapshot_append')}/throughput"
    batches = dense_rank_by_time(_t(spark, tables_dir), "batch_written_at", "batch_id").dropDuplicates()
    write_partitions(batches, out, ["batch_id"], deal=True)
    schema = partitioned(THROUGHPUT_SCHEMA, {"batch_id": T.LongType()})
    return spark.read.schema(schema).parquet(out).select(
        "batch_id", "window_start", "window_end", "edit_count", "bot_edit_count", "batch_written_at")


def batch_preview(spark: SparkSession, tables_dir: str, n: int = config.PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows of every written by-wiki batch, newest window and highest count first."""
    return rev.batch_preview(_w(spark, tables_dir), "wiki", n)


def latest_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest 100 throughput revisions by write time, numbered."""
    return rev.latest_throughput(_t(spark, tables_dir), config.EXPORT_LIMIT_THROUGHPUT)


def latest_by_wiki(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 25 by-wiki revisions by write time, then count."""
    return rev.latest_by_key(_w(spark, tables_dir), "wiki", config.EXPORT_LIMIT_WIKI)


def latest_by_project_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 25 family revisions by write time, then count."""
    return rev.latest_by_key(_f(spark, tables_dir), "project_family", config.EXPORT_LIMIT_FAMILY)


def throughput_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported throughput revisions as a time series, numbered."""
    return rev.throughput_series(_t(spark, tables_dir), config.EXPORT_LIMIT_THROUGHPUT)


def newest_batch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every by-wiki row of the newest batch."""
    return rev.newest_batch_rows(_w(spark, tables_dir))


def top_wikis_newest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest batch's top 15 wikis by count, for the chart."""
    return rev.top_n_newest_batch(_w(spark, tables_dir), "wiki", config.CHART_LIMIT_WIKI)


def top_families_newest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest batch's top 12 project families by count."""
    return rev.top_n_newest_batch(_f(spark, tables_dir), "project_family", config.CHART_LIMIT_FAMILY)


def recent_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 48 throughput revisions with the latest windows."""
    return rev.recent_windows(_t(spark, tables_dir), config.RECENT_WINDOWS)


def latest_throughput_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single newest throughput revision (earliest window of the newest batch)."""
    return rev.latest_throughput_row(_t(spark, tables_dir))


def dashboard_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's one-row summary of eleven figures from the three revision logs."""
    return rev.dashboard_summary(_t(spark, tables_dir), _w(spark, tables_dir), _f(spark, tables_dir))


def bot_vs_human_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each window's current bot and human counts and bot percentage."""
    return rev.bot_vs_human_series(_t(spark, tables_dir))


def human_edit_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Human count and bot percentage of every throughput revision."""
    t = _t(spark, tables_dir)
    return t.select("window_start", "batch_written_at",
                    humans(F.col("edit_count"), F.col("bot_edit_count")).alias("human_edit_count"),
                    bot_percentage(F.col("edit_count"), F.col("bot_edit_count")).alias("bot_percentage"))


def time_labels(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """24-hour clock labels of every throughput revision's window and write time in ``zone``."""
    t = _t(spark, tables_dir)
    return t.select("window_start", "batch_written_at",
                    time_label(F.col("window_start"), "HH:mm", zone).alias("window_label"),
                    time_label(F.col("batch_written_at"), "HH:mm:ss", zone).alias("written_label"))


def throughput_moving_average(spark: SparkSession, tables_dir: str, lookback: int = 12) -> DataFrame:
    """Trailing one-hour (12-window) average of the current per-window counts."""
    series = rev.current_throughput(_t(spark, tables_dir)).select("window_start", "window_end", "edit_count")
    return analytics.throughput_moving_average(series, lookback)


def traffic_spike_flags(spark: SparkSession, tables_dir: str, lookback: int = 12, z: float = 3.0) -> DataFrame:
    """Windows whose current count stands out from the preceding hour."""
    series = rev.current_throughput(_t(spark, tables_dir)).select("window_start", "window_end", "edit_count")
    return analytics.traffic_spike_flags(series, lookback, z)


def _csv_fields(df: DataFrame, key: str | None) -> list:
    cols = [csv_timestamp_text(F.col("window_start")).alias("window_start"),
            csv_timestamp_text(F.col("window_end")).alias("window_end")]
    if key is not None:
        cols.append(F.col(key))
    cols.append(F.col("edit_count").cast("string").alias("edit_count"))
    if key is None:
        cols.append(F.col("bot_edit_count").cast("string").alias("bot_edit_count"))
    cols.append(csv_timestamp_text(F.col("batch_written_at")).alias("batch_written_at"))
    return cols


def csv_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each throughput revision as one comma-joined export line (a null
    field would be empty)."""
    fields = _csv_fields(_t(spark, tables_dir), None)
    return _t(spark, tables_dir).select(F.concat_ws(",", *[F.coalesce(c, F.lit("")) for c in fields]).alias("line"))


def export_dashboard_csvs(spark: SparkSession, tables_dir: str, stamp: str | None = None) -> DataFrame:
    """Exports the newest rows of the three tables as three headed CSVs,
    published together, and returns the published rows read back."""
    root = f"{work_dir(spark, 'exports')}/exports"
    stamp = stamp or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H%M%S")
    sets = {
        "throughput": (_t(spark, tables_dir), None, config.EXPORT_LIMIT_THROUGHPUT),
        "by_wiki": (_w(spark, tables_dir), "wiki", config.EXPORT_LIMIT_WIKI),
        "by_project_family": (_f(spark, tables_dir), "project_family", config.EXPORT_LIMIT_FAMILY),
    }
    frames = {}
    for name, (df, key, n) in sets.items():
        frames[name] = rev.top_slice(df, rev.export_order(key), n).select(*_csv_fields(df, key))
    folder = publish_csv_set(spark, frames, root, stamp)
    return read_published(spark, folder)


# Expected-result SQL (DuckDB, tables as views under their names) for the jobs
# above whose result is fully determined.
ROW_COUNTS_SQL = """
SELECT 'throughput_revisions' AS table_name, count(*)::BIGINT AS row_count FROM throughput_revisions
UNION ALL SELECT 'wiki_revisions', count(*)::BIGINT FROM wiki_revisions
UNION ALL SELECT 'family_revisions', count(*)::BIGINT FROM family_revisions
"""

SNAPSHOT_SCAN_SQL = """
SELECT window_start, window_end, edit_count, bot_edit_count, batch_written_at FROM throughput_revisions
"""

CURRENT_VALUE_PER_KEY_SQL = """
SELECT window_start, window_end, wiki, edit_count, batch_written_at FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start, wiki
                               ORDER BY batch_written_at DESC, edit_count DESC, window_end DESC) AS rn
  FROM wiki_revisions) WHERE rn = 1
"""

TOP_N_PER_WINDOW_SQL = """
WITH cur AS (
  SELECT window_start, wiki, edit_count FROM (
    SELECT *, row_number() OVER (PARTITION BY window_start, wiki
                                 ORDER BY batch_written_at DESC, edit_count DESC) AS rn
    FROM wiki_revisions) WHERE rn = 1
)
SELECT window_start, rank, wiki, edit_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY edit_count DESC, wiki COLLATE "C" ASC)::INT AS rank
  FROM cur) WHERE rank <= 10
"""

METRIC_RECONCILIATION_SQL = """
WITH t AS (
  SELECT window_start, edit_count FROM throughput_revisions
  QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY batch_written_at DESC, edit_count DESC) = 1
), w AS (
  SELECT window_start, sum(edit_count)::BIGINT AS wiki_edit_count FROM (
    SELECT window_start, edit_count FROM wiki_revisions
    QUALIFY row_number() OVER (PARTITION BY window_start, wiki ORDER BY batch_written_at DESC, edit_count DESC) = 1) GROUP BY ALL
), f AS (
  SELECT window_start, sum(edit_count)::BIGINT AS family_edit_count FROM (
    SELECT window_start, edit_count FROM family_revisions
    QUALIFY row_number() OVER (PARTITION BY window_start, project_family ORDER BY batch_written_at DESC, edit_count DESC) = 1) GROUP BY ALL
)
SELECT window_start, edit_count, wiki_edit_count, family_edit_count,
       edit_count - wiki_edit_count AS wiki_gap, edit_count - family_edit_count AS family_gap
FROM t FULL JOIN w USING (window_start) FULL JOIN f USING (window_start)
"""

HOURLY_WIKI_TREND_SQL = """
WITH hours AS (
  SELECT to_timestamp(floor(epoch(window_start) / 3600) * 3600) AS hour_start, wiki, sum(edit_count) AS n FROM (
    SELECT window_start, wiki, edit_count FROM wiki_revisions
    QUALIFY row_number() OVER (PARTITION BY window_start, wiki ORDER BY batch_written_at DESC, edit_count DESC) = 1) GROUP BY ALL
)
SELECT coalesce(a.hour_start, b.hour_start + INTERVAL 24 HOUR) AS hour_start, coalesce(a.wiki, b.wiki) AS wiki,
       coalesce(a.n, 0)::BIGINT AS edit_count, coalesce(b.n, 0)::BIGINT AS day_before_count
FROM hours a FULL JOIN hours b ON a.wiki = b.wiki AND a.hour_start = b.hour_start + INTERVAL 24 HOUR
WHERE coalesce(a.hour_start, b.hour_start + INTERVAL 24 HOUR) <= (SELECT max(hour_start) FROM hours)
"""

SNAPSHOT_APPEND_SQL = """
SELECT DISTINCT dense_rank() OVER (ORDER BY batch_written_at)::BIGINT AS batch_id,
       window_start, window_end, edit_count, bot_edit_count, batch_written_at
FROM throughput_revisions
"""

BATCH_PREVIEW_SQL = """
SELECT batch_written_at, position, window_start, wiki, edit_count FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_written_at
                               ORDER BY window_start DESC, edit_count DESC, wiki COLLATE "C" ASC)::INT AS position
  FROM wiki_revisions) WHERE position <= 10
"""

NEWEST_BATCH_ROWS_SQL = """
SELECT window_start, window_end, wiki, edit_count, batch_written_at FROM wiki_revisions
WHERE batch_written_at = (SELECT max(batch_written_at) FROM wiki_revisions)
"""

LATEST_THROUGHPUT_ROW_SQL = """
SELECT window_start, window_end, edit_count, bot_edit_count, batch_written_at FROM throughput_revisions
ORDER BY batch_written_at DESC, window_start ASC, edit_count DESC, bot_edit_count DESC LIMIT 1
"""

BOT_VS_HUMAN_SERIES_SQL = """
SELECT window_start, window_end, edit_count, bot_edit_count,
       greatest(edit_count - bot_edit_count, 0)::BIGINT AS human_edit_count,
       CASE WHEN edit_count > 0 THEN floor((2000 * bot_edit_count + edit_count) / (2 * edit_count)) / 10.0
            ELSE 0.0 END::DOUBLE AS bot_percentage
FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start
                               ORDER BY batch_written_at DESC, edit_count DESC, bot_edit_count DESC) AS rn
  FROM throughput_revisions) WHERE rn = 1
"""

HUMAN_EDIT_COUNT_SQL = """
SELECT window_start, batch_written_at,
       greatest(edit_count - bot_edit_count, 0)::BIGINT AS human_edit_count,
       CASE WHEN edit_count > 0 THEN floor((2000 * bot_edit_count + edit_count) / (2 * edit_count)) / 10.0
            ELSE 0.0 END::DOUBLE AS bot_percentage
FROM throughput_revisions
"""

TIME_LABELS_SQL = """
SELECT window_start, batch_written_at,
       coalesce(strftime(window_start AT TIME ZONE 'UTC', '%H:%M'), 'n/a') AS window_label,
       coalesce(strftime(batch_written_at AT TIME ZONE 'UTC', '%H:%M:%S'), 'n/a') AS written_label
FROM throughput_revisions
"""

CSV_LINE_SQL = """
WITH t AS (
  SELECT *,
    strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
      || coalesce('.' || nullif(rtrim(lpad((epoch_us(window_start) % 1000000)::VARCHAR, 6, '0'), '0'), ''), '') AS ws,
    strftime(window_end AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
      || coalesce('.' || nullif(rtrim(lpad((epoch_us(window_end) % 1000000)::VARCHAR, 6, '0'), '0'), ''), '') AS we,
    strftime(batch_written_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
      || coalesce('.' || nullif(rtrim(lpad((epoch_us(batch_written_at) % 1000000)::VARCHAR, 6, '0'), '0'), ''), '') AS bw
  FROM throughput_revisions
)
SELECT concat_ws(',', ws, we, coalesce(edit_count::VARCHAR, ''), coalesce(bot_edit_count::VARCHAR, ''), bw) AS line FROM t
"""


def create_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creates the three catalog tables under the shared folder, replays the
    given revision logs into them batch by batch (rows sharing a write time
    are one batch; a repeated batch replaces itself) and reports per table
    its rows, batches and columns."""
    from changefeed.sources import catalog

    base = work_dir(spark, "catalog")
    database = "changefeed_" + base.rsplit("/", 1)[-1][:12]
    desc = catalog.create_tables(spark, database, f"{base}/tables")
    sources = {"throughput": _t, "by_wiki": _w, "by_project_family": _f}
    for name, read in sources.items():
        log = read(spark, tables_dir)
        batches = dense_rank_by_time(log, "batch_written_at", "batch_id").dropDuplicates()
        catalog.append_batch(batches, database, name, run_id="replay")
    columns = desc.groupBy("table_name").agg(
        F.sort_array(F.collect_list(F.struct("column_name", "data_type", "is_partition"))).alias("columns"))
    return catalog.table_counts(spark, database).join(columns, "table_name")
