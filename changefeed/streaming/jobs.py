"""Streaming jobs that read the topic table as a stream.

Each job runs its counting stream with ``availableNow`` over the topic's
files, writes the revision table under the shared folder and returns the
latest revision of every key, read back from that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefeed.plans.topic_jobs import COUNTS_BY_PROJECT_FAMILY_SQL, COUNTS_BY_WIKI_SQL, THROUGHPUT_BY_WINDOW_SQL
from changefeed.session import work_dir
from changefeed.sources.tables import lookup_scan, table_path
from changefeed.sources.topic import stored_topic, topic_stream
from changefeed.streaming.counting import await_first, latest_revisions, run_to_end, start_counting_streams


def run_metric(spark: SparkSession, tables_dir: str, metric: str, *, records_path: str | None = None,
               file_glob: str | None = None, max_files_per_trigger: int | None = None,
               lookup: DataFrame | None = None, out: str | None = None) -> str:
    """Runs one counting stream to the end of its input; returns the tables root."""
    out = out or work_dir(spark, f"stream_{metric}")
    records = topic_stream(spark, path=records_path or stored_topic(tables_dir), file_glob=file_glob,
                           max_per_trigger=max_files_per_trigger)
    if metric == "by_project_family" and lookup is None:
        lookup = lookup_scan(spark, table_path(tables_dir, "wiki_lookup"))
    queries = start_counting_streams(records, lookup, f"{out}/tables", f"{out}/checkpoints",
                                     trigger={"availableNow": True}, metrics=[metric],
                                     name_prefix=f"cf_{metric}_{out.rsplit('/', 1)[-1][:8]}")
    run_to_end(queries)
    return f"{out}/tables"


def stream_throughput_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the throughput stream over the topic; returns each window's latest revision."""
    tables = run_metric(spark, tables_dir, "throughput")
    return latest_revisions(spark, tables, "throughput")


def stream_wiki_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the by-wiki stream over the topic; returns each window and wiki's latest revision."""
    tables = run_metric(spark, tables_dir, "by_wiki")
    return latest_revisions(spark, tables, "by_wiki")


def stream_family_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the by-family stream over the topic; returns each window and family's latest revision."""
    tables = run_metric(spark, tables_dir, "by_project_family")
    return latest_revisions(spark, tables, "by_project_family")


def run_streams(spark: SparkSession, records_path: str, lookup: DataFrame, out: str, *,
                max_files_per_trigger: int | None = 1, file_glob: str | None = None,
                metrics: list[str] | None = None, name_prefix: str = "cf", **options) -> str:
    """Runs the counting streams over a topic folder until its files are read.

    Calling it again on the same ``out`` restarts every query on its own
    checkpoint: offsets and state resume and only new files are read.
    Returns the tables root.  ``options`` go to ``start_counting_streams``.
    """
    records = topic_stream(spark, path=records_path, file_glob=file_glob, max_per_trigger=max_files_per_trigger)
    queries = start_counting_streams(records, lookup, f"{out}/tables", f"{out}/checkpoints",
                                     trigger={"availableNow": True}, metrics=metrics, name_prefix=name_prefix,
                                     **options)
    await_first(queries)
    run_to_end(queries)
    return f"{out}/tables"


# Expected-result SQL: read in one trigger, nothing is late, so each stream
# table's latest revisions equal the batch counts.
STREAM_THROUGHPUT_TABLE_SQL = THROUGHPUT_BY_WINDOW_SQL
STREAM_WIKI_TABLE_SQL = COUNTS_BY_WIKI_SQL
STREAM_FAMILY_TABLE_SQL = COUNTS_BY_PROJECT_FAMILY_SQL
