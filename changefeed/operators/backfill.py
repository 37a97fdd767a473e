"""The metric tables rebuilt from captured feed text.

When a stream stood still longer than the topic keeps its messages, the feed
captures are all that is left.  Their events are normalised and counted once, at
the finest grain (window and wiki); all three tables follow from those counts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed import config
from changefeed.functions.timetext import parse_event_time
from changefeed.operators.enrich import enrich_lookup
from changefeed.operators.metrics import tumbling_window
from changefeed.operators.normalize import normalize_events
from changefeed.session import work_dir
from changefeed.sources.feed import sse_data_lines
from changefeed.sources.sinks import append_revision_batch

#: The grains of the three tables, each with its own key besides the window.
GRAINS = {"throughput": None, "by_wiki": "wiki", "by_project_family": "project_family"}


def feed_counts(lines: DataFrame, lookup: DataFrame, clock: str | datetime | None = config.REPLAY_CLOCK, window: str = config.WINDOW_DURATION) -> DataFrame:
    """Events and bot events of captured feed lines per window and wiki, with the wiki's project family.

    Every event line counts whose event time the contract accepts.  The lookup
    meets one row per window and wiki, not one per event, so a wiki with most of
    the events costs no more than any other.
    """
    events = normalize_events(sse_data_lines(lines, keep=[], with_raw=True), clock)
    # Each generator fixes its columns, so later expressions do not repeat the long one that finds the event time.
    events = events.select(F.inline(F.array(F.struct("wiki", "bot", "event_time"))))
    events = events.select(F.inline(F.array(F.struct("wiki", "bot", parse_event_time(F.col("event_time")).alias("event_ts")))))
    events = tumbling_window(events, window)
    counts = events.groupBy("window_start", "window_end", "wiki").agg(F.count("*").alias("edit_count"), F.count_if("bot").alias("bot_edit_count"))
    return enrich_lookup(counts, lookup).select("window_start", "window_end", "wiki", "project_family", "edit_count", "bot_edit_count")


def backfill(spark: SparkSession, lines: DataFrame, lookup: DataFrame, tables_root: str, run_id: str = "backfill", batch_id: int = 0,
             clock: str | datetime | None = config.REPLAY_CLOCK) -> DataFrame:
    """Appends the counts of captured feed lines to the three revision tables under ``tables_root``.

    The feed is parsed once.  One aggregate over its counts yields the rows of
    all tables; each table is written as one batch with one write time and so
    becomes the current value of its windows.  Running the same ``run_id`` and
    ``batch_id`` again replaces the rows.  Returns the counts per window and wiki.
    """
    base = work_dir(spark, "backfill-counts")
    feed_counts(lines, lookup, clock).write.parquet(f"{base}/counts")
    counts = spark.read.parquet(f"{base}/counts")
    grouped = counts.groupingSets([["window_start", "window_end", *([F.col(k)] if k else [])] for k in GRAINS.values()],
                                  "window_start", "window_end", "wiki", "project_family").agg(
        F.grouping("wiki").alias("no_wiki"), F.grouping("project_family").alias("no_family"), F.sum("edit_count").alias("edit_count"), F.sum("bot_edit_count").alias("bot_edit_count"))
    table = F.expr("case when no_wiki = 0 then 'by_wiki' when no_family = 0 then 'by_project_family' else 'throughput' end")
    grouped.withColumn("table", table).write.partitionBy("table").parquet(f"{base}/tables")
    for name, key in GRAINS.items():
        rows = spark.read.schema(grouped.schema.add("table", "string")).parquet(f"{base}/tables").filter(F.col("table") == name)
        values = ["edit_count", *([] if key else ["bot_edit_count"])]
        append_revision_batch(rows.select("window_start", "window_end", *([key] if key else []), *values), f"{tables_root}/{name}", run_id, batch_id)
    return counts
