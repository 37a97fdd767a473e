"""Windowed event counts.

Windows are tumbling, epoch-aligned ``[start, end)`` buckets of event time.
Each count is a plain ``groupBy(window(...), key)`` aggregate, so Spark runs
a partial count in every task before the shuffle: a hot window or a hot wiki
is reduced to one row per task before it moves.  The same functions serve
batch tables and watermarked streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed import config
from changefeed.operators.enrich import enrich_lookup


def tumbling_window(events: DataFrame, duration: str = config.WINDOW_DURATION,
                    time_col: str = "event_ts") -> DataFrame:
    """Adds ``window_start`` and ``window_end`` of each event's window."""
    w = F.window(time_col, duration)
    return events.withColumn("_w", w).withColumn("window_start", F.col("_w.start")) \
        .withColumn("window_end", F.col("_w.end")).drop("_w")


def _count_by(events: DataFrame, keys: list[str], duration: str, time_col: str, with_bots: bool) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("edit_count")]
    if with_bots:
        aggs.append(F.count_if(F.coalesce(F.col("bot"), F.lit(False))).cast("bigint").alias("bot_edit_count"))
    out = events.groupBy(F.window(time_col, duration).alias("window"), *keys).agg(*aggs)
    cols = [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *keys, "edit_count"]
    if with_bots:
        cols.append("bot_edit_count")
    return out.select(*cols)


def throughput_by_window(events: DataFrame, duration: str = config.WINDOW_DURATION,
                         time_col: str = "event_ts") -> DataFrame:
    """Per window: all events and those whose ``bot`` is true (null is not a bot)."""
    return _count_by(events, [], duration, time_col, with_bots=True)


def counts_by_wiki(events: DataFrame, duration: str = config.WINDOW_DURATION,
                   time_col: str = "event_ts") -> DataFrame:
    """Per window and exact wiki."""
    return _count_by(events, ["wiki"], duration, time_col, with_bots=False)


def counts_by_project_family(enriched: DataFrame, duration: str = config.WINDOW_DURATION,
                             time_col: str = "event_ts") -> DataFrame:
    """Per window and project family, after enrichment."""
    return _count_by(enriched, ["project_family"], duration, time_col, with_bots=False)


def family_counts(events: DataFrame, lookup: DataFrame, duration: str = config.WINDOW_DURATION,
                  time_col: str = "event_ts") -> DataFrame:
    """Per window and project family, for batch tables.

    Events are first counted per window and wiki, so the lookup meets one row
    for each of those however hot a wiki is.  A stream cannot count twice; it
    enriches its events and then counts them (``counts_by_project_family``).
    """
    per_wiki = enrich_lookup(counts_by_wiki(events, duration, time_col), lookup)
    return per_wiki.groupBy("window_start", "window_end", "project_family").agg(F.sum("edit_count").alias("edit_count"))
