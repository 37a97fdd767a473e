"""Sittings of editors.

A person edits for a while and stops; an account that works like a machine goes
on for days.  Sessions show that difference even where no bot flag is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def editor_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's events grouped into sessions that a pause of ``gap_minutes`` or more separates.

    ``events`` has user, wiki, bot and event_ts; rows without a user are left
    out.  Returns user, session_start, session_end, edit_count, bot_edit_count
    and wiki_count.

    Events of one user in one span of ``gap_minutes`` are always of one session.
    They are counted per span first, before any shuffle, so a user with a large
    part of all events costs one row per span in the search for pauses.
    """
    gap = gap_minutes * 60_000_000
    spans = (events.filter("user is not null and user <> ''").groupBy("user", F.floor(F.unix_micros("event_ts") / F.lit(gap)).alias("span"))
             .agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last"), F.count("*").alias("edits"), F.count_if(F.coalesce("bot", F.lit(False))).alias("bot_edits"),
                  F.collect_set("wiki").alias("wikis")))
    by_time = Window.partitionBy("user").orderBy("span")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    started = spans.withColumn("opens", F.when(F.coalesce(pause >= gap, F.lit(True)), F.col("first")))
    started = started.withColumn("session_start", F.last("opens", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # One row per wiki of a span, the first of which carries the span's counts.
    wikis = started.select("user", "session_start", "last", "edits", "bot_edits", F.posexplode("wikis").alias("place", "wiki"))
    once = lambda c: F.sum(F.when(F.col("place") == 0, F.col(c)).otherwise(0))
    return wikis.groupBy("user", "session_start").agg(F.max("last").alias("session_end"), once("edits").alias("edit_count"), once("bot_edits").alias("bot_edit_count"),
                                                      F.count_distinct("wiki").alias("wiki_count"))
