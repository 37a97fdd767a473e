"""A stored topic replayed as a stream of several triggers.

A file stream reads a stored topic in one trigger, in which nothing is ever late.
A replay releases the records span by span, in the order of their append time,
so that watermarks, revisions and restarts behave as they did live.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.operators.contract import accepted_events
from changefeed.operators.metrics import throughput_by_window
from changefeed.schemas import REVISION_TABLES
from changefeed.session import list_folders, rename, work_dir
from changefeed.sources.tables import lookup_scan, read_table, table_path
from changefeed.sources.topic import topic_stream
from changefeed.streaming.counting import held_counts, latest_revisions, read_revisions, start_counting_streams

SPANS = 8
#: How the three metrics are called in results that hold all of them.
METRIC_NAMES = {"throughput": "throughput", "by_wiki": "wiki", "by_project_family": "family"}


def split_by_time(records: DataFrame, folder: str, spans: int = SPANS) -> list[str]:
    """Writes topic records in one pass into ``spans`` folders of equal append time; returns those that hold any, in order."""
    at = F.unix_micros("timestamp")
    first, last = records.agg(F.min(at), F.max(at)).first()
    if first is None:
        return []
    records.withColumn("span", F.floor((at - first) / ((last - first) // spans + 1)).cast("int")).write.partitionBy("span").parquet(folder)
    return sorted((f for f in list_folders(records.sparkSession, folder) if "span=" in f), key=lambda f: int(f.rsplit("=", 1)[1]))


def replay(spark: SparkSession, records: DataFrame, lookup: DataFrame | None, out: str, *, restart_every: int | None = None, close: bool = False,
           spans: int = SPANS, metrics: list[str] | None = None, **options) -> str:
    """Counts stored topic records with the counting streams, one trigger per span; returns the tables' root.

    With ``restart_every`` the streams stop after that many spans and start
    again on their checkpoints; the tables are the same either way.  With
    ``close`` the streams also drop the windows that the final watermark closes
    from the checkpoints.  ``options`` go to ``start_counting_streams``.
    """
    queries: dict[str, object] = {}
    try:
        for i, part in enumerate(split_by_time(records, f"{out}/spans", spans)):
            rename(spark, part, f"{out}/topic/{i:05d}")
            if not queries:
                queries = start_counting_streams(topic_stream(spark, path=f"{out}/topic/*"), lookup, f"{out}/run/tables", f"{out}/run/checkpoints", metrics=metrics,
                                                 name_prefix=f"replay_{out.rsplit('/', 1)[-1][:12]}", trigger={"processingTime": "0 seconds"}, no_data_batches=close, **options)
            for query in queries.values():
                query.processAllAvailable()
            if restart_every and (i + 1) % restart_every == 0:
                while queries:
                    queries.popitem()[1].stop()
    finally:
        for query in queries.values():
            query.stop()
    return f"{out}/run/tables"


def all_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """The latest revision of every key of the three tables: metric, window_start, key, edit_count, bot_edit_count."""
    out = None
    for metric, (_, key) in REVISION_TABLES.items():
        bots = F.lit(None).cast("long").alias("bot_edit_count") if key else F.col("bot_edit_count")
        rows = latest_revisions(spark, tables, metric).select(
            F.lit(METRIC_NAMES[metric]).alias("metric"), "window_start", (F.col(key) if key else F.lit(None).cast("string")).alias("key"), "edit_count", bots)
        out = rows if out is None else out.unionByName(rows)
    return out


def _stored(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "topic_records"), lookup_scan(spark, table_path(tables_dir, "wiki_lookup"))


def three_streams_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replays the topic through the three streams, which stop midway and restart on their checkpoints."""
    return all_metrics(spark, replay(spark, *_stored(spark, tables_dir), work_dir(spark, "restart"), restart_every=SPANS // 2))


def update_mode_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every revision that the throughput stream appends during a replay, trigger by trigger."""
    tables = replay(spark, *_stored(spark, tables_dir), work_dir(spark, "revisions"), metrics=["throughput"])
    return read_revisions(spark, tables, "throughput").select("batch_id", "window_start", "window_end", "edit_count", "bot_edit_count", "batch_written_at")


def watermark_late_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window its accepted events, those that a replay counted, and the difference, dropped as late."""
    records, lookup = _stored(spark, tables_dir)
    tables = replay(spark, records, lookup, work_dir(spark, "late"), metrics=["throughput"])
    streamed = latest_revisions(spark, tables, "throughput").select("window_start", F.col("edit_count").alias("streamed_count"))
    accepted = throughput_by_window(accepted_events(records, fields=["bot"])).withColumnRenamed("edit_count", "accepted_count")
    return (accepted.join(streamed, "window_start", "left").fillna(0, "streamed_count")
            .select("window_start", "window_end", "accepted_count", "streamed_count", (F.col("accepted_count") - F.col("streamed_count")).alias("late_dropped")))


def audit_state(spark: SparkSession, run: str) -> DataFrame:
    """Counts that the checkpoints under ``run`` still hold, beside the latest revision written of each (null if missing)."""
    out = None
    for metric, name in METRIC_NAMES.items():
        rows = held_counts(spark, f"{run}/checkpoints", metric).withColumn("metric", F.lit(name))
        out = rows if out is None else out.unionByName(rows)
    written = all_metrics(spark, f"{run}/tables").select("metric", "window_start", F.coalesce("key", F.lit("")).alias("_key"), F.col("edit_count").alias("written_count"))
    return (out.withColumn("_key", F.coalesce("key", F.lit(""))).join(written, ["metric", "window_start", "_key"], "left")
            .select("metric", "window_start", "key", "state_count", "written_count"))


def checkpoint_state_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replays the topic with a restart midway, then compares the counts in the checkpoints with the revisions written."""
    out = work_dir(spark, "audit")
    replay(spark, *_stored(spark, tables_dir), out, restart_every=SPANS // 2, close=True)
    return audit_state(spark, f"{out}/run")
