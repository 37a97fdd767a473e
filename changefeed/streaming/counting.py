"""The counting streams.

One definition yields three independent streaming aggregates over the topic:
throughput per window, counts per window and wiki, and counts per window and
project family (after enrichment from the static lookup).  Each runs in
update mode behind a 10-minute event-time watermark, so state for a window is
dropped once the watermark passes its end and later events for it are
dropped silently.  Each micro-batch's changed keys are appended to a revision
table by ``RevisionWriter``.

Every query has its own checkpoint, so each can be stopped and restarted on
its own and resumes offsets and state.  Tables are partitioned by
``(run_id, batch_id)``: ``run_id`` is derived from the checkpoint folder, so a
restart on the same checkpoint keeps it, and a re-run batch id replaces its
own partition instead of appending twice.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed import config
from changefeed.operators.contract import COUNTING_FIELDS, accepted_events, rejected_messages
from changefeed.operators.enrich import enrich_lookup, lookup_dedup
from changefeed.operators.metrics import counts_by_project_family, counts_by_wiki, throughput_by_window
from changefeed.operators.revisions import current_values
from changefeed.schemas import REVISION_PARTITIONS, REVISION_TABLES, partitioned
from changefeed.session import path_exists
from changefeed.sources.sinks import append_revision_batch

METRICS = ["throughput", "by_wiki", "by_project_family"]

# Preview order of each metric's batch: newest window first, then highest count.
PREVIEW_ORDER = {
    "throughput": ["window_start"],
    "by_wiki": ["window_start", "edit_count"],
    "by_project_family": ["window_start", "edit_count"],
}


def run_id_for(checkpoint: str) -> str:
    """A stable run id for a checkpoint folder (batch ids restart with a new one)."""
    return hashlib.sha1(checkpoint.rstrip("/").encode("utf-8")).hexdigest()[:16]


def watermarked_events(records: DataFrame, delay: str = config.WATERMARK_DELAY) -> DataFrame:
    """Accepted events behind the event-time watermark.  Validation comes
    first so that a malformed row can never move the watermark."""
    return accepted_events(records, fields=COUNTING_FIELDS).withWatermark("event_ts", delay)


def counting_aggregates(records: DataFrame, lookup: DataFrame | None, *,
                        window: str = config.WINDOW_DURATION,
                        delay: str = config.WATERMARK_DELAY,
                        metrics: list[str] | None = None,
                        cache_lookup: bool = False, parsed: bool = False, lookup_spread: int = 1) -> dict[str, DataFrame]:
    """The streaming aggregates by metric name (a subset with ``metrics``).

    ``records`` are topic records, or with ``parsed=True`` accepted events
    that already carry ``event_ts``, ``wiki`` and ``bot`` (an event log).

    The static lookup is read again for every micro-batch, so edits to it
    apply to the next batch; ``cache_lookup`` keeps the deduplicated lookup
    in memory instead, saving that scan per batch.  ``lookup_spread`` deals each
    wiki's events to that many tasks when the lookup is too large to broadcast.
    """
    wanted = metrics or METRICS
    events = records.withWatermark("event_ts", delay) if parsed else watermarked_events(records, delay)
    out: dict[str, DataFrame] = {}
    if "throughput" in wanted:
        out["throughput"] = throughput_by_window(events, window)
    if "by_wiki" in wanted:
        out["by_wiki"] = counts_by_wiki(events, window)
    if "by_project_family" in wanted:
        if lookup is None:
            raise ValueError("the family count needs the lookup")
        side = lookup_dedup(lookup)
        if cache_lookup:
            side = side.persist()
        out["by_project_family"] = counts_by_project_family(enrich_lookup(events, side, dedup=False, spread=lookup_spread), window)
    return out


@dataclass
class RevisionWriter:
    """``foreachBatch`` callback that appends a batch's changed keys.

    Empty batches are skipped; every row of a batch shares one
    ``batch_written_at``, the time of its trigger, which a retry keeps; the batch is stored as partition
    ``(run_id, batch_id)`` so a retried batch replaces itself.  With
    ``preview_rows`` the batch is also shown, ordered by the columns of
    ``preview_order``, each descending.
    """

    path: str
    run_id: str
    files: int = 1
    preview_rows: int = 0
    preview_order: list = field(default_factory=list)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        preview = None
        if self.preview_rows > 0:
            def preview(df: DataFrame) -> None:
                df.orderBy(*[F.col(c).desc() for c in self.preview_order]).show(self.preview_rows, truncate=False)
        append_revision_batch(batch, self.path, self.run_id, batch_id, files=self.files, preview=preview)


NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_counting_streams(records: DataFrame, lookup: DataFrame | None, tables_root: str,
                           checkpoint_root: str, *, trigger: dict | None = None,
                           window: str = config.WINDOW_DURATION, delay: str = config.WATERMARK_DELAY,
                           metrics: list[str] | None = None, name_prefix: str = "changefeed",
                           preview_rows: int = 0, files: int = 1,
                           no_data_batches: bool = False, state_partitions: int | None = None,
                           rocksdb: bool = False, cache_lookup: bool = False,
                           quarantine_path: str | None = None, parsed: bool = False,
                           lookup_spread: int = 1) -> dict[str, object]:
    """Starts one named update-mode query per metric; returns them by metric.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: every
    ``config.TRIGGER_INTERVAL``).  Tables go to ``<tables_root>/<metric>`` and
    checkpoints to ``<checkpoint_root>/<metric>``.

    Batches without data are off by default.  In update mode such a batch
    emits nothing; it only advances the watermark and evicts state.  Without
    them a query that is stopped and restarted sees exactly the triggers of
    an uninterrupted run (a run that ends with ``availableNow`` would
    otherwise close windows that the next data batch could still update).
    The setting is captured by each query when it starts.

    ``state_partitions`` sets the number of state partitions (the shuffle
    partitions of the aggregate), which is fixed for the life of a
    checkpoint; size it to the cluster, not to the data.  ``rocksdb`` keeps
    state in RocksDB instead of the JVM heap, for large state.

    With ``quarantine_path`` a fourth query, ``quarantine``, appends every
    rejected record with its reason to Parquet files partitioned by reason
    (checkpoint ``<checkpoint_root>/quarantine``).  ``parsed=True`` takes an
    event log stream (see ``event_log``) instead of topic records.
    """
    trig = trigger or {"processingTime": config.TRIGGER_INTERVAL}
    if parsed and quarantine_path is not None:
        raise ValueError("an event log holds no rejected records; quarantine the topic instead")
    aggs = counting_aggregates(records, lookup, window=window, delay=delay, metrics=metrics,
                               cache_lookup=cache_lookup, parsed=parsed, lookup_spread=lookup_spread)
    spark = records.sparkSession
    settings = {NO_DATA_BATCHES: str(no_data_batches).lower()}
    if state_partitions is not None:
        settings[SHUFFLE_PARTITIONS] = str(int(state_partitions))
    if rocksdb:
        settings[STATE_STORE] = ROCKSDB_PROVIDER
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    queries = {}
    try:
        for metric, agg in aggs.items():
            ckpt = f"{checkpoint_root.rstrip('/')}/{metric}"
            writer = RevisionWriter(f"{tables_root.rstrip('/')}/{metric}", run_id_for(ckpt), files=files,
                                    preview_rows=preview_rows, preview_order=PREVIEW_ORDER[metric])
            queries[metric] = (agg.withColumn("batch_written_at", F.current_timestamp())
                               .writeStream.queryName(f"{name_prefix}_{metric}").outputMode("update")
                               .option("checkpointLocation", ckpt).trigger(**trig)
                               .foreachBatch(writer).start())
        if quarantine_path is not None:
            queries["quarantine"] = (
                rejected_messages(records).writeStream.queryName(f"{name_prefix}_quarantine")
                .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/quarantine").trigger(**trig)
                .partitionBy("reason").format("parquet").option("path", quarantine_path).start())
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    return queries


def await_any(spark: SparkSession, timeout: float | None = None) -> None:
    """Returns when any active query ends (or after ``timeout`` seconds)."""
    if timeout is None:
        spark.streams.awaitAnyTermination()
    else:
        spark.streams.awaitAnyTermination(int(timeout * 1000))


def run_to_end(queries: dict[str, object]) -> None:
    """Waits for every query (for ``availableNow`` runs); raises the first failure."""
    for q in queries.values():
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def read_revisions(spark: SparkSession, tables_root: str, metric: str) -> DataFrame:
    """A revision table written by the counting streams (partition columns
    ``run_id`` and ``batch_id`` typed as written, not inferred)."""
    schema = partitioned(REVISION_TABLES[metric][0], REVISION_PARTITIONS)
    path = f"{tables_root.rstrip('/')}/{metric}"
    if not path_exists(spark, path):  # no event was accepted
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def latest_revisions(spark: SparkSession, tables_root: str, metric: str) -> DataFrame:
    """The latest revision of every key of a revision table: that of the
    greatest batch id within a run, and of several runs the latest write."""
    df = read_revisions(spark, tables_root, metric)
    key = {"throughput": [], "by_wiki": ["wiki"], "by_project_family": ["project_family"]}[metric]
    vals = ["edit_count", "bot_edit_count"] if metric == "throughput" else ["edit_count"]
    last = [F.max_by(c, "batch_id").alias(c) for c in ["window_end", *vals, "batch_written_at"]]
    per_run = df.groupBy("window_start", *key, "run_id").agg(*last)
    return current_values(per_run, key, vals).select("window_start", "window_end", *key, *vals)


def held_counts(spark: SparkSession, checkpoint_root: str, metric: str) -> DataFrame:
    """The counts that a stream's checkpoint holds for windows it has not closed: window_start, key, state_count."""
    state = spark.read.format("statestore").load(f"{checkpoint_root.rstrip('/')}/{metric}")
    key = REVISION_TABLES[metric][1]
    count = F.col("value").cast("struct<n: bigint, bots: bigint>" if key is None else "struct<n: bigint>")["n"]
    return state.select(F.col("key.window.start").alias("window_start"), (F.col(f"key.{key}") if key else F.lit(None).cast("string")).alias("key"), count.alias("state_count"))


def _stop_others(queries: dict[str, object], failed) -> None:
    for other in queries.values():
        if other is not failed and other.isActive:
            other.stop()


def await_first(queries: dict[str, object], poll_seconds: float = 1.0) -> str:
    """Waits until one of ``queries`` ends and returns its metric name.

    If that query failed, the others are stopped and the failure is raised;
    if it ended cleanly (as ``availableNow`` queries do) the others keep
    running.
    """
    per_query = poll_seconds / max(len(queries), 1)
    while True:
        for metric, q in queries.items():
            try:
                ended = (not q.isActive) or q.awaitTermination(per_query)
            except Exception:
                _stop_others(queries, q)
                raise
            if ended:
                err = q.exception()
                if err is not None:
                    _stop_others(queries, q)
                    raise RuntimeError(f"query {q.name} failed: {err}")
                return metric
