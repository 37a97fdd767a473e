"""What each trigger of a stream read, and what its watermark dropped.

A stream's checkpoint log says up to which offset every trigger had read each
partition.  Matched with the topic's records, it shows after the fact which
events came too late for their window and which record had moved the
watermark there, without running the stream again.

Offsets are matched to triggers in blocks of equal length, so a partition that
holds most of the topic is spread over many tasks.  Everything after that
match works on counts per trigger, partition and window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changefeed import config
from changefeed.functions.timetext import parse_event_time
from changefeed.operators.contract import parse_contract, version_ok, wiki_ok
from changefeed.operators.metrics import tumbling_window

#: Offsets of a partition that are matched to triggers in one group.
BLOCK_OFFSETS = 65_536
#: Triggers whose watermark is carried along in one group.
TOGETHER = 10_000
_PART = ["topic", "partition"]
# An event time and the lowest offset that has it, as one number that a hash aggregate can keep the greatest of.
_YEAR_ONE_MILLIS, _OFFSETS = 62_135_596_800_000, 10**19


def trigger_ranges(triggers: DataFrame, first_offsets: DataFrame) -> DataFrame:
    """Per trigger and partition the offsets it read: from ``start_offset`` up to before ``end_offset``.

    The first trigger starts at the partition's first record (``first_offsets``:
    topic, partition, first_offset).  Triggers that read nothing have no row.
    """
    ends = triggers.select("batch_id", "topic", F.col("partition").cast("int").alias("partition"), "end_offset").distinct()
    before = Window.partitionBy(*_PART).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ends.withColumn("start_offset", F.max("end_offset").over(before)).join(first_offsets, _PART)
    return (ranges.withColumn("start_offset", F.greatest("start_offset", "first_offset")).filter("start_offset < end_offset")
            .select("batch_id", *_PART, "start_offset", "end_offset"))


def with_trigger(records: DataFrame, ranges: DataFrame, block: int = BLOCK_OFFSETS) -> DataFrame:
    """``records`` (topic, partition, offset, ...) with the ``batch_id`` that read each; unread ones are left out."""
    rest = [c for c in records.columns if c not in (*_PART, "offset")]
    covers = F.explode(F.expr(f"sequence(start_offset div {block}, (end_offset - 1) div {block})")).alias("block")
    marks = ranges.select(*_PART, covers, "start_offset", F.struct("batch_id", "end_offset").alias("mark")).select(
        *_PART, "block", F.greatest("start_offset", F.col("block") * block).alias("offset"), "mark", *[F.lit(None).cast(records.schema[c].dataType).alias(c) for c in rest])
    rows = records.select(*_PART, F.expr(f"offset div {block}").alias("block"), "offset", F.lit(None).cast(marks.schema["mark"].dataType).alias("mark"), *rest)
    so_far = Window.partitionBy(*_PART, "block").orderBy("offset", F.col("mark").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.unionByName(marks).withColumn("read", F.last("mark", ignorenulls=True).over(so_far))
    return found.filter("mark is null and offset < read.end_offset").select(F.col("read.batch_id").alias("batch_id"), *_PART, "offset", *rest)


def trigger_counts(records: DataFrame, triggers: DataFrame, window: str = config.WINDOW_DURATION, ahead: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(counts, ranges): records per trigger, partition and event-time window, and ``trigger_ranges``.

    Records that the counting streams reject have a null window.  ``top`` is the
    greatest event time of the group with the lowest offset that has it.  With
    ``ahead`` the counts are also split by ``is_ahead``: whether the event's time
    lies more than that after the record was appended.
    """
    parsed = parse_contract(records, ["timestamp"] if ahead else None, fields=["event_time", "schema_version", "wiki"], text_only=True)
    event_ts = F.when(version_ok() & wiki_ok(), parse_event_time(F.col("event_time")))
    # Windowing drops rows without a time, so rejected records get a stand-in first and lose its window again.
    flag = {"is_ahead": F.coalesce(F.col("event_ts") > F.col("timestamp") + F.expr(f"interval {ahead}"), F.lit(False))} if ahead else {}
    events = parsed.withColumn("event_ts", event_ts).select(*_PART, "offset", "event_ts", *(c.alias(k) for k, c in flag.items())).withColumn("at", F.coalesce("event_ts", F.timestamp_seconds(F.lit(0))))
    known = {c: F.when(F.col("event_ts").isNotNull(), F.col(c)) for c in ("window_start", "window_end")}
    events = tumbling_window(events, window, "at").withColumns(known).drop("at")
    ranges = trigger_ranges(triggers, records.groupBy(*_PART).agg(F.min("offset").alias("first_offset")))
    top = F.expr(f"cast(unix_millis(event_ts) + {_YEAR_ONE_MILLIS} as decimal(38, 0)) * {_OFFSETS} + ({_OFFSETS - 1} - offset)")
    counts = with_trigger(events, ranges).groupBy("batch_id", *_PART, "window_start", "window_end", *flag).agg(
        F.count("*").alias("n"), F.max(top.cast("decimal(38,0)")).alias("top"))
    return counts, ranges


def watermarks(counts: DataFrame, triggers: DataFrame, delay: str = config.WATERMARK_DELAY) -> DataFrame:
    """Per trigger its watermark, the greatest event time of all earlier triggers less ``delay``, and the record that set it.

    Of several records with that time the one of the lowest partition, then offset, counts.
    Before any accepted event all three are null.
    """
    latest = F.struct(F.expr(f"cast(top div {_OFFSETS} as long) - {_YEAR_ONE_MILLIS}").alias("millis"), (-F.col("partition")).alias("p"),
                      F.expr(f"-cast({_OFFSETS - 1} - top % {_OFFSETS} as long)").alias("o"))
    per_trigger = (counts.filter("top is not null").groupBy("batch_id").agg(F.max(latest).alias("latest"))
                   .join(triggers.select("batch_id").distinct(), "batch_id", "right").withColumn("stretch", F.expr(f"batch_id div {TOGETHER}")))
    earlier = (Window.unboundedPreceding, -1)
    carried = per_trigger.groupBy("stretch").agg(F.max("latest").alias("latest")).select(
        "stretch", F.max("latest").over(Window.orderBy("stretch").rowsBetween(*earlier)).alias("carried"))  # one row per TOGETHER triggers
    within = F.max("latest").over(Window.partitionBy("stretch").orderBy("batch_id").rowsBetween(*earlier))
    known = per_trigger.withColumn("within", within).join(carried, "stretch").withColumn("set_by", F.greatest("within", "carried"))
    return known.select("batch_id", (F.timestamp_millis("set_by.millis") - F.expr(f"interval {delay}")).alias("watermark"),
                        (-F.col("set_by.p")).alias("watermark_partition"), (-F.col("set_by.o")).alias("watermark_offset"))


def late_events_by_window(records: DataFrame, triggers: DataFrame, window: str = config.WINDOW_DURATION, delay: str = config.WATERMARK_DELAY) -> DataFrame:
    """Per window and watermark: how many accepted events were dropped because that watermark had closed the window."""
    counts, _ = trigger_counts(records, triggers, window)
    late = counts.filter("window_end is not null").join(watermarks(counts, triggers, delay), "batch_id").filter("window_end <= watermark")
    return late.groupBy("window_start", "window_end", "watermark").agg(F.sum("n").alias("late_edit_count"))


def stream_progress(records: DataFrame, triggers: DataFrame, window: str = config.WINDOW_DURATION, delay: str = config.WATERMARK_DELAY) -> DataFrame:
    """One row per trigger: what it read, lost, accepted and dropped as late, its watermark and the record that set it.

    ``lost_count`` counts offsets in the trigger's range that no record has, as
    when the topic forgot them before they were read.
    """
    counts, ranges = trigger_counts(records, triggers, window)
    marks = watermarks(counts, triggers, delay)
    accepted = F.when(F.col("window_end").isNotNull(), F.col("n")).otherwise(0)
    read = counts.join(marks.select("batch_id", "watermark"), "batch_id").groupBy("batch_id").agg(
        F.sum("n").alias("read_count"), F.sum(accepted).alias("accepted_count"),
        F.sum(F.when(F.col("window_end") <= F.col("watermark"), F.col("n")).otherwise(0)).alias("late_count"))
    spans = ranges.groupBy("batch_id").agg(F.sum(F.col("end_offset") - F.col("start_offset")).alias("offsets"))
    out = marks.join(read, "batch_id", "left").join(spans, "batch_id", "left").fillna(0, ["read_count", "accepted_count", "late_count", "offsets"])
    return out.select("batch_id", "read_count", (F.col("offsets") - F.col("read_count")).alias("lost_count"), "accepted_count",
                      "watermark", "watermark_partition", "watermark_offset", "late_count")


def watermark_delays(counts: DataFrame, triggers: DataFrame, minutes: list[int]) -> DataFrame:
    """What a stream with these triggers would have dropped under each watermark delay of ``minutes``.

    ``counts`` comes from ``trigger_counts``.  Returns delay_minutes, accepted_count,
    late_edit_count and late_window_count (windows that miss events), also for
    delays that drop nothing.  An event is late under every delay up to the time by which
    its window's end lies behind the stream's greatest event time, so one pass serves all delays.
    """
    delays = F.array(*map(F.lit, sorted(set(minutes))))
    known = counts.filter("window_end is not null").join(watermarks(counts, triggers, "0 minutes").select("batch_id", "watermark"), "batch_id")
    behind = F.floor((F.unix_micros("watermark") - F.unix_micros("window_end")) / F.lit(60_000_000))
    lost = known.select("window_start", "n", behind.alias("behind")).groupBy("window_start", "behind").agg(F.sum("n").alias("n"))
    lost = lost.select("window_start", "n", F.explode(F.filter(delays, lambda d: d <= F.col("behind"))).alias("delay_minutes"))
    lost = lost.groupBy("delay_minutes", "window_start").agg(F.sum("n").alias("n")).groupBy("delay_minutes").agg(
        F.sum("n").alias("late_edit_count"), F.count("*").alias("late_window_count"))
    accepted = counts.agg(F.coalesce(F.sum(F.when(F.col("window_end").isNotNull(), F.col("n"))), F.lit(0)).alias("accepted_count"))
    return (accepted.select(F.explode(delays).alias("delay_minutes"), "accepted_count").join(lost, "delay_minutes", "left")
            .fillna(0, ["late_edit_count", "late_window_count"]))
