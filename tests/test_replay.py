"""Replays of a stored topic: restarts, lateness, checkpoints, and the log of timed triggers."""

from __future__ import annotations

import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from changefeed.operators.contract import accepted_events
from changefeed.operators.metrics import counts_by_wiki
from changefeed.session import work_dir
from changefeed.sources.tables import lookup_scan, read_table, table_path
from changefeed.sources.topic import topic_stream
from changefeed.streaming import replay
from changefeed.streaming.counting import start_counting_streams
from changefeed.streaming.trigger_log import TriggerLog, read_trigger_log, trigger_rows
from tests.compare import multiset
from tests.test_streaming import BATCHES, write_batch


def test_restarts_equal_an_uninterrupted_run(spark, sf001):
    records, lookup = read_table(spark, sf001, "topic_records"), lookup_scan(spark, table_path(sf001, "wiki_lookup"))
    restarted = replay.three_streams_restart(spark, sf001).cache()
    once = replay.all_metrics(spark, replay.replay(spark, records, lookup, work_dir(spark, "once")))
    assert multiset(restarted.collect()) == multiset(once.collect())
    sums = restarted.groupBy("window_start").pivot("metric", ["throughput", "wiki", "family"]).agg(F.sum("edit_count"))
    assert sums.count() > 100 and sums.where("throughput <=> wiki and throughput <=> family").count() == sums.count()
    restarted.unpersist()


def test_late_data_only_removes(spark, sf001):
    df = replay.watermark_late_data(spark, sf001).cache()
    assert df.where("late_dropped < 0 or streamed_count > accepted_count").count() == 0
    assert df.agg(F.sum("late_dropped")).first()[0] > 0


def test_revisions_rise_from_trigger_to_trigger(spark, sf001):
    df = replay.update_mode_revisions(spark, sf001).cache()
    before = F.lag("edit_count").over(Window.partitionBy("window_start").orderBy("batch_id"))
    assert df.withColumn("before", before).where("edit_count <= before").count() == 0
    assert df.groupBy("batch_id", "window_start").count().where("count > 1").count() == 0
    assert df.select("batch_id").distinct().count() > replay.SPANS // 2


def test_checkpoints_hold_what_was_written(spark, sf001):
    rows = replay.checkpoint_state_audit(spark, sf001).collect()
    events = accepted_events(read_table(spark, sf001, "topic_records"))
    closed = events.agg(F.max("event_ts") - F.expr("interval 10 minutes")).first()[0]
    held = counts_by_wiki(events).where(F.col("window_end") > F.lit(closed)).collect()
    assert {(r.window_start, r.key, r.state_count, r.written_count) for r in rows if r.metric == "wiki"} == {(r.window_start, r.wiki, r.edit_count, r.edit_count) for r in held}
    assert {r.metric for r in rows} == {"throughput", "wiki", "family"} and all(r.state_count == r.written_count for r in rows)


def test_empty_topic(spark, sf001):
    none = read_table(spark, sf001, "topic_records").limit(0)
    assert replay.all_metrics(spark, replay.replay(spark, none, None, work_dir(spark, "none"))).count() == 0


def test_timed_triggers_are_logged(spark, tmp_path):
    for i, times in enumerate(BATCHES):
        write_batch(spark, f"{tmp_path}/topic", i, times)
    log = TriggerLog(spark, f"{tmp_path}/log")
    spark.streams.addListener(log)
    try:
        records = topic_stream(spark, path=f"{tmp_path}/topic", file_glob="b*.parquet", max_per_trigger=1)
        queries = start_counting_streams(records, None, f"{tmp_path}/tables", f"{tmp_path}/checkpoints", metrics=["throughput"], name_prefix="timed", trigger={"processingTime": "2 seconds"})
        end = time.time() + 60
        while read_trigger_log(spark, f"{tmp_path}/log").count() < len(BATCHES) and time.time() < end:
            time.sleep(0.5)
        queries["throughput"].stop()
    finally:
        spark.streams.removeListener(log)
    rows = read_trigger_log(spark, f"{tmp_path}/log").orderBy("batch_id").collect()
    assert [(r.query, r.batch_id, r.end_offset, r.read_count) for r in rows] == [("timed_throughput", i, i, len(b)) for i, b in enumerate(BATCHES)]
    assert [r.watermark.strftime("%H:%M") for r in rows] == ["00:00", "11:56", "12:12", "12:12"]
    # A trigger starts on a multiple of the interval, or at once if the one before ran longer than that.
    assert min(r.triggered_at.timestamp() % 2 for r in rows[1:]) < 0.3


def test_kafka_offsets_give_a_row_per_partition():
    report = {"name": "q", "batchId": 3, "timestamp": "2026-03-02T12:00:00.000Z", "numInputRows": 9, "sources": [{"endOffset": '{"t": {"0": 5, "1": 7}}'}]}
    assert [(r["topic"], r["partition"], r["end_offset"]) for r in trigger_rows(report)] == [("t", 0, 5), ("t", 1, 7)]
