"""Streaming behaviour: revisions, late data, restart, replay, empty batches.

Topic records are built here from made-up contract messages, one file per
micro-batch, with increasing modification times.
"""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from changefeed.operators.contract import accepted_events
from changefeed.operators.enrich import enrich_lookup
from changefeed.operators.metrics import counts_by_project_family, counts_by_wiki, throughput_by_window
from changefeed.schemas import TOPIC_RECORD_SCHEMA
from changefeed.sources.sinks import append_revision_batch
from changefeed.sources.tables import lookup_scan, read_table, table_path
from changefeed.streaming.counting import latest_revisions, read_revisions
from changefeed.streaming.jobs import run_metric, run_streams
from tests.compare import multiset

# Event times (minutes after 12:00) of each micro-batch, as in the classic
# watermark trace: a 5-minute window and a 10-minute delay.
BATCHES = [["01:00", "02:00", "06:00"], ["03:00", "22:00"], ["04:00"], ["04:30", "09:59", "10:30"]]


def message(event_time: str, wiki: str = "a.example", bot: bool = False) -> bytes:
    return json.dumps({"event_time": event_time, "ingest_time": event_time, "source": "test",
                       "schema_version": "1.0", "wiki": wiki, "title": "t", "namespace_id": 0,
                       "event_type": "edit", "user": "u", "bot": bot, "minor": False, "comment": None,
                       "meta_uri": None}).encode()


def write_batch(spark, folder, i, times):
    rows = []
    for j, mmss in enumerate(times):
        et = f"2026-03-02T12:{mmss}.000Z"
        rows.append((b"a.example", message(et, bot=j % 2 == 0), "t", 0, i * 100 + j,
                     datetime(2026, 3, 2, 13, tzinfo=timezone.utc), 0))
    out = f"{folder}/batch-{i}"
    spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1).write.parquet(out)
    for name in os.listdir(out):
        os.utime(os.path.join(out, name), (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
        if name.endswith(".parquet"):
            os.rename(os.path.join(out, name), os.path.join(folder, f"b{i}-{name}"))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="changefeed-stream-")


def revisions_by_batch(spark, tables):
    rows = read_revisions(spark, tables, "throughput").collect()
    out = {}
    for r in rows:
        out.setdefault(r.batch_id, {})[r.window_start.strftime("%H:%M")] = r.edit_count
    return out


@pytest.mark.parametrize("rocksdb", [False, True])
def test_late_data_trace(spark, scratch, rocksdb):
    topic = f"{scratch}/topic"
    for i, times in enumerate(BATCHES):
        write_batch(spark, topic, i, times)
    tables = run_streams(spark, topic, None, f"{scratch}/run", metrics=["throughput"], file_glob="b*.parquet",
                         name_prefix=f"trace{int(rocksdb)}", rocksdb=rocksdb, state_partitions=3)
    assert revisions_by_batch(spark, tables) == {
        0: {"12:00": 2, "12:05": 1},
        1: {"12:00": 3, "12:20": 1},
        2: {"12:00": 4},
        3: {"12:10": 1},
    }


def test_restart_resumes_counts(spark, scratch):
    topic = f"{scratch}/topic"
    for i in (0, 1):
        write_batch(spark, topic, i, BATCHES[i])
    run_streams(spark, topic, None, f"{scratch}/run", metrics=["throughput"], file_glob="b*.parquet",
                name_prefix="restart1")
    for i in (2, 3):
        write_batch(spark, topic, i, BATCHES[i])
    tables = run_streams(spark, topic, None, f"{scratch}/run", metrics=["throughput"], file_glob="b*.parquet",
                         name_prefix="restart2")
    revs = read_revisions(spark, tables, "throughput")
    assert revs.groupBy("run_id", "batch_id", "window_start").count().where("count > 1").count() == 0
    assert revisions_by_batch(spark, tables) == {
        0: {"12:00": 2, "12:05": 1},
        1: {"12:00": 3, "12:20": 1},
        2: {"12:00": 4},
        3: {"12:10": 1},
    }
    latest = {r.window_start.strftime("%H:%M"): r.edit_count for r in latest_revisions(spark, tables, "throughput").collect()}
    assert latest == {"12:00": 4, "12:05": 1, "12:10": 1, "12:20": 1}


def test_a_retried_batch_leaves_the_same_rows(spark, scratch):
    topic = f"{scratch}/topic"
    for i in (0, 1):
        write_batch(spark, topic, i, BATCHES[i])
    options = {"metrics": ["throughput"], "file_glob": "b*.parquet"}
    tables = run_streams(spark, topic, None, f"{scratch}/run", name_prefix="retry1", **options)
    before = sorted(map(tuple, read_revisions(spark, tables, "throughput").collect()))
    # Without its commit the last batch counts as failed after the write and runs again.
    commits = f"{scratch}/run/checkpoints/throughput/commits"
    for name in ("1", ".1.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.unlink(f"{commits}/{name}")
    run_streams(spark, topic, None, f"{scratch}/run", name_prefix="retry2", **options)
    assert os.path.exists(f"{commits}/1")
    assert sorted(map(tuple, read_revisions(spark, tables, "throughput").collect())) == before


def test_the_newest_batch_wins_over_a_later_clock(spark, scratch):
    rows = "timestamp'2026-03-02 12:00:00' window_start, timestamp'2026-03-02 12:05:00' window_end, {} edit_count, 0L bot_edit_count"
    for batch, count, minute in ((3, "5L", 9), (4, "8L", 2)):
        append_revision_batch(spark.sql("select " + rows.format(count)), f"{scratch}/throughput", "run", batch,
                              written_at=datetime(2026, 3, 2, 12, minute, tzinfo=timezone.utc))
    assert [r.edit_count for r in latest_revisions(spark, scratch, "throughput").collect()] == [8]


def test_replayed_batch_is_stored_once_and_empty_batch_writes_nothing(spark, scratch):
    path = f"{scratch}/table"
    rows = spark.createDataFrame([(datetime(2026, 3, 2, 12, tzinfo=timezone.utc), 5)], "window_start timestamp, edit_count long")
    stamp = datetime(2026, 3, 2, 12, 1, tzinfo=timezone.utc)
    assert append_revision_batch(rows, path, "run", 7, written_at=stamp) == 1
    assert append_revision_batch(rows, path, "run", 7, written_at=stamp) == 1
    assert spark.read.parquet(path).count() == 1
    assert append_revision_batch(rows.limit(0), path, "run", 8) == 0
    assert not os.path.exists(f"{path}/run_id=run/batch_id=8")


def _batch_vs_stream(spark, d, metric, batch_df):
    tables = run_metric(spark, d, metric)
    got = latest_revisions(spark, tables, metric)
    cols = [c for c in batch_df.columns]
    assert multiset(got.select(*cols).collect()) == multiset(batch_df.collect())


def test_one_trigger_stream_equals_batch(spark, sf001):
    acc = accepted_events(read_table(spark, sf001, "topic_records"))
    lookup = lookup_scan(spark, table_path(sf001, "wiki_lookup"))
    _batch_vs_stream(spark, sf001, "throughput", throughput_by_window(acc))
    _batch_vs_stream(spark, sf001, "by_wiki", counts_by_wiki(acc))
    _batch_vs_stream(spark, sf001, "by_project_family", counts_by_project_family(enrich_lookup(acc, lookup)))


def test_counts_add_up_per_window(spark, sf001):
    acc = accepted_events(read_table(spark, sf001, "topic_records"))
    lookup = lookup_scan(spark, table_path(sf001, "wiki_lookup"))
    thr = throughput_by_window(acc)
    for part in (counts_by_wiki(acc), counts_by_project_family(enrich_lookup(acc, lookup))):
        sums = part.groupBy("window_start").agg(F.sum("edit_count").alias("s"))
        assert thr.join(sums, "window_start").where("s != edit_count").count() == 0
    assert thr.where("bot_edit_count > edit_count").count() == 0
    assert enrich_lookup(acc, lookup).count() == acc.count()


def test_publisher_stream_equals_batch(spark, sf001, scratch):
    from changefeed.plans import feed_jobs
    from changefeed.operators.contract import parse_contract
    from changefeed.schemas import CONTRACT_FIELDS
    from changefeed.streaming.publisher import feed_line_stream, start_publisher

    lines = feed_line_stream(spark, sf001, file_glob="feed_lines.parquet")
    q = start_publisher(lines, f"{scratch}/ckpt", path=f"{scratch}/topic", trigger={"availableNow": True},
                        clock="2026-04-01T00:00:00Z", query_name="pub_test")
    q.awaitTermination()
    streamed = parse_contract(spark.read.parquet(f"{scratch}/topic")).select("offset", *CONTRACT_FIELDS)
    batch = feed_jobs.normalize_events(spark, sf001).withColumnRenamed("line_id", "offset")
    assert multiset(streamed.collect()) == multiset(batch.select("offset", *CONTRACT_FIELDS).collect())


def test_quarantine_stream_equals_batch_rejects(spark, sf001, scratch):
    from changefeed.operators.contract import rejected_messages
    from changefeed.sources.topic import topic_stream
    from changefeed.streaming.counting import run_to_end, start_counting_streams

    records = topic_stream(spark, path=sf001, file_glob="topic_records.parquet")
    queries = start_counting_streams(records, None, f"{scratch}/tables", f"{scratch}/ckpt",
                                     trigger={"availableNow": True}, metrics=["throughput"],
                                     name_prefix="quarantine_test", quarantine_path=f"{scratch}/quarantine")
    run_to_end(queries)
    got = spark.read.parquet(f"{scratch}/quarantine").select("topic", "partition", "offset", "reason")
    want = rejected_messages(read_table(spark, sf001, "topic_records"))
    assert multiset(got.collect()) == multiset(want.collect())


def test_counting_from_the_event_log_equals_counting_from_the_topic(spark, sf001, scratch):
    from changefeed.sources.topic import topic_stream
    from changefeed.streaming.counting import run_to_end, start_counting_streams
    from changefeed.streaming.event_log import event_log_stream, read_event_log, start_event_log

    records = topic_stream(spark, path=sf001, file_glob="topic_records.parquet")
    q = start_event_log(records, f"{scratch}/log", f"{scratch}/ckpt/log", trigger={"availableNow": True},
                        query_name="event_log_test")
    q.awaitTermination()
    acc = accepted_events(read_table(spark, sf001, "topic_records"))
    assert read_event_log(spark, f"{scratch}/log").count() == acc.count()
    lookup = lookup_scan(spark, table_path(sf001, "wiki_lookup"))
    queries = start_counting_streams(event_log_stream(spark, f"{scratch}/log"), lookup, f"{scratch}/tables",
                                     f"{scratch}/ckpt", trigger={"availableNow": True}, name_prefix="from_log",
                                     parsed=True)
    run_to_end(queries)
    got = latest_revisions(spark, f"{scratch}/tables", "by_project_family")
    want = counts_by_project_family(enrich_lookup(acc, lookup))
    assert multiset(got.collect()) == multiset(want.collect())
    thr = latest_revisions(spark, f"{scratch}/tables", "throughput")
    assert multiset(thr.collect()) == multiset(throughput_by_window(acc).collect())


def test_a_failing_query_stops_the_others(spark, scratch):
    from pyspark.sql import functions as F
    from changefeed.streaming.counting import await_first

    topic = f"{scratch}/topic"
    write_batch(spark, topic, 0, BATCHES[0])
    ok = (spark.readStream.format("rate").option("rowsPerSecond", 1).load().writeStream.format("noop")
          .queryName("keeps_running").option("checkpointLocation", f"{scratch}/c1").start())
    bad_stream = spark.readStream.schema(TOPIC_RECORD_SCHEMA).option("pathGlobFilter", "b*.parquet").parquet(topic)
    bad = (bad_stream.select(F.raise_error(F.lit("boom")).alias("x")).writeStream.format("noop")
           .queryName("fails").option("checkpointLocation", f"{scratch}/c2").start())
    with pytest.raises(Exception):
        await_first({"ok": ok, "bad": bad})
    assert not ok.isActive


def test_batch_preview_is_shown_per_written_batch(spark, scratch, capsys):
    from changefeed.streaming.counting import RevisionWriter

    rows = spark.createDataFrame(
        [(datetime(2026, 3, 2, 12, 0, tzinfo=timezone.utc), "a.example", 3),
         (datetime(2026, 3, 2, 12, 5, tzinfo=timezone.utc), "b.example", 1),
         (datetime(2026, 3, 2, 12, 5, tzinfo=timezone.utc), "c.example", 7)],
        "window_start timestamp, wiki string, edit_count long")
    writer = RevisionWriter(f"{scratch}/by_wiki", "run", preview_rows=2, preview_order=["window_start", "edit_count"])
    writer(rows, 0)
    shown = capsys.readouterr().out
    assert shown.index("c.example") < shown.index("b.example") and "a.example" not in shown
    writer(rows.limit(0), 1)
    assert capsys.readouterr().out == ""
