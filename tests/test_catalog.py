"""Catalog tables: idempotent creation, batch replacement, replay report."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import functions as F

from changefeed.operators import revisions as rev
from changefeed.plans import serving_jobs
from changefeed.schemas import THROUGHPUT_SCHEMA
from changefeed.session import work_dir
from changefeed.sources import catalog

T0 = datetime(2026, 3, 2, 12, 0, tzinfo=timezone.utc)


def test_create_twice_and_replace_a_batch(spark):
    db = "cf_test_" + uuid.uuid4().hex[:8]
    root = work_dir(spark, "catalog_test")
    first = catalog.create_tables(spark, db, root).collect()
    again = catalog.create_tables(spark, db, root).collect()
    assert sorted(first) == sorted(again)
    assert {r.table_name for r in first} == {"throughput", "by_wiki", "by_project_family"}
    assert {r.column_name for r in first if r.is_partition} == {"run_id", "batch_id"}
    rows = spark.createDataFrame([(T0, T0, 5, 1)], "window_start timestamp, window_end timestamp, edit_count long, bot_edit_count long")
    catalog.append_batch(rows, db, "throughput", "run", 1, written_at=T0)
    catalog.append_batch(rows, db, "throughput", "run", 1, written_at=T0)
    catalog.append_batch(rows, db, "throughput", "run", 2, written_at=T0)
    counts = {r.table_name: (r.row_count, r.batch_count) for r in catalog.table_counts(spark, db).collect()}
    assert counts["throughput"] == (2, 2)


def test_many_batches_are_written_by_several_tasks(spark):
    db = "cf_test_" + uuid.uuid4().hex[:8]
    catalog.create_tables(spark, db, work_dir(spark, "catalog_test"))
    rows = spark.range(40).select(F.lit(T0).alias("window_start"), F.lit(T0).alias("window_end"), F.col("id").alias("edit_count"),
                                  F.lit(0).alias("bot_edit_count"), F.col("id").alias("batch_id"))
    catalog.append_batch(rows, db, "throughput", "run", written_at=T0)
    written = spark.table(f"{db}.throughput").select("batch_id", F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).alias("task")).collect()
    assert sorted(r.batch_id for r in written) == list(range(40))
    assert len({r.task for r in written}) > 1


def test_replay_report(spark, sf001):
    got = {r.table_name: r for r in serving_jobs.create_tables(spark, sf001).collect()}
    snap = serving_jobs.snapshot_append(spark, sf001)
    assert got["throughput"].row_count == snap.count()
    assert got["throughput"].batch_count == snap.select("batch_id").distinct().count()


def test_prefer_newer_window(spark):
    t = spark.createDataFrame([(T0, T0, 10, 1, T0), (T0.replace(minute=5), T0, 3, 0, T0)], THROUGHPUT_SCHEMA)
    assert rev.latest_throughput_row(t).first().edit_count == 10
    assert rev.latest_throughput_row(t, prefer_newer_window=True).first().edit_count == 3
    empty = t.limit(0)
    s = rev.dashboard_summary(t, empty.select("window_start", "window_end", t.edit_count.alias("x")).limit(0)
                              .selectExpr("window_start", "window_end", "'w' as wiki", "x as edit_count",
                                          "window_start as batch_written_at"),
                              empty.selectExpr("window_start", "window_end", "'f' as project_family", "edit_count",
                                               "batch_written_at"), prefer_newer_window=True).first()
    assert s.latest_edit_count == 3
