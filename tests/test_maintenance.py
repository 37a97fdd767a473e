"""Compaction and backfill: nothing lost, atomic publication, pruned reads, sums that agree."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from changefeed.operators import compaction, revisions
from changefeed.operators.backfill import backfill
from changefeed.plans import feed_jobs, maintenance_jobs, serving_jobs
from changefeed.schemas import BY_WIKI_SCHEMA, THROUGHPUT_SCHEMA
from changefeed.sources.tables import lookup_scan, read_table, table_path
from changefeed.sources.versions import newest_version
from changefeed.streaming.counting import latest_revisions
from tests.compare import assert_matches_sql, multiset
from tests.conftest import data_dir


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_rows_per_day(spark, which):
    assert_matches_sql(maintenance_jobs.compact_revision_tables(spark, data_dir(which)), data_dir(which), maintenance_jobs.COMPACT_REVISION_TABLES_SQL)


def test_compaction_keeps_current_values_and_is_idempotent(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "wiki_revisions")
    first = compaction.compact_tables(spark, {"w": log}, f"{tmp_path}/r").collect()
    once = compaction.read_compacted(spark, f"{tmp_path}/r", "w", BY_WIKI_SCHEMA)
    assert multiset(revisions.current_wiki_counts(once).collect()) == multiset(revisions.current_wiki_counts(log).collect())
    assert sum(r.row_count for r in first) == log.count() and any(r.row_count > r.kept_count for r in first)
    again = compaction.compact_tables(spark, {"w": once}, f"{tmp_path}/r").collect()
    assert {(r.day, r.kept_count, r.kept_count) for r in first} == {(r.day, r.row_count, r.kept_count) for r in again}
    files = [f for _, _, names in os.walk(f"{newest_version(spark, f'{tmp_path}/r')}/w".removeprefix("file:")) for f in names if f.endswith(".parquet")]
    assert len(files) <= 2 * len(again)


def test_failed_compaction_leaves_the_old_tables(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "throughput_revisions")
    compaction.compact_tables(spark, {"a": log, "b": log}, f"{tmp_path}/r")
    before = newest_version(spark, f"{tmp_path}/r")
    broken = log.withColumn("edit_count", F.raise_error(F.lit("made to fail")).cast("long"))
    with pytest.raises(Exception):
        compaction.compact_tables(spark, {"a": log.limit(1), "b": broken}, f"{tmp_path}/r")
    assert newest_version(spark, f"{tmp_path}/r") == before and os.listdir(f"{tmp_path}/r") == [os.path.basename(before)]
    assert compaction.read_compacted(spark, f"{tmp_path}/r", "a", THROUGHPUT_SCHEMA).count() == log.distinct().count()


def test_newest_rows_read_only_the_newest_days(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "wiki_revisions").distinct()
    compaction.compact_tables(spark, {"w": log}, f"{tmp_path}/r")
    read = lambda n: compaction.read_compacted(spark, f"{tmp_path}/r", "w", BY_WIKI_SCHEMA, newest_rows=n)
    for n in (1, 25, 3000):
        assert [*map(tuple, revisions.latest_by_key(read(n), "wiki", n).collect())] == [*map(tuple, revisions.latest_by_key(log, "wiki", n).collect())]
    assert multiset(revisions.newest_batch_rows(read(1)).collect()) == multiset(revisions.newest_batch_rows(log).collect())
    assert len(read(25).inputFiles()) >= 1
    assert "PartitionFilters: [isnotnull(day" in read(25)._jdf.queryExecution().toString()
    assert read(25).count() < read(10**9).count() == log.count()


def test_backfill_equals_counts_of_the_normalised_feed(spark, sf001, tmp_path):
    lines, lookup = read_table(spark, sf001, "feed_lines"), lookup_scan(spark, table_path(sf001, "wiki_lookup"))
    counts = backfill(spark, lines, lookup, f"{tmp_path}/t").collect()
    expected = {}
    for r in feed_jobs.normalize_events(spark, sf001).collect():
        try:
            at = datetime.strptime(r.event_time.replace("Z", ".000Z") if "." not in r.event_time else r.event_time, "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=timezone.utc)
        except ValueError:
            continue
        if len(r.event_time) <= 24:
            n = expected.setdefault((int(at.timestamp()) // 300 * 300, r.wiki), [0, 0])
            n[0], n[1] = n[0] + 1, n[1] + r.bot
    assert {(int(r.window_start.replace(tzinfo=timezone.utc).timestamp()), r.wiki): [r.edit_count, r.bot_edit_count] for r in counts} == expected
    backfill(spark, lines, lookup, f"{tmp_path}/t")  # replaces its own batch
    totals = {r.window_start: r.edit_count for r in latest_revisions(spark, f"{tmp_path}/t", "throughput").collect()}
    for metric in ("by_wiki", "by_project_family"):
        rows = latest_revisions(spark, f"{tmp_path}/t", metric).groupBy("window_start").agg(F.sum("edit_count").alias("n")).collect()
        assert {r.window_start: r.n for r in rows} == totals
        assert spark.read.parquet(f"{tmp_path}/t/{metric}").select("batch_written_at").distinct().count() == 1


def test_latest_rows_from_the_compacted_table(spark, sf001):
    got, log = maintenance_jobs.latest_from_compacted(spark, sf001).collect(), read_table(spark, sf001, "wiki_revisions").distinct()
    assert [*map(tuple, got)] == [*map(tuple, revisions.latest_by_key(log, "wiki", 25).collect())]
    assert len(got) == serving_jobs.latest_by_wiki(spark, sf001).count()
