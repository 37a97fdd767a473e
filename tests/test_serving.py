"""Serving from revision logs, checked on built rows and against brute force."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from changefeed.operators import analytics, revisions as rev
from changefeed.plans import serving_jobs
from changefeed.schemas import BY_FAMILY_SCHEMA, BY_WIKI_SCHEMA, THROUGHPUT_SCHEMA

T0 = datetime(2026, 3, 2, 12, 0, tzinfo=timezone.utc)


def ts(minutes: float) -> datetime:
    return T0 + timedelta(minutes=minutes)


def rows_of(path):
    return pq.read_table(path).to_pylist()


def test_summary_of_empty_tables(spark):
    t = spark.createDataFrame([], THROUGHPUT_SCHEMA)
    w = spark.createDataFrame([], BY_WIKI_SCHEMA)
    f = spark.createDataFrame([], BY_FAMILY_SCHEMA)
    got = rev.dashboard_summary(t, w, f).collect()
    assert len(got) == 1
    r = got[0].asDict()
    assert r["latest_edit_count"] == 0 and r["latest_bot_percentage"] == 0.0 and r["top_wiki_edit_count"] == 0
    assert r["latest_window_start"] is None and r["top_wiki"] is None and r["latest_batch_written_at"] is None


def test_latest_row_prefers_earliest_window_of_newest_batch(spark):
    t = spark.createDataFrame([
        (ts(0), ts(5), 10, 1, ts(7)), (ts(5), ts(10), 3, 0, ts(7)), (ts(-5), ts(0), 50, 5, ts(6)),
    ], THROUGHPUT_SCHEMA)
    r = rev.latest_throughput_row(t).collect()
    assert len(r) == 1 and r[0].window_start == ts(0).replace(tzinfo=None)
    w = spark.createDataFrame([(ts(0), ts(5), "b", 4, ts(6)), (ts(0), ts(5), "a", 2, ts(8))], BY_WIKI_SCHEMA)
    f = spark.createDataFrame([], BY_FAMILY_SCHEMA)
    s = rev.dashboard_summary(t, w, f).collect()[0]
    assert (s.latest_edit_count, s.latest_bot_edit_count, s.latest_human_edit_count, s.latest_bot_percentage) == (10, 1, 9, 10.0)
    assert (s.top_wiki, s.top_wiki_edit_count) == ("a", 2)


def test_summary_without_throughput_takes_write_time_of_top_wiki(spark):
    t = spark.createDataFrame([], THROUGHPUT_SCHEMA)
    w = spark.createDataFrame([(ts(0), ts(5), "b", 4, ts(6))], BY_WIKI_SCHEMA)
    f = spark.createDataFrame([(ts(0), ts(5), "Fam", 9, ts(6))], BY_FAMILY_SCHEMA)
    s = rev.dashboard_summary(t, w, f).collect()[0]
    assert s.latest_batch_written_at == ts(6).replace(tzinfo=None)
    assert (s.top_project_family, s.top_project_family_edit_count, s.latest_edit_count) == ("Fam", 9, 0)


def _newest(rows):
    newest = max(r["batch_written_at"] for r in rows)
    return [r for r in rows if r["batch_written_at"] == newest]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_summary_matches_brute_force(spark, which):
    from tests.conftest import data_dir

    d = data_dir(which)
    t, w, f = (rows_of(os.path.join(d, f"{n}.parquet")) for n in serving_jobs.REVISION_TABLE_NAMES)
    latest = max(t, key=lambda r: (r["batch_written_at"], -r["window_start"].timestamp(), r["edit_count"]))
    top_w = max(_newest(w), key=lambda r: r["edit_count"])
    top_f = max(_newest(f), key=lambda r: r["edit_count"])
    s = serving_jobs.dashboard_summary(spark, d).collect()[0]
    assert s.latest_edit_count == latest["edit_count"] and s.latest_bot_edit_count == latest["bot_edit_count"]
    assert s.latest_window_start.replace(tzinfo=timezone.utc) == latest["window_start"]
    assert s.top_wiki_edit_count == top_w["edit_count"] and s.top_project_family_edit_count == top_f["edit_count"]
    assert s.top_wiki in {r["wiki"] for r in _newest(w) if r["edit_count"] == top_w["edit_count"]}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_top_slices_match_brute_force(spark, which):
    from tests.conftest import data_dir

    d = data_dir(which)
    t, w, f = (rows_of(os.path.join(d, f"{n}.parquet")) for n in serving_jobs.REVISION_TABLE_NAMES)
    got = serving_jobs.latest_throughput(spark, d).orderBy("position").collect()
    want = sorted(t, key=lambda r: r["batch_written_at"], reverse=True)[:100]
    assert [r.position for r in got] == list(range(1, len(want) + 1))
    assert [r.batch_written_at.replace(tzinfo=timezone.utc) for r in got] == [r["batch_written_at"] for r in want]

    got = serving_jobs.latest_by_wiki(spark, d).collect()
    def keyf(r):
        return r["batch_written_at"], r["edit_count"]

    want = sorted(w, key=keyf, reverse=True)[:25]
    assert Counter((r.batch_written_at.replace(tzinfo=timezone.utc), r.edit_count) for r in got) == Counter(map(keyf, want))

    got = serving_jobs.top_wikis_newest_batch(spark, d).orderBy("rank").collect()
    want = sorted(_newest(w), key=lambda r: r["edit_count"], reverse=True)[:15]
    assert [r.edit_count for r in got] == [r["edit_count"] for r in want]
    got = serving_jobs.top_families_newest_batch(spark, d).orderBy("rank").collect()
    want = sorted(_newest(f), key=lambda r: r["edit_count"], reverse=True)[:12]
    assert [r.edit_count for r in got] == [r["edit_count"] for r in want]

    got = serving_jobs.recent_windows(spark, d).collect()
    want = sorted(t, key=lambda r: r["window_start"], reverse=True)[:48]
    assert Counter(r.window_start.replace(tzinfo=timezone.utc) for r in got) == Counter(r["window_start"] for r in want)


def test_series_order(spark, sf001):
    got = serving_jobs.throughput_series(spark, sf001).orderBy("position").collect()
    keys = [(r.window_start, -r.batch_written_at.timestamp()) for r in got]
    assert keys == sorted(keys)


def _series_rows(spark, counts):
    return spark.createDataFrame([(ts(5 * i), ts(5 * i + 5), c) for i, c in counts],
                                 "window_start timestamp, window_end timestamp, edit_count long")


def test_moving_average_brute_force(spark):
    counts = [(0, 10), (1, 20), (3, 40), (20, 5)]
    got = {r.window_start: (r.moving_avg, r.windows_with_events)
           for r in analytics.throughput_moving_average(_series_rows(spark, counts), lookback=3).collect()}
    by_i = dict(counts)
    for i, _ in counts:
        span = [by_i.get(j, 0) for j in range(i - 2, i + 1)]
        present = sum(1 for j in range(i - 2, i + 1) if j in by_i)
        assert got[ts(5 * i).replace(tzinfo=None)] == (sum(span) / present, present)


def test_spike_flags(spark):
    counts = [(i, 100 + (i % 3)) for i in range(24)] + [(24, 900), (25, 101)]
    got = {r.window_start: r.is_spike for r in analytics.traffic_spike_flags(_series_rows(spark, counts)).collect()}
    assert got[ts(5 * 24).replace(tzinfo=None)] is True
    assert [k for k, v in got.items() if v] == [ts(5 * 24).replace(tzinfo=None)]


def test_throughput_export_breaks_write_time_ties_by_newer_window(spark):
    t = spark.createDataFrame([(ts(0), ts(5), 50, 1, ts(7)), (ts(5), ts(10), 3, 0, ts(7)),
                               (ts(-5), ts(0), 9, 0, ts(6))], THROUGHPUT_SCHEMA)
    got = [(r.position, r.edit_count) for r in rev.latest_throughput(t, 2).orderBy("position").collect()]
    assert got == [(1, 3), (2, 50)]
