"""Sessions, archive and repaired messages."""

from __future__ import annotations

import json
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from changefeed.operators import archive, repair, sessions
from changefeed.plans import event_jobs
from changefeed.sources.tables import read_table
from tests.compare import assert_matches_sql, multiset
from tests.conftest import data_dir


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(event_jobs.editor_sessions, event_jobs.EDITOR_SESSIONS_SQL), (event_jobs.event_archive, event_jobs.EVENT_ARCHIVE_SQL)])
def test_matches_expected_sql(spark, job, sql, which):
    assert_matches_sql(job(spark, data_dir(which)), data_dir(which), sql)


def test_sessions_end_at_a_pause_of_exactly_the_gap(spark):
    """Made-up events: pauses just under, at and over half an hour, some across the bounds of a span."""
    at = lambda s: datetime(2026, 1, 1, 10, 0, 0).replace(second=s % 60, minute=s // 60 % 60, hour=10 + s // 3600)
    rows = [("a", "x", True, at(s)) for s in (100, 1899, 3699)] + [("a", "y", None, at(5398)), ("b", "x", False, at(0)), ("b", "x", False, at(0)), (None, "x", True, at(1)), ("", "x", True, at(1))]
    got = sessions.editor_sessions(spark.createDataFrame(rows, "user string, wiki string, bot boolean, event_ts timestamp")).collect()
    assert {tuple(r) for r in got} == {("a", at(100), at(1899), 2, 2, 1), ("a", at(3699), at(5398), 2, 1, 2), ("b", at(0), at(0), 2, 0, 1)}


def test_archive_takes_each_event_once(spark, sf001, tmp_path):
    records, path = read_table(spark, sf001, "topic_records"), f"{tmp_path}/archive"
    archive.archive_events(spark, records.filter("partition = 0"), path)
    archive.archive_events(spark, records, path)
    held = archive.read_archive(spark, path)
    before = multiset(held.drop("copy_count").collect())
    assert held.count() == archive.distinct_events(records).count()
    archive.archive_events(spark, records, path)
    assert multiset(archive.read_archive(spark, path).drop("copy_count").collect()) == before
    assert held.filter(F.col("day") != F.to_date("event_ts")).count() == 0


def repaired(text: str) -> str | None:
    """The rules for event times, one after the other."""
    form = re.compile(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,3})?Z", re.ASCII)

    def valid(t):
        try:
            return form.fullmatch(t) and datetime.fromisoformat(t[:19]) is not None
        except ValueError:
            return False
    if valid(text):
        return None
    t = text.strip().replace(" ", "T")
    t = t if t.endswith("Z") else t.split("+")[0] + "Z"
    t = re.sub(r"(\.\d{3})\d+", r"\1", t)
    return t if valid(t) else None


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_repaired_messages_differ_only_in_event_time(spark, which):
    want = []
    for r in read_table(spark, data_dir(which), "topic_records").collect():
        try:
            message = json.loads(bytes(r["value"]).decode(), parse_constant=lambda c: 1 / 0)
        except (ValueError, ZeroDivisionError):
            continue
        if isinstance(message, dict) and str(message.get("schema_version")) == "1.0" and isinstance(message.get("wiki"), str) and message["wiki"] and isinstance(message.get("event_time"), str):
            if new := repaired(message["event_time"]):
                want.append((r["topic"], r["partition"], r["offset"], message["wiki"], new, json.dumps(message | {"event_time": new}, sort_keys=True)))
    got = [(*r[:5], json.dumps(json.loads(r[5]), sort_keys=True)) for r in event_jobs.replay_rejected(spark, data_dir(which)).collect()]
    assert sorted(got) == sorted(want) and (want or which == "odd")


def test_only_the_outermost_event_time_changes(spark):
    """Made-up messages with the key in inner objects, in texts and behind escaped quotes."""
    wrong, right = "2026-01-02 03:04:05.1234567+02:00", "2026-01-02T03:04:05.123Z"
    base = {"schema_version": 1.0, "wiki": "w\"{", "in": [{"event_time": wrong}, "\"event_time\": \"x\"", {"a": {"event_time": wrong}}]}
    messages = [{**base, "event_time": wrong, "after": {"event_time": wrong}}, {"event_time": wrong, "title": "event_time", **base}, {**base, "event_time": wrong, "comment": "\\\"" * 20000}]
    rows = [(json.dumps(m, indent=i).encode(), "t", 0, i) for i, m in enumerate(messages)]
    got = repair.repaired_messages(spark.createDataFrame(rows, "value binary, topic string, partition int, offset long")).orderBy("offset").collect()
    assert [json.loads(r["value"]) for r in got] == [m | {"event_time": right} for m in messages]
