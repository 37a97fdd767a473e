"""Feed normalisation, clause by clause: made-up event payloads and the results written out for each."""

from __future__ import annotations

from datetime import datetime

import pytest

from changefeed.plans import feed_jobs
from changefeed.sources.feed import sse_data_lines

CLOCK = "2026-04-01T00:00:00.000Z"

#: Payload, and the event time it resolves to (null: the clock).
EVENT_TIMES = [
    ('{"meta": {"dt": "2026-03-02T10:00:00Z"}}', "2026-03-02T10:00:00Z"),
    ('{"meta": {"dt": " 2026-03-02 10:00:00 "}}', "2026-03-02T10:00:00Z"),
    ('{"meta": {"dt": "2026-03-02T10:00:00+02:00"}}', "2026-03-02T10:00:00Z"),
    ('{"meta": {"dt": "2026-03-02"}}', None),
    ('{"meta": "text", "timestamp": 1772445600}', "2026-03-02T10:00:00.000Z"),
    ('{"meta": {"dt": ""}, "timestamp": "1772445600"}', "2026-03-02T10:00:00.000Z"),
    ('{"timestamp": 1772445600.5}', "2026-03-02T10:00:00.500Z"),
    ('{"timestamp": 9999999999999999999999999999}', None),
    ('{"timestamp": "1772445600\\n"}', None),
    ('{"timestamp": true}', None),
    ("{}", None),
]

#: Payload, then wiki, title, event_type, namespace_id, bot, minor, user, comment.
FIELDS = [
    ('{"meta": {"domain": "a.example"}, "title": "T", "type": "edit", "namespace": 4, "bot": true, "minor": false, "user": "U", "comment": "c"}',
     ("a.example", "T", "edit", 4, True, False, "U", "c")),
    ('{"meta": {"domain": ""}, "title": 5, "namespace": "14", "bot": "false", "minor": 0, "user": 7, "comment": null}', ("unknown", "", "unknown", 14, True, False, "7", None)),
    ('{"namespace": 1.9, "bot": [], "minor": [0], "user": null}', ("unknown", "", "unknown", 1, False, True, None, None)),
    ('{"namespace": [], "bot": {}, "minor": ""}', ("unknown", "", "unknown", 0, False, False, None, None)),
    ('{"namespace": 99999999999, "bot": 2}', ("unknown", "", "unknown", 0, True, False, None, None)),
    ('{"comment": "%s"}' % ("x" * 2049), ("unknown", "", "unknown", 0, False, False, None, "x" * 2048 + "…")),
]

#: Lines that hold no event.
NO_EVENTS = ["", ":ok", "event: message", "data:", "data: [DONE]", "data: null", "data: [{}]", 'data: {"a": 1} junk', 'data: {"a": 1}}', 'data: {"a": 1}, {"b": 2}', 'data: {"a"',
             'data: {"a": 1},0] junk', 'data: {"a": 1}, 5]', "data: {'a': 1}", 'data: {"a": NaN}']


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    lines = [f"data: {p}" for p, _ in EVENT_TIMES + FIELDS] + NO_EVENTS
    path = str(tmp_path_factory.mktemp("feed"))
    spark.createDataFrame([(i, datetime(2026, 3, 2), t) for i, t in enumerate(lines)], "line_id long, received_at timestamp, line string").write.parquet(f"{path}/feed_lines.parquet")
    return path


def test_only_whole_objects_are_events(spark, folder):
    got = {r["line_id"] for r in feed_jobs.sse_data_lines(spark, folder).collect()}
    assert got == set(range(len(EVENT_TIMES) + len(FIELDS)))


def test_event_times(spark, folder):
    got = {r["line_id"]: r["event_time"] for r in feed_jobs.resolve_event_time(spark, folder, CLOCK).collect()}
    assert [got[i] for i in range(len(EVENT_TIMES))] == [t or CLOCK for _, t in EVENT_TIMES]


def test_fields(spark, folder):
    names = ["wiki", "title", "event_type", "namespace_id", "bot", "minor", "user", "comment"]
    got = {}
    for job in (feed_jobs.text_or_default, feed_jobs.int_or_zero, feed_jobs.truthy_flag, feed_jobs.stringify_nullable, feed_jobs.truncate_comment):
        for r in job(spark, folder).collect():
            got.setdefault(r["line_id"], {}).update(r.asDict())
    first = len(EVENT_TIMES)
    assert [tuple(got[first + i][n] for n in names) for i in range(len(FIELDS))] == [want for _, want in FIELDS]


def test_repeated_keys_take_the_last_value_and_text_after_an_object_drops_the_line(spark):
    payloads = ['{"title": "a", "title": "b"}', '{"title": "a"} junk', '{"title": "a"}}', '{"title": "a"}]', '{"title": "a"}, {}']
    lines = spark.createDataFrame([(i, f"data: {p}") for i, p in enumerate(payloads)], "line_id long, line string")
    found = sse_data_lines(lines, with_raw=True).selectExpr("line_id", "variant_get(raw, '$.title', 'string')").collect()
    assert [tuple(r) for r in found] == [(0, "b")]
