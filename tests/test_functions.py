"""Edge cases of the column functions, on small rows built here.

All payloads below are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from changefeed.functions import kpi, loose_json as lj, timetext as tt
from changefeed.operators import normalize
from changefeed.sources.feed import sse_data_lines

CLOCK = "2026-04-01T00:00:00Z"


def one(spark, expr, rows, schema="x string"):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def variant_of(spark, values, path="$.v"):
    rows = [(json.dumps({"v": v}) if v is not ... else "{}",) for v in values]
    df = spark.createDataFrame(rows, "s string").select(F.variant_get(F.parse_json("s"), path, "variant").alias("v"))
    return df


def test_sse_lines(spark):
    lines = ['data:{"a":1}', '  data: {"a":2}  \r', "event: message", ":ok", "data:", "data: [DONE]",
             "data: {bad", "data: [1]", "data: null", 'id: [{"p":0}]', "", 'data:\t{"a":3} ']
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, line string")
    got = {r.line_id: r.payload for r in sse_data_lines(df).collect()}
    assert got == {0: '{"a":1}', 1: '{"a":2}', 11: '{"a":3}'}


def test_normalize_empty_object(spark):
    df = spark.createDataFrame([(1, "{}")], "line_id long, payload string")
    r = normalize.normalize_events(df, CLOCK, keep=["line_id"]).collect()[0]
    assert r.wiki == "unknown" and r.event_type == "unknown" and r.title == ""
    assert r.namespace_id == 0 and r.bot is False and r.minor is False
    assert r.user is None and r.comment is None and r.meta_uri is None
    assert r.event_time == "2026-04-01T00:00:00.000Z" and r.ingest_time == "2026-04-01T00:00:00.000Z"
    assert r.source == "wikimedia.eventstreams.recentchange" and r.schema_version == "1.0"


@pytest.mark.parametrize("dt,expected", [
    ("2024-01-01 10:00:00", "2024-01-01T10:00:00Z"),
    ("2024-01-01T10:00:00+02:00", "2024-01-01T10:00:00Z"),
    ("2024-01-01T10:00:00-05:00", "2024-01-01T10:00:00-05:00Z"),
    ("  2024-01-01T10:00:00Z ", "2024-01-01T10:00:00Z"),
    ("2024-01-01", None),
    ("   ", None),
])
def test_normalize_iso_text(spark, dt, expected):
    assert one(spark, tt.normalize_iso_text(F.col("x")), [(dt,)]) == [expected]


@pytest.mark.parametrize("payload,expected", [
    ('{"meta": {"dt": "2024-01-01"}, "timestamp": 1704067200}', "2026-04-01T00:00:00.000Z"),
    ('{"timestamp": 1704067200}', "2024-01-01T00:00:00.000Z"),
    ('{"timestamp": "1704067200"}', "2024-01-01T00:00:00.000Z"),
    ('{"timestamp": 1704067200.5}', "2024-01-01T00:00:00.500Z"),
    ('{"timestamp": "1704067200.5"}', "2026-04-01T00:00:00.000Z"),
    ('{"timestamp": 1704067200000}', "2026-04-01T00:00:00.000Z"),
    ('{"timestamp": "0000000000000000000000001704067200"}', "2024-01-01T00:00:00.000Z"),
    ('{"timestamp": "99999999999999999999999999999999"}', "2026-04-01T00:00:00.000Z"),
    ('{"timestamp": true}', "2026-04-01T00:00:00.000Z"),
    ('{"meta": "x", "timestamp": 0}', "1970-01-01T00:00:00.000Z"),
    ('{"meta": {"dt": " "}, "timestamp": 60}', "1970-01-01T00:01:00.000Z"),
])
def test_event_time(spark, payload, expected):
    df = spark.createDataFrame([(1, payload)], "line_id long, payload string")
    assert normalize.normalize_events(df, CLOCK).collect()[0].event_time == expected


@pytest.mark.parametrize("value,expected", [
    ("14", 14), (1.9, 1), (-1.9, -1), (True, 1), (False, 0), ("1.9", 0), ([], 0), (None, 0), (..., 0),
    (" -3 ", -3), ("+5", 5), (3_000_000_000, 0), ({}, 0), ("abc", 0),
])
def test_int_or_zero(spark, value, expected):
    assert [r[0] for r in variant_of(spark, [value]).select(lj.int_or_zero(F.col("v"))).collect()] == [expected]


@pytest.mark.parametrize("value,expected", [
    ("false", True), (2, True), ([0], True), ("", False), (0, False), (0.0, False), ([], False), ({}, False),
    (None, False), (..., False), (True, True), (False, False), ({"a": 1}, True),
])
def test_truthy_flag(spark, value, expected):
    assert [r[0] for r in variant_of(spark, [value]).select(lj.truthy_flag(F.col("v"))).collect()] == [expected]


def test_stringify_nullable(spark):
    got = [r[0] for r in variant_of(spark, [123, None, ..., "x", True, {"a": 1}]).select(
        lj.stringify_nullable(F.col("v"))).collect()]
    assert got[:4] == ["123", None, None, "x"] and got[4] is not None and got[5] is not None


def test_text_or_default(spark):
    got = [r[0] for r in variant_of(spark, [5, "", "t", None, ...]).select(
        lj.text_or_default(F.col("v"), "unknown")).collect()]
    assert got == ["unknown", "", "t", "unknown", "unknown"]
    wiki = [r[0] for r in variant_of(spark, ["", " ", "A.b "]).select(
        lj.text_or_default(F.col("v"), "unknown", keep_empty=False)).collect()]
    assert wiki == ["unknown", " ", "A.b "]


def test_truncate_comment(spark):
    emoji = "\U0001F600"
    values = ["a" * 2048, "a" * 2049, emoji * 2050, None, 7]
    got = [r[0] for r in variant_of(spark, values).select(lj.truncate_comment(F.col("v"))).collect()]
    assert got[0] == "a" * 2048
    assert got[1] == "a" * 2048 + "…"
    assert got[2] == emoji * 2048 + "…"
    assert got[3] is None and got[4] == "7"


@pytest.mark.parametrize("text,ok", [
    ("2026-03-02T10:00:01Z", True), ("2026-03-02T10:00:01.5Z", True), ("2026-03-02T10:00:01.500Z", True),
    ("2026-03-02T10:00:01.123456Z", False), ("2026-03-02T10:00:01+02:00", False), ("2026-02-30T10:00:01Z", False),
    ("2026-03-02 10:00:01Z", False), ("yesterday", False), (None, False),
])
def test_parse_event_time(spark, text, ok):
    got = one(spark, tt.parse_event_time(F.col("x")), [(text,)])[0]
    assert (got is not None) == ok


def test_parse_event_time_is_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = one(spark, F.unix_micros(tt.parse_event_time(F.col("x"))), [("2026-03-02T10:00:01.5Z",)])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [int(datetime(2026, 3, 2, 10, 0, 1, 500000, tzinfo=timezone.utc).timestamp() * 1e6)]


def test_iso_millis_cuts_and_ignores_zone(spark):
    ts = datetime(2026, 3, 2, 10, 0, 1, 999999, tzinfo=timezone.utc)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = one(spark, tt.iso_millis(F.col("x")), [(ts,)], "x timestamp")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2026-03-02T10:00:01.999Z"]


def test_csv_timestamp_text(spark):
    rows = [(datetime(2026, 3, 2, 10, 5, tzinfo=timezone.utc),),
            (datetime(2026, 3, 2, 10, 5, 0, 410000, tzinfo=timezone.utc),)]
    assert one(spark, tt.csv_timestamp_text(F.col("x")), rows, "x timestamp") == [
        "2026-03-02T10:05:00", "2026-03-02T10:05:00.41"]


def test_parse_export_time(spark):
    got = one(spark, tt.csv_timestamp_text(tt.parse_export_time(F.col("x"))),
              [("2026-03-02T10:05:00",), ("2026-03-02T10:05:00.41",), ("2026-03-02T10:05:00.000Z",), ("bad",), ("",)])
    assert got == ["2026-03-02T10:05:00", "2026-03-02T10:05:00.41", "2026-03-02T10:05:00", None, None]


def test_time_label(spark):
    rows = [(datetime(2026, 3, 2, 13, 5, 9, tzinfo=timezone.utc),), (None,)]
    assert one(spark, tt.time_label(F.col("x"), "HH:mm:ss"), rows, "x timestamp") == ["13:05:09", "n/a"]
    assert one(spark, tt.time_label(F.col("x"), "HH:mm", "Asia/Tokyo"), rows, "x timestamp") == ["22:05", "n/a"]


@pytest.mark.parametrize("total,bots,humans,pct", [
    (42, 3, 39, 7.1), (2789, 641, 2148, 23.0), (3, 5, 0, 166.7), (0, 0, 0, 0.0), (2000, 3, 1997, 0.2),
])
def test_kpis(spark, total, bots, humans, pct):
    df = spark.createDataFrame([(total, bots)], "t long, b long")
    r = df.select(kpi.human_edit_count(F.col("t"), F.col("b")), kpi.bot_percentage(F.col("t"), F.col("b"))).collect()[0]
    assert (r[0], r[1]) == (humans, pct)


def test_event_on_a_boundary_starts_the_new_window(spark):
    from changefeed.operators.metrics import tumbling_window

    df = spark.createDataFrame([(datetime(2026, 3, 2, 12, 5, tzinfo=timezone.utc),),
                                (datetime(2026, 3, 2, 12, 4, 59, 999999, tzinfo=timezone.utc),)], "event_ts timestamp")
    got = [(r.window_start.strftime("%H:%M"), r.window_end.strftime("%H:%M")) for r in tumbling_window(df).collect()]
    assert got == [("12:05", "12:10"), ("12:00", "12:05")]
