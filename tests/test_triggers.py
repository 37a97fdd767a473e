"""Late events and progress of a logged stream against a step-by-step trace, with small matching groups."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest

from changefeed.operators import triggers
from tests.test_streaming import message

START = datetime(2026, 3, 2, 12, tzinfo=timezone.utc)


def topic_and_log(seed):
    """Made-up records of three partitions with lost offsets, and the triggers that read most of them."""
    r = random.Random(seed)
    records, log = [], []
    for p, size in enumerate((400, 30, 5)):
        offset = 1000 * p
        for i in range(size):
            offset += r.choice((1, 1, 1, 3))
            at = START + timedelta(minutes=i * 90 / size - r.choice((0, 0, 0, 25)), milliseconds=r.randrange(999))
            value = message(at.strftime("%Y-%m-%dT%H:%M:%S.") + f"{at.microsecond // 1000:03d}Z") if r.random() < 0.9 else b"{}"
            records.append(("t", p, offset, at.replace(microsecond=at.microsecond // 1000 * 1000) if value != b"{}" else None, value))
        ends = sorted(r.randrange(1000 * p, offset) for _ in range(14))
        log += [(b, "t", p, end) for b, end in enumerate(ends)]
    return records, log


def trace(records, log):
    """Per trigger its figures, found by running through the triggers in order."""
    rows, late, watermark, read = [], {}, None, {}
    for batch in sorted({b for b, *_ in log}):
        ends = {p: e for b, _, p, e in log if b == batch}
        first = {p: min(o for _, q, o, *_ in records if q == p) for p in ends}
        new = [x for x in records if read.get(x[1], 0) <= x[2] < ends[x[1]]]
        events = [x for x in new if x[3] is not None]
        dropped = 0
        for x in events:
            start = START + (x[3] - START) // timedelta(minutes=5) * timedelta(minutes=5)
            if watermark and start + timedelta(minutes=5) <= watermark[0] - timedelta(minutes=10):
                dropped += 1
                key = (start, watermark[0] - timedelta(minutes=10))
                late[key] = late.get(key, 0) + 1
        lost = sum(max(0, e - max(read.get(p, 0), first[p])) for p, e in ends.items()) - len(new)
        rows.append((batch, len(new), lost, len(events), watermark and watermark[0] - timedelta(minutes=10), watermark and -watermark[1], watermark and -watermark[2], dropped))
        watermark = max([*([watermark] if watermark else []), *((x[3], -x[1], -x[2]) for x in events)], default=None)
        read = ends
    return rows, sorted((*k, n) for k, n in late.items())


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_a_trace(spark, monkeypatch, seed):
    monkeypatch.setattr(triggers, "TOGETHER", 3)
    monkeypatch.setattr(triggers.with_trigger, "__defaults__", (16,))
    records, log = topic_and_log(seed)
    topic = spark.createDataFrame([(t, p, o, bytearray(v)) for t, p, o, _, v in records], "topic string, partition int, offset long, value binary")
    offsets = spark.createDataFrame(log, "batch_id long, topic string, partition long, end_offset long")
    progress, late = trace(records, log)
    utc = lambda row: tuple(v.replace(tzinfo=timezone.utc) if isinstance(v, datetime) else v for v in row)
    assert sorted(map(utc, triggers.stream_progress(topic, offsets).collect())) == progress
    got = triggers.late_events_by_window(topic, offsets).select("window_start", "watermark", "late_edit_count").collect()
    assert late and sorted(map(utc, got)) == late
    delays = triggers.watermark_delays(triggers.trigger_counts(topic, offsets)[0], offsets, [10, 600]).orderBy("delay_minutes").collect()
    accepted = sum(row[3] for row in progress)
    assert list(map(tuple, delays)) == [(10, accepted, sum(n for *_, n in late), len({w for w, *_ in late})), (600, accepted, 0, 0)]


def test_an_event_from_the_future_is_told_apart(spark):
    """Made-up records: the first is dated a day ahead, and all later ones are late because of it."""
    dated = lambda at: bytearray(message(at.strftime("%Y-%m-%dT%H:%M:%SZ")))
    times = [START + timedelta(days=1), *(START + timedelta(minutes=i) for i in range(4))]
    topic = spark.createDataFrame([("t", 0, i, dated(at), START + timedelta(minutes=i)) for i, at in enumerate(times)],
                                  "topic string, partition int, offset long, value binary, timestamp timestamp")
    offsets = spark.createDataFrame([(i, "t", 0, i + 1) for i in range(5)], "batch_id long, topic string, partition long, end_offset long")
    counts = triggers.trigger_counts(topic, offsets, ahead="1 hour")[0]
    assert [tuple(r) for r in triggers.watermark_delays(counts, offsets, [10]).collect()] == [(10, 5, 4, 1)]
    assert [tuple(r) for r in triggers.watermark_delays(counts.filter("not is_ahead"), offsets, [10]).collect()] == [(10, 4, 0, 0)]


def test_no_triggers(spark):
    topic = spark.createDataFrame([("t", 0, 0, bytearray(b"{}"))], "topic string, partition int, offset long, value binary")
    none = spark.createDataFrame([], "batch_id long, topic string, partition long, end_offset long")
    assert triggers.stream_progress(topic, none).count() == 0 and triggers.late_events_by_window(topic, none).count() == 0
