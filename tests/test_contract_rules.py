"""Contract messages, clause by clause: made-up record values and what they parse to."""

from __future__ import annotations

import pytest

from changefeed.operators.contract import accepted_events, filter_wiki, parse_contract, rejected_messages
from changefeed.operators.metrics import throughput_by_window

HEAD = '"schema_version": "1.0", "event_time": "2026-03-02T10:00:00Z", "wiki": '

#: Record value, the wiki it parses to, and why it is rejected (null: accepted).
VALUES = [
    ("{" + HEAD + '"a.example"}', "a.example", None),
    ("{" + HEAD + '"true"}', "true", None),
    ("{" + HEAD + '"12"}', "12", None),
    ("{" + HEAD + '"[x]"}', "[x]", None),
    ("{" + HEAD + '"a", "wiki": "b"}', "b", None),
    ("{" + HEAD + "true}", None, "wiki"),
    ("{" + HEAD + '{"a": 1}}', None, "wiki"),
    ("{" + HEAD + '["x"]}', None, "wiki"),
    ("{" + HEAD + "1.0}", "1.0", "wiki"),
    ("{" + HEAD + "null}", None, "wiki"),
    ("{" + HEAD + '"a"} junk', None, "not_json"),
    ("{" + HEAD + '"a"}}', None, "not_json"),
    ("{" + HEAD + '"a"}]', None, "not_json"),
    ("{" + HEAD + '"a"}, {}', None, "not_json"),
    ("[{" + HEAD + '"a"}]', None, "not_json"),
    ("{" + HEAD + '"a"},{}] junk', None, "not_json"),
    ("{" + HEAD + '"a"},{"_seal":"1"}] {"x":1}', None, "not_json"),
    ("{" + HEAD.replace('"', "'") + "'a'}", None, "not_json"),
    ("{" + HEAD + '"a", "minor": NaN}', None, "not_json"),
    ("{" + HEAD + '"a", "minor": -Infinity}', None, "not_json"),
    ("{}", None, "schema_version"),
    ("null", None, "not_json"),
    ("", None, "not_json"),
    (None, None, "not_json"),
]


@pytest.fixture(scope="module")
def records(spark):
    rows = [("t", 0, i, None if v is None else bytearray(v.encode())) for i, (v, _, _) in enumerate(VALUES)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")


def test_parsed_wiki(records):
    parsed = {r.offset: r.wiki for r in parse_contract(records).collect()}
    assert parsed == {i: wiki for i, (_, wiki, _) in enumerate(VALUES)}
    assert {r.offset for r in filter_wiki(parse_contract(records)).collect()} == {i for i, w in parsed.items() if w}


def test_rejection_reasons(records):
    reasons = {r.offset: r.reason for r in rejected_messages(records).collect()}
    assert reasons == {i: reason for i, (_, _, reason) in enumerate(VALUES) if reason}
    accepted = {i for i, (_, _, reason) in enumerate(VALUES) if not reason}
    assert {r.offset for r in accepted_events(records, keep=["offset"]).collect()} == accepted
    assert throughput_by_window(accepted_events(records)).first().edit_count == len(accepted)
