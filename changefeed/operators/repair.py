"""Repair of rejected messages whose only fault is how their event time is written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefeed.functions.timetext import normalize_iso_text, parse_event_time
from changefeed.operators.contract import decoded_value, parse_contract, version_ok, wiki_ok
from changefeed.schemas import RECORD_ID

_TEXT = r'"(?s:[^"\\]|\\.)*+"'


def repaired_event_time(text: Column) -> Column:
    """Event time text in the contract's form: stripped, with T and Z, offsets cut, at most three fraction digits."""
    return F.regexp_replace(normalize_iso_text(text), r"(\.\d{3})\d+Z\z", "$1Z")


def _with_event_time(message: Column, event_time: Column) -> Column:
    """JSON text with another value for the ``event_time`` of its outermost object; every other character stays.

    The text is cut at each such key.  Brackets outside of texts tell how deep a cut lies.
    """
    pieces = F.split(message, r'"event_time"\s*:\s*(?=")')
    brackets = lambda piece, kind: F.length(F.regexp_replace(F.regexp_replace(piece, _TEXT, ""), kind, ""))
    deeper = lambda piece: brackets(piece, r"[^\[{]") - brackets(piece, r"[^\]}]")
    quoted = F.concat(F.lit('"'), event_time, F.lit('"'))

    def add(done: Column, piece: Column) -> Column:
        value = F.when(done["depth"] == 1, F.concat(quoted, F.regexp_replace(piece, "^" + _TEXT, ""))).otherwise(piece)
        return F.struct(F.concat(done["text"], F.lit('"event_time":'), value).alias("text"), (done["depth"] + deeper(piece)).alias("depth"))

    start = F.struct(pieces[0].alias("text"), deeper(pieces[0]).alias("depth"))
    return F.aggregate(F.slice(pieces, 2, F.size(pieces)), start, add, lambda done: done["text"])


def repaired_messages(records: DataFrame) -> DataFrame:
    """Messages among topic ``records`` that are accepted once their event time is rewritten.

    Returns the record's identity, wiki, the new event_time and value, the new
    message as text.  Accepted messages, and those with any other fault, give no row.
    """
    parsed = parse_contract(records, keep=["value"], fields=["event_time", "schema_version", "wiki"], text_only=True)
    late = parsed.filter(version_ok() & wiki_ok() & parse_event_time(F.col("event_time")).isNull()).withColumn("event_time", repaired_event_time(F.col("event_time")))
    late = late.filter(parse_event_time(F.col("event_time")).isNotNull())
    return late.select(*RECORD_ID, "wiki", "event_time", _with_event_time(decoded_value(F.col("value")), F.col("event_time")).alias("value"))
