"""Pattern matches with their places, in built-in expressions only.

Spans are structs (kind, start, stop, value); places count code points from 0,
and the stop is exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,stop:int,value:string>>"


def none() -> Column:
    """An empty array of spans."""
    return F.array().cast(SPANS)


def _placed(text: Column, pattern: str, kind: str, matches: Column) -> Column:
    """The text between matches, measured piece by piece, gives each match its place."""
    pieces = F.zip_with(matches, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)), lambda m, gap: F.struct(m.alias("m"), gap.alias("gap")))

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        stop = start + F.length(x["m"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), stop.alias("stop"), x["m"].alias("value"))
        return F.struct(stop.alias("at"), F.concat(done["found"], F.array(span)).alias("found"))

    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none().alias("found")), add, lambda done: done["found"])


def with_spans(df: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """``df`` with a column per kind: its leftmost non-overlapping matches in column ``text`` as spans.

    The matches are columns of a projection of their own, so each pattern runs
    once, and texts without a match are not split.
    """
    df = df.withColumns({f"{k}_matches": F.regexp_extract_all(text, F.lit(p), F.lit(0)) for k, p in patterns.items()})
    found = {k: F.when(F.size(f"{k}_matches") > 0, _placed(F.col(text), p, k, F.col(f"{k}_matches"))).otherwise(none()) for k, p in patterns.items()}
    return df.withColumns(found).drop(*(f"{k}_matches" for k in patterns))


def apart(spans: Column, others: Column) -> Column:
    """``spans`` without those that overlap any of ``others``."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (s["start"] < o["stop"]) & (o["start"] < s["stop"])))


def by_start(spans: Column, kinds: list[str]) -> Column:
    """Spans in order of start, then of ``kinds``."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, kinds)), s["kind"])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s["stop"].alias("stop"), s["kind"].alias("kind"), s["value"].alias("value")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"), s["value"].alias("value")))


def written(spans: Column) -> Column:
    """kind:start:stop of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def of_kind(spans: Column, kind: str) -> Column:
    """How many of ``spans`` have a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
