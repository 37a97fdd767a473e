"""Raw change objects to 13-field contract messages.

Event lines of the captured feed carry raw change objects whose fields may
be absent or of any JSON type.  The payload is parsed once into a
``VARIANT``; the raw fields are pulled out into columns and every contract
field is an expression over those columns.  No row is ever rejected here.
The mapping is projections only, with no shuffle, so it runs at the speed
of the scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefeed import config
from changefeed.functions.loose_json import (
    int_or_zero,
    json_kind,
    stringify_nullable,
    text_or_default,
    truncate_comment,
    truthy_flag,
    ustrip,
)
from changefeed.functions.timetext import clock_column, epoch_to_iso, iso_from_stripped, iso_millis, normalize_iso_text
from changefeed.schemas import CONTRACT_FIELDS


# Where each raw field lives in a change object.
RAW_PATHS = {
    "dt": "$.meta.dt", "timestamp": "$.timestamp", "domain": "$.meta.domain", "title": "$.title",
    "namespace": "$.namespace", "type": "$.type", "user": "$.user", "bot": "$.bot", "minor": "$.minor",
    "comment": "$.comment", "uri": "$.meta.uri",
}


def _field(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant")


def dt_text_of(dt: Column) -> Column:
    """``dt`` (a variant) when it is non-blank text, else null."""
    text = F.try_variant_get(dt, "$", "string")
    return F.when((json_kind(dt) == "string") & (ustrip(text) != ""), text)


def meta_dt_text(v: Column) -> Column:
    """``meta.dt`` when ``meta`` is an object and ``dt`` is non-blank text, else null."""
    return dt_text_of(_field(v, "$.meta.dt"))


def event_time_from(dt_text: Column, timestamp: Column, clock: Column, dt_stripped: Column | None = None) -> Column:
    """Contract ``event_time`` from a usable ``meta.dt`` text (or null) and the
    raw ``timestamp`` variant.

    A usable ``meta.dt`` decides alone: its normalised text, or the clock if
    it cannot be normalised (the epoch ``timestamp`` is then not consulted).
    Without one, the epoch ``timestamp``; failing that, the clock.
    """
    clock_iso = iso_millis(clock)
    iso = normalize_iso_text(dt_text) if dt_stripped is None else iso_from_stripped(dt_stripped)
    from_dt = F.coalesce(iso, clock_iso)
    from_epoch = F.coalesce(epoch_to_iso(timestamp), clock_iso)
    return F.when(dt_text.isNotNull(), from_dt).otherwise(from_epoch)


def resolve_event_time(v: Column, clock: Column) -> Column:
    """Contract ``event_time`` text of a raw object held in a variant."""
    return event_time_from(meta_dt_text(v), _field(v, "$.timestamp"), clock)


def with_raw_object(events: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Adds ``raw``, the payload parsed as a variant, unless it is there already."""
    if "raw" in events.columns:
        return events
    return events.withColumn("raw", F.try_parse_json(F.col(payload_col)))


def normalize_events(events: DataFrame, clock: str | datetime | None = config.REPLAY_CLOCK,
                     payload_col: str = "payload", keep: list[str] | None = None) -> DataFrame:
    """Maps every event payload to a contract message; never drops a row.

    ``keep`` lists input columns carried in front of the contract fields.
    The raw fields are first pulled out of the variant into columns, and the
    event-time text staged, so that each contract expression reads small
    column references instead of repeating the extraction inside itself.
    """
    keep = list(keep or [])
    clk = clock_column(clock)
    raw = with_raw_object(events, payload_col)
    fields = raw.select(*keep, *[_field(F.col("raw"), p).alias("_" + k) for k, p in RAW_PATHS.items()])
    staged = fields.withColumn("_dt_text", dt_text_of(F.col("_dt")))
    staged = staged.withColumn("_dt_s", F.replace(ustrip(F.col("_dt_text")), F.lit(" "), F.lit("T")))

    def f(k: str) -> Column:
        return F.col("_" + k)

    return staged.select(
        *keep,
        event_time_from(f("dt_text"), f("timestamp"), clk, f("dt_s")).alias("event_time"),
        iso_millis(clk).alias("ingest_time"),
        F.lit(config.SOURCE_TAG).alias("source"),
        F.lit(config.SCHEMA_VERSION).alias("schema_version"),
        text_or_default(f("domain"), config.UNKNOWN_WIKI, keep_empty=False).alias("wiki"),
        text_or_default(f("title"), "").alias("title"),
        int_or_zero(f("namespace")).alias("namespace_id"),
        text_or_default(f("type"), config.UNKNOWN_EVENT_TYPE).alias("event_type"),
        stringify_nullable(f("user")).alias("user"),
        truthy_flag(f("bot")).alias("bot"),
        truthy_flag(f("minor")).alias("minor"),
        truncate_comment(f("comment")).alias("comment"),
        stringify_nullable(f("uri")).alias("meta_uri"),
    )


def keyed_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``key`` (the wiki, null if empty) and ``value`` (compact JSON with all 13
    fields, nulls written as null) of each contract message, as text."""
    value = F.to_json(F.struct(*[F.col(f) for f in CONTRACT_FIELDS]), {"ignoreNullFields": "false"})
    return messages.select(*(keep or []), F.nullif(F.col("wiki"), F.lit("")).alias("key"), value.alias("value"))


def ingest_limit(events: DataFrame, n: int = config.INGEST_LIMIT, order_col: str = "line_id") -> DataFrame:
    """The first ``n`` events in arrival order; ``n = 0`` publishes nothing.

    A top-``n`` by ``order_col``: Spark keeps ``n`` rows per task and merges,
    so no task ever holds more than ``n`` rows per input partition.
    """
    if n <= 0:
        return events.limit(0)
    return events.orderBy(order_col).limit(n)
