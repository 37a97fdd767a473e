"""Time text: ISO formatting and parsing that does not depend on the session zone.

Timestamps are instants.  To print one as UTC text we move it onto the
zone-free ``TIMESTAMP_NTZ`` axis by epoch arithmetic (``unix_micros`` plus
``timestampadd``), which gives the same wall clock whatever
``spark.sql.session.timeZone`` is.  Text with a ``Z`` suffix is parsed with
``try_cast``, which honours the suffix, so parsing is zone-free too.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from changefeed.functions.loose_json import json_kind, ustrip

# Accepted event-time text: seconds with 0 to 3 fraction digits and a literal Z.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?Z\z"
# Export time text: optional fraction, optional Z, no other zone.
EXPORT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?\z"

ISO_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

# Epoch microseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999999Z.
MIN_MICROS = -62135596800 * 1_000_000
MAX_MICROS = 253402300799 * 1_000_000 + 999_999


def _ntz_from_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall clock of an instant, as ``TIMESTAMP_NTZ``."""
    return _ntz_from_micros(F.unix_micros(ts))


def iso_millis(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC, microseconds cut (not rounded)."""
    return F.date_format(utc_wall_clock(ts), ISO_MILLIS_FORMAT)


def clock_column(clock: str | datetime | None) -> Column:
    """The pipeline clock as a timestamp column.

    ``None`` means the wall clock, fixed once per query by
    ``current_timestamp``; text must carry a ``Z`` or an offset.
    """
    if clock is None:
        return F.current_timestamp()
    if isinstance(clock, datetime):
        if clock.tzinfo is None:
            clock = clock.replace(tzinfo=timezone.utc)
        clock = clock.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return F.lit(clock).cast("timestamp")


def parse_event_time(text: Column) -> Column:
    """Event time from contract text, or null.

    Only ``yyyy-MM-ddTHH:mm:ss`` with 0 to 3 fraction digits and a literal
    ``Z`` is accepted; offsets, six digits, spaces and impossible dates such
    as 30 February give null.
    """
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp"))


def parse_export_time(text: Column) -> Column:
    """Time of an exported CSV field: zone-less text is UTC, a trailing ``Z`` is allowed."""
    t = F.trim(text)
    as_utc = F.concat(F.regexp_replace(t, "Z$", ""), F.lit("Z"))
    return F.when(t.rlike(EXPORT_TIME_PATTERN), as_utc.try_cast("timestamp"))


def normalize_iso_text(dt_text: Column) -> Column:
    """Normalise a raw ``meta.dt`` text to ISO text with a ``Z`` suffix.

    The text is stripped and every space becomes ``T``.  Text ending in ``Z``
    is kept; text with a ``+`` is cut there and gets ``Z`` (the offset is
    dropped, not applied); other text with a ``T`` gets ``Z`` appended.
    Anything else, and blank text, is null: the caller falls back to the clock.
    """
    return iso_from_stripped(F.replace(ustrip(dt_text), F.lit(" "), F.lit("T")))


def iso_from_stripped(s: Column) -> Column:
    """The rules of ``normalize_iso_text`` for text already stripped and with
    spaces turned into ``T``."""
    return (
        F.when(s == "", F.lit(None).cast("string"))
        .when(s.endswith("Z"), s)
        .when(s.contains("+"), F.concat(F.substring_index(s, "+", 1), F.lit("Z")))
        .when(s.contains("T"), F.concat(s, F.lit("Z")))
    )


def epoch_to_iso(value: Column) -> Column:
    """Epoch seconds held in a variant to ``yyyy-MM-ddTHH:mm:ss.SSSZ``.

    Accepts a JSON number (booleans excluded) or text of ASCII digits only.
    The instant is rounded to the microsecond, then cut to milliseconds.
    Other values, and instants outside years 1 to 9999, give null.
    """
    kind = json_kind(value)
    text = F.try_variant_get(value, "$", "string")
    # Without leading zeros, digit text longer than 20 characters is beyond
    # year 9999 in any case; the guard only keeps the decimal cast in range.
    digits = F.regexp_replace(text, "^0+(?=[0-9])", "")
    seconds = (
        F.when(kind == "number", F.try_variant_get(value, "$", "decimal(38,9)"))
        .when((kind == "string") & text.rlike(r"^[0-9]+\z") & (F.length(digits) <= 20),
              digits.try_cast("decimal(38,9)"))
    )
    # Multiplying comes after the range check: a huge number must not overflow.
    seconds = F.when(F.abs(seconds) < 10**12, seconds)
    micros = F.bround(seconds.cast("decimal(22,9)") * F.lit(1_000_000), 0).try_cast("bigint")
    in_range = micros.between(F.lit(MIN_MICROS), F.lit(MAX_MICROS))
    return F.when(in_range, F.date_format(_ntz_from_micros(micros), ISO_MILLIS_FORMAT))


def csv_timestamp_text(ts: Column) -> Column:
    """Export text of an instant: UTC ``yyyy-MM-ddTHH:mm:ss``, then ``.`` and
    the fraction only when it is nonzero, trailing zeros removed, no zone."""
    wall = utc_wall_clock(ts)
    base = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.regexp_replace(F.date_format(wall, "SSSSSS"), "0+$", "")
    return F.when(frac == "", base).otherwise(F.concat(base, F.lit("."), frac))


def time_label(ts: Column, pattern: str, zone: str = "UTC", missing: str = "n/a") -> Column:
    """24-hour clock text of an instant in ``zone``; a null time gives ``missing``."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ts))
    return F.coalesce(F.date_format(local, pattern), F.lit(missing))
