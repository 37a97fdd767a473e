"""Loosely typed JSON values, held as ``VARIANT``, turned into contract fields.

Raw change objects come from many producers, so a field may be absent or of
any JSON type.  ``json_kind`` classifies a variant value once and the
functions below branch on that class, never on a blind cast: a blind cast
would, for example, read the text ``"false"`` as false, while the contract
treats any non-empty text as true.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changefeed import config

# Leading and trailing white space in the sense of Unicode (plus the ASCII
# separators 0x1C-0x1F, which Python's str.strip also removes).
_EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"


_SPACE_CHAR = r"(?U)^[\s\x{1C}-\x{1F}]$"


def ustrip(text: Column) -> Column:
    """Strip Unicode white space from both ends (``trim`` strips only spaces).

    The regular expression runs only when the first or last character is
    white space; most text has none, and then only two characters are read.
    """
    edges = F.substring(text, 1, 1).rlike(_SPACE_CHAR) | F.substring(text, -1, 1).rlike(_SPACE_CHAR)
    return F.when(edges, F.regexp_replace(text, _EDGE_SPACE, "")).otherwise(text)


def json_kind(value: Column) -> Column:
    """One of ``missing``, ``null``, ``string``, ``boolean``, ``number``,
    ``array`` or ``object`` for a variant value (``missing`` is SQL null)."""
    t = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit("missing"))
        .when(t == "VOID", F.lit("null"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("number"))
    )


def _text(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def text_or_default(value: Column, default: str, keep_empty: bool = True) -> Column:
    """The value if it is JSON text, else ``default``.

    With ``keep_empty=False`` empty text also gives the default (used for
    ``wiki``, which must never be empty).
    """
    ok = json_kind(value) == "string"
    if not keep_empty:
        ok = ok & (F.length(_text(value)) > 0)
    return F.when(ok, _text(value)).otherwise(F.lit(default))


def int_or_zero(value: Column) -> Column:
    """A 32-bit integer from a loose value, never null.

    Integers are kept, fractions truncated toward zero, ``true``/``false`` are
    1/0, text holding an optionally signed integer (white space around it
    allowed) is that integer.  Anything else, or a value outside the 32-bit
    range, is 0.
    """
    kind = json_kind(value)
    stripped = ustrip(_text(value))
    as_int = (
        F.when(kind.isin("number", "boolean"), F.try_variant_get(value, "$", "int"))
        .when((kind == "string") & stripped.rlike(r"^[+-]?[0-9]+$"), stripped.try_cast("int"))
    )
    return F.coalesce(as_int, F.lit(0))


def truthy_flag(value: Column) -> Column:
    """Truthiness of a loose value, never null.

    False for a missing field, null, ``false``, the number 0, empty text, an
    empty array and an empty object; true otherwise (so the text ``"false"``,
    the number 2 and the array ``[0]`` are true).
    """
    kind = json_kind(value)
    return (
        F.when(kind.isin("missing", "null"), F.lit(False))
        .when(kind == "boolean", F.try_variant_get(value, "$", "boolean"))
        .when(kind == "number", F.try_variant_get(value, "$", "double") != 0)
        .when(kind == "string", F.length(_text(value)) > 0)
        .when(kind == "array", F.array_size(F.try_variant_get(value, "$", "array<variant>")) > 0)
        .otherwise(F.schema_of_variant(value) != "OBJECT<>")
    )


def stringify_nullable(value: Column) -> Column:
    """Null stays null, text is kept, other values become their JSON text."""
    kind = json_kind(value)
    return F.when(~kind.isin("missing", "null"), _text(value))


def truncate_comment(value: Column, max_len: int = config.COMMENT_MAX_LEN,
                     ellipsis: str = config.COMMENT_ELLIPSIS) -> Column:
    """Comment text cut to ``max_len`` code points plus an ellipsis.

    Only text is cut; other non-null values are stringified and kept whole.
    """
    kind = json_kind(value)
    text = _text(value)
    cut = F.when(F.length(text) > max_len, F.concat(F.substring(text, 1, max_len), F.lit(ellipsis))).otherwise(text)
    return F.when(kind == "string", cut).otherwise(stringify_nullable(value))
