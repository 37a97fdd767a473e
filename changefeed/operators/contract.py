"""Contract messages on the topic: parse, validate, reject.

A topic record's value is UTF-8 JSON with the 13 contract fields.  It is
parsed once with ``from_json`` and the fixed schema, pruned to the fields a
job needs.  Type mismatches give null for that field only, and text that is
not exactly one JSON object gives all-null fields.

The parsed message is unpacked with ``inline``.  Filters on the unpacked
columns cannot be pushed below that generator, so every record is
parsed exactly once; with a plain projection Catalyst would copy the parse
into each predicate that reads a field (five parses for the checks below).

Accepted events are those the counting jobs keep: version ``1.0``, an event
time in one of the two accepted forms, and a non-empty wiki.  The checks run
before any watermark so that a malformed row can never move it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changefeed import config
from changefeed.functions.timetext import parse_event_time
from changefeed.schemas import CONTRACT_FIELDS, CONTRACT_SCHEMA, RECORD_ID

# Reasons a record is rejected, in the order the checks run.
REJECT_REASONS = ["not_json", "schema_version", "event_time", "wiki"]


def decoded_value(value: Column) -> Column:
    """The record value as text; bytes that are not valid UTF-8 give null."""
    return F.try_validate_utf8(value.cast("string"))


# JSON as its standard defines it: double quotes only, and no NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
SEAL = "_seal"

# Fields the acceptance checks and the counts read.
COUNTING_FIELDS = ["event_time", "schema_version", "wiki", "bot"]
# Checked fields that have to be JSON text.
CHECKED_TEXT = ["event_time", "wiki"]


def contract_schema(fields: list[str] | None = None) -> T.StructType:
    """The contract schema, or the part of it holding ``fields`` (wire order)."""
    if fields is None:
        return CONTRACT_SCHEMA
    unknown = set(fields) - set(CONTRACT_FIELDS)
    if unknown:
        raise ValueError(f"not contract fields: {sorted(unknown)}")
    return T.StructType([f for f in CONTRACT_SCHEMA.fields if f.name in fields])


def _text_or_number(text: Column, value: Column, name: str) -> Column:
    """A text field as ``from_json`` read it, or null where the JSON holds neither text nor a number.

    ``from_json`` gives the JSON text of any value.  Only text that could come
    from another type is looked up again, by its type in the record.
    """
    doubtful = text.rlike(r"^(?:true$|false$|[\[{])")
    kind = F.schema_of_variant(F.from_json(value, f"`{name}` variant", STRICT_JSON)[name])
    return F.when(doubtful & ~kind.eqNullSafe("STRING"), F.lit(None)).otherwise(text)


def parse_contract(records: DataFrame, keep: list[str] | None = None, fields: list[str] | None = None,
                   text_only: bool | list[str] = False, with_is_object: bool = False) -> DataFrame:
    """Record identity plus the contract fields as flat columns.

    One row per record, unparsable ones included (all fields null); nothing
    is filtered.  ``keep`` lists extra record columns to carry along and
    ``fields`` limits the parse to some contract fields (default all 13).
    A number in a text field gives its JSON text.  With ``text_only``, for the
    acceptance checks, it gives null; only ``schema_version``, which is
    compared with one value there, stays as read.  A list limits that to the
    fields it names.  ``with_is_object`` adds
    ``is_object``: whether the value is a JSON object at all.
    """
    carry = RECORD_ID + [c for c in (keep or []) if c not in RECORD_ID]
    schema = contract_schema(fields)
    value = decoded_value(F.col("value"))
    strict = set(schema.names if text_only is True else text_only or []) - {"schema_version"}
    typed = {f.name for f in schema.fields if f.name in strict and isinstance(f.dataType, T.StringType)}
    read_as = T.StructType([T.StructField(f.name, T.VariantType() if f.name in typed else f.dataType) for f in schema.fields])
    # The parser ignores text after an object, but not between two elements of an array.  The second one holds a
    # hash of the value, which text that closes the array early cannot hold.
    seal = F.xxhash64(value).cast("string")
    parsed = F.from_json(F.concat(F.lit("["), value, F.lit(',{"' + SEAL + '":"'), seal, F.lit('"}]')),
                         T.ArrayType(T.StructType([*read_as.fields, T.StructField(SEAL, T.StringType())])), STRICT_JSON)

    def message(pair: Column) -> Column:
        found = (F.size(pair) == 2) & pair[0].isNotNull() & pair[1][SEAL].eqNullSafe(seal)
        columns = []
        for f in schema.fields:
            column = pair[0][f.name]
            if f.name in typed:
                column = F.when(F.schema_of_variant(column) == "STRING", F.try_variant_get(column, "$", "string"))
            elif isinstance(f.dataType, T.StringType) and not (text_only and f.name == "schema_version"):
                column = _text_or_number(column, value, f.name)
            columns.append(F.when(found, column).alias(f.name))
        if with_is_object:
            columns.append(F.coalesce(found, F.lit(False)).alias("is_object"))
        return F.struct(*columns)

    return records.select(*carry, F.inline(F.transform(F.array(parsed), message)))


def with_event_ts(parsed: DataFrame) -> DataFrame:
    """Adds ``event_ts``, the parsed event time (null when it does not parse)."""
    return parsed.withColumn("event_ts", parse_event_time(F.col("event_time")))


def version_ok(version: str = config.SCHEMA_VERSION) -> Column:
    """True where ``schema_version`` equals the accepted version."""
    return F.col("schema_version") == F.lit(version)


def wiki_ok() -> Column:
    """True where ``wiki`` is non-null and non-empty."""
    return F.col("wiki").isNotNull() & (F.length("wiki") > 0)


def filter_schema_version(parsed: DataFrame, version: str = config.SCHEMA_VERSION) -> DataFrame:
    """Keeps version ``1.0`` exactly; values that are not JSON have no version and go too."""
    return parsed.where(version_ok(version))


def filter_event_time(events: DataFrame) -> DataFrame:
    """Drops rows whose event time did not parse; far-future times stay."""
    return events.where(F.col("event_ts").isNotNull())


def filter_wiki(parsed: DataFrame) -> DataFrame:
    """Drops a null or empty wiki; a single space and ``unknown`` pass."""
    return parsed.where(wiki_ok())


def accepted_events(records: DataFrame, keep: list[str] | None = None,
                    fields: list[str] | None = None, text_only: bool | list[str] = True) -> DataFrame:
    """Parsed records that pass all three checks, with ``event_ts``.

    ``fields`` limits the parse (the checked fields are always included).
    ``text_only`` is as in ``parse_contract`` and has to cover the checked
    fields; ``CHECKED_TEXT`` leaves numbers in all others.
    """
    if fields is not None:
        fields = sorted(set(fields) | {"event_time", "schema_version", "wiki"}, key=CONTRACT_FIELDS.index)
    parsed = parse_contract(records, keep, fields, text_only=text_only)
    return filter_wiki(filter_event_time(with_event_ts(filter_schema_version(parsed))))


def rejected_messages(records: DataFrame) -> DataFrame:
    """Every record the counting jobs drop, with the first failed check."""
    parsed = parse_contract(records, fields=["event_time", "schema_version", "wiki"], text_only=True, with_is_object=True)
    parsed = parsed.withColumn("event_ts", parse_event_time(F.col("event_time")))
    reason = (
        F.when(~F.col("is_object"), F.lit("not_json"))
        .when(~F.coalesce(version_ok(), F.lit(False)), F.lit("schema_version"))
        .when(F.col("event_ts").isNull(), F.lit("event_time"))
        .when(~F.coalesce(wiki_ok(), F.lit(False)), F.lit("wiki"))
    )
    return parsed.select(*RECORD_ID, reason.alias("reason")).where(F.col("reason").isNotNull())
