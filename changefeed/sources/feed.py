"""Captured event-stream text.

A feed capture is text, one row per line: ``event:`` and ``id:`` lines,
comments (``:ok``), blank lines and ``data:`` lines whose payload is a raw
change object.  Each ``data:`` line is one event; multi-line data is not
joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed.functions.loose_json import ustrip


#: Without it an object that repeats a key counts as invalid JSON; with it the last value holds.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def sse_data_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None,
                   with_raw: bool = False) -> DataFrame:
    """Payloads of event lines: ``line_id`` (or ``keep``) and ``payload``.

    A line counts when, stripped, it starts with ``data:``; the payload is the
    stripped rest.  Empty payloads, ``[DONE]``, invalid JSON and JSON that is
    not an object are dropped.  A payload that starts with ``{`` and parses
    is an object, so the check needs no second look at the parsed value.

    With ``with_raw`` the parsed payload is kept as the variant column
    ``raw``.  Payload and parse are produced by one generator so that the
    filter cannot be pushed below it: each line is stripped and parsed once.
    """
    keep = keep if keep is not None else ["line_id"]
    stripped = F.inline(F.array(F.struct(ustrip(F.col(line_col)).alias("_text"))))
    text = (lines.where(F.col(line_col).contains("data:")).select(*keep, stripped)
            .where(F.col("_text").startswith("data:")))
    payload = ustrip(F.substr(F.col("_text"), F.lit(6)))
    # The parser ignores text after a value, but not between two elements of an array.  The second one is a hash of
    # the payload, which text that closes the array early cannot hold.
    seal = F.xxhash64(payload)
    pair = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(","), seal.cast("string"), F.lit("]")))
    parsed = F.inline(F.array(F.struct(payload.alias("payload"), pair.alias("_pair"))))
    before = text.sparkSession.conf.get(REPEATED_KEYS)
    text.sparkSession.conf.set(REPEATED_KEYS, "true")  # read while the expression is built
    try:
        rows = text.select(*keep, parsed)
    finally:
        text.sparkSession.conf.set(REPEATED_KEYS, before)
    sealed = F.try_variant_get("_pair", "$[1]", "bigint").eqNullSafe(F.xxhash64("payload"))
    out = (rows.where(F.col("payload").startswith("{") & sealed)
           .where(F.try_variant_get("_pair", "$[2]", "variant").isNull())
           .select(*keep, "payload", F.try_variant_get("_pair", "$[0]", "variant").alias("raw")))
    return out.select(*keep, "payload", "raw") if with_raw else out.select(*keep, "payload")
