"""Resolution of not-modified captures in a web archive.

A crawler that gets "304 Not Modified" stores no body.  Such a revisit stands for
the latest earlier full response of the same page, if its validators agree, with
the headers that a 304 may update taken from the revisit (RFC 9111, 3.2).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe the stored body or one connection; a 304 does not change them.
FIXED_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade"]
#: Stretches of time that a page's captures are dealt to, so one page's history is never in a single task.
PERIODS = 200


def canonical_url(url: Column) -> Column:
    """One form for all spellings of an address: no scheme, www., default port, fragment or final slash; host in lower case, parameters sorted."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^(?i)https?://(www\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_join(F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda p: p != "")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _tag(headers: Column) -> Column:
    return F.regexp_replace(headers["etag"], "^W/", "")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Each revisit of ``records`` with the response it stands for.

    ``records`` has record_id, url, captured_at, status and headers (a map with
    lower-case names); bodies are not needed.  Status 304 is a revisit and 200 a
    full response; captures at one time are ordered by record_id.  Returns
    record_id, page (canonical address), captured_at, response_id, outcome and
    headers.  outcome is resolved, changed (an ETag or, without one, a
    Last-Modified date differs), unchecked (no validator on both sides) or
    missing (no earlier response); only resolved and unchecked ones have
    headers.  Rows without address, time or id are left out; repeated rows are
    resolved each.
    """
    rows = (records.select("record_id", canonical_url(F.col("url")).alias("page"), "captured_at", "status", F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("headers"))
            .filter("record_id is not null and page is not null and captured_at is not null and status in (200, 304)"))
    bounds = rows.agg(F.percentile_approx("captured_at", [i / PERIODS for i in range(1, PERIODS)], 1000)).first()[0] or []
    starts = F.array(*(F.lit(b) for b in sorted(set(bounds)))) if bounds else F.array().cast("array<timestamp>")
    rows = rows.withColumn("period", F.size(F.filter(starts, lambda b: b <= F.col("captured_at"))))
    response = F.when(F.col("status") == 200, F.struct("record_id", "headers"))
    so_far = Window.partitionBy("page", "period").orderBy("captured_at", "record_id", "status").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = rows.withColumn("near", F.last(response, ignorenulls=True).over(so_far)).filter("status = 304")
    # What a period leaves behind serves the periods after it.
    last = rows.filter("status = 200").groupBy("page", "period").agg(F.max_by(F.struct("record_id", "headers"), F.struct("captured_at", "record_id")).alias("latest"))
    seen = rows.select("page", "period").distinct().join(last, ["page", "period"], "left")
    before = Window.partitionBy("page").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = seen.select("page", "period", F.last("latest", ignorenulls=True).over(before).alias("far"))
    found = within.join(carried, ["page", "period"]).withColumn("response", F.coalesce("near", "far"))

    old, new = F.col("response.headers"), F.col("headers")
    same = F.coalesce(_tag(old) == _tag(new), old["last-modified"] == new["last-modified"])
    outcome = F.when(F.col("response").isNull(), "missing").when(same, "resolved").when(~same, "changed").otherwise("unchecked")
    updates = F.map_filter(new, lambda k, v: ~k.isin(FIXED_HEADERS))
    kept = F.map_filter(old, lambda k, v: ~F.map_contains_key(updates, k))
    return found.select("record_id", "page", "captured_at", F.col("response.record_id").alias("response_id"), outcome.alias("outcome"),
                        F.when(outcome.isin("resolved", "unchecked"), F.map_concat(kept, updates)).alias("headers"))
