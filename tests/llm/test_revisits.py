"""Revisit resolution against a scan of each page's history."""

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from changefeed.llm.revisits import FIXED_HEADERS, canonical_url, resolve_revisits

SCHEMA = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, page string, response int"


def captures(n=600):
    """Made-up captures; one page has a third of them, and some have no headers, time or address."""
    r = np.random.default_rng(3)
    rows = []
    for i in range(n):
        page = 0 if r.random() < 0.3 else int(r.integers(1, 60))
        headers = {k: v for k, v in (("etag", f'W/"{r.integers(0, 3)}"' if r.random() < 0.5 else f'"{r.integers(0, 3)}"'), ("last-modified", f"d{r.integers(0, 2)}"),
                                     ("date", f"t{i}"), ("content-length", str(i))) if r.random() < 0.7}
        rows.append((i, f"http{'s' * (i % 2)}://Site{page}.example/a#x{i}", datetime(2026, 1, 1) + timedelta(seconds=int(r.integers(0, 400))), int(r.choice([200, 304, 404])), headers, "x", 1))
    return rows + [(n, None, datetime(2026, 1, 1), 304, {}, None, None), (n + 1, "http://site1.example/a", None, 304, None, None, None), (n + 2, "http://new.example", datetime(2026, 1, 1), 304, None, None, None)]


def expected(rows):
    out = {}
    for i, url, at, status, headers, *_ in rows:
        if status != 304 or url is None or at is None:
            continue
        page = lambda u: u.split("://")[1].split("#")[0].lower()
        earlier = [(r[2], r[0], r[4] or {}) for r in rows if r[3] == 200 and r[1] and r[2] and page(r[1]) == page(url) and (r[2], r[0]) < (at, i)]
        if not earlier:
            out[i] = (None, "missing", None)
            continue
        _, response, old = max(earlier, key=lambda e: e[:2])
        new = headers or {}
        key = "etag" if "etag" in old and "etag" in new else "last-modified"
        outcome = "unchecked" if key not in old or key not in new else "resolved" if old[key].removeprefix("W/") == new[key].removeprefix("W/") else "changed"
        out[i] = (response, outcome, None if outcome == "changed" else old | {k: v for k, v in new.items() if k not in FIXED_HEADERS})
    return out


def test_matches_a_scan_of_the_history(spark):
    rows = captures()
    got = resolve_revisits(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r["record_id"]: (r["response_id"], r["outcome"], r["headers"]) for r in got} == expected(rows)


def test_canonical_url(spark):
    urls = ["HTTP://www.Site.example:80/A/?b=2&a=1#top", "https://site.example/A?a=1&b=2", "site.example", "https://site.example:443/"]
    got = spark.createDataFrame([(u,) for u in urls], "u string").select(canonical_url(F.col("u"))).collect()
    assert [r[0] for r in got] == ["site.example/A?a=1&b=2"] * 2 + ["site.example"] * 2


def test_empty_table(spark):
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
