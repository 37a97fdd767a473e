"""Comparison of a Spark result with expected-result SQL run by DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime, timezone

import duckdb

TABLES = ["topic_records", "trigger_offsets", "feed_lines", "wiki_lookup", "throughput_revisions", "wiki_revisions",
          "family_revisions", "export_lines"]


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return ("ts", int(round(v.timestamp() * 1_000_000)))
    if isinstance(v, date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("f", float(v)) if False else ("i", v)
    return ("x", v)


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def multiset(rows, cols=None, idx=None):
    out = Counter()
    for r in rows:
        vals = tuple(r) if idx is None else tuple(r[i] for i in idx)
        out[tuple(_norm(v) for v in vals)] += 1
    return out


def assert_matches_sql(df, tables_dir: str, sql: str):
    """The Spark DataFrame equals the SQL result as a multiset of rows, by column name."""
    cols, drows = duck_rows(tables_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    srows = df.collect()
    s, d = multiset(srows), multiset(drows)
    if s != d:
        only_s = list((s - d).items())[:5]
        only_d = list((d - s).items())[:5]
        raise AssertionError(f"{len(srows)} spark rows vs {len(drows)} sql rows\nonly spark: {only_s}\nonly sql: {only_d}")
