"""Exported CSV snapshots: round trip, publish-on-success, fallback, status.

Export lines below are made up for the tests.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from changefeed.operators import dashboard
from changefeed.plans import serving_jobs
from changefeed.schemas import EXPORT_LINE_SCHEMA
from changefeed.session import work_dir
from changefeed.sources import exports
from changefeed.sources.sinks import publish_csv_set

HEAD_T = "window_start,window_end,edit_count,bot_edit_count,batch_written_at"
HEAD_W = "window_start,window_end,wiki,edit_count,batch_written_at"
M1 = datetime(2026, 3, 2, 10, 0, tzinfo=timezone.utc)
M2 = datetime(2026, 3, 2, 11, 0, tzinfo=timezone.utc)


def lines_df(spark, files):
    rows = []
    for path, mtime, lines in files:
        for i, line in enumerate(lines, start=1):
            rows.append((path, mtime, i, line))
    return spark.createDataFrame(rows, EXPORT_LINE_SCHEMA)


@pytest.fixture()
def site_lines(spark):
    s = "/srv/site"
    return lines_df(spark, [
        (f"{s}/exports/A/throughput.csv", M1, [HEAD_T, "2026-03-02T10:00:00,2026-03-02T10:05:00,7,2,2026-03-02T10:05:30.5"]),
        (f"{s}/exports/A/by_wiki.csv", M1, [HEAD_W]),
        (f"{s}/exports/B/throughput.csv", M2, [HEAD_T, "", "2026-03-02T10:05:00,2026-03-02T10:10:00,NaN,,2026-03-02T10:10:30",
                                              "2026-03-02T10:05:00,2026-03-02T10:10:00,9"]),
        (f"{s}/sample/by_wiki_sample.csv", M1, [HEAD_W, "2026-03-02T00:00:00.000Z,2026-03-02T00:05:00.000Z,w.example,3,2026-03-02T00:05:20.000Z"]),
        (f"{s}/sample/throughput_sample.csv", M1, [HEAD_T, "2026-03-02T00:00:00.000Z,2026-03-02T00:05:00.000Z,1,0,2026-03-02T00:05:20.000Z"]),
    ])


def test_snapshot_read_fallbacks(spark, site_lines):
    got = {(r.folder.rsplit("/", 1)[-1], r.dataset, r.source, r.line_no) for r in exports.csv_snapshot_read(site_lines).collect()}
    assert got == {
        ("A", "throughput", "primary", 2),
        ("B", "throughput", "primary", 3), ("B", "throughput", "primary", 4),
        ("B", "by_wiki", "fallback", 2),
    }


def test_typed_rows(spark, site_lines):
    got = {(r.path.rsplit("/", 2)[-2], r.line_no): r for r in exports.typed_snapshot_rows(site_lines).collect()
           if not r.path.endswith("throughput_sample.csv")}
    a = got[("A", 2)]
    assert (a.edit_count, a.bot_edit_count, a.name) == (7, 2, None)
    assert a.batch_written_at == datetime(2026, 3, 2, 10, 5, 30, 500000)
    b = got[("B", 3)]
    assert (b.edit_count, b.bot_edit_count) == (0, 0)
    short = got[("B", 4)]
    assert (short.edit_count, short.bot_edit_count, short.batch_written_at) == (9, 0, None)
    w = got[("sample", 2)]
    assert (w.name, w.edit_count, w.window_start) == ("w.example", 3, datetime(2026, 3, 2, 0, 0))


def test_source_status(spark, site_lines):
    got = {(r.dataset): (r.path.split("/site/")[1], r.using_fallback) for r in exports.source_status(site_lines).collect()}
    assert got == {"throughput": ("exports/B/throughput.csv", False), "by_wiki": ("exports/A/by_wiki.csv", False)}


def test_dashboard_per_export(spark, site_lines):
    got = {r.folder.rsplit("/", 1)[-1]: r for r in dashboard.dashboard_from_exports(site_lines).collect()}
    assert set(got) == {"A", "B"}
    assert got["A"].latest_edit_count == 7 and got["A"].top_wiki is None
    assert got["B"].top_wiki == "w.example" and got["B"].top_wiki_edit_count == 3
    doc = dashboard.dashboard_document(site_lines).collect()
    assert len(doc) == 1 and doc[0].summary.latest_edit_count == 0 and '"summary"' in doc[0].document
    assert [(r.edit_count, r.batch_written_at) for r in doc[0].throughput] == [(9, None), (0, datetime(2026, 3, 2, 10, 10, 30))]
    assert "newest_first" not in doc[0].document


def test_document_of_header_only_files_and_of_rows_without_write_time(spark):
    files = [("/h/exports/A/throughput.csv", M1, [HEAD_T]), ("/h/exports/A/by_wiki.csv", M1, [HEAD_W]),
             ("/u/exports/A/by_wiki.csv", M1, [HEAD_W, "2026-03-02T10:00:00,2026-03-02T10:05:00,b,3,", "2026-03-02T10:00:00,2026-03-02T10:05:00,a,4,junk"])]
    docs = {r.site: r for r in dashboard.dashboard_document(lines_df(spark, files)).collect()}
    empty = docs["/h"].summary.asDict()
    assert {k for k, v in empty.items() if v == 0} == {k for k in empty if "count" in k or "percentage" in k}
    assert all(v in (0, None) for v in empty.values()) and docs["/h"].throughput == []
    assert [(r.rank, r.wiki) for r in docs["/u"].by_wiki] == [(1, "a"), (2, "b")]


def test_export_round_trip(spark, sf001):
    got = serving_jobs.export_dashboard_csvs(spark, sf001, stamp="2026-03-03T000000")
    by = {}
    for r in got.collect():
        by.setdefault(r.dataset, []).append(r)
    assert {k: len(v) for k, v in by.items()} == {"throughput": 32, "by_wiki": 25, "by_project_family": 25}
    want = serving_jobs.latest_throughput(spark, sf001).orderBy("position").collect()
    have = sorted(by["throughput"], key=lambda r: r.row_no)
    assert [(r.window_start, r.edit_count, r.bot_edit_count, r.batch_written_at) for r in have] == \
        [(r.window_start, r.edit_count, r.bot_edit_count, r.batch_written_at) for r in want]
    fams = {r.name for r in by["by_project_family"]}
    assert all(n is not None for n in fams)
    for ds, job, key in (("by_wiki", serving_jobs.latest_by_wiki, "wiki"),
                         ("by_project_family", serving_jobs.latest_by_project_family, "project_family")):
        src = [(r.window_start, r.window_end, r[key], r.edit_count, r.batch_written_at) for r in job(spark, sf001).collect()]
        out = [(r.window_start, r.window_end, r.name, r.edit_count, r.batch_written_at) for r in by[ds]]
        assert sorted(out, key=repr) == sorted(src, key=repr)


def test_names_with_breaks_quotes_and_commas_survive_the_export(spark, tmp_path):
    # Made-up wiki names.
    names = ["a\nb", 'say "hi", x', "back\\slash", " edge ", "plain", "line\r\nbreak", ""]
    rows = [(M1, M2, n, i, M2) for i, n in enumerate(names)]
    spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, wiki string, edit_count long, batch_written_at timestamp").write.parquet(f"{tmp_path}/wiki_revisions.parquet")
    for table, key in (("throughput", "bot_edit_count long"), ("family", "project_family string")):
        spark.createDataFrame([], f"window_start timestamp, window_end timestamp, {key}, edit_count long, batch_written_at timestamp").write.parquet(f"{tmp_path}/{table}_revisions.parquet")
    got = serving_jobs.export_dashboard_csvs(spark, str(tmp_path)).orderBy("row_no").collect()
    assert [(r.dataset, r.row_no, r.name, r.edit_count) for r in got] == [("by_wiki", 7 - i, n, i) for i, n in reversed([*enumerate(names)])]


def test_failed_export_publishes_nothing(spark, tmp_path):
    root = str(tmp_path / "exports")
    ok = spark.createDataFrame([("1",)], "a string")
    publish_csv_set(spark, {"throughput": ok, "by_wiki": ok}, root, "first")
    bad = ok.select(F.raise_error(F.lit("boom")).cast("string").alias("a"))
    with pytest.raises(Exception):
        publish_csv_set(spark, {"throughput": ok, "by_wiki": bad}, root, "second")
    assert sorted(os.listdir(root)) == ["first"]
    visible = [n for n in os.listdir(os.path.join(root, "first")) if not n.startswith(".")]
    assert sorted(visible) == ["by_wiki.csv", "throughput.csv"]


def test_work_dir_uses_shared_folder(spark):
    assert work_dir(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir").rstrip("/"))


def test_recommended_settings():
    from changefeed.session import recommended_settings

    s = recommended_settings(4000)
    assert s["spark.sql.shuffle.partitions"] == "12000" and s["spark.sql.adaptive.enabled"] == "true"


def _py_time(text):
    import re

    t = text.strip()
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?", t):
        return None
    t = t.rstrip("Z")
    base, _, frac = t.partition(".")
    try:
        dt = datetime.strptime(base, "%Y-%m-%dT%H:%M:%S").replace(tzinfo=timezone.utc)
    except ValueError:
        return None
    return dt.replace(microsecond=int((frac + "000000")[:6])) if frac else dt


def _py_count(text):
    import re

    t = text.strip()
    return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else 0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_dashboard_from_exports_brute_force(spark, which):
    import pyarrow.parquet as pq
    from tests.conftest import data_dir

    d = data_dir(which)
    lines = pq.read_table(f"{d}/export_lines.parquet").to_pylist()
    files = {}
    for r in lines:
        files.setdefault(r["path"], []).append(r)
    datasets = ["throughput", "by_wiki", "by_project_family"]
    folders = {p.rsplit("/", 1)[0] for p in files if "/exports/" in p and p.rsplit("/", 1)[1][:-4] in datasets}
    want = {}
    for folder in folders:
        site = folder.split("/exports/")[0]
        rows = {}
        for ds in datasets:
            path = f"{folder}/{ds}.csv"
            if path not in files:
                path = f"{site}/sample/{ds}_sample.csv"
            data = [r["line"] for r in sorted(files.get(path, []), key=lambda r: r["line_no"])
                    if r["line_no"] > 1 and r["line"].strip()]
            parsed = []
            for line in data:
                f = (line.split(",") + [""] * 5)[:5]
                if ds == "throughput":
                    parsed.append((_py_time(f[0]), _py_count(f[2]), _py_count(f[3]), _py_time(f[4]), None))
                else:
                    parsed.append((_py_time(f[0]), _py_count(f[3]), None, _py_time(f[4]), f[2]))
            rows[ds] = parsed
        t = [r for r in rows["throughput"] if r[3] is not None]
        latest = max(t, key=lambda r: (r[3], -r[0].timestamp() if r[0] else 0, r[1])) if t else None
        w = [r for r in rows["by_wiki"] if r[3] is not None]
        newest = max((r[3] for r in w), default=None)
        top_w = max((r for r in w if r[3] == newest), key=lambda r: r[1], default=None)
        want[folder] = (latest[1] if latest else 0, latest[2] if latest else 0, top_w[1] if top_w else 0)
    got = {r.folder: (r.latest_edit_count, r.latest_bot_edit_count, r.top_wiki_edit_count)
           for r in dashboard.dashboard_from_exports(spark.read.parquet(f"{d}/export_lines.parquet")).collect()}
    assert got == want


def test_lookup_csv_keeps_text_as_written(spark, tmp_path):
    from changefeed.sources.tables import lookup_scan

    # Made-up lookup rows with a trailing space, upper case and an empty family.
    path = tmp_path / "lookup.csv"
    path.write_text("wiki,project_family,language,region\n"
                    "a.example ,Fam ,en,Europe\nB.EXAMPLE,Fam,,Asia\nc.example,,de,\n")
    got = [tuple(r) for r in lookup_scan(spark, str(path)).collect()]
    assert got == [("a.example ", "Fam ", "en", "Europe"), ("B.EXAMPLE", "Fam", None, "Asia"),
                   ("c.example", None, "de", None)]
