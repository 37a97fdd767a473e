"""Row sets as the dashboard serves them, over made-up export files."""

from __future__ import annotations

from datetime import datetime

from changefeed.plans import export_jobs, serving_jobs

HEADER = "window_start,window_end,name,edit_count,batch_written_at"
T = "2026-03-02T10:0{}:00"


def test_order_newest_batch_and_source(spark, tmp_path):
    wikis = [HEADER, f"{T.format(0)},{T.format(5)},old,9,{T.format(6)}", f"{T.format(0)},{T.format(5)},b,2,{T.format(7)}", "",
             f"{T.format(0)},{T.format(5)},a,2,{T.format(7)}", f"{T.format(0)},{T.format(5)},c,3,{T.format(7)}"]
    series = [HEADER, f"{T.format(5)},,7,9,{T.format(7)}", f"{T.format(0)},,5,x,{T.format(6)}", ",,1,0,"]
    files = {"s/exports/1/by_wiki.csv": [HEADER, "lost"], "s/exports/2/by_wiki.csv": wikis, "s/sample/throughput_sample.csv": series}
    lines = [(path, datetime(2026, 3, 2, 11, i), n, line) for i, (path, text) in enumerate(files.items()) for n, line in enumerate(text, 1)]
    spark.createDataFrame(lines, "path string, modified_at timestamp, line_no int, line string").write.parquet(f"{tmp_path}/export_lines.parquet")
    rows = export_jobs.served_row_sets(spark, str(tmp_path)).orderBy("dataset", "position").collect()
    assert [(r.position, r["name"], r.edit_count, r.human_edit_count, r.using_fallback) for r in rows] == [
        (1, "c", 3, None, False), (2, "b", 2, None, False), (3, "a", 2, None, False),
        (1, None, 1, 1, True), (2, None, 5, 5, True), (3, None, 7, 0, True)]


def test_a_batch_is_written_as_one_file(spark, sf0001):
    table = serving_jobs.snapshot_append(spark, sf0001)
    assert len(table.inputFiles()) == table.select("batch_id").distinct().count()
