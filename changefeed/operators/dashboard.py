"""The dashboard document, assembled from exported snapshots.

Per site: the file served for each dataset (the newest export, else the
sample), its typed rows, the eleven-figure summary and the three ordered row
sets.  Row sets are nested arrays built per site from already bounded data:
an export holds at most its export limit of rows.  All rows of the newest
batch are kept unless a limit is given.  The document checkpoints
its two small intermediate tables to the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changefeed import config
from changefeed.functions.kpi import bot_percentage, human_edit_count
from changefeed.functions.timetext import iso_millis
from changefeed.operators.revisions import dashboard_summary
from changefeed.sources.exports import csv_snapshot_read, export_files, source_status, typed_snapshot_rows


def served_rows(lines: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Typed rows of the file served for each site and dataset."""
    status = (status if status is not None else source_status(lines)).select("site", "dataset", "path",
                                                                             "using_fallback")
    return typed_snapshot_rows(lines).join(status, ["path", "dataset"])


def served_row_sets(lines: DataFrame) -> DataFrame:
    """Every row that the dashboard serves, numbered in serving order per site and dataset, with its file.

    Throughput is served whole, by window; the other sets hold the rows of the
    file's newest batch (all, if no row has a write time), highest count
    first.  Ties stay in line order.
    """
    rows = typed_snapshot_rows(lines).join(source_status(lines), ["path", "dataset"])
    series = F.col("dataset") == "throughput"
    served = Window.partitionBy("site", "dataset")
    order = served.orderBy(F.when(series, F.col("window_start")).asc_nulls_first(),
                           F.when(~series, F.col("edit_count")).desc_nulls_last(), "line_no")
    return (rows.withColumn("newest", F.max("batch_written_at").over(served))
            .where(series | F.col("newest").isNull() | (F.col("batch_written_at") == F.col("newest")))
            .withColumn("position", F.row_number().over(order))
            .withColumn("human_edit_count", F.when(series, human_edit_count(F.col("edit_count"), F.col("bot_edit_count"))))
            .select("site", "dataset", "position", "window_start", "window_end", "name", "edit_count", "bot_edit_count",
                    "human_edit_count", "batch_written_at", "path", "updated_at", "using_fallback"))


def _family_rows(rows: DataFrame, dataset: str, key: str) -> DataFrame:
    return rows.where(F.col("dataset") == dataset).select(
        "site", "window_start", "window_end", F.col("name").alias(key), "edit_count", "batch_written_at")


def _newest_top(rows: DataFrame, key: str, n: int | None) -> DataFrame:
    """The site's newest-batch rows ranked by count (all its rows, if none has
    a write time); a site's rows are one served export file, bounded by the
    export limit."""
    site = Window.partitionBy("site")
    order = site.orderBy(F.col("edit_count").desc(), F.col("window_start").desc(), F.col(key).asc())
    return (rows.withColumn("newest", F.max("batch_written_at").over(site))
            .where(F.col("newest").isNull() | (F.col("batch_written_at") == F.col("newest")))
            .withColumn("rank", F.row_number().over(order)).where(F.lit(True) if n is None else F.col("rank") <= n).drop("newest"))


#: Figures that are 0, not null, where nothing was served.
_ZERO_FIGURES = {"latest_edit_count": 0, "latest_bot_edit_count": 0, "latest_human_edit_count": 0, "latest_bot_percentage": 0.0,
                 "top_wiki_edit_count": 0, "top_project_family_edit_count": 0}


def summary_per(groups: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """The summary of every group, also of those whose files hold no rows."""
    return groups.join(summary, key, "left").fillna(_ZERO_FIGURES)


def dashboard_document(lines: DataFrame, generated_at=None,
                       wiki_limit: int | None = None,
                       family_limit: int | None = None) -> DataFrame:
    """One row per site: ``generated_at``, ``data_dir``, ``sources``,
    ``summary``, ``throughput``, ``by_wiki``, ``by_project_family`` and the
    whole document as JSON text in ``document``."""
    gen = F.current_timestamp() if generated_at is None else F.lit(generated_at).cast("timestamp")
    # The status and the served rows are small and read several times below;
    # a reliable checkpoint computes each once and cuts the lineage.
    status = source_status(lines).checkpoint()
    rows = served_rows(lines, status).checkpoint()
    thr = rows.where(F.col("dataset") == "throughput").select(
        "site", "window_start", "window_end", "edit_count", F.col("bot_edit_count"), "batch_written_at")
    wik = _family_rows(rows, "by_wiki", "wiki")
    fam = _family_rows(rows, "by_project_family", "project_family")
    summary = summary_per(status.select("site").distinct(), dashboard_summary(thr, wik, fam, ["site"]), "site")
    summary = summary.select("site", F.struct(*[c for c in summary.columns if c != "site"]).alias("summary"))

    series = thr.withColumn("human_edit_count", human_edit_count(F.col("edit_count"), F.col("bot_edit_count"))) \
        .withColumn("bot_percentage", bot_percentage(F.col("edit_count"), F.col("bot_edit_count")))
    shown = ["window_start", "window_end", "edit_count", "bot_edit_count", "human_edit_count", "bot_percentage", "batch_written_at"]
    ordered = F.sort_array(F.collect_list(F.struct("window_start", (-F.unix_micros("batch_written_at")).alias("newest_first"), F.struct(*shown).alias("row"))))
    series_sets = series.groupBy("site").agg(F.transform(ordered, lambda x: x["row"]).alias("throughput"))
    wiki_sets = _newest_top(wik, "wiki", wiki_limit).groupBy("site").agg(F.sort_array(F.collect_list(F.struct(
        "rank", "wiki", "edit_count", "window_start", "window_end", "batch_written_at"))).alias("by_wiki"))
    fam_sets = _newest_top(fam, "project_family", family_limit).groupBy("site").agg(F.sort_array(F.collect_list(
        F.struct("rank", "project_family", "edit_count", "window_start", "window_end", "batch_written_at")))
        .alias("by_project_family"))
    sources = status.groupBy("site").agg(F.sort_array(F.collect_list(F.struct(
        "dataset", "path", "updated_at", "using_fallback"))).alias("sources"))

    doc = (sources.join(summary, "site", "left").join(series_sets, "site", "left")
           .join(wiki_sets, "site", "left").join(fam_sets, "site", "left")
           .withColumn("generated_at", gen)
           .withColumn("data_dir", F.col("site")))
    for c in ["throughput", "by_wiki", "by_project_family"]:
        doc = doc.withColumn(c, F.coalesce(F.col(c), F.array()))
    doc = doc.select("site", "generated_at", "data_dir", "sources", "summary", "throughput", "by_wiki",
                     "by_project_family")
    as_json = F.to_json(F.struct(iso_millis(F.col("generated_at")).alias("generated_at"), "data_dir", "sources",
                                 "summary", "throughput", "by_wiki", "by_project_family"), {"ignoreNullFields": "false"})
    return doc.withColumn("document", as_json)


def dashboard_from_exports(lines: DataFrame) -> DataFrame:
    """One summary row per export folder, from its three files (each falling
    back to the site's sample file when missing)."""
    chosen = csv_snapshot_read(lines)
    typed = typed_snapshot_rows(chosen.withColumn("path", F.concat(F.col("folder"), F.lit("/"),
                                                                     F.col("dataset"), F.lit(".csv"))))
    typed = typed.withColumn("folder", F.regexp_extract("path", r"^(.*)/[^/]+$", 1))
    thr = typed.where(F.col("dataset") == "throughput")
    wik = typed.where(F.col("dataset") == "by_wiki").withColumnRenamed("name", "wiki")
    fam = typed.where(F.col("dataset") == "by_project_family").withColumnRenamed("name", "project_family")
    folders = export_files(lines).where(~F.col("is_sample")).select("folder").distinct()
    return summary_per(folders, dashboard_summary(thr, wik, fam, ["folder"]), "folder")
