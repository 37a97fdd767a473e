"""Exported CSV snapshots, seen as text lines.

Export folders ``<site>/exports/<stamp>/`` hold ``throughput.csv``,
``by_wiki.csv`` and ``by_project_family.csv``; ``<site>/sample/`` holds the
fallback files ``<dataset>_sample.csv``.  A file is known by its lines
(``path``, ``modified_at``, ``line_no``, ``line``): a file without lines is
missing.  Everything here is a projection, an aggregate or an equi-join on
path or folder keys; no file's rows are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.functions.loose_json import ustrip
from changefeed.functions.timetext import parse_export_time

DATASETS = ["throughput", "by_wiki", "by_project_family"]


#: How exports are written and read back: standard quoting, and empty fields for nulls (empty text is quoted).
CSV_FORMAT = {"header": "true", "quote": '"', "escape": '"',
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the three files of one published export, numbered in file order.

    Fields may hold commas, quotes and line breaks.  Each file is bounded by
    its export limit and read by one task, which numbers its rows.
    """
    out = None
    for dataset in DATASETS:
        key = [] if dataset == "throughput" else ["name"]
        names = ["window_start", "window_end", *key, "edit_count", *([] if key else ["bot_edit_count"]), "batch_written_at"]
        raw = (spark.read.schema(", ".join(f"{n} string" for n in names)).options(**CSV_FORMAT).option("multiLine", True)
               .option("nullValue", "\x00")  # any but "", which would also turn quoted empty text into null
               .csv(f"{folder}/{dataset}.csv"))
        rows = raw.select(
            F.lit(dataset).alias("dataset"), (F.monotonically_increasing_id() + 1).cast("int").alias("row_no"),
            parse_export_time(F.col("window_start")).alias("window_start"), parse_export_time(F.col("window_end")).alias("window_end"),
            (F.col("name") if key else F.lit(None).cast("string")).alias("name"), F.col("edit_count").try_cast("bigint").alias("edit_count"),
            (F.lit(None) if key else F.col("bot_edit_count")).try_cast("bigint").alias("bot_edit_count"),
            parse_export_time(F.col("batch_written_at")).alias("batch_written_at"))
        out = rows if out is None else out.unionByName(rows)
    return out


def read_export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every CSV file under ``root`` with path and modification time."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.csv").load(root))
    lines = files.select(
        F.col("path"), F.col("modificationTime").alias("modified_at"),
        F.posexplode(F.split(F.regexp_replace(F.decode(F.col("content"), "UTF-8"), "\n$", ""), "\n")).alias("i", "line"))
    return lines.select("path", "modified_at", (F.col("i") + 1).cast("int").alias("line_no"),
                        F.regexp_replace("line", "\r$", "").alias("line"))


def site_of(path: Column) -> Column:
    """The site of an export path: everything before ``/exports/`` or ``/sample/``."""
    return F.regexp_extract(path, r"^(.*)/(exports|sample)/", 1)


def folder_of(path: Column) -> Column:
    """The export folder of a path under ``/exports/``."""
    return F.regexp_extract(path, r"^(.*/exports/[^/]+)/[^/]+$", 1)


def dataset_of(path: Column) -> Column:
    """The dataset named by a CSV file (its name without ``.csv`` and ``_sample``)."""
    name = F.regexp_extract(path, r"([^/]+)\.csv$", 1)
    return F.regexp_replace(name, "_sample$", "")


def is_sample(path: Column) -> Column:
    """Whether a path is a sample (fallback) file."""
    return path.rlike(r"/sample/[^/]+$")


def export_files(lines: DataFrame) -> DataFrame:
    """One row per known file: path, modified_at, site, folder (null for
    samples), dataset and whether it is a sample."""
    files = lines.groupBy("path").agg(F.max("modified_at").alias("modified_at"))
    p = F.col("path")
    return files.select(
        "path", "modified_at", site_of(p).alias("site"),
        F.when(~is_sample(p), folder_of(p)).alias("folder"),
        dataset_of(p).alias("dataset"), is_sample(p).alias("is_sample"),
    ).where(F.col("dataset").isin(DATASETS))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines other than the header whose text is not blank."""
    return lines.where((F.col("line_no") > 1) & (ustrip(F.col("line")) != ""))


def _count(field: Column) -> Column:
    t = F.trim(field)
    return F.coalesce(F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint")), F.lit(0).cast("bigint"))


def typed_snapshot_rows(lines: DataFrame) -> DataFrame:
    """Each data line as a typed row of its dataset.

    Fields split on commas, missing trailing fields empty.  Times take
    ``yyyy-MM-ddTHH:mm:ss[.fraction]`` with or without ``Z`` (zone-less is
    UTC); other text is null.  A count that is empty or not an optionally
    signed integer is 0.
    """
    d = data_lines(lines).withColumn("dataset", dataset_of(F.col("path"))).where(F.col("dataset").isin(DATASETS))
    fields = F.split(F.col("line"), ",", -1)

    def fld(i: int) -> Column:
        return F.coalesce(F.get(fields, i), F.lit(""))

    thr = F.col("dataset") == "throughput"
    return d.select(
        "path", "line_no", "dataset",
        parse_export_time(fld(0)).alias("window_start"),
        parse_export_time(fld(1)).alias("window_end"),
        F.when(~thr, fld(2)).alias("name"),
        _count(F.when(thr, fld(2)).otherwise(fld(3))).alias("edit_count"),
        F.when(thr, _count(fld(3))).alias("bot_edit_count"),
        parse_export_time(fld(4)).alias("batch_written_at"),
    )


def csv_snapshot_read(lines: DataFrame) -> DataFrame:
    """Per export folder and dataset, the lines the dashboard would read.

    The folder's own file if it has any line (a header-only file counts,
    source ``primary``); else the site's sample file (``fallback``); else no
    rows.  Output: folder, dataset, source, line_no, line of data lines.
    """
    files = export_files(lines)
    primary = files.where(~F.col("is_sample")).select("folder", "dataset", F.col("path").alias("primary_path"))
    samples = files.where(F.col("is_sample")).select("site", "dataset", F.col("path").alias("sample_path"))
    folders = files.where(~F.col("is_sample")).select("site", "folder").distinct()
    wanted = folders.withColumn("dataset", F.explode(F.array(*[F.lit(d) for d in DATASETS])))
    chosen = (wanted.join(primary, ["folder", "dataset"], "left").join(samples, ["site", "dataset"], "left")
              .select("folder", "dataset",
                      F.coalesce("primary_path", "sample_path").alias("path"),
                      F.when(F.col("primary_path").isNotNull(), F.lit("primary")).otherwise(F.lit("fallback"))
                      .alias("source"))
              .where(F.col("path").isNotNull()))
    return data_lines(lines).join(chosen, "path").select(
        "folder", "dataset", "source", "line_no", "line")


def source_status(lines: DataFrame) -> DataFrame:
    """Per site and dataset: the file the dashboard serves (the newest export
    file, ties by greatest path, else the sample), its modification time and
    whether it is the fallback."""
    files = export_files(lines)
    pick = F.max(F.struct((~F.col("is_sample")).alias("is_export"), "modified_at", "path")).alias("p")
    return files.groupBy("site", "dataset").agg(pick).select(
        "site", "dataset", F.col("p.path").alias("path"), F.col("p.modified_at").alias("updated_at"),
        (~F.col("p.is_export")).alias("using_fallback"))
