"""Jobs over exported CSV snapshots, given as text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefeed.operators import dashboard
from changefeed.sources import exports
from changefeed.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_lines")


def typed_snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exported CSV data line as a typed row of its dataset."""
    return exports.typed_snapshot_rows(_lines(spark, tables_dir))


def csv_snapshot_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export folder and dataset, the data lines the dashboard reads (the folder's file, else the sample)."""
    return exports.csv_snapshot_read(_lines(spark, tables_dir))


def source_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and dataset, the file the dashboard serves, when it changed and whether it is the fallback."""
    return exports.source_status(_lines(spark, tables_dir))


def served_row_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of each served dataset in serving order, with the file they came from."""
    return dashboard.served_row_sets(_lines(spark, tables_dir))


def dashboard_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dashboard document per site: sources, summary and the three ordered row sets."""
    return dashboard.dashboard_document(_lines(spark, tables_dir))


def dashboard_from_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dashboard summary per export folder."""
    return dashboard.dashboard_from_exports(_lines(spark, tables_dir))


# Expected-result SQL (DuckDB, tables as views under their names).
SOURCE_STATUS_SQL = r"""
WITH files AS (
  SELECT path, max(modified_at) AS modified_at,
         regexp_extract(path, '^(.*)/(exports|sample)/', 1) AS site,
         regexp_replace(regexp_extract(path, '([^/]+)\.csv$', 1), '_sample$', '') AS dataset,
         regexp_matches(path, '/sample/[^/]+$') AS is_sample
  FROM export_lines GROUP BY path
)
SELECT site, dataset, arg_max(path, (NOT is_sample, modified_at, path)) AS path,
       arg_max(modified_at, (NOT is_sample, modified_at, path)) AS updated_at,
       NOT max(NOT is_sample) AS using_fallback
FROM files WHERE dataset IN ('throughput', 'by_wiki', 'by_project_family') GROUP BY site, dataset
"""

TYPED_SNAPSHOT_ROWS_SQL = r"""
WITH d AS (
  SELECT path, line_no, string_split(line, ',') AS parts,
         regexp_replace(regexp_extract(path, '([^/]+)\.csv$', 1), '_sample$', '') AS dataset
  FROM export_lines
  WHERE line_no > 1 AND regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
), f AS (
  SELECT path, line_no, dataset,
         coalesce(parts[1], '') AS f0, coalesce(parts[2], '') AS f1, coalesce(parts[3], '') AS f2,
         coalesce(parts[4], '') AS f3, coalesce(parts[5], '') AS f4
  FROM d WHERE dataset IN ('throughput', 'by_wiki', 'by_project_family')
)
SELECT path, line_no, dataset,
  CASE WHEN regexp_full_match(trim(f0), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?')
       THEN TRY_CAST(regexp_replace(trim(f0), 'Z$', '') || 'Z' AS TIMESTAMPTZ) END AS window_start,
  CASE WHEN regexp_full_match(trim(f1), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?')
       THEN TRY_CAST(regexp_replace(trim(f1), 'Z$', '') || 'Z' AS TIMESTAMPTZ) END AS window_end,
  CASE WHEN dataset <> 'throughput' THEN f2 END AS name,
  coalesce(CASE WHEN regexp_full_match(trim(CASE WHEN dataset = 'throughput' THEN f2 ELSE f3 END), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(CASE WHEN dataset = 'throughput' THEN f2 ELSE f3 END) AS BIGINT) END, 0) AS edit_count,
  CASE WHEN dataset = 'throughput'
       THEN coalesce(CASE WHEN regexp_full_match(trim(f3), '[+-]?[0-9]+') THEN TRY_CAST(trim(f3) AS BIGINT) END, 0)
  END AS bot_edit_count,
  CASE WHEN regexp_full_match(trim(f4), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?')
       THEN TRY_CAST(regexp_replace(trim(f4), 'Z$', '') || 'Z' AS TIMESTAMPTZ) END AS batch_written_at
FROM f
"""

CSV_SNAPSHOT_READ_SQL = r"""
WITH files AS (
  SELECT path,
         regexp_extract(path, '^(.*)/(exports|sample)/', 1) AS site,
         CASE WHEN NOT regexp_matches(path, '/sample/[^/]+$')
              THEN regexp_extract(path, '^(.*/exports/[^/]+)/[^/]+$', 1) END AS folder,
         regexp_replace(regexp_extract(path, '([^/]+)\.csv$', 1), '_sample$', '') AS dataset,
         regexp_matches(path, '/sample/[^/]+$') AS is_sample
  FROM (SELECT DISTINCT path FROM export_lines)
), known AS (
  SELECT * FROM files WHERE dataset IN ('throughput', 'by_wiki', 'by_project_family')
), folders AS (
  SELECT DISTINCT site, folder FROM known WHERE NOT is_sample
), wanted AS (
  SELECT site, folder, unnest(['throughput', 'by_wiki', 'by_project_family']) AS dataset FROM folders
), chosen AS (
  SELECT w.folder, w.dataset, coalesce(p.path, s.path) AS path,
         CASE WHEN p.path IS NOT NULL THEN 'primary' ELSE 'fallback' END AS source
  FROM wanted w
  LEFT JOIN known p ON NOT p.is_sample AND p.folder = w.folder AND p.dataset = w.dataset
  LEFT JOIN known s ON s.is_sample AND s.site = w.site AND s.dataset = w.dataset
)
SELECT c.folder, c.dataset, c.source, l.line_no, l.line
FROM chosen c JOIN export_lines l ON l.path = c.path
WHERE l.line_no > 1 AND regexp_replace(l.line, '^\s+|\s+$', '', 'g') <> ''
"""
