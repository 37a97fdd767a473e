"""Jobs that rebuild, compact and re-read the revision tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefeed import config
from changefeed.operators import backfill, compaction, revisions
from changefeed.schemas import BY_FAMILY_SCHEMA, BY_WIKI_SCHEMA, THROUGHPUT_SCHEMA
from changefeed.session import work_dir
from changefeed.sources.tables import lookup_scan, read_table, table_path

REVISION_LOGS = {"throughput_revisions": THROUGHPUT_SCHEMA, "wiki_revisions": BY_WIKI_SCHEMA, "family_revisions": BY_FAMILY_SCHEMA}


def _compact(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    logs = {name: read_table(spark, tables_dir, name).select(*schema.names) for name, schema in REVISION_LOGS.items()}
    return compaction.compact_tables(spark, logs, root)


def compact_revision_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrites the three revision tables into few files per day; returns each day's rows before and after."""
    return _compact(spark, tables_dir, work_dir(spark, "compacted"))


def latest_from_compacted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export's by-wiki rows, read from the newest days of the compacted table instead of the whole log."""
    root = work_dir(spark, "compacted")
    _compact(spark, tables_dir, root)
    newest = compaction.read_compacted(spark, root, "wiki_revisions", BY_WIKI_SCHEMA, newest_rows=config.EXPORT_LIMIT_WIKI)
    return revisions.latest_by_key(newest, "wiki", config.EXPORT_LIMIT_WIKI)


def backfill_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds the three metric tables from the captured feed; returns the counts per window and wiki."""
    lookup = lookup_scan(spark, table_path(tables_dir, "wiki_lookup"))
    return backfill.backfill(spark, read_table(spark, tables_dir, "feed_lines"), lookup, work_dir(spark, "backfill"))


# Expected-result SQL (DuckDB, tables as views under their names).
COMPACT_REVISION_TABLES_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, (batch_written_at AT TIME ZONE 'UTC')::DATE AS day, sum(n)::BIGINT AS row_count, count(*)::BIGINT AS kept_count
FROM (SELECT {", ".join(schema.names)}, count(*) AS n FROM {name} GROUP BY ALL) GROUP BY ALL""" for name, schema in REVISION_LOGS.items())
