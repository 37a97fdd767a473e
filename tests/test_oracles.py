"""Jobs whose result is fully determined, checked against expected-result SQL."""

from __future__ import annotations

import pytest

from changefeed.plans import export_jobs, feed_jobs, serving_jobs, topic_jobs, trigger_jobs
from changefeed.streaming import jobs as stream_jobs
from tests.compare import assert_matches_sql

CASES = [
    (topic_jobs.filter_schema_version, topic_jobs.FILTER_SCHEMA_VERSION_SQL),
    (topic_jobs.parse_event_time, topic_jobs.PARSE_EVENT_TIME_SQL),
    (topic_jobs.filter_event_time, topic_jobs.FILTER_EVENT_TIME_SQL),
    (topic_jobs.filter_wiki, topic_jobs.FILTER_WIKI_SQL),
    (topic_jobs.tumbling_window, topic_jobs.TUMBLING_WINDOW_SQL),
    (topic_jobs.throughput_by_window, topic_jobs.THROUGHPUT_BY_WINDOW_SQL),
    (topic_jobs.counts_by_wiki, topic_jobs.COUNTS_BY_WIKI_SQL),
    (topic_jobs.enrichment_defaults, topic_jobs.ENRICHMENT_DEFAULTS_SQL),
    (topic_jobs.lookup_scan, topic_jobs.LOOKUP_SCAN_SQL),
    (topic_jobs.rejected_messages, topic_jobs.REJECTED_MESSAGES_SQL),
    (topic_jobs.batch_stamp, topic_jobs.BATCH_STAMP_SQL),
    (serving_jobs.row_counts, serving_jobs.ROW_COUNTS_SQL),
    (serving_jobs.snapshot_scan, serving_jobs.SNAPSHOT_SCAN_SQL),
    (serving_jobs.current_value_per_key, serving_jobs.CURRENT_VALUE_PER_KEY_SQL),
    (serving_jobs.top_n_per_window, serving_jobs.TOP_N_PER_WINDOW_SQL),
    (serving_jobs.snapshot_append, serving_jobs.SNAPSHOT_APPEND_SQL),
    (serving_jobs.batch_preview, serving_jobs.BATCH_PREVIEW_SQL),
    (serving_jobs.newest_batch_rows, serving_jobs.NEWEST_BATCH_ROWS_SQL),
    (serving_jobs.latest_throughput_row, serving_jobs.LATEST_THROUGHPUT_ROW_SQL),
    (serving_jobs.bot_vs_human_series, serving_jobs.BOT_VS_HUMAN_SERIES_SQL),
    (serving_jobs.human_edit_count, serving_jobs.HUMAN_EDIT_COUNT_SQL),
    (serving_jobs.time_labels, serving_jobs.TIME_LABELS_SQL),
    (serving_jobs.csv_line, serving_jobs.CSV_LINE_SQL),
    (feed_jobs.sse_data_lines, feed_jobs.SSE_DATA_LINES_SQL),
    (feed_jobs.iso_millis, feed_jobs.ISO_MILLIS_SQL),
    (feed_jobs.ingest_limit, feed_jobs.INGEST_LIMIT_SQL),
    (export_jobs.source_status, export_jobs.SOURCE_STATUS_SQL),
    (topic_jobs.parse_contract, topic_jobs.PARSE_CONTRACT_SQL),
    (feed_jobs.text_or_default, feed_jobs.TEXT_OR_DEFAULT_SQL),
    (feed_jobs.int_or_zero, feed_jobs.INT_OR_ZERO_SQL),
    (feed_jobs.truthy_flag, feed_jobs.TRUTHY_FLAG_SQL),
    (export_jobs.typed_snapshot_rows, export_jobs.TYPED_SNAPSHOT_ROWS_SQL),
    (export_jobs.csv_snapshot_read, export_jobs.CSV_SNAPSHOT_READ_SQL),
    (topic_jobs.lookup_dedup, topic_jobs.LOOKUP_DEDUP_SQL),
    (topic_jobs.enrich_lookup, topic_jobs.ENRICH_LOOKUP_SQL),
    (topic_jobs.counts_by_project_family, topic_jobs.COUNTS_BY_PROJECT_FAMILY_SQL),
    (topic_jobs.unmapped_wikis, topic_jobs.UNMAPPED_WIKIS_SQL),
    (trigger_jobs.late_events_by_window, trigger_jobs.LATE_EVENTS_BY_WINDOW_SQL),
    (trigger_jobs.stream_progress, trigger_jobs.STREAM_PROGRESS_SQL),
    (trigger_jobs.watermark_delays, trigger_jobs.WATERMARK_DELAYS_SQL),
    (serving_jobs.metric_reconciliation, serving_jobs.METRIC_RECONCILIATION_SQL),
    (serving_jobs.hourly_wiki_trend, serving_jobs.HOURLY_WIKI_TREND_SQL),
    (stream_jobs.stream_throughput_table, stream_jobs.STREAM_THROUGHPUT_TABLE_SQL),
    (stream_jobs.stream_wiki_table, stream_jobs.STREAM_WIKI_TABLE_SQL),
    (stream_jobs.stream_family_table, stream_jobs.STREAM_FAMILY_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, job, sql, which):
    from tests.conftest import data_dir

    d = data_dir(which)
    assert_matches_sql(job(spark, d), d, sql)


ZONE_SENSITIVE = [
    (topic_jobs.parse_event_time, topic_jobs.PARSE_EVENT_TIME_SQL),
    (topic_jobs.throughput_by_window, topic_jobs.THROUGHPUT_BY_WINDOW_SQL),
    (serving_jobs.time_labels, serving_jobs.TIME_LABELS_SQL),
    (serving_jobs.csv_line, serving_jobs.CSV_LINE_SQL),
    (feed_jobs.iso_millis, feed_jobs.ISO_MILLIS_SQL),
    (export_jobs.typed_snapshot_rows, export_jobs.TYPED_SNAPSHOT_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", ZONE_SENSITIVE, ids=[c[0].__name__ for c in ZONE_SENSITIVE])
def test_results_do_not_depend_on_session_zone_or_ansi(spark, job, sql):
    from tests.conftest import data_dir

    d = data_dir("sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert_matches_sql(job(spark, d), d, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.unset("spark.sql.ansi.enabled")
