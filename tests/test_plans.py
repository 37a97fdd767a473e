"""Physical plans: the shapes the jobs are designed to have."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from changefeed.operators.enrich import enrich_lookup
from changefeed.operators.metrics import family_counts
from changefeed.plans import export_jobs, feed_jobs, serving_jobs, topic_jobs

READ_ONLY_JOBS = [
    topic_jobs.parse_contract, topic_jobs.filter_schema_version, topic_jobs.parse_event_time,
    topic_jobs.filter_event_time, topic_jobs.filter_wiki, topic_jobs.lookup_scan, topic_jobs.lookup_dedup,
    topic_jobs.enrich_lookup, topic_jobs.enrichment_defaults, topic_jobs.tumbling_window,
    topic_jobs.throughput_by_window, topic_jobs.counts_by_wiki, topic_jobs.counts_by_project_family,
    topic_jobs.batch_stamp, feed_jobs.sse_data_lines, feed_jobs.normalize_events, feed_jobs.resolve_event_time,
    feed_jobs.normalize_iso_text, feed_jobs.epoch_to_iso, feed_jobs.text_or_default, feed_jobs.int_or_zero,
    feed_jobs.truthy_flag, feed_jobs.stringify_nullable, feed_jobs.truncate_comment, feed_jobs.iso_millis,
    feed_jobs.ingest_limit, serving_jobs.row_counts, serving_jobs.snapshot_scan, serving_jobs.current_value_per_key,
    serving_jobs.top_n_per_window, serving_jobs.batch_preview, serving_jobs.latest_throughput,
    serving_jobs.latest_by_wiki, serving_jobs.latest_by_project_family, serving_jobs.throughput_series,
    serving_jobs.newest_batch_rows, serving_jobs.top_wikis_newest_batch, serving_jobs.top_families_newest_batch,
    serving_jobs.recent_windows, serving_jobs.latest_throughput_row, serving_jobs.dashboard_summary,
    serving_jobs.bot_vs_human_series, serving_jobs.human_edit_count, serving_jobs.time_labels,
    serving_jobs.throughput_moving_average, serving_jobs.traffic_spike_flags, serving_jobs.csv_line,
    export_jobs.typed_snapshot_rows, export_jobs.csv_snapshot_read, export_jobs.source_status,
    export_jobs.dashboard_document, export_jobs.dashboard_from_exports,
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_no_python_evaluation(spark, sf001, job):
    p = plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in p


def test_enrichment_is_a_broadcast_join(spark, sf001):
    p = plan(topic_jobs.counts_by_project_family(spark, sf001))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_topic_is_parsed_once_from_a_pruned_scan(spark, sf001):
    df = topic_jobs.throughput_by_window(spark, sf001)
    p = plan(df)
    assert p.count("from_json(") == 1 and "Generate" in p
    formatted = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "ReadSchema: struct<value:binary>" in formatted


def test_partial_aggregation_before_shuffle(spark, sf001):
    p = plan(topic_jobs.counts_by_wiki(spark, sf001))
    assert "partial_count" in p


def test_global_slices_are_top_k(spark, sf001):
    for job in (serving_jobs.latest_throughput, serving_jobs.latest_by_wiki, serving_jobs.recent_windows):
        assert "TakeOrderedAndProject" in plan(job(spark, sf001))


def test_ranks_within_windows_use_a_group_limit(spark, sf001):
    assert "WindowGroupLimit" in plan(serving_jobs.top_n_per_window(spark, sf001))


def test_summary_needs_no_join(spark, sf001):
    p = plan(serving_jobs.dashboard_summary(spark, sf001))
    assert "Join" not in p and "CartesianProduct" not in p


def test_a_hot_wiki_is_spread_over_tasks_when_the_lookup_is_not_broadcast(spark):
    events = spark.range(9000).select(F.timestamp_seconds(F.col("id")).alias("event_ts"), F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("w"), "id")).alias("wiki"))
    lookup = spark.createDataFrame([("hot", "F", "en", "x"), ("hot", "G", "en", "x"), ("w1", "H", None, "x")], "wiki string, project_family string, language string, region string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        spread = enrich_lookup(events, lookup, spread=16)
        assert "SortMergeJoin" in plan(spread)
        tasks = spread.filter("wiki = 'hot'").groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) > 4 and max(r["count"] for r in tasks) < 1500
        assert spread.groupBy("wiki", "project_family", "language").count().exceptAll(enrich_lookup(events, lookup).groupBy("wiki", "project_family", "language").count()).count() == 0
        # In batch the join comes after a count per wiki.
        p = plan(family_counts(events, lookup))
        assert p.index("SortMergeJoin") < p.index("partial_count(1)")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
