"""Source options and argument checks (Kafka itself needs a broker)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from changefeed import config
from changefeed.session import work_dir
from changefeed.sources import sinks
from changefeed.sources.topic import kafka_options, topic_stream


def test_kafka_options():
    opts = kafka_options("b1:9092,b2:9092", "events", "latest", 5000)
    assert opts == {"kafka.bootstrap.servers": "b1:9092,b2:9092", "subscribe": "events",
                    "startingOffsets": "latest", "failOnDataLoss": "false", "maxOffsetsPerTrigger": "5000"}
    assert "maxOffsetsPerTrigger" not in kafka_options("b:1", "t")
    assert kafka_options("b:1", "t")["startingOffsets"] == "latest"
    with pytest.raises(ValueError):
        kafka_options("b:1", "t", "newest")


def test_folder_topic_arguments(spark, sf001):
    with pytest.raises(ValueError):
        topic_stream(spark)
    with pytest.raises(ValueError):
        topic_stream(spark, path=sf001, starting_offsets="latest")
    s = topic_stream(spark, path=sf001, file_glob="topic_records.parquet", max_per_trigger=2)
    assert s.isStreaming and s.columns == ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def test_producer_settings_wait_for_all_replicas():
    assert config.KAFKA_PRODUCER_OPTIONS == {"kafka.acks": "all", "kafka.retries": "10"}


def test_many_small_partitions_are_written_by_several_tasks(spark):
    out = work_dir(spark, "dealt")
    sinks.write_partitions(spark.range(120).selectExpr("id", "id div 3 as batch_id"), out, ["batch_id"], deal=True)
    written = spark.read.parquet(out).select("id", "batch_id", F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).alias("task")).collect()
    assert sorted((r.id, r.batch_id) for r in written) == [(i, i // 3) for i in range(120)]
    assert len({(r.batch_id, r.task) for r in written}) == 40  # one file a batch
    assert len({r.task for r in written}) > 1


def test_large_partition_is_split_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(sinks, "ROWS_PER_FILE", 100)
    rows = spark.range(1000).selectExpr("id", "if(id < 990, null, id) as batch_id")
    dealt = sinks.deal_partitions(rows, ["batch_id"])
    assert dealt.columns == rows.columns and sorted(r.id for r in dealt.collect()) == list(range(1000))
    assert dealt.where("batch_id is null").select(F.spark_partition_id()).distinct().count() > 1
