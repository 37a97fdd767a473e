"""A topic stored as a folder of part files, and one without events."""

from changefeed.plans import topic_jobs
from changefeed.streaming import jobs
from tests.conftest import data_dir


def test_part_files_are_all_read(spark, tmp_path):
    source = data_dir("sf0.001")
    spark.read.parquet(f"{source}/topic_records.parquet").repartition(3).write.parquet(f"{tmp_path}/topic_records.parquet")
    streamed = sorted(map(tuple, jobs.stream_throughput_table(spark, str(tmp_path)).collect()))
    assert streamed and streamed == sorted(map(tuple, topic_jobs.throughput_by_window(spark, source).collect()))
    assert topic_jobs.stream_source(spark, str(tmp_path)).count() == spark.read.parquet(f"{source}/topic_records.parquet").count()


def test_no_events(spark, tmp_path):
    spark.read.parquet(data_dir("sf0.001") + "/topic_records.parquet").limit(0).write.parquet(f"{tmp_path}/topic_records.parquet")
    assert jobs.stream_throughput_table(spark, str(tmp_path)).count() == 0
    assert topic_jobs.rejected_messages(spark, str(tmp_path)).count() == 0
