"""The event topic as a batch table or a stream.

In production the topic is a Kafka topic; for replays and tests it is a
folder of Parquet files with the same columns (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``).  Both streams
have the same schema, so every downstream step is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefeed.schemas import TOPIC_RECORD_SCHEMA


def stored_topic(tables_dir: str) -> str:
    """Path of the stored topic for a stream; the braces make it match one file and a folder of part files alike."""
    return f"{tables_dir}/{{topic_records.parquet}}"


def kafka_options(brokers: str, topic: str, starting_offsets: str = "latest",
                  max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Source options for a Kafka subscription that tolerates lost offsets."""
    if starting_offsets not in ("earliest", "latest") and not starting_offsets.startswith("{"):
        raise ValueError("starting_offsets must be 'earliest', 'latest' or a JSON offset map")
    opts = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "false",
    }
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return opts


def topic_stream(spark: SparkSession, *, path: str | None = None, file_glob: str | None = None,
                 brokers: str | None = None, topic: str | None = None,
                 starting_offsets: str | None = None, max_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of topic records.

    With ``brokers`` and ``topic`` it subscribes to Kafka
    (``failOnDataLoss=false``; from the latest offsets unless told otherwise;
    ``max_per_trigger`` caps offsets per trigger).
    With ``path`` it reads a folder of Parquet record files, oldest first
    (``max_per_trigger`` caps files per trigger; ``file_glob`` selects files).
    A folder is always read from its earliest file: a file source keeps no
    offsets to start from, so ``starting_offsets='latest'`` is refused.
    """
    if brokers is not None:
        opts = kafka_options(brokers, topic or "", starting_offsets or "latest", max_per_trigger)
        return spark.readStream.format("kafka").options(**opts).load()
    if path is None:
        raise ValueError("give either brokers and topic, or a path")
    if starting_offsets not in (None, "earliest"):
        raise ValueError("a folder topic can only be read from the earliest file")
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA).option("ignoreMissingFiles", "true")
    if file_glob is not None:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(int(max_per_trigger)))
    return reader.parquet(path)
