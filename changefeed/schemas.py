"""Schemas of the contract message, the topic records and the tables."""

from pyspark.sql import types as T

# The 13 contract fields in wire order.
CONTRACT_FIELDS = [
    "event_time", "ingest_time", "source", "schema_version", "wiki", "title",
    "namespace_id", "event_type", "user", "bot", "minor", "comment", "meta_uri",
]

CONTRACT_SCHEMA = T.StructType([
    T.StructField("event_time", T.StringType()),
    T.StructField("ingest_time", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("schema_version", T.StringType()),
    T.StructField("wiki", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("namespace_id", T.IntegerType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("bot", T.BooleanType()),
    T.StructField("minor", T.BooleanType()),
    T.StructField("comment", T.StringType()),
    T.StructField("meta_uri", T.StringType()),
])

# Records as a broker-backed streaming source delivers them.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

RECORD_ID = ["topic", "partition", "offset"]

FEED_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

LOOKUP_COLUMNS = ["wiki", "project_family", "language", "region"]
LOOKUP_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LOOKUP_COLUMNS])

_WINDOW = [
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
]
_WRITTEN = [T.StructField("batch_written_at", T.TimestampType())]

THROUGHPUT_SCHEMA = T.StructType(_WINDOW + [
    T.StructField("edit_count", T.LongType()),
    T.StructField("bot_edit_count", T.LongType()),
] + _WRITTEN)

BY_WIKI_SCHEMA = T.StructType(_WINDOW + [
    T.StructField("wiki", T.StringType()),
    T.StructField("edit_count", T.LongType()),
] + _WRITTEN)

BY_FAMILY_SCHEMA = T.StructType(_WINDOW + [
    T.StructField("project_family", T.StringType()),
    T.StructField("edit_count", T.LongType()),
] + _WRITTEN)

# Revision tables: name -> (schema, key column or None).
REVISION_TABLES = {
    "throughput": (THROUGHPUT_SCHEMA, None),
    "by_wiki": (BY_WIKI_SCHEMA, "wiki"),
    "by_project_family": (BY_FAMILY_SCHEMA, "project_family"),
}

EXPORT_LINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


def partitioned(schema: T.StructType, partition_cols: dict[str, T.DataType]) -> T.StructType:
    """``schema`` plus partition columns, for reading a partitioned table with
    fixed types instead of types inferred from folder names."""
    return T.StructType(list(schema.fields) + [T.StructField(n, t) for n, t in partition_cols.items()])


# Revision tables as the counting streams write them.
REVISION_PARTITIONS = {"run_id": T.StringType(), "batch_id": T.LongType()}
