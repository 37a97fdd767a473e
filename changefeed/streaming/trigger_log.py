"""A table of what every trigger of the running streams read.

Spark reports each finished trigger to its listeners.  This one stores the
offsets that the trigger reached and the watermark it worked with, so that lost
and late events can be traced afterwards (see ``operators.triggers``).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener

from changefeed.session import path_exists, write_text

SCHEMA = "query string, batch_id long, topic string, partition long, end_offset long, watermark timestamp, read_count long, triggered_at timestamp"


def trigger_rows(progress: dict) -> list[dict]:
    """One row per topic partition of a trigger's progress report; a file source has one row without topic."""
    shared = {"query": progress["name"], "batch_id": progress["batchId"], "watermark": progress.get("eventTime", {}).get("watermark"),
              "read_count": progress.get("numInputRows", 0), "triggered_at": progress["timestamp"]}
    rows = []
    for source in progress["sources"]:
        end = source.get("endOffset") or {}
        end = json.loads(end) if isinstance(end, str) else end
        if "logOffset" in end:
            rows.append(shared | {"end_offset": end["logOffset"]})
        else:
            rows += [shared | {"topic": t, "partition": int(p), "end_offset": o} for t, parts in end.items() for p, o in parts.items()]
    return rows


class TriggerLog(StreamingQueryListener):
    """Appends every trigger of the session's named streams to a folder of JSON lines, one small file per trigger.

    Register it with ``spark.streams.addListener``.  A trigger that runs again after a failure replaces its file.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def onQueryStarted(self, event) -> None:
        """Nothing to store yet."""

    def onQueryProgress(self, event) -> None:
        """Stores the finished trigger."""
        progress = json.loads(event.progress.json)
        if progress.get("name"):
            lines = "".join(json.dumps(r) + "\n" for r in trigger_rows(progress))
            write_text(self.spark, f"{self.path}/{progress['name']}-{progress['batchId']:010d}.json", lines)

    def onQueryIdle(self, event) -> None:
        """An idle stream read nothing."""

    def onQueryTerminated(self, event) -> None:
        """Its triggers are stored already."""


def read_trigger_log(spark: SparkSession, path: str) -> DataFrame:
    """The stored triggers: query, batch_id, topic, partition, end_offset, watermark, read_count and triggered_at."""
    return spark.read.schema(SCHEMA).json(path) if path_exists(spark, path) else spark.createDataFrame([], SCHEMA)
