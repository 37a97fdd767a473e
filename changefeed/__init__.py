"""changefeed: Spark jobs for streams of wiki change events.

The package turns raw event-stream text into versioned contract messages,
validates and enriches them, counts them in watermarked event-time windows,
keeps the running counts as revision tables and serves rankings, a KPI
summary and CSV snapshots from those tables.  Every transformation is a
``DataFrame -> DataFrame`` function built from Spark's own expressions, so the
same code runs on batch tables and on Structured Streaming sources.

Sub-packages:

* ``functions`` - ``Column`` expressions (time text, loose JSON values, KPIs).
* ``sources``   - readers and writers: topic, feed text, lookup, revision
  tables, exported CSV snapshots.
* ``operators`` - relational steps: contract parsing, enrichment, windowed
  counts, revision-log serving, analytics.
* ``plans``     - end-to-end jobs that read a folder of tables and return a
  DataFrame.
* ``streaming`` - the counting streams, their batch writer and restart runner.
"""

__all__ = ["config", "schemas"]
