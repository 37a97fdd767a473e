"""Default parameters of the pipeline.

Every value here is a keyword default of some function; nothing reads the
environment.  Durations use Spark's interval text.
"""

# Event-time window length, watermark delay and micro-batch trigger interval.
WINDOW_DURATION = "5 minutes"
WATERMARK_DELAY = "10 minutes"
TRIGGER_INTERVAL = "30 seconds"

# Contract constants written into every normalised message.
SOURCE_TAG = "wikimedia.eventstreams.recentchange"
SCHEMA_VERSION = "1.0"
COMMENT_MAX_LEN = 2048
COMMENT_ELLIPSIS = "…"

# Enrichment defaults for events whose wiki has no lookup row.
DEFAULT_FAMILY = "Other"
DEFAULT_LANGUAGE = "unknown"
DEFAULT_REGION = "unknown"
UNKNOWN_WIKI = "unknown"
UNKNOWN_EVENT_TYPE = "unknown"

# Export row limits (throughput, by wiki, by family) and dashboard limits
# (wiki chart, family chart, wiki table, recent windows).
EXPORT_LIMIT_THROUGHPUT = 100
EXPORT_LIMIT_WIKI = 25
EXPORT_LIMIT_FAMILY = 25
CHART_LIMIT_WIKI = 15
CHART_LIMIT_FAMILY = 12
RECENT_WINDOWS = 48
PREVIEW_ROWS = 10
TOP_PER_WINDOW = 10

# Ingest stops after this many published messages when a limit is asked for.
INGEST_LIMIT = 1000

# Replays of captured feed files pin the clock (ingest time, and event time
# when an event carries none) so that two replays publish identical messages.
# Pass ``clock=None`` to use the wall clock instead.
REPLAY_CLOCK = "2026-04-01T00:00:00Z"

# Producer settings for publishing to Kafka: wait for all in-sync replicas
# and retry transient failures.
KAFKA_PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "10"}

# Topic layout used when the topic is a folder of files.
TOPIC_NAME = "recentchange-contract"
TOPIC_PARTITIONS = 4
