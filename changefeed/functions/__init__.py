"""Column expressions used across the pipeline.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and work on batch and streaming DataFrames.
"""

from changefeed.functions.kpi import bot_percentage, human_edit_count
from changefeed.functions.loose_json import (
    int_or_zero,
    json_kind,
    stringify_nullable,
    text_or_default,
    truncate_comment,
    truthy_flag,
    ustrip,
)
from changefeed.functions.timetext import (
    clock_column,
    csv_timestamp_text,
    epoch_to_iso,
    iso_millis,
    normalize_iso_text,
    parse_event_time,
    parse_export_time,
    time_label,
    utc_wall_clock,
)

__all__ = [
    "bot_percentage", "human_edit_count", "int_or_zero", "json_kind",
    "stringify_nullable", "text_or_default", "truncate_comment", "truthy_flag",
    "ustrip", "clock_column", "csv_timestamp_text", "epoch_to_iso", "iso_millis",
    "normalize_iso_text", "parse_event_time", "parse_export_time", "time_label",
    "utc_wall_clock",
]
