"""Column expressions shared by the loaders, the catalog and the reports."""

from logsieve.functions.columns import (
    TAG_HEADER,
    action_upper,
    bucket_of,
    event_ts,
    hour_of_time,
    is_valid_action_id,
    key_of,
    parse_action_id,
    parse_log_date,
    strip_one_cr,
    tag_of_meta,
)

__all__ = [
    "TAG_HEADER",
    "action_upper",
    "bucket_of",
    "event_ts",
    "hour_of_time",
    "is_valid_action_id",
    "key_of",
    "parse_action_id",
    "parse_log_date",
    "strip_one_cr",
    "tag_of_meta",
]
