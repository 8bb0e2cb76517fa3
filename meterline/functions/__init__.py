"""Column expressions shared by batch and streaming code."""

from meterline.functions.decode import decode_event, no_usable_field, value_text
from meterline.functions.time import (
    event_time,
    hour_fields,
    timestamp_window_start,
    to_utc,
    utc_calendar,
    window_start,
)
from meterline.functions.verdict import OVER_QUOTA, WITHIN_QUOTA, quota_label

__all__ = [
    "OVER_QUOTA",
    "WITHIN_QUOTA",
    "decode_event",
    "event_time",
    "hour_fields",
    "no_usable_field",
    "quota_label",
    "timestamp_window_start",
    "to_utc",
    "utc_calendar",
    "value_text",
    "window_start",
]
