"""Decode raw records into usage events, and quarantine the undecodable ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.decode import decode_event, no_usable_field, value_text
from meterline.schemas import EVENT_COLUMNS


def _parsed(messages: DataFrame, *cols) -> DataFrame:
    """``cols`` plus ``_event``, the decoded struct, parsed once per record.

    The struct passes through a one-element ``explode``. Filters on its fields
    then stay above the parse instead of being pushed below it, where each
    would parse the JSON again (the parser runs outside generated code, so
    copies are not shared). A NULL struct still yields its one row.
    """
    return messages.select(*cols, F.explode(F.array(decode_event("value"))).alias("_event"))


def decode_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One usage event per record: timestamp, id, antenna_id, bytes, app.

    ``keep`` names record columns to carry along after the event fields.
    Works on batch and streaming frames alike.
    """
    keep = keep or []
    return _parsed(messages, *keep).select(
        *[F.col("_event")[c].alias(c) for c in EVENT_COLUMNS], *keep
    )


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """Records from which no event field can be decoded, for inspection.

    Columns: partition, offset, broker_time and value_text (the value as UTF-8
    text, NULL for a NULL value).
    """
    decoded = _parsed(
        messages,
        "partition",
        "offset",
        F.col("timestamp").alias("broker_time"),
        value_text("value").alias("value_text"),
    )
    return decoded.where(no_usable_field("_event.")).select(
        "partition", "offset", "broker_time", "value_text"
    )
