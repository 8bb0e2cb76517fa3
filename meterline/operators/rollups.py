"""Byte totals per key and event-time window, over events of known users.

Batch rollups aggregate *before* they join: events are first summed per
(user id, key, window), which Spark combines map-side, and only those partial
sums meet the customer table. Each partial is multiplied by the number of
customer rows its id has, so the result equals summing the joined events one by
one, while the join sees a few rows per user and window instead of every event.
That also defuses hot users: one user's millions of events collapse before any
shuffle keyed by user.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.time import event_time_of, window_start

HOUR = "1 hour"


def usage_partials(
    events: DataFrame, keys: Sequence[str] = (), window: str = HOUR
) -> DataFrame:
    """Sum of bytes per (id, keys, window start ``date``), for rows with id and time.

    ``timestamp`` may be epoch seconds, TIMESTAMP or TIMESTAMP_NTZ. The sum
    skips NULL bytes and is NULL when a group has none.
    """
    return (
        events.where(F.col("id").isNotNull())
        .select("id", *keys, event_time_of(events).alias("event_time"), "bytes")
        .where(F.col("event_time").isNotNull())
        .groupBy("id", *keys, window_start("event_time", window).alias("date"))
        .agg(F.sum("bytes").alias("bytes"))
    )


def user_copies(users: DataFrame, user_keys: Sequence[str] = ()) -> DataFrame:
    """Number of customer rows per (id, user_keys), as ``copies``."""
    return (
        users.where(F.col("id").isNotNull())
        .groupBy("id", *user_keys)
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def joined_usage(
    events: DataFrame,
    users: DataFrame,
    keys: Sequence[str] = (),
    user_keys: Sequence[str] = (),
    window: str = HOUR,
) -> DataFrame:
    """Partial sums of known users' events, with the customer columns they need.

    Columns: ``keys``, ``user_keys``, ``date`` and ``bytes``; summing ``bytes``
    over any grouping of these equals summing the joined events' bytes.
    """
    partials = usage_partials(events, keys, window)
    copies = user_copies(users, user_keys)
    return partials.join(copies, "id").select(
        *keys,
        *user_keys,
        "date",
        (F.col("bytes") * F.col("copies")).alias("bytes"),
    )


def total_bytes(joined: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Total bytes per (keys, date): NULL when every byte count is NULL."""
    return joined.groupBy(*keys, "date").agg(F.sum("bytes").alias("total_bytes"))


def bytes_by_key(
    events: DataFrame, users: DataFrame, key: str, window: str = HOUR
) -> DataFrame:
    """(key, date, total_bytes) per event key (``app`` or ``antenna_id``) and window."""
    joined = joined_usage(events, users, keys=[key], window=window)
    return total_bytes(joined, [key]).select(key, "date", "total_bytes")


def bytes_by_email(events: DataFrame, users: DataFrame, window: str = HOUR) -> DataFrame:
    """(email, date, total_bytes): ids sharing an email merge."""
    joined = joined_usage(events, users, user_keys=["email"], window=window)
    return total_bytes(joined, ["email"]).select("email", "date", "total_bytes")
