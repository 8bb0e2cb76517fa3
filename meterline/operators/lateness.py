"""How many joined records a live rollup drops as late, for a two-part arrival.

Records arrive in two micro-batches split at a broker time. After the first,
each rollup's watermark is the latest joined event time minus its delay; a
second-batch record is dropped when its window for that rollup has already
closed, that is, when the window's end is at or before that watermark. Counting
this from the input shows what lateness costs without reading stream metrics.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.time import duration_seconds, event_time, timestamp_window_start
from meterline.operators.decode import decode_messages
from meterline.operators.rollups import user_copies
from meterline.streaming.rollups import LIVE_ROLLUPS, LiveRollup


def middle_broker_time(messages: DataFrame) -> datetime:
    """The whole second halfway between the earliest and latest broker times."""
    row = messages.agg(
        F.min(F.unix_micros("timestamp")).alias("lo"), F.max(F.unix_micros("timestamp")).alias("hi")
    ).first()
    seconds = math.floor((row["lo"] + row["hi"]) / 2 / 1_000_000)
    return datetime.fromtimestamp(seconds, tz=timezone.utc)


def latest_joined_event_time(events: DataFrame, users: DataFrame) -> int | None:
    """Latest event time, in epoch microseconds, among events whose id has a customer row.

    Reduced per id before the semi-join, so the customer side meets one row
    per user. A live rollup's final watermark is this less its delay. Kept as
    a number because event times can lie beyond what Python dates hold.
    """
    return (
        events.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(F.unix_micros(event_time("timestamp"))).alias("latest"))
        .join(user_copies(users), "id", "left_semi")
        .agg(F.max("latest").alias("latest"))
        .first()["latest"]
    )


def late_rows_by_rollup(
    messages: DataFrame,
    users: DataFrame,
    split_at: datetime,
    rollups: Sequence[LiveRollup] = LIVE_ROLLUPS,
) -> DataFrame:
    """(rollup, dropped_rows) for records arriving before, then from, ``split_at``.

    Events are reduced per user id before meeting the customer table, and each
    id counts once per customer row.
    """
    events = decode_messages(
        messages.select(F.col("timestamp").alias("broker_time"), "value"), keep=["broker_time"]
    )
    timed = events.select(
        "id", event_time("timestamp").alias("event_time"), "broker_time"
    ).where(F.col("id").isNotNull() & F.col("event_time").isNotNull())
    first = F.col("broker_time") < F.lit(split_at)
    copies = user_copies(users)

    latest = latest_joined_event_time(events.where(first), users)
    second = timed.where(~first)
    counts = []
    for r in rollups:
        if latest is None:
            flag = F.lit(0)
        else:
            watermark = latest - duration_seconds(r.delay) * 1_000_000
            size = duration_seconds(r.window)
            end = F.unix_micros(timestamp_window_start("event_time", size)) + size * 1_000_000
            closed = end <= F.lit(watermark)
            flag = F.when(closed, 1).otherwise(0)
        counts.append(F.sum(flag).alias(r.table))
    per_id = second.groupBy("id").agg(*counts).join(copies, "id")
    totals = per_id.agg(
        *[F.coalesce(F.sum(F.col(r.table) * F.col("copies")), F.lit(0)).alias(r.table) for r in rollups]
    )
    pairs = ", ".join(f"'{r.table}', `{r.table}`" for r in rollups)
    return totals.selectExpr(f"stack({len(rollups)}, {pairs}) AS (rollup, dropped_rows)").select(
        "rollup", F.col("dropped_rows").cast("bigint")
    )


def lateness_by_broker_hour(messages: DataFrame, delay: str = "1 minute") -> DataFrame:
    """Per broker hour: how far event time trails arrival, to size a watermark delay.

    Columns: date (broker hour start), records, timed_records (records with a
    usable event time), late_over_delay and late_over_hour (arrived more than
    ``delay`` or an hour after their event time), ahead (event time after
    arrival, from clocks running fast) and max_lag_seconds (whole seconds).
    """
    events = decode_messages(
        messages.select(F.col("timestamp").alias("broker_time"), "value"), keep=["broker_time"]
    )
    lag = F.unix_micros("broker_time") - F.unix_micros(event_time("timestamp"))
    limit = duration_seconds(delay) * 1_000_000
    return (
        events.select(timestamp_window_start("broker_time", 3600).alias("date"), lag.alias("lag"))
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count("lag").alias("timed_records"),
            F.count(F.when(F.col("lag") > limit, 1)).alias("late_over_delay"),
            F.count(F.when(F.col("lag") > 3_600_000_000, 1)).alias("late_over_hour"),
            F.count(F.when(F.col("lag") < 0, 1)).alias("ahead"),
            F.floor(F.max("lag") / 1_000_000).cast("bigint").alias("max_lag_seconds"),
        )
    )
