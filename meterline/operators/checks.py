"""Cross-checks between rollups that must account for the same bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.time import window_start
from meterline.operators.lateness import latest_joined_event_time
from meterline.operators.rollups import joined_usage, total_bytes


def _sum_per_date(rollup: DataFrame, name: str) -> DataFrame:
    return rollup.groupBy("date").agg(F.sum("total_bytes").alias(name))


def rollup_consistency(by_app: DataFrame, by_antenna: DataFrame, by_email: DataFrame) -> DataFrame:
    """Per date of the app rollup: the byte sums of all three rollups and their agreement.

    Takes the rollups' own rows, so a fault in any of them shows.
    """
    app = _sum_per_date(by_app, "app_bytes")
    antenna = _sum_per_date(by_antenna, "antenna_bytes")
    email = _sum_per_date(by_email, "email_bytes")
    out = app.join(antenna, "date", "left").join(email, "date", "left")
    consistent = F.col("app_bytes").eqNullSafe(F.col("antenna_bytes")) & F.col(
        "app_bytes"
    ).eqNullSafe(F.col("email_bytes"))
    return out.select(
        "date", "app_bytes", "antenna_bytes", "email_bytes", consistent.alias("consistent")
    )


def reconcile_antenna_hours(
    live: DataFrame, events: DataFrame, users: DataFrame, delay_seconds: int = 60
) -> DataFrame:
    """Per antenna and closed hour: live 1-minute totals summed against the batch total.

    ``live`` holds a live antenna rollup's rows (antenna_id, date, total_bytes);
    ``events`` the decoded events it ran over. Only hours that end at or before
    the final watermark (latest joined event time less the delay) are compared,
    since later ones may still have open minutes. Columns: antenna_id, date,
    stream_bytes, batch_bytes, equal (NULL equal to NULL).
    """
    joined = joined_usage(events, users, keys=["antenna_id"])
    batch = total_bytes(joined, ["antenna_id"]).withColumnRenamed("total_bytes", "batch_bytes")
    newest = latest_joined_event_time(events, users)
    if newest is None:
        closed = batch.where(F.lit(False))
    else:
        watermark = F.timestamp_micros(F.lit(newest - delay_seconds * 1_000_000))
        closed = batch.where(F.col("date") + F.expr("INTERVAL 1 HOUR") <= watermark)
    hourly_live = live.groupBy("antenna_id", window_start("date", "1 hour").alias("date")).agg(
        F.sum("total_bytes").alias("stream_bytes")
    )
    b, s = closed.alias("b"), hourly_live.alias("s")
    matched = b.join(
        s,
        F.col("b.antenna_id").eqNullSafe(F.col("s.antenna_id")) & (F.col("b.date") == F.col("s.date")),
        "left",
    )
    return matched.select(
        F.col("b.antenna_id").alias("antenna_id"),
        F.col("b.date").alias("date"),
        F.col("s.stream_bytes").alias("stream_bytes"),
        F.col("b.batch_bytes").alias("batch_bytes"),
        F.col("s.stream_bytes").eqNullSafe(F.col("b.batch_bytes")).alias("equal"),
    )
