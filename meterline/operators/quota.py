"""Quota verdicts: usage per email and quota in a window, against the quota."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.time import duration_seconds
from meterline.functions.verdict import OVER_QUOTA, WITHIN_QUOTA, quota_label
from meterline.operators.rollups import HOUR, joined_usage, total_bytes


LABELS = (OVER_QUOTA, WITHIN_QUOTA)


def label_totals(totals: DataFrame, labels: tuple[str, str] = LABELS) -> DataFrame:
    """(email, date, total_bytes, fraude) from totals per email, quota and date.

    ``labels`` are the (over quota, within quota) values of ``fraude``.
    """
    over, within = labels
    return totals.select(
        "email",
        "date",
        "total_bytes",
        quota_label("total_bytes", "quota", over, within).alias("fraude"),
    )


def quota_verdicts(
    events: DataFrame, users: DataFrame, window: str = HOUR, labels: tuple[str, str] = LABELS
) -> DataFrame:
    """One row per (email, window, quota) with its total and label.

    Ids sharing an email merge, but split again when their quotas differ, so
    (email, date) may repeat.
    """
    joined = joined_usage(events, users, user_keys=["email", "quota"], window=window)
    return label_totals(total_bytes(joined, ["email", "quota"]), labels)


def exceeders(verdicts: DataFrame) -> DataFrame:
    """Verdict rows over quota, as (email, date, total_bytes)."""
    return verdicts.where(F.col("fraude") == F.lit(OVER_QUOTA)).select(
        "email", "date", "total_bytes"
    )


def rolling_quota_verdicts(
    events: DataFrame,
    users: DataFrame,
    window: str = "1 hour",
    slide: str = "5 minutes",
    labels: tuple[str, str] = LABELS,
) -> DataFrame:
    """Verdicts per (email, quota) for windows of ``window`` starting every ``slide``.

    Bytes are first summed per slide-long slot (known users only, as in the
    fixed windows); each slot's sum then goes to the ``window / slide``
    windows covering it. Spreading sums, not events, keeps the fan-out on
    the small side of the aggregation. One row per (email, quota, window)
    with at least one event: email, date (window start), total_bytes, fraude.
    """
    size, step = duration_seconds(window), duration_seconds(slide)
    if size % step:
        raise ValueError("the window must be a whole number of slides")
    slots = total_bytes(joined_usage(events, users, user_keys=["email", "quota"], window=slide), ["email", "quota"])
    offsets = F.sequence(F.lit(0), F.lit(size // step - 1))
    starts = slots.select(
        "email",
        "quota",
        "total_bytes",
        F.explode(offsets).alias("k"),
        "date",
    ).select(
        "email",
        "quota",
        "total_bytes",
        F.timestamp_micros(F.unix_micros("date") - F.col("k").cast("bigint") * F.lit(step * 1_000_000)).alias("date"),
    )
    totals = starts.groupBy("email", "quota", "date").agg(F.sum("total_bytes").alias("total_bytes"))
    return label_totals(totals, labels)
