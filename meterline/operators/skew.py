"""Hot keys: users whose share of events is large enough to skew a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_users(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Users (non-NULL id) holding at least ``min_share`` of all event rows.

    Columns: id, events, share. Per-user counts are combined map-side; only the
    grand total (one number) reaches the driver, and at most ``1 / min_share``
    users can qualify.
    """
    per_user = events.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("events")
    )
    total = events.count()
    if total == 0:
        return per_user.select("id", "events", F.lit(0.0).alias("share")).where(F.lit(False))
    share = F.col("events").cast("double") / F.lit(total)
    return per_user.select("id", "events", share.alias("share")).where(F.col("share") >= min_share)
