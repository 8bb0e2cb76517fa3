"""Antenna status rollups: error antennas per model and version, state shares.

Status rows are reduced per (antenna, hour) before anything else, so busy
antennas that report every few seconds cost one row per hour downstream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.time import timestamp_window_start
from meterline.operators.rollups import joined_usage, total_bytes

STATUS_METRIC = "status"
ERROR_VALUE = -1
ENABLED_VALUE = 1
DISABLED_VALUE = 0


def _status_rows(status: DataFrame) -> DataFrame:
    """Rows of the exact metric 'status' with a report time, and their hour."""
    return status.where(
        (F.col("metric") == F.lit(STATUS_METRIC)) & F.col("timestamp").isNotNull()
    ).withColumn("date", timestamp_window_start("timestamp", 3600))


def error_antennas_by_model(
    status: DataFrame,
    antennas: DataFrame,
    exact: bool = True,
    relative_sd: float = 0.02,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Distinct antennas in error per (model, version, hour).

    Every metadata row of an antenna counts it, so an antenna listed with two
    versions counts under both; antennas without metadata drop out. With
    ``exact=False`` the count is a HyperLogLog++ estimate with relative
    standard deviation ``relative_sd``; by default, five of these are 10%. ``keys`` are further status columns
    to group by (such as the hour a run covers), returned after ``date``.
    """
    errors = (
        _status_rows(status)
        .where(F.col("value") == F.lit(ERROR_VALUE))
        .select("id", "date", *keys)
    )
    if exact:
        errors = errors.distinct()
    models = antennas.select("id", "model", "version").distinct()
    joined = errors.join(models, "id")
    if exact:
        count = F.count(F.lit(1))
    else:
        count = F.approx_count_distinct("id", relative_sd)
    return joined.groupBy("model", "version", "date", *keys).agg(
        count.cast("bigint").alias("antennas_num")
    ).select("model", "version", "antennas_num", "date", *keys)


def status_shares(status: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per (antenna, hour): percentages of enabled, disabled and error reports.

    Any value other than enabled or disabled, NULL included, is an error.
    ``keys`` are further status columns to group by, returned last.
    """
    rows = _status_rows(status)
    value = F.col("value")
    counts = rows.groupBy("id", "date", *keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(value == ENABLED_VALUE, 1).otherwise(0)).alias("n_enable"),
        F.sum(F.when(value == DISABLED_VALUE, 1).otherwise(0)).alias("n_disable"),
        F.sum(
            F.when(value.isin(ENABLED_VALUE, DISABLED_VALUE), 0).otherwise(1)
        ).alias("n_error"),
    )

    def pct(c: str):
        return (F.col(c).cast("double") * 100 / F.col("n")).alias(c[2:])

    return counts.select("date", "id", pct("n_enable"), pct("n_disable"), pct("n_error"), *keys)


def traffic_by_model(events: DataFrame, users: DataFrame, antennas: DataFrame, window: str = "1 hour") -> DataFrame:
    """Bytes of known users' events per antenna (model, version) and window.

    Events are reduced per (user, antenna, window), then per (antenna,
    window), before meeting the inventory; every distinct inventory row of an
    antenna counts its bytes, so an antenna listed with two versions counts
    under both, and antennas missing from the inventory drop out.
    """
    per_antenna = total_bytes(joined_usage(events, users, keys=["antenna_id"], window=window), ["antenna_id"])
    models = antennas.select(F.col("id").alias("antenna_id"), "model", "version").distinct()
    return (
        per_antenna.join(models, "antenna_id")
        .groupBy("model", "version", "date")
        .agg(F.sum("total_bytes").alias("total_bytes"))
        .select("model", "version", "date", "total_bytes")
    )
