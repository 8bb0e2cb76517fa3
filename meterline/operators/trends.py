"""Usage over longer spans: repeated overruns, antenna load by week, and outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.time import event_time
from meterline.operators.audit import FIRST_SECOND, LAST_SECOND, is_dated
from meterline.operators.rollups import joined_usage, total_bytes

WEEK_SECONDS = 7 * 86_400


def repeat_offenders(exceeders: DataFrame) -> DataFrame:
    """Per email, hours over quota and the longest run of such hours.

    From (email, date, total_bytes) rows; rows without an email or outside the years 1 to 9999
    are left out. Columns: email, hours_over, longest_run, first_date, last_date, total_bytes.
    """
    dated = F.unix_seconds("date").between(FIRST_SECOND, LAST_SECOND)
    hours = (
        exceeders.where(F.col("email").isNotNull() & dated)
        .groupBy("email", "date")
        .agg(F.sum("total_bytes").alias("total_bytes"))
    )
    # Within a run, the hour and its place in order grow alike.
    place = F.row_number().over(Window.partitionBy("email").orderBy("date"))
    runs = (
        hours.withColumn("run", F.unix_seconds("date") / 3600 - place)
        .groupBy("email", "run")
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("total_bytes").alias("total_bytes"),
        )
    )
    return runs.groupBy("email").agg(
        F.sum("hours").alias("hours_over"),
        F.max("hours").alias("longest_run"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("total_bytes").alias("total_bytes"),
    )


def antenna_week_over_week(events: DataFrame, earlier: DataFrame, users: DataFrame) -> DataFrame:
    """Known users' bytes per antenna and day, against the same weekday of ``earlier`` events.

    Columns: antenna_id, date, total_bytes, previous_bytes, change_bytes. A side without
    events counts 0.
    """

    def daily(frame: DataFrame, shift: int, name: str) -> DataFrame:
        joined = joined_usage(frame.where(is_dated()), users, keys=["antenna_id"], window="1 day")
        day = F.timestamp_seconds(F.unix_seconds("date") + shift)
        return total_bytes(joined, ["antenna_id"]).select(
            "antenna_id", day.alias("date"),
            *[(F.col("total_bytes") if c == name else F.lit(0)).cast("long").alias(c) for c in ("now", "before")],
        )

    total, previous = (F.coalesce(F.sum(c), F.lit(0)) for c in ("now", "before"))
    return (
        daily(events, 0, "now")
        .union(daily(earlier, WEEK_SECONDS, "before"))
        .groupBy("antenna_id", "date")
        .agg(total.alias("total_bytes"), previous.alias("previous_bytes"))
        .withColumn("change_bytes", F.col("total_bytes") - F.col("previous_bytes"))
    )


def outages(status: DataFrame) -> DataFrame:
    """(id, started, ended): from an antenna's first error to its next enabled report.

    Reports of one instant count together, an error outweighing an enabled one. ``ended`` is
    NULL for an outage still open.
    """
    reported = status.where(
        (F.col("metric") == "status") & F.col("id").isNotNull() & F.col("timestamp").isNotNull()
    )
    by_antenna = Window.partitionBy("id").orderBy("timestamp")
    return (
        reported.where(F.col("value").isin(-1, 1))
        .groupBy("id", "timestamp")
        .agg(F.min("value").alias("state"))
        .withColumn("before", F.lag("state", 1, 1).over(by_antenna))
        .where("state <> before")  # turns only: error, enabled, error, ...
        .withColumn("ended", F.lead("timestamp").over(by_antenna))
        .where("state = -1")
        .select("id", F.col("timestamp").alias("started"), "ended")
    )


def outage_impact(status: DataFrame, events: DataFrame) -> DataFrame:
    """Each outage with the distinct users and the bytes of events at its antenna meanwhile.

    An antenna's outages never overlap, so an event can only lie in the last one that began before it.
    One pass over an antenna's outages and events in order of time finds it.
    """
    latest = status.agg(F.max("timestamp").alias("latest"))  # one row
    began = outages(status).select("id", F.col("started").alias("time"), F.struct("started", "ended").alias("began"))
    at = events.select(
        F.col("antenna_id").alias("id"), event_time("timestamp").alias("time"), F.col("id").alias("user"), "bytes"
    ).where(F.col("id").isNotNull() & F.col("time").isNotNull())
    # Rows of one instant count together, so an event sees an outage that begins with it.
    so_far = Window.partitionBy("id").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    during = (F.col("time") < F.col("last.ended")) | (F.col("last.ended").isNull() & (F.col("time") <= F.col("latest")))
    return (
        began.unionByName(at, allowMissingColumns=True)
        .withColumn("last", F.last("began", ignorenulls=True).over(so_far))
        .where(F.col("last").isNotNull())
        .crossJoin(F.broadcast(latest))
        .where(F.col("began").isNotNull() | during)
        # The row of the outage itself has no user and no bytes. It keeps outages without events.
        .groupBy("id", "last.started", "last.ended", "user")
        .agg(F.sum("bytes").alias("bytes"))
        .groupBy("id", "started", "ended")
        .agg(F.count("user").alias("users"), F.sum("bytes").alias("total_bytes"))
    )
