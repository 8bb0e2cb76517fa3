"""Small hand-made tables for the edge cases the generated tables rarely hit.

All ids, emails and byte counts here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.schemas import ARCHIVE_SCHEMA, EVENT_SCHEMA, USER_SCHEMA

T0 = 1613397600  # 2021-02-15 14:00:00 UTC

# Made-up customers: u4 shares u1's email and quota (merges); u5 shares u2's
# email with another quota (splits); u3 has no quota.
USERS = [
    ("u1", "n1", "a", 100),
    ("u2", "n2", "b", 50),
    ("u3", "n3", "c", None),
    ("u4", "n4", "a", 100),
    ("u5", "n5", "b", 500),
]

# Made-up events: window edges, a quota hit exactly, one byte over, NULL bytes,
# an unknown user and a NULL time.
EVENTS = [
    (T0, "u1", "A", 60, "web"),
    (T0 + 59, "u4", "A", 40, "web"),
    (T0 + 60, "u2", "B", 51, "video"),
    (T0 + 299, "u5", "B", 7, "video"),
    (T0 + 300, "u3", "A", 9, "web"),
    (T0 + 3599, "u1", "B", None, "chat"),
    (T0 + 3600, "u1", "A", 101, "web"),
    (T0 + 10, "ghost", "A", 999, "web"),
    (None, "u1", "A", 5, "web"),
]


def users_df(spark: SparkSession, rows=USERS) -> DataFrame:
    return spark.createDataFrame(rows, USER_SCHEMA)


def events_df(spark: SparkSession, rows=EVENTS) -> DataFrame:
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def archive_df(spark: SparkSession, rows=EVENTS) -> DataFrame:
    from meterline.functions.time import utc_calendar

    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    return events.withColumns(utc_calendar("timestamp")).select(*ARCHIVE_SCHEMA.fieldNames())


def hhmm(ts) -> str:
    """A collected window start as 'HH:MM' in UTC."""
    from datetime import timezone

    return ts.astimezone(timezone.utc).strftime("%H:%M") if ts.tzinfo else ts.strftime("%H:%M")
