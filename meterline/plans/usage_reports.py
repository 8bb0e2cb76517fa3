"""Hourly usage reports over the archive, each a function of a table folder.

Every report reads ``usage_archive`` and ``user_metadata`` from the folder and
counts only events of known users: an event whose id has k customer rows counts
k times. Event time is the ``timestamp`` column read as epoch seconds; hours are
epoch-aligned UTC hours. The ``*_SQL`` constants state each report in plain SQL
over the same tables, for checking the Spark plans against a second engine.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterline.operators.checks import rollup_consistency
from meterline.operators.enrich import enrich_with_users
from meterline.operators.quota import exceeders, quota_verdicts, rolling_quota_verdicts
from meterline.operators.rollups import bytes_by_email, bytes_by_key
from meterline.operators.skew import heavy_users
from meterline.sources.archive import hour_file_counts, null_partition_rows, select_hour
from meterline.sources.tables import read_usage_archive, read_users
from meterline.functions.time import hour_fields

# An example hour of the archive week; jobs take any instant with any offset.
DEFAULT_HOUR = "2026-02-25T15:30:00+01:00"

# Event time and hour start in plain SQL: epoch seconds, floored to the hour,
# limited to the instants a microsecond timestamp can hold.
_HOUR_START = "make_timestamp((a.timestamp - (a.timestamp % 3600 + 3600) % 3600) * 1000000)"
_KNOWN_TIME = "a.timestamp BETWEEN -9200000000000 AND 9200000000000"


# Users above this share of events count as hot.
HOT_USER_SHARE = 0.01


def enrich_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived events joined to their customer rows (name, email, quota)."""
    return enrich_with_users(read_usage_archive(spark, tables_dir), read_users(spark, tables_dir))


ENRICH_USAGE_SQL = """
SELECT a.timestamp, a.id, a.antenna_id, a.bytes, a.app, a.year, a.month, a.day, a.hour,
       u.name, u.email, u.quota
FROM usage_archive a JOIN user_metadata u ON a.id = u.id
"""


def bytes_by_app_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total bytes per app and hour."""
    return bytes_by_key(read_usage_archive(spark, tables_dir), read_users(spark, tables_dir), "app")


def bytes_by_antenna_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total bytes per antenna and hour."""
    return bytes_by_key(
        read_usage_archive(spark, tables_dir), read_users(spark, tables_dir), "antenna_id"
    )


def bytes_by_email_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total bytes per customer email and hour; ids sharing an email merge."""
    return bytes_by_email(read_usage_archive(spark, tables_dir), read_users(spark, tables_dir))


def _rollup_sql(key: str, key_expr: str) -> str:
    return f"""
SELECT {key_expr} AS {key}, {_HOUR_START} AS date, CAST(sum(a.bytes) AS BIGINT) AS total_bytes
FROM usage_archive a JOIN user_metadata u ON a.id = u.id
WHERE {_KNOWN_TIME}
GROUP BY 1, 2
"""


BYTES_BY_APP_HOURLY_SQL = _rollup_sql("app", "a.app")
BYTES_BY_ANTENNA_HOURLY_SQL = _rollup_sql("antenna_id", "a.antenna_id")
BYTES_BY_EMAIL_HOURLY_SQL = _rollup_sql("email", "u.email")


def quota_verdict_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes per email, hour and quota, labelled against the quota."""
    return quota_verdicts(read_usage_archive(spark, tables_dir), read_users(spark, tables_dir))


QUOTA_VERDICT_HOURLY_SQL = f"""
WITH t AS (
  SELECT u.email, {_HOUR_START} AS date, u.quota, CAST(sum(a.bytes) AS BIGINT) AS total_bytes
  FROM usage_archive a JOIN user_metadata u ON a.id = u.id
  WHERE {_KNOWN_TIME}
  GROUP BY 1, 2, 3
)
SELECT email, date, total_bytes,
       CASE WHEN total_bytes > quota THEN 'fraude'
            WHEN total_bytes <= quota THEN ' no fraude' END AS fraude
FROM t
"""


def quota_exceeders_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails over their quota in an hour, with the bytes used."""
    return exceeders(quota_verdict_hourly(spark, tables_dir))


QUOTA_EXCEEDERS_HOURLY_SQL = f"""
SELECT email, date, total_bytes FROM ({QUOTA_VERDICT_HOURLY_SQL}) v WHERE fraude = 'fraude'
"""


def hourly_rollup_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, the app, antenna and email rollups' byte sums and whether they agree."""
    rollups = (bytes_by_app_hourly, bytes_by_antenna_hourly, bytes_by_email_hourly)
    return rollup_consistency(*[rollup(spark, tables_dir) for rollup in rollups])


HOURLY_ROLLUP_CONSISTENCY_SQL = f"""
WITH app AS ({BYTES_BY_APP_HOURLY_SQL}),
     ant AS ({BYTES_BY_ANTENNA_HOURLY_SQL}),
     em AS ({BYTES_BY_EMAIL_HOURLY_SQL}),
     a AS (SELECT date, CAST(sum(total_bytes) AS BIGINT) AS app_bytes FROM app GROUP BY date),
     b AS (SELECT date, CAST(sum(total_bytes) AS BIGINT) AS antenna_bytes FROM ant GROUP BY date),
     c AS (SELECT date, CAST(sum(total_bytes) AS BIGINT) AS email_bytes FROM em GROUP BY date)
SELECT a.date, a.app_bytes, b.antenna_bytes, c.email_bytes,
       (a.app_bytes IS NOT DISTINCT FROM b.antenna_bytes
        AND a.app_bytes IS NOT DISTINCT FROM c.email_bytes) AS consistent
FROM a LEFT JOIN b ON a.date = b.date LEFT JOIN c ON a.date = c.date
"""


def archive_hour_scan(
    spark: SparkSession, tables_dir: str, hour: datetime | str = DEFAULT_HOUR
) -> DataFrame:
    """The archive rows filed under the UTC hour of ``hour``, all nine columns."""
    return select_hour(read_usage_archive(spark, tables_dir), hour)


def archive_hour_scan_sql(hour: datetime | str = DEFAULT_HOUR) -> str:
    f = hour_fields(hour)
    return (
        "SELECT * FROM usage_archive "
        f"WHERE year = {f['year']} AND month = {f['month']} AND day = {f['day']} AND hour = {f['hour']}"
    )


ARCHIVE_HOUR_SCAN_SQL = archive_hour_scan_sql()


def archive_null_partition_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived rows with a NULL partition column, which no hourly run reaches."""
    return null_partition_rows(read_usage_archive(spark, tables_dir))


ARCHIVE_NULL_PARTITION_ROWS_SQL = """
SELECT timestamp, id, antenna_id, bytes, app FROM usage_archive
WHERE year IS NULL OR month IS NULL OR day IS NULL OR hour IS NULL
"""


def hot_users_by_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users holding at least 1% of archived events: id, events, share."""
    return heavy_users(read_usage_archive(spark, tables_dir), HOT_USER_SHARE)


HOT_USERS_BY_SHARE_SQL = """
WITH c AS (SELECT id, count(*) AS events FROM usage_archive WHERE id IS NOT NULL GROUP BY id)
SELECT id, events, CAST(events AS DOUBLE) / (SELECT count(*) FROM usage_archive) AS share
FROM c WHERE CAST(events AS DOUBLE) / (SELECT count(*) FROM usage_archive) >= 0.01
"""


def quota_verdict_rolling_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts per email and quota over one-hour windows starting every 5 minutes."""
    return rolling_quota_verdicts(read_usage_archive(spark, tables_dir), read_users(spark, tables_dir))


def rolling_verdict_sql(source: str, window_seconds: int = 3600, slide_seconds: int = 300, closed_by: str = "") -> str:
    """Sliding-window verdicts in SQL over ``source`` (ts, bytes, email, quota rows)."""
    slot = f"ts - (ts % {slide_seconds} + {slide_seconds}) % {slide_seconds}"
    n = window_seconds // slide_seconds
    where = f"WHERE s + {window_seconds} <= ({closed_by})" if closed_by else ""
    return f"""
WITH g AS (
  SELECT t.email, t.quota, {slot} - r.k * {slide_seconds} AS s, t.bytes
  FROM ({source}) t, range(0, {n}) r(k)
), v AS (
  SELECT email, quota, s, CAST(sum(bytes) AS BIGINT) AS total_bytes FROM g GROUP BY email, quota, s
)
SELECT email, make_timestamp(s * 1000000) AS date, total_bytes,
       CASE WHEN total_bytes > quota THEN 'fraude' WHEN total_bytes <= quota THEN ' no fraude' END AS fraude
FROM v {where}
"""


QUOTA_VERDICT_ROLLING_HOURLY_SQL = rolling_verdict_sql(
    f"""SELECT a.timestamp AS ts, a.bytes, u.email, u.quota
    FROM usage_archive a JOIN user_metadata u ON a.id = u.id WHERE {_KNOWN_TIME}"""
)


def archive_files_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and rows per archive hour partition, to see which hours to compact first."""
    return hour_file_counts(read_usage_archive(spark, tables_dir))

