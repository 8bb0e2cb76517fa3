"""Antenna status reports: error antennas per model and version, state shares."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.antenna import error_antennas_by_model, status_shares, traffic_by_model
from meterline.schemas import PARTITION_COLUMNS
from meterline.session import run_folder
from meterline.functions.time import hour_fields
from meterline.plans.hourly_job import hour_clustered, hours_run
from meterline.sinks.tables import BATCH_HOUR, current_rows, replace_hours
from meterline.sources.archive import Hour, batch_hour, filed, hours_predicate
from meterline.sources.tables import read_antenna_status, read_antennas, read_usage_archive, read_users

ERRORS_TABLE = "antenna_errors_agg"
PERCENT_TABLE = "antenna_percent_agg"
ERRORS_SCHEMA = "model string, version string, antennas_num bigint, date timestamp, batch_hour string"
PERCENT_SCHEMA = "date timestamp, id string, enable double, disable double, error double, batch_hour string"

_STATUS_HOUR = (
    "make_timestamp(epoch_us(s.timestamp) - "
    "(epoch_us(s.timestamp) % 3600000000 + 3600000000) % 3600000000)"
)


def antenna_errors_by_model_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct antennas in error per model, version and hour."""
    return error_antennas_by_model(
        read_antenna_status(spark, tables_dir), read_antennas(spark, tables_dir), exact=False
    )


def antenna_errors_by_model_hourly_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct antennas in error per model, version and hour."""
    return error_antennas_by_model(
        read_antenna_status(spark, tables_dir), read_antennas(spark, tables_dir), exact=True
    )


ANTENNA_ERRORS_BY_MODEL_HOURLY_EXACT_SQL = f"""
WITH e AS (
  SELECT DISTINCT s.id, {_STATUS_HOUR} AS date FROM antenna_status s
  WHERE s.metric = 'status' AND s.value = -1 AND s.timestamp IS NOT NULL
), m AS (SELECT DISTINCT id, model, version FROM antenna_metadata)
SELECT m.model, m.version, count(*) AS antennas_num, e.date
FROM e JOIN m ON e.id = m.id GROUP BY m.model, m.version, e.date
"""


def antenna_status_percent_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per antenna and hour, the percentage of enabled, disabled and error reports."""
    return status_shares(read_antenna_status(spark, tables_dir))


ANTENNA_STATUS_PERCENT_HOURLY_SQL = f"""
SELECT {_STATUS_HOUR} AS date, s.id,
  CAST(count(*) FILTER (WHERE s.value = 1) AS DOUBLE) * 100 / count(*) AS enable,
  CAST(count(*) FILTER (WHERE s.value = 0) AS DOUBLE) * 100 / count(*) AS disable,
  CAST(count(*) FILTER (WHERE s.value IS NULL OR s.value NOT IN (0, 1)) AS DOUBLE) * 100
    / count(*) AS error
FROM antenna_status s
WHERE s.metric = 'status' AND s.timestamp IS NOT NULL
GROUP BY 1, 2
"""


def run_antenna_status_hours(
    status: DataFrame,
    antennas: DataFrame,
    tables_root: str,
    hours: Sequence[Hour] | None = None,
    exact: bool = True,
) -> dict[str, str]:
    """Write error counts and status shares for archived status hours (None: all).

    Hours are selected by the status archive's partition columns. Both tables
    are partitioned by the hour run (``batch_hour``). A rerun replaces those hours'
    rows, and a backfill is one run.
    """
    rows = filed(status)
    if hours is not None:
        rows = rows.where(hours_predicate(list(hours)))
    run_hour = list(PARTITION_COLUMNS)

    def labelled(df: DataFrame) -> DataFrame:
        return df.withColumn(BATCH_HOUR, batch_hour()).drop(*run_hour)

    tables = {
        ERRORS_TABLE: labelled(error_antennas_by_model(rows, antennas, exact=exact, keys=run_hour)),
        PERCENT_TABLE: labelled(status_shares(rows, keys=run_hour)),
    }
    for name, result in tables.items():
        replace_hours(
            hour_clustered(result, [BATCH_HOUR]), f"{tables_root}/{name}", [BATCH_HOUR], hours_run(hours)
        )
    return {name: f"{tables_root}/{name}" for name in tables}


def run_antenna_status_hour(
    status: DataFrame,
    antennas: DataFrame,
    tables_root: str,
    hour: datetime | str,
    exact: bool = True,
) -> dict[str, str]:
    """Write one archived hour's error counts and status shares to their tables."""
    return run_antenna_status_hours(status, antennas, tables_root, [hour], exact)


# An example hour of the status week; the job takes any instant with any offset.
DEFAULT_STATUS_HOUR = "2026-03-05T12:00:00Z"


def antenna_status_hourly_job(
    spark: SparkSession, tables_dir: str, hour: datetime | str = DEFAULT_STATUS_HOUR
) -> DataFrame:
    """Run the antenna status job for one hour; return both tables' rows for it.

    Columns: table, date, model, version, id, antennas_num, enable, disable, error.
    """
    root = run_folder(spark, "antenna-status-hour")
    paths = run_antenna_status_hour(
        read_antenna_status(spark, tables_dir), read_antennas(spark, tables_dir), root, hour
    )
    errors = current_rows(spark, paths[ERRORS_TABLE], ERRORS_SCHEMA).select(
        F.lit(ERRORS_TABLE).alias("table"),
        "date",
        "model",
        "version",
        F.lit(None).cast("string").alias("id"),
        "antennas_num",
        F.lit(None).cast("double").alias("enable"),
        F.lit(None).cast("double").alias("disable"),
        F.lit(None).cast("double").alias("error"),
    )
    shares = current_rows(spark, paths[PERCENT_TABLE], PERCENT_SCHEMA).select(
        F.lit(PERCENT_TABLE).alias("table"),
        "date",
        F.lit(None).cast("string").alias("model"),
        F.lit(None).cast("string").alias("version"),
        "id",
        F.lit(None).cast("bigint").alias("antennas_num"),
        "enable",
        "disable",
        "error",
    )
    return errors.unionByName(shares)


def antenna_status_hourly_job_sql(hour: datetime | str = DEFAULT_STATUS_HOUR) -> str:
    """The job's two tables for one hour, stacked as the job returns them."""
    f = hour_fields(hour)
    rows = (
        f"SELECT * FROM antenna_status WHERE year = {f['year']} AND month = {f['month']} "
        f"AND day = {f['day']} AND hour = {f['hour']}"
    )
    errors = ANTENNA_ERRORS_BY_MODEL_HOURLY_EXACT_SQL.replace("FROM antenna_status s", f"FROM ({rows}) s")
    shares = ANTENNA_STATUS_PERCENT_HOURLY_SQL.replace("FROM antenna_status s", f"FROM ({rows}) s")
    return f"""
SELECT '{ERRORS_TABLE}' AS "table", date, model, version, CAST(NULL AS VARCHAR) AS id, antennas_num,
       CAST(NULL AS DOUBLE) AS enable, CAST(NULL AS DOUBLE) AS disable, CAST(NULL AS DOUBLE) AS error
FROM ({errors})
UNION ALL
SELECT '{PERCENT_TABLE}', date, NULL, NULL, id, NULL, enable, disable, error FROM ({shares})
"""


ANTENNA_STATUS_HOURLY_JOB_SQL = antenna_status_hourly_job_sql()


def antenna_traffic_by_model_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of known users per antenna model, software version and hour."""
    return traffic_by_model(
        read_usage_archive(spark, tables_dir), read_users(spark, tables_dir), read_antennas(spark, tables_dir)
    )


ANTENNA_TRAFFIC_BY_MODEL_HOURLY_SQL = """
WITH e AS (
  SELECT a.antenna_id, make_timestamp((a.timestamp - (a.timestamp % 3600 + 3600) % 3600) * 1000000) AS date,
         a.bytes
  FROM usage_archive a JOIN user_metadata u ON a.id = u.id
  WHERE a.timestamp BETWEEN -9200000000000 AND 9200000000000
), per AS (
  SELECT antenna_id, date, sum(bytes) AS total FROM e GROUP BY antenna_id, date
), m AS (SELECT DISTINCT id, model, version FROM antenna_metadata)
SELECT m.model, m.version, per.date, CAST(sum(per.total) AS BIGINT) AS total_bytes
FROM per JOIN m ON per.antenna_id = m.id GROUP BY m.model, m.version, per.date
"""
