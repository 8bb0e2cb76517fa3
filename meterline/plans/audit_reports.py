"""Reports for keeping the published totals right, and for following up on them.

Each report takes a session and a table folder, as in the other plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import audit, trends
from meterline.operators.decode import decode_messages
from meterline.plans.usage_reports import quota_exceeders_hourly
from meterline.sources.tables import read_antenna_status, read_messages, read_usage_archive, read_users


def unknown_user_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User ids that use the network without a customer row, which every rollup leaves out."""
    return audit.unknown_user_usage(read_usage_archive(spark, tables_dir), read_users(spark, tables_dir))


def usage_record_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record per hour: counted in the totals, or lost and why."""
    return audit.record_accounting(read_messages(spark, tables_dir), read_users(spark, tables_dir))


def quota_verdict_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly quota verdicts that change once replays and repeated customer rows count once."""
    return audit.verdict_corrections(read_usage_archive(spark, tables_dir), read_users(spark, tables_dir))


def quota_repeat_offenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by how often, and how long without a break, they went over their quota."""
    return trends.repeat_offenders(quota_exceeders_hourly(spark, tables_dir))


def antenna_traffic_week_over_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each antenna's daily traffic in the records against the same weekday in the archive."""
    return trends.antenna_week_over_week(
        decode_messages(read_messages(spark, tables_dir)),
        read_usage_archive(spark, tables_dir),
        read_users(spark, tables_dir),
    )


def antenna_outage_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each antenna outage with the users and bytes it touched."""
    return trends.outage_impact(
        read_antenna_status(spark, tables_dir), decode_messages(read_messages(spark, tables_dir))
    )
