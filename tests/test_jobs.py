"""Hourly job, backfill, compaction and the customer load: reruns change nothing."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from meterline.plans.customer_load import load_users
from meterline.sources.tables import read_users
from tests.support import data_dir

HOUR = "2026-02-25T15:30:00+01:00"


def _multiset(df):
    cols = [F.unix_micros(c).alias(c) if c == "date" else F.col(c) for c in df.columns]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_user_load_is_idempotent_and_rejects_conflicts(spark, scratch):
    users = read_users(spark, data_dir("odd"))
    target = os.path.join(scratch, "users")
    conflicts = os.path.join(scratch, "conflicts")
    first = _multiset(load_users(users, target, conflicts))
    second = _multiset(load_users(users, target, conflicts))
    assert first == second
    loaded_ids = [r[0] for r in first]
    assert len(loaded_ids) == len(set(loaded_ids)) and None not in loaded_ids
    bad = {r["id"] for r in spark.read.parquet(conflicts).collect()}
    assert bad and not bad & set(loaded_ids)


def test_hours_with_any_offset_select_the_same_partition(spark):
    from meterline.plans.usage_reports import archive_hour_scan

    tables = data_dir("sf0.001")
    utc = _multiset(archive_hour_scan(spark, tables, "2026-02-25T14:00:00Z"))
    india = _multiset(archive_hour_scan(spark, tables, "2026-02-25T19:59:59+05:30"))
    west = _multiset(archive_hour_scan(spark, tables, "2026-02-25T11:15:00-02:45"))
    assert utc and utc == india == west


def test_results_are_the_same_instants_in_any_session_time_zone(spark):
    from meterline.plans.usage_reports import bytes_by_app_hourly

    tables = data_dir("sf0.001")
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "UTC")
        utc = _multiset(bytes_by_app_hourly(spark, tables))
        spark.conf.set(key, "America/St_Johns")
        other = _multiset(bytes_by_app_hourly(spark, tables))
    finally:
        spark.conf.set(key, before)
    assert utc == other


def test_command_line_live_once_over_record_files(spark, scratch):
    from meterline.__main__ import main
    from meterline.streaming.live_job import read_live_tables

    tables = data_dir("sf0.001")
    records = os.path.join(scratch, "records")
    spark.read.parquet(os.path.join(tables, "usage_messages.parquet")).write.parquet(records)
    root = os.path.join(scratch, "live")
    main(["live", "--records", records, "--users", os.path.join(tables, "user_metadata.parquet"),
          "--root", root, "--once"])
    stacked = read_live_tables(spark, root)
    assert {r["rollup"] for r in stacked.select("rollup").distinct().collect()} == {
        "app_sum", "antenna_sum", "email_sum", "user_quotes"
    }
    assert spark.read.parquet(os.path.join(root, "archive")).count() == spark.read.parquet(records).count()


def test_any_number_of_hours_can_be_selected(spark):
    from meterline.sources.archive import hours_predicate

    # Misdated events fill hours of their own, each on another day.
    hours = [(2026 + i // 336, 1 + i // 28 % 12, 1 + i % 28, i % 24) for i in range(20_000)]
    rows = [hours[0], hours[-1], (2026, 1, 1, 1), (None, 1, 1, 0), (None,) * 4]
    filed = spark.createDataFrame(rows, "year int, month int, day int, hour int")
    assert _multiset(filed.where(hours_predicate(hours))) == sorted(rows[:2], key=repr)
    assert filed.where(hours_predicate([*hours, (None,) * 4])).count() == 3


def test_listing_many_hours_takes_few_tasks(spark, scratch):
    from meterline.session import list_in_few_tasks
    from meterline.sources.archive import read_archive

    for hour in range(100):
        os.makedirs(f"{scratch}/year=2026/month=1/day={1 + hour // 24}/hour={hour % 24}")
        os.makedirs(f"{scratch}/year={3000 + hour}/month=1/day=1/hour=0")  # misdated events
    context, group = spark.sparkContext, os.path.basename(scratch)
    context.setJobGroup(group, "listing")
    try:
        read_archive(spark, scratch)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    assert stages and max(s.numTasks for s in stages) <= 4 * context.defaultParallelism

    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "7")
        list_in_few_tasks(spark)
        assert spark.conf.get(setting) == "7"
    finally:
        spark.conf.set(setting, before)
