"""Physical plans: pruning, pushdown, map-side aggregation, no Python in the hot path."""

from __future__ import annotations

import os

from meterline.operators.rollups import bytes_by_key
from meterline.plans.record_reports import decode_usage_messages
from meterline.plans.usage_reports import archive_hour_scan
from meterline.sources.tables import read_usage_archive, read_users
from tests.support import data_dir


import pytest


@pytest.fixture(autouse=True)
def fresh_cache(spark):
    """Plans here are of fresh reads, not of tables other tests left cached."""
    spark.catalog.clearCache()


def plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_hour_scan_pushes_filters_into_a_flat_file(spark):
    text = plan(archive_hour_scan(spark, data_dir("sf0.001")))
    assert "PushedFilters: [" in text and "EqualTo(hour,14)" in text


def test_rollup_aggregates_before_the_join_and_prunes_columns(spark):
    tables = data_dir("sf0.001")
    df = bytes_by_key(read_usage_archive(spark, tables), read_users(spark, tables), "app")
    text = plan(df)
    assert "partial_sum(bytes" in text
    assert "ReadSchema: struct<timestamp:bigint,id:string,bytes:bigint,app:string>" in text
    assert "ReadSchema: struct<id:string>" in text


def test_decoding_stays_in_the_jvm(spark):
    text = plan(decode_usage_messages(spark, data_dir("sf0.001")))
    assert "JsonToStructs" in text or "from_json" in text
    assert "EvalPython" not in text


def test_filters_on_decoded_fields_do_not_parse_again(spark):
    from pyspark.sql import functions as F

    from meterline.functions.time import event_time
    from meterline.operators.decode import decode_messages
    from meterline.sources.tables import read_messages

    decoded = decode_messages(read_messages(spark, data_dir("sf0.001")))
    filtered = decoded.where(F.col("id").isNotNull() & event_time("timestamp").isNotNull())
    text = spark._jvm.PythonSQLUtils.explainString(filtered._jdf.queryExecution(), "simple")
    assert text.count("from_json(") == 1
