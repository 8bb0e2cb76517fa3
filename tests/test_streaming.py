"""Live rollups and the archive writer on hand-made record files."""

from __future__ import annotations

import glob
import json
import os

from pyspark.sql import functions as F

from meterline.schemas import MESSAGE_SCHEMA
from meterline.sources.messages import file_message_stream
from meterline.streaming.live_job import  start_live_job
from meterline.streaming.runner import await_all


def _messages(spark, events, extra_values=()):
    """Records for made-up events (and raw made-up values), one per row."""
    values = []
    for ts, uid, ant, b, app in events:
        values.append(json.dumps({"timestamp": ts, "id": uid, "antenna_id": ant, "bytes": b, "app": app}).encode())
    values.extend(extra_values)
    rows = [(None, v, "usage-events", 0, i, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumn("timestamp", F.current_timestamp())


def _add_file(spark, folder, events, extra_values=()):
    _messages(spark, events, extra_values).coalesce(1).write.mode("append").parquet(folder)


def test_kafka_source_needs_the_connector(spark):
    import pytest

    from meterline.sources.messages import kafka_message_stream

    with pytest.raises(Exception, match="(?i)kafka"):
        kafka_message_stream(spark, "broker:9092", "usage-events", {"startingOffsets": "earliest"})


def test_restart_archives_each_record_once_and_emits_each_window_once(spark, scratch):
    from tests.support import data_dir
    from meterline.sources.tables import read_messages, read_users
    from meterline.streaming.live_job import read_live_tables

    tables = data_dir("odd")
    messages, users = read_messages(spark, tables), read_users(spark, tables)
    split = messages.selectExpr("percentile_approx(timestamp, 0.5) AS t").first()["t"]
    incoming = os.path.join(scratch, "in")
    root = os.path.join(scratch, "live")
    for part in (messages.where(F.col("timestamp") < split), messages.where(F.col("timestamp") >= split)):
        part.write.mode("append").parquet(incoming)
        await_all(start_live_job(file_message_stream(spark, incoming), users, root, available_now=True))
    assert spark.read.parquet(os.path.join(root, "archive")).count() == messages.count()
    stacked = read_live_tables(spark, root).where(F.col("rollup") != "user_quotes")
    assert stacked.count() > 0
    assert stacked.groupBy("rollup", "key", "date").count().where(F.col("count") > 1).count() == 0


def test_archive_fed_rollups_survive_a_restart(spark, scratch):
    from tests.support import data_dir
    from meterline.sources.tables import read_messages, read_users
    from meterline.streaming.live_job import read_live_tables

    tables = data_dir("odd")
    messages, users = read_messages(spark, tables), read_users(spark, tables)
    split = messages.selectExpr("percentile_approx(timestamp, 0.5) AS t").first()["t"]
    results = []
    for fed in (False, True):
        incoming = os.path.join(scratch, f"in-{fed}")
        root = os.path.join(scratch, f"live-{fed}")
        for part in (messages.where(F.col("timestamp") < split), messages.where(F.col("timestamp") >= split)):
            part.write.mode("append").parquet(incoming)
            await_all(
                start_live_job(
                    file_message_stream(spark, incoming), users, root, available_now=True, archive_fed=fed
                )
            )
        df = read_live_tables(spark, root)
        results.append(df.select("rollup", "key", F.unix_micros("date").alias("d"), "total_bytes", "fraude"))
    direct, fed = results
    assert direct.count() > 0
    assert direct.exceptAll(fed).count() == 0 and fed.exceptAll(direct).count() == 0


def test_customers_loaded_before_a_micro_batch_count_in_it(spark, scratch):
    from meterline.sources.messages import file_message_stream
    from meterline.streaming.enrichment import read_enriched, start_enrichment
    from pyspark.sql import functions as F

    def send(offset, user):
        value = F.lit(f'{{"timestamp":1,"id":"{user}","bytes":{offset}}}').cast("binary")
        record = spark.range(1).select(
            F.lit(None).cast("binary").alias("key"), value.alias("value"), F.lit("t").alias("topic"),
            F.lit(0).alias("partition"), F.lit(offset).cast("long").alias("offset"), F.timestamp_seconds(F.lit(1)).alias("timestamp"),
        )
        record.coalesce(1).write.mode("append").parquet(f"{scratch}/records")

    def load(*rows):
        spark.createDataFrame(rows, "id string, name string, email string, quota long").write.mode("overwrite").parquet(f"{scratch}/users")

    load(("u1", "n", "old", 1))
    send(1, "u1")
    send(2, "u2")
    users = lambda: spark.read.parquet(f"{scratch}/users")
    records = file_message_stream(spark, f"{scratch}/records")
    query = start_enrichment(records, users, f"{scratch}/enriched", f"{scratch}/checkpoint")
    try:
        query.processAllAvailable()
        load(("u1", "n", "new", 1), ("u2", "n", "b", 1))
        send(3, "u1")
        send(4, "u2")
        query.processAllAvailable()
    finally:
        query.stop()
    found = read_enriched(spark, f"{scratch}/enriched").select("bytes", "email").collect()
    assert sorted(map(tuple, found)) == [(1, "old"), (3, "new"), (4, "b")]
