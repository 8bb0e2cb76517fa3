"""Schemas of the records the library reads and writes.

A usage event's ``id`` is the *user* id, and its ``timestamp`` is event time in
epoch seconds. Rollup results carry ``date``, the start of their window.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw record as a Kafka source delivers it (and as the record tables store it).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# The five fields of one decoded usage event.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("antenna_id", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("app", T.StringType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# UTC calendar fields that partition the archive by hour.
PARTITION_COLUMNS = ["year", "month", "day", "hour"]

ARCHIVE_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields + [T.StructField(c, T.IntegerType()) for c in PARTITION_COLUMNS]
)
ARCHIVE_COLUMNS = [f.name for f in ARCHIVE_SCHEMA.fields]

USER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("quota", T.LongType()),
    ]
)
USER_COLUMNS = [f.name for f in USER_SCHEMA.fields]
USER_DETAIL_COLUMNS = ["name", "email", "quota"]

ANTENNA_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("version", T.StringType()),
    ]
)

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("id", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.LongType()),
    ]
    + [T.StructField(c, T.IntegerType()) for c in PARTITION_COLUMNS]
)

# The four results of one job, stacked under the name of the table each goes to.
RESULT_SCHEMA = T.StructType(
    [
        T.StructField("rollup", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("total_bytes", T.LongType()),
        T.StructField("fraude", T.StringType()),
    ]
)
RESULT_COLUMNS = [f.name for f in RESULT_SCHEMA.fields]
