"""Joining the record stream to the customer table as it is when each micro-batch starts.

A stream-static join keeps the customer files it found when the query started. Here the
join runs inside each micro-batch on a table that is read anew, so a customer loaded just before
a batch counts in it. Every batch publishes its rows in one step, and a batch replayed after a
failure takes the place of its first attempt, so no record is lost or doubled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meterline.operators.decode import decode_messages
from meterline.operators.enrich import enrich_with_users
from meterline.schemas import EVENT_SCHEMA, USER_DETAIL_COLUMNS, USER_SCHEMA
from meterline.sinks.tables import BATCH_HOUR, current_rows, replace_hours
from meterline.streaming.runner import start_foreach_batch


def start_enrichment(
    messages: DataFrame,
    read_users: Callable[[], DataFrame],
    path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Write decoded records of known users, with name, email and quota, under ``path``.

    ``read_users`` is called once for each micro-batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        enriched = enrich_with_users(batch, read_users())
        # The table is kept by micro-batch, as the hourly tables are by hour.
        label = str(batch_id)
        replace_hours(enriched.withColumn(BATCH_HOUR, F.lit(label)), path, [BATCH_HOUR], [label])

    return start_foreach_batch(
        decode_messages(messages), write, checkpoint, available_now=available_now, processing_time=processing_time
    )


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """What :func:`start_enrichment` has written so far."""
    columns = [*EVENT_SCHEMA.fields, *(USER_SCHEMA[c] for c in USER_DETAIL_COLUMNS)]
    schema = T.StructType([*columns, T.StructField(BATCH_HOUR, T.StringType())])
    return current_rows(spark, path, schema).drop(BATCH_HOUR)
