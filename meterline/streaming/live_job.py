"""The live job: decode the record stream, archive it, and run the four rollups.

One streaming query per output, each with its own checkpoint under the job's
root: the archive writer, and app, antenna, email and quota rollups appending
their closed windows to their tables. The archive writer reads the source; the
rollups follow the archive, or read the source themselves. The customer table is joined as a static
DataFrame; Spark re-runs that side on every micro-batch, so a table read over
JDBC reflects new and changed customers from the next micro-batch on.
Restarting with the same root resumes each query from its checkpoint: open
windows keep their state, closed windows are not written again, and the
archive continues at the first unwritten record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meterline.operators.decode import decode_messages
from meterline.operators.enrich import enrich_with_users
from meterline.schemas import ARCHIVE_SCHEMA, EVENT_COLUMNS, RESULT_COLUMNS
from meterline.session import ensure_directory, list_in_few_tasks
from meterline.sinks.jdbc import jdbc_batch_writer
from meterline.streaming.archive import start_archive
from meterline.streaming.rollups import LIVE_ROLLUPS, LiveRollup, live_rollup
from meterline.streaming.runner import (
    start_console,
    start_foreach_batch,
    start_parquet,
    started_with,
)


# State kept in RocksDB on executor disk instead of the JVM heap.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class LiveJobLayout:
    """Folders of one live job: result tables, archive and checkpoints."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def enriched_stream(
    messages: DataFrame, users: DataFrame, hot_ids: Sequence[str] | None = None
) -> DataFrame:
    """Decoded records of known users, with name, email and quota.

    ``hot_ids`` salts the join for users known to be heavy (for example from
    the archive's hot-user report), which matters when the customer table is
    too large to broadcast.
    """
    return enrich_with_users(decode_messages(messages), users, hot_ids=hot_ids)


def start_live_job(
    messages: DataFrame,
    users: DataFrame,
    root: str,
    rollups: Sequence[LiveRollup] = LIVE_ROLLUPS,
    archive: bool = True,
    available_now: bool = False,
    processing_time: str | None = None,
    jdbc_url: str | None = None,
    jdbc_options: dict[str, str] | None = None,
    console: bool = False,
    hot_ids: Sequence[str] | None = None,
    state_store_provider: str | None = None,
    archive_fed: bool | None = None,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Start the job's queries; returns them (already finished with ``available_now``).

    Results go to Parquet tables under ``root``, or, with ``jdbc_url``, to JDBC
    tables named after each rollup (appended per micro-batch, tagged with its
    id in ``batch_id``). ``console`` adds a console query per rollup.
    ``state_store_provider`` (for example :data:`ROCKSDB_STATE_STORE`, for
    rollups with many keys) applies to queries that start without a checkpoint; a
    query keeps the provider its checkpoint was created with.

    With ``archive_fed``, the default where an archive is written, only the archive
    writer reads the source and parses the JSON; the rollups stream the archive's committed files instead, so
    the topic is read once and each record parsed once. The archive's file log
    makes that hand-over exactly once. With ``available_now`` the archive is
    completed before the rollups start.

    ``state_partitions`` sets how many partitions the rollups' state (and
    their shuffles) have, for queries starting without a checkpoint; the
    session's own setting is left as it was. A query restarted from its
    checkpoint keeps the count it was created with.
    """
    archive_fed = archive if archive_fed is None else archive_fed
    settings = {
        "spark.sql.shuffle.partitions": str(state_partitions) if state_partitions else None,
        "spark.sql.streaming.stateStore.providerClass": state_store_provider,
        # One memory limit for all of an executor's state, instead of buffers per partition.
        "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": (
            "true" if state_store_provider == ROCKSDB_STATE_STORE else None
        ),
    }
    with started_with(messages.sparkSession, settings):
        layout = LiveJobLayout(root)
        started: list[StreamingQuery] = []
        if archive or archive_fed:
            started.append(
                start_archive(
                    messages,
                    layout.archive,
                    layout.checkpoint("archive"),
                    available_now=available_now,
                    processing_time=processing_time,
                )
            )
        if archive_fed:
            if available_now:
                started[0].awaitTermination()
            ensure_directory(messages.sparkSession, layout.archive)
            list_in_few_tasks(messages.sparkSession)
            archived = messages.sparkSession.readStream.schema(ARCHIVE_SCHEMA).parquet(layout.archive)
            enriched = enrich_with_users(archived.select(*EVENT_COLUMNS), users, hot_ids=hot_ids)
        else:
            enriched = enriched_stream(messages, users, hot_ids)
        for rollup in rollups:
            result = live_rollup(enriched, rollup)
            if jdbc_url:
                started.append(
                    start_foreach_batch(
                        result,
                        jdbc_batch_writer(jdbc_url, rollup.table, jdbc_options, "batch_id"),
                        layout.checkpoint(rollup.table),
                        available_now=available_now,
                        processing_time=processing_time,
                    )
                )
            else:
                started.append(
                    start_parquet(
                        result,
                        layout.table(rollup.table),
                        layout.checkpoint(rollup.table),
                        available_now=available_now,
                        processing_time=processing_time,
                    )
                )
            if console:
                started.append(
                    start_console(
                        result,
                        layout.checkpoint(rollup.table + "_console"),
                        available_now=available_now,
                        processing_time=processing_time,
                    )
                )
        return started


def rollup_schema(rollup: LiveRollup) -> T.StructType:
    fields = [T.StructField(rollup.key, T.StringType())]
    fields += [
        T.StructField("date", T.TimestampType()),
        T.StructField("total_bytes", T.LongType()),
    ]
    if rollup.label_quota:
        fields.append(T.StructField("fraude", T.StringType()))
    return T.StructType(fields)


def read_rollup_table(spark: SparkSession, root: str, rollup: LiveRollup) -> DataFrame:
    """A rollup's table as written so far."""
    path = LiveJobLayout(root).table(rollup.table)
    return spark.read.schema(rollup_schema(rollup)).parquet(path)


def read_live_tables(
    spark: SparkSession, root: str, rollups: Sequence[LiveRollup] = LIVE_ROLLUPS
) -> DataFrame:
    """The rollup tables stacked as (rollup, key, date, total_bytes, fraude)."""
    out = None
    for rollup in rollups:
        df = read_rollup_table(spark, root, rollup)
        fraude = F.col("fraude") if rollup.label_quota else F.lit(None).cast("string")
        df = df.select(
            F.lit(rollup.table).alias("rollup"),
            F.col(rollup.key).alias("key"),
            "date",
            "total_bytes",
            fraude.alias("fraude"),
        )
        out = df if out is None else out.unionByName(df)
    return out.select(*RESULT_COLUMNS)
