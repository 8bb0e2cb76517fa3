"""Starting streaming queries against Parquet or JDBC sinks, each with its own checkpoint."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


@contextmanager
def started_with(spark: SparkSession, settings: dict[str, str | None]) -> Iterator[None]:
    """Start queries inside with session ``settings``; None leaves one as it is.

    Each streaming query copies the session settings when it starts, so the
    session's own values are restored on leaving without touching the queries.
    """
    settings = {k: v for k, v in settings.items() if v is not None}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession, n: int | None) -> AbstractContextManager[None]:
    """Start queries inside with ``n`` shuffle (and state) partitions."""
    return started_with(spark, {"spark.sql.shuffle.partitions": str(n) if n else None})


def start_parquet(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
    available_now: bool = False,
    processing_time: str | None = None,
    name: str | None = None,
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Append the stream's rows to Parquet at ``path``; exactly once via the checkpoint.

    ``available_now`` processes what is there and stops; otherwise the query
    keeps running, triggered every ``processing_time`` when given.
    """
    writer = (
        df.writeStream.outputMode("append")
        .format("parquet")
        .options(**(options or {}))
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_foreach_batch(
    df: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Hand each micro-batch's appended rows to ``write`` (for example a JDBC writer)."""
    writer = (
        df.writeStream.outputMode("append")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_console(
    df: DataFrame,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Print each micro-batch's newly closed windows; for watching a job by eye."""
    writer = df.writeStream.outputMode("append").format("console").option(
        "checkpointLocation", checkpoint
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.option("truncate", "false").start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for every query to stop. The first one that fails ends the wait and is raised."""
    running = list(queries)
    while running:
        for q in running:
            q.awaitTermination(1)  # raises if this query has failed
        running = [q for q in running if q.isActive or q.exception() is not None]
