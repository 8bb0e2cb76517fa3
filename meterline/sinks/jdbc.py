"""JDBC result tables.

Spark matches columns by name and creates a missing table from the result
schema. Connection settings come from the caller and are never logged.
Appends are at least once: a failed task or a replayed micro-batch can append
a second copy, so streaming writers can tag rows with the micro-batch id for
readers to drop replays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    options: dict[str, str] | None = None,
    mode: str = "append",
) -> None:
    """Write ``df`` to ``table``; ``mode="overwrite"`` replaces the table."""
    writer = df.write.mode(mode).format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def jdbc_batch_writer(
    url: str,
    table: str,
    options: dict[str, str] | None = None,
    batch_id_column: str | None = None,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` callback appending each micro-batch to ``table``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id_column:
            batch = batch.withColumn(batch_id_column, F.lit(batch_id).cast("bigint"))
        write_jdbc(batch, url, table, options)

    return write
