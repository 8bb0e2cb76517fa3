"""The hourly usage archive.

The live job writes decoded events as Parquet partitioned by the UTC
``year/month/day/hour`` of their event time; rows without a usable time land
in the NULL partition. Hourly jobs select an hour by those partition columns,
which Spark turns into partition pruning on a partitioned directory and into
row-group skipping on a flat file.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.time import hour_fields
from meterline.session import is_directory, list_in_few_tasks
from meterline.schemas import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA, EVENT_COLUMNS, PARTITION_COLUMNS
from meterline.sinks.tables import CURRENT, FILE, PUBLISHED, RUN_ID, every_row

# Folder of an archive that holds its rewritten hours; Spark ignores it as data.
REWRITES = "_rewrites"
# Folder of the rewritten hours that lists the first files each run takes the place of.
REPLACED = "_replaced"
# How archive files are written: with a filter that lets a search for a user's rows skip
# row groups without them. The filter's size follows the number of users; by default it
# would take a megabyte even in a file of a few rows.
FIND_USERS = {
    "parquet.bloom.filter.enabled#id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#id": "12",
}


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive root written by the live job (or any table of its shape).

    The schema is given, so partition values are read as INT and an empty
    archive still has its columns. Rewritten hours (see :mod:`meterline.sinks.rewrites`)
    are read as last rewritten, those of a historical copy as last compacted.
    """
    if any(is_directory(spark, f"{runs}/{PUBLISHED}") for runs in (path, f"{path}/{REWRITES}")):
        return every_archive_row(spark, path).where(CURRENT).select(*ARCHIVE_COLUMNS)
    list_in_few_tasks(spark)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path).select(*ARCHIVE_COLUMNS)


def every_archive_row(spark: SparkSession, path: str) -> DataFrame:
    """All rows stored under an archive root, replaced ones included, with ``file`` and ``current``."""
    if is_directory(spark, f"{path}/{PUBLISHED}"):
        return every_row(spark, path, ARCHIVE_SCHEMA, batch_hour())
    list_in_few_tasks(spark)
    first = spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
    first = first.select(*ARCHIVE_COLUMNS, F.col("_metadata.file_path").alias(FILE))
    rewrites = f"{path}/{REWRITES}"
    if not is_directory(spark, f"{rewrites}/{PUBLISHED}"):
        return first.withColumn(CURRENT, F.lit(True))
    published = spark.read.schema(f"{RUN_ID} string").parquet(f"{rewrites}/{PUBLISHED}")
    replaced = spark.read.schema(f"name string, {RUN_ID} string").parquet(f"{rewrites}/{REPLACED}")
    replaced = replaced.join(published, RUN_ID, "left_semi").select("name").distinct()
    first = first.withColumn("name", file_name()).join(replaced.withColumn(CURRENT, F.lit(False)), "name", "left")
    first = first.select(*ARCHIVE_COLUMNS, FILE, F.coalesce(CURRENT, F.lit(True)).alias(CURRENT))
    return first.union(every_row(spark, rewrites, ARCHIVE_SCHEMA, batch_hour()))


def file_name() -> Column:
    """A row's file below the archive root: four partition folders and the name."""
    return F.substring_index(FILE, "/", -1 - len(PARTITION_COLUMNS))


Hour = datetime | str | tuple[int, int, int, int]


def _fields(hour: Hour) -> dict[str, int]:
    if isinstance(hour, tuple):
        return dict(zip(PARTITION_COLUMNS, hour))
    return hour_fields(hour)


def hour_predicate(hour: Hour) -> Column:
    """Equalities on the partition columns for one hour.

    ``hour`` is an instant with any UTC offset (its UTC hour is meant) or a
    (year, month, day, hour) tuple of partition values.
    """
    cond = F.lit(True)
    for name, value in _fields(hour).items():
        cond = cond & (F.col(name) == F.lit(value))
    return cond


def hours_predicate(hours: list[Hour]) -> Column:
    """Rows filed under any of ``hours``. NULL in a tuple means a NULL partition value.

    One lookup by value, whatever the number of hours: misdated events can fill as many hours
    as there are events. It names partition columns only, so it also prunes partitions.
    """
    found = sorted({tuple(_fields(h).values()) for h in hours}, key=str)
    if not found:
        return F.lit(False)
    cond = F.expr(f"{_HOUR_KEY} IN ({', '.join(map(_hour_key, found))})")
    # Plain limits on single columns let a flat file skip row groups.
    for name, values in zip(PARTITION_COLUMNS, zip(*found)):
        if None not in values:
            cond = F.col(name).between(min(values), max(values)) & cond
    return cond


_HOUR_KEY = f"concat({", ' ', ".join(f"coalesce(string({c}), '')" for c in PARTITION_COLUMNS)})"


def _hour_key(fields: tuple[int | None, ...]) -> str:
    """SQL text of the value that ``_HOUR_KEY`` has for rows filed under ``fields``."""
    return "'" + " ".join("" if v is None else str(int(v)) for v in fields) + "'"


def select_hour(archive: DataFrame, instant: datetime | str) -> DataFrame:
    """Rows filed under the UTC hour of ``instant``; their timestamps are not consulted."""
    return archive.where(hour_predicate(instant))


def filed(archive: DataFrame) -> DataFrame:
    """Rows that some hour holds: all four partition columns set."""
    cond = F.lit(True)
    for c in PARTITION_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return archive.where(cond)


def null_partition_rows(archive: DataFrame) -> DataFrame:
    """Rows no hourly run reaches, because a partition column is NULL."""
    cond = F.lit(False)
    for c in PARTITION_COLUMNS:
        cond = cond | F.col(c).isNull()
    return archive.where(cond).select(*EVENT_COLUMNS)


def archived_hours(archive: DataFrame) -> DataFrame:
    """The distinct (year, month, day, hour) under which the archive files rows."""
    return filed(archive).select(*PARTITION_COLUMNS).distinct()


def batch_hour(prefix: str = "") -> Column:
    """Label of the hour a row is filed under, such as ``2026-02-25T14``.

    Used to partition result tables by the hour whose run wrote them.
    """
    y, m, d, h = (F.col(prefix + c) for c in PARTITION_COLUMNS)
    return F.format_string("%04d-%02d-%02dT%02d", y, m, d, h)


def hour_file_counts(archive: DataFrame) -> DataFrame:
    """Per archive hour partition: the files holding it and its rows.

    File names come from the ``file`` column of :func:`every_archive_row`, or else from the
    scan, so other rows must be read straight from storage. Rows are first counted per (hour, file), which Spark combines
    map-side, so the result needs one row per file and hour, not per event.
    NULL partition values form their own group. Columns: year, month, day,
    hour, files, rows.
    """
    file = F.col(FILE) if FILE in archive.columns else F.input_file_name()
    per_file = archive.select(*PARTITION_COLUMNS, file.alias("file")).groupBy(
        *PARTITION_COLUMNS, "file"
    ).agg(F.count(F.lit(1)).alias("rows"))
    return per_file.groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("files"), F.sum("rows").cast("bigint").alias("rows")
    )
