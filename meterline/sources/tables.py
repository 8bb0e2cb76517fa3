"""Reading the named tables of a table folder.

A table folder holds one Parquet table per name, as ``<folder>/<name>.parquet``
(a single file or a directory of files). Jobs take the folder as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterline.schemas import (
    ANTENNA_SCHEMA,
    ARCHIVE_COLUMNS,
    MESSAGE_SCHEMA,
    STATUS_SCHEMA,
    USER_COLUMNS,
)

USAGE_MESSAGES = "usage_messages"
USAGE_ARCHIVE = "usage_archive"
USER_METADATA = "user_metadata"
ANTENNA_METADATA = "antenna_metadata"
ANTENNA_STATUS = "antenna_status"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer table: id, name, email, quota."""
    return read_table(spark, tables_dir, USER_METADATA).select(*USER_COLUMNS)


def read_usage_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived usage events with their hour partition columns."""
    return read_table(spark, tables_dir, USAGE_ARCHIVE).select(*ARCHIVE_COLUMNS)


def read_antennas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ANTENNA_METADATA).select(
        *ANTENNA_SCHEMA.fieldNames()
    )


def read_antenna_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ANTENNA_STATUS).select(
        *STATUS_SCHEMA.fieldNames()
    )


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw record table, read as a batch with the fixed record schema."""
    return read_table(spark, tables_dir, USAGE_MESSAGES, MESSAGE_SCHEMA)
