"""Raw usage record streams.

Records have the six columns a Kafka source yields (key, value, topic,
partition, offset, timestamp). In production they come from Kafka; files of the
same shape stand in for it in backfills and tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.schemas import MESSAGE_SCHEMA

MESSAGE_COLUMNS = MESSAGE_SCHEMA.fieldNames()


def file_message_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet record files of ``folder`` (those matching ``file_glob``).

    The schema is fixed, so nothing is inferred from the files.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select(*MESSAGE_COLUMNS)


def kafka_message_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic; needs the Spark Kafka connector on the classpath.

    Extra ``options`` (for instance ``startingOffsets`` or
    ``maxOffsetsPerTrigger``, which bounds each micro-batch) pass through.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*MESSAGE_COLUMNS)
