"""Reports over the raw record table: decoded events and the undecodable records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators.decode import decode_messages, undecodable_messages
from meterline.operators.lateness import lateness_by_broker_hour
from meterline.session import run_folder
from meterline.sources.tables import read_messages


def decode_usage_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One decoded usage event per raw record; re-sent records repeat."""
    return decode_messages(read_messages(spark, tables_dir))


# The decoding rules in SQL: a complete JSON object, integers for time and
# bytes, any JSON value as text for the string fields.
def _json_long(field: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{field}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract(j, '$.{field}') AS BIGINT) END AS {field}"
    )


def _json_text(field: str) -> str:
    return (
        f"CASE json_type(j, '$.{field}') WHEN 'VARCHAR' THEN json_extract_string(j, '$.{field}') "
        f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.{field}') AS VARCHAR) END AS {field}"
    )


DECODED_RECORDS_SQL = f"""
SELECT "partition", "offset", timestamp AS broker_time, s AS value_text,
       {_json_long('timestamp')}, {_json_text('id')}, {_json_text('antenna_id')},
       {_json_long('bytes')}, {_json_text('app')}
FROM (
  SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS j
  FROM (SELECT *, decode(value) AS s FROM usage_messages)
)
"""

DECODE_USAGE_MESSAGES_SQL = f"SELECT timestamp, id, antenna_id, bytes, app FROM ({DECODED_RECORDS_SQL})"

UNDECODABLE_USAGE_MESSAGES_SQL = f"""
SELECT "partition", "offset", broker_time, value_text FROM ({DECODED_RECORDS_SQL})
WHERE timestamp IS NULL AND id IS NULL AND antenna_id IS NULL AND bytes IS NULL AND app IS NULL
"""


def undecodable_usage_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the records with no usable field into their own table; return it."""
    path = f"{run_folder(spark, 'quarantine')}/undecodable_usage_messages"
    undecodable_messages(read_messages(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def record_lateness_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker hour, records arriving late or ahead of their event time."""
    return lateness_by_broker_hour(read_messages(spark, tables_dir))


RECORD_LATENESS_BY_HOUR_SQL = f"""
WITH d AS (
  SELECT epoch_us(broker_time) - epoch_us(broker_time) % 3600000000 AS h,
         epoch_us(broker_time) - CASE WHEN timestamp BETWEEN -9200000000000 AND 9200000000000
                                      THEN timestamp * 1000000 END AS lag
  FROM ({DECODED_RECORDS_SQL})
)
SELECT make_timestamp(h) AS date, count(*) AS records, count(lag) AS timed_records,
       count(*) FILTER (WHERE lag > 60000000) AS late_over_delay,
       count(*) FILTER (WHERE lag > 3600000000) AS late_over_hour,
       count(*) FILTER (WHERE lag < 0) AS ahead,
       CAST(floor(max(lag) / 1000000) AS BIGINT) AS max_lag_seconds
FROM d GROUP BY h
"""
