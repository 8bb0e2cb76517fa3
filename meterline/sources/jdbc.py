"""JDBC tables: the customer table, and result tables read back.

Connection settings come from the caller and are passed to Spark as options;
nothing here prints or logs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a whole table. Each query of the result re-reads the database.

    For large tables pass ``partitionColumn``, ``lowerBound``, ``upperBound``
    and ``numPartitions`` in ``options`` to read in parallel.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()
