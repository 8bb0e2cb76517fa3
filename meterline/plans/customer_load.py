"""Loading the customer dimension, one row per user id.

Ids whose rows disagree are rejected and reported instead of loaded, because
picking one of their rows would be arbitrary. The load replaces the target
table as a whole, so loading the same input twice gives the same table and
totals never double. Load customers before starting the live job, which reads
the table on every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators.users import loadable_users, user_id_conflicts
from meterline.session import run_folder
from meterline.sinks.jdbc import write_jdbc
from meterline.sinks.tables import replace_table
from meterline.sources.tables import read_users
from meterline.sources.users import refresh_live_users


def load_users(
    users: DataFrame,
    target_path: str | None = None,
    conflicts_path: str | None = None,
    jdbc_url: str | None = None,
    jdbc_table: str | None = None,
    jdbc_options: dict[str, str] | None = None,
) -> DataFrame:
    """Write the loadable users to a Parquet path and/or a JDBC table.

    Conflicting ids go to ``conflicts_path`` when given. After replacing the
    Parquet target, live queries joining it (see
    :func:`meterline.sources.users.read_live_users`) switch to the new rows at
    their next micro-batch. Returns the loaded rows (read back from the
    Parquet target when there is one).
    """
    loaded = loadable_users(users)
    if conflicts_path:
        replace_table(user_id_conflicts(users), conflicts_path)
    if target_path:
        replace_table(loaded, target_path)
        refresh_live_users(users.sparkSession, target_path)
        loaded = users.sparkSession.read.parquet(target_path)
    if jdbc_url and jdbc_table:
        write_jdbc(loaded, jdbc_url, jdbc_table, jdbc_options, mode="overwrite")
    return loaded


def user_metadata_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load ``user_metadata`` into a fresh users table and return it."""
    root = run_folder(spark, "user-load")
    return load_users(
        read_users(spark, tables_dir),
        target_path=f"{root}/users",
        conflicts_path=f"{root}/user_conflicts",
    )


USER_METADATA_LOAD_SQL = """
WITH v AS (SELECT DISTINCT id, name, email, quota FROM user_metadata WHERE id IS NOT NULL),
     ok AS (SELECT id FROM v GROUP BY id HAVING count(*) = 1)
SELECT v.id, v.name, v.email, v.quota FROM v JOIN ok ON v.id = ok.id
"""


def user_id_conflicts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of ``user_metadata`` with differing rows: id, n_rows, n_versions."""
    return user_id_conflicts(read_users(spark, tables_dir))


USER_ID_CONFLICTS_SQL = """
WITH v AS (
  SELECT id, name, email, quota, count(*) AS n FROM user_metadata
  WHERE id IS NOT NULL GROUP BY id, name, email, quota
)
SELECT id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions
FROM v GROUP BY id HAVING count(*) >= 2
"""
