"""The customer dimension: conflicting ids and the one-row-per-id load.

Both work from the distinct (id, name, email, quota) rows, so exact repeats are
no conflict and NULL matches NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.schemas import USER_DETAIL_COLUMNS


def user_versions(users: DataFrame) -> DataFrame:
    """Per non-NULL id: n_rows, n_versions and one version (meaningful when it is the only one)."""
    versions = (
        users.where(F.col("id").isNotNull())
        .groupBy("id", *USER_DETAIL_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return versions.groupBy("id").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.first(F.struct(*USER_DETAIL_COLUMNS)).alias("version"),
    )


def user_id_conflicts(users: DataFrame) -> DataFrame:
    """Ids with at least two differing rows: id, n_rows, n_versions."""
    return (
        user_versions(users)
        .where(F.col("n_versions") >= 2)
        .select("id", "n_rows", "n_versions")
    )


def loadable_users(users: DataFrame) -> DataFrame:
    """One row per id whose rows all agree; conflicting and NULL ids are left out."""
    return (
        user_versions(users)
        .where(F.col("n_versions") == 1)
        .select("id", *[F.col("version")[c].alias(c) for c in USER_DETAIL_COLUMNS])
    )
