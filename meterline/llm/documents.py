"""The document table and what every corpus operator shares.

A document table has a ``doc_id`` (long) and a ``text`` (string). Any other
columns pass through an operator untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.session import checkpoint_root, run_folder
from meterline.sources.tables import read_table

#: ASCII white space, the only characters that separate words or are stripped from lines.
SPACE = b" \t\n\x0b\x0c\r"
#: A word: a run of anything but ASCII white space, as a Java regular expression.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Tasks over which the rows of one key are spread in a salted join.
SALTS = 32


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def text_bytes(column: str = "text"):
    """A text column as UTF-8 bytes, NULL counting as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def sha256_hex(column):
    return F.sha2(column.cast("binary"), 256)


def materialize(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as a table under the shared checkpoint folder and read it back.

    Later stages then start from files every executor can reach, so a lost
    executor costs a reread and not a recomputation.
    """
    checkpoint_root(spark)
    path = run_folder(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def replace_columns(frame: DataFrame, columns: dict) -> DataFrame:
    """``frame`` with ``columns`` added; columns of the same names give way."""
    return frame.select(
        *[F.col(f"`{c}`") for c in frame.columns if c not in columns],
        *[value.alias(name) for name, value in columns.items()],
    )


def salted_join(rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join rows of documents to a small-rowed ``lookup``, one row per ``key``.

    The rows of one key are spread over several tasks by ``doc_id``, so a key that a
    third of all rows share does not end in one task.
    """
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")
    spread = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    return (
        rows.withColumn("_salt", salt)
        .join(lookup.withColumn("_salt", spread), [key, "_salt"], how)
        .drop("_salt")
    )
