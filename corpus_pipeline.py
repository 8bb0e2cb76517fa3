"""Turn raw documents into a training mix, stage by stage.

Documents in no known language go; lines that many documents share go; of near
duplicates one stays; documents with benchmark passages go; and what is left is mixed
by source. Every stage works on all that the stage before it kept. Its result is
written as Parquet under the shared checkpoint folder and read again by the next one,
so a lost executor never sets the run back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.decontamination import drop_contaminated
from meterline.llm.documents import materialize, read_documents
from meterline.llm.language_id import in_known_language, train_language_model
from meterline.llm.line_dedup import dedup_lines
from meterline.llm.mixing import cycled_weights, mixed_documents
from meterline.llm.near_duplicates import drop_near_duplicates
from meterline.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with letters, in a language that the labelled documents teach."""
    return in_known_language(docs, train_language_model(docs))


def own_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines they share with at least two others."""
    own = dedup_lines(docs).select(docs.columns)
    return own.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return drop_near_duplicates(spark, docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix in reading order, one row per copy of a document."""
    return mixed_documents(docs, cycled_weights(docs))


STAGES = [
    ("known language", known_language),
    ("own lines", own_lines),
    ("near duplicates", one_of_each),
    ("no benchmarks", without_benchmarks),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the document table of a folder."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
