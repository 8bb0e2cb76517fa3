"""Keep token totals per source, language and tokenizer up to date from changes.

Totals are never recounted. Every batch of changes is reduced to signed sums: an inserted
document adds its tokens, a deleted one subtracts them, and a revised one subtracts the
old count and adds the new. The sums are additive, so totals are the sums over all
committed batches, in whatever order they arrived.

A batch is one folder named by its id. It counts once its files are committed; a batch that is
sent again is skipped, and one that broke off before its commit is written anew.
"""

from __future__ import annotations

import base64
import os
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.documents import read_documents
from meterline.session import run_folder

#: Vocabulary used by the report, in the folder that TOKENIZER_DIR names: one
#: "<base64 token> <rank>" line per token.
VOCABULARY = "byte_bpe_50k.tiktoken"
#: How that vocabulary splits text before merging bytes.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
GROUP = ("source", "lang", "tokenizer")
TOTALS = "source string, lang string, tokenizer string, n_documents long, n_tokens long"


def bpe_token_count(spark: SparkSession, tokenizer_file: str, text: Column) -> Column:
    """Tokens of a text under a byte-pair vocabulary; NULL and empty texts have none.

    The vocabulary file lies with the driver; it is about a megabyte and sent to the tasks.
    """
    with open(tokenizer_file, encoding="ascii") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}
    shared = spark.sparkContext.broadcast(ranks)
    encoders: list = []

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        if not encoders:
            import tiktoken

            encoders.append(
                tiktoken.Encoding("counts", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={})
            )
        encode = encoders[0].encode_ordinary
        return pa.array([len(encode(t.as_py() or "")) for t in texts], pa.int64())

    return count(text)


def signed_counts(changes: DataFrame) -> DataFrame:
    """What a batch of changes adds to the totals, one row per group.

    ``changes`` has ``source, lang, tokenizer``, ``old_tokens`` (NULL for an insert) and
    ``new_tokens`` (NULL for a delete); a revision has both. A document that moves to another
    group is a delete there and an insert here. A row with neither changes nothing.
    """
    documents = F.col("new_tokens").isNotNull().cast("long") - F.col("old_tokens").isNotNull().cast("long")
    tokens = F.coalesce("new_tokens", F.lit(0)) - F.coalesce("old_tokens", F.lit(0))
    return changes.groupBy(*GROUP).agg(
        F.sum(documents).cast("long").alias("n_documents"), F.sum(tokens).cast("long").alias("n_tokens")
    )


def is_committed(spark: SparkSession, batch: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{batch}/_SUCCESS")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def commit_batch(spark: SparkSession, root: str, batch_id: str, changes: DataFrame) -> bool:
    """Add a batch of changes to the totals under ``root``; False if it is there already.

    ``batch_id`` names the batch for good: letters, digits, ``-`` and ``_``.
    """
    if not re.fullmatch(r"[\w-]+", batch_id):
        raise ValueError(f"Not a batch id: {batch_id!r}")
    batch = f"{root}/batch={batch_id}"
    if is_committed(spark, batch):
        return False
    signed_counts(changes).write.mode("overwrite").parquet(batch)
    return True


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """The totals of all committed batches; groups without documents or tokens are left out."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = files.listStatus(path) if files.exists(path) else []
    batches = [b for b in (f.getPath().toString() for f in found) if is_committed(spark, b)]
    if not batches:
        return spark.createDataFrame([], TOTALS)
    return (
        spark.read.schema(TOTALS)
        .parquet(*batches)
        .groupBy(*GROUP)
        .agg(F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens"))
        .where("n_documents <> 0 OR n_tokens <> 0")
    )


def token_count_report(
    spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Documents and tokens per source, language and tokenizer, all documents being one insert."""
    docs = read_documents(spark, tables_dir)
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    name = os.path.basename(tokenizer_file)
    changes = docs.select(
        "source",
        "lang",
        F.lit(name).alias("tokenizer"),
        F.lit(None).cast("long").alias("old_tokens"),
        bpe_token_count(spark, tokenizer_file, F.col("text")).alias("new_tokens"),
    )
    root = run_folder(spark, "token-counts")
    commit_batch(spark, root, "documents", changes)
    return token_totals(spark, root)
