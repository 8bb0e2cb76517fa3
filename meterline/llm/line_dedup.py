"""Drop lines that many documents share, such as menus, licences and footers.

A line's key is the line with ASCII white space stripped at both ends and A-Z
lower-cased. Keys are hashed, the distinct documents of each hash are counted,
and a line over the threshold stays only in the document with the largest
``doc_id`` that holds it. The lines left are joined again in their order.

Only 16-byte hashes are exploded and shuffled; texts move once, to meet the list
of their own dropped keys. A key held by a large part of all documents is counted
from partial sums, and its rows are salted over several tasks when they meet the
list of shared keys.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.documents import (
    SPACE,
    read_documents,
    replace_columns,
    salted_join,
    sha256_hex,
    text_bytes,
)

def line_hash(line: bytes, min_chars: int) -> bytes | None:
    """Hash of a line's key, or None if the key is shorter than ``min_chars`` code points."""
    key = line.strip(SPACE).lower()  # bytes.lower changes A-Z only
    if len(key) < min_chars or (
        len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars
    ):
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def dedup_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` without the lines found in at least ``min_docs`` documents.

    Adds ``n_lines`` (before dropping) and ``n_dropped``, which take the place of
    columns of the same names.

    - A NULL or empty text is one empty line and comes back as an empty text.
    - Keys shorter than ``min_chars`` are never dropped. A document that loses all
      its lines stays, with an empty text.
    - A line repeated within one document counts once, and is dropped or kept as
      a whole. Rows that repeat a ``doc_id`` count as one document.
    - Rows with a NULL ``doc_id`` count for nothing and keep their lines.
    """

    @F.arrow_udf("array<binary>")
    def keys_of(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            hashes = {line_hash(x, min_chars) for x in text.as_py().split(b"\n")}
            found.append(sorted(hashes - {None}))
        return pa.array(found, pa.list_(pa.binary()))

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        rows = []
        for text, keys in zip(texts, dropped, strict=True):
            lines = text.as_py().split(b"\n")
            drop = set(keys.as_py() or ())
            kept = [x for x in lines if line_hash(x, min_chars) not in drop] if drop else lines
            rows.append((b"\n".join(kept), len(lines), len(lines) - len(kept)))
        text, n_lines, n_dropped = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [
                pa.array(text, pa.binary()).cast(pa.string()),
                pa.array(n_lines, pa.int64()),
                pa.array(n_dropped, pa.int64()),
            ],
            ["text", "n_lines", "n_dropped"],
        )

    keys = docs.where("doc_id IS NOT NULL").select(
        "doc_id", F.explode(keys_of(text_bytes())).alias("key")
    )
    shared = (
        keys.groupBy("key")
        .agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
    )
    dropped = (
        salted_join(keys, shared, "key")
        .where("doc_id <> keeper")
        .groupBy(F.col("doc_id").alias("_drop_id"))
        .agg(F.collect_set("key").alias("_drop_keys"))
    )
    joined = docs.join(dropped, F.col("doc_id") == F.col("_drop_id"), "left")
    result = joined.withColumn("_result", without(text_bytes(), F.col("_drop_keys")))
    return replace_columns(
        result, {c: F.col(f"_result.{c}") for c in ("text", "n_lines", "n_dropped")}
    ).select(*[f"`{c}`" for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")


def shared_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and the hash of the text left."""
    return dedup_lines(read_documents(spark, tables_dir)).select(
        "doc_id", "n_lines", "n_dropped", sha256_hex(F.col("text")).alias("kept_sha256")
    )
