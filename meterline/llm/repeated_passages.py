"""Remove passages that occur more than once in a corpus, found with suffix arrays.

Every string of 200 bytes that also starts anywhere else is removed, in every
place. A suffix array over a whole corpus would have to be sorted as one, so texts are first cut
into segments whose copies meet by themselves: a window of 200 bytes is named by the smallest
hash of the 40-byte strings in it, and neighbouring windows of one name make a segment.
Equal windows have equal names, wherever they are.

A name that only one segment has, or only copies of one segment, is settled by counting. Segments
that differ and share a name are brought together and sorted in blocks by two-stage suffix
sorting; neighbours in that order with a common prefix of 200 bytes are repeated
windows. A passage with very many different surroundings would gather too many segments
in one task, so windows of such names are hashed and counted instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.llm.documents import materialize, read_documents, replace_columns, sha256_hex, text_bytes
from meterline.llm.near_duplicates import MIX_A, mixed
from meterline.llm.suffix_sort import repeated_windows

#: Bytes of a repeated string, and of the strings whose hashes name it.
LENGTH, NAMED_BY = 200, 40
#: Different segments of one name that one task may get.
MOST_SEGMENTS = 5_000
#: Bytes sorted at a time.
BLOCK_BYTES = 4_000_000

#: Inverse of MIX_A modulo 2**64, for hashes that do not depend on the position.
INVERSE = np.uint64(pow(int(MIX_A), -1, 2**64))


def prefix_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial hashes of a text, and the factor that moves each one to position 0."""
    n = len(text)
    with np.errstate(over="ignore"):
        power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, MIX_A)]))
        back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, INVERSE)]))
        values = (np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * power[:n]
        return np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)]), back


def smallest_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """The smallest of each ``reach`` neighbouring values."""
    n = len(values)
    padded = np.full(-(-n // reach) * reach, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, reach)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - reach + 1], ahead[reach - 1 : n])


def segments_of(text: bytes) -> tuple[np.ndarray, ...]:
    """``name, content, start, windows, loops`` of a text's segments, as arrays.

    ``content`` is a hash of the segment's bytes. ``loops`` marks segments that may hold a window
    twice, since their name occurs again in the text. Texts under ``LENGTH`` bytes have no segments.
    """
    if len(text) < LENGTH:
        nothing = np.zeros(0, np.int64)
        return nothing, nothing, nothing, nothing, nothing.astype(bool)
    sums, back = prefix_hashes(text)
    with np.errstate(over="ignore"):
        short = mixed((sums[NAMED_BY:] - sums[:-NAMED_BY]) * back[: len(text) - NAMED_BY + 1])
        names = smallest_in_reach(short, LENGTH - NAMED_BY + 1)
        start = np.concatenate([[0], np.flatnonzero(names[1:] != names[:-1]) + 1])
        windows = np.diff(np.append(start, len(names)))
        end = start + windows + LENGTH - 1
        content = mixed((sums[end] - sums[start]) * back[start] + windows.astype(np.uint64) * MIX_A)
    ordered = np.sort(short)
    loops = np.isin(names[start], ordered[1:][ordered[1:] == ordered[:-1]]) & (windows > 1)
    return names[start].view(np.int64), content.view(np.int64), start, windows, loops


SEGMENT = {
    "name": pa.int64(), "content": pa.int64(), "start": pa.int32(), "windows": pa.int32(), "loops": pa.bool_(),
}


SEGMENT_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("name", T.LongType()),
            T.StructField("content", T.LongType()),
            T.StructField("start", T.IntegerType()),
            T.StructField("windows", T.IntegerType()),
            T.StructField("loops", T.BooleanType()),
        ]
    )
)


@F.arrow_udf(SEGMENT_TYPE)
def segmented(texts: pa.Array) -> pa.Array:
    found = [segments_of(t.as_py()) for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(f[0]) for f in found])]).astype(np.int32)
    columns = [np.concatenate([f[i] for f in found]) if found else [] for i in range(len(SEGMENT))]
    rows = pa.StructArray.from_arrays(
        [pa.array(c, kind) for c, kind in zip(columns, SEGMENT.values(), strict=True)], list(SEGMENT)
    )
    return pa.ListArray.from_arrays(pa.array(offsets), rows)


BODY = T.ArrayType(
    T.StructType(
        [
            T.StructField("name", T.LongType()),
            T.StructField("content", T.LongType()),
            T.StructField("body", T.BinaryType()),
        ]
    )
)


@F.arrow_udf(BODY)
def cut_out(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """The bytes of the segments that are wanted of each text, from their ``start`` and ``windows``."""
    asked = wanted.flatten()
    starts, windows = (asked.field(c).to_numpy() for c in ("start", "windows"))
    bodies, at = [], 0
    for text, n in zip(texts, wanted.value_lengths().to_pylist(), strict=True):
        body = text.as_py()
        spans = zip(starts[at : at + n].tolist(), windows[at : at + n].tolist(), strict=True)
        bodies += [body[start : start + size + LENGTH - 1] for start, size in spans]
        at += n
    rows = pa.StructArray.from_arrays(
        [asked.field("name"), asked.field("content"), pa.array(bodies, pa.binary())], ["name", "content", "body"]
    )
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(wanted.value_lengths().to_numpy())), pa.int32()), rows)


def runs_of(flags: np.ndarray) -> list[list[int]]:
    """Start and end of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges.reshape(-1, 2).tolist()


def compare_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``name, content, runs`` of repeated windows, from ``name, content, copies, body`` sorted by name."""

    def compared(rows: list[dict]) -> pa.RecordBatch:
        flags = repeated_windows([r["body"] for r in rows], LENGTH)
        runs = [runs_of(f | (r["copies"] > 1)) for f, r in zip(flags, rows, strict=True)]
        return pa.record_batch(
            [
                pa.array([r["name"] for r in rows], pa.int64()),
                pa.array([r["content"] for r in rows], pa.int64()),
                pa.array(runs, pa.list_(pa.list_(pa.int32()))),
            ],
            ["name", "content", "runs"],
        )

    block, size = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            if size >= BLOCK_BYTES and row["name"] != block[-1]["name"]:
                yield compared(block)
                block, size = [], 0
            block.append(row)
            size += len(row["body"])
    if block:
        yield compared(block)


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def window_hashes(bodies: pa.Array) -> pa.Array:
    def hashes(body: bytes) -> list[bytes]:
        starts = range(len(body) - LENGTH + 1)
        return [hashlib.blake2b(body[i : i + LENGTH], digest_size=16).digest() for i in starts]

    return pa.array([hashes(b.as_py()) for b in bodies], pa.list_(pa.binary()))


def _counted_windows(crowded: DataFrame) -> DataFrame:
    """``name, content, runs`` for segments of names too common for one task."""
    windows = crowded.select("name", "content", "copies", F.posexplode(window_hashes("body")).alias("at", "window"))
    counts = windows.groupBy("window").agg(F.sum("copies").alias("places"), F.count("*").alias("rows"))
    single = F.array(F.col("at"), F.col("at") + 1)
    return (
        windows.join(counts.where("places > 1 OR rows > 1").select("window"), "window")
        .groupBy("name", "content")
        .agg(F.collect_list(single).alias("runs"))
    )


def repeated_spans(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, spans``: byte ranges of each document covered by repeated strings.

    Spans are ``[start, end]`` pairs; they may overlap and have no order. Documents without
    any are left out.
    """
    # Tells texts apart that share a doc_id, so that segments are cut out of the text they are from.
    text_key = F.xxhash64("text").alias("text_key")
    segments = (
        docs.where("doc_id IS NOT NULL")
        .select("doc_id", text_key, F.explode(segmented(text_bytes())).alias("s"))
        .select("doc_id", "text_key", "s.*")
    )
    contents = segments.groupBy("name", "content").agg(
        F.count("*").alias("copies"),
        F.min(F.struct("doc_id", "text_key", "start")).alias("holder"),
        F.max("windows").alias("windows"),
        F.max("loops").alias("loops"),
    )
    names = (
        contents.groupBy("name")
        .agg(F.count("*").alias("variants"), F.sum("copies").alias("places"), F.max("loops").alias("looping"))
        .where("places > 1 OR looping")
        .select("name", "variants", "looping")
    )
    shared = materialize(spark, contents.join(names, "name"), "segments")
    settled = shared.where("variants = 1 AND NOT looping").select(
        "name", "content", F.array(F.array(F.lit(0), F.col("windows"))).alias("runs")
    )
    differing = shared.where("variants > 1 OR looping")
    wanted = differing.groupBy("holder.doc_id", "holder.text_key").agg(
        F.collect_list(F.struct("name", "content", "holder.start", "windows")).alias("wanted")
    )
    bodies = (
        docs.select("doc_id", text_key, text_bytes().alias("text"))
        .join(wanted, ["doc_id", "text_key"])
        .select(F.explode(cut_out("text", "wanted")).alias("b"))
        .select("b.*")
        .dropDuplicates(["name", "content"])
        .join(differing.select("name", "content", "copies", "variants"), ["name", "content"])
    )
    bodies = materialize(spark, bodies, "bodies")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_blocks = (
        bodies.where(F.col("variants") <= MOST_SEGMENTS)
        .select("name", "content", "copies", "body")
        .repartition(parts, "name")
        .sortWithinPartitions("name")
        .mapInArrow(compare_segments, "name long, content long, runs array<array<int>>")
    )
    crowded = _counted_windows(bodies.where(F.col("variants") > MOST_SEGMENTS))
    decided = materialize(
        spark, settled.union(sorted_blocks.where("size(runs) > 0")).union(crowded), "repeated"
    )
    covered = F.transform(
        "runs", lambda r: F.array(F.col("start") + r[0], F.col("start") + r[1] + (LENGTH - 1))
    )
    return (
        segments.join(decided, ["name", "content"])
        .select("doc_id", F.explode(covered).alias("span"))
        .groupBy("doc_id")
        .agg(F.collect_list("span").alias("spans"))
    )


KEPT = T.StructType(
    [
        T.StructField("kept", T.BinaryType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("n_removed", T.LongType()),
        T.StructField("n_spans", T.LongType()),
    ]
)


@F.arrow_udf(KEPT)
def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, found in zip(texts, spans, strict=True):
        body = text.as_py()
        parts, at, removed, merged = [], 0, 0, 0
        for start, end in sorted(found.as_py() or ()):
            if merged and start <= at:
                removed += max(0, end - at)
                at = max(at, end)
                continue
            parts.append(body[at:start])
            removed, merged, at = removed + end - start, merged + 1, end
        rows.append((b"".join([*parts, body[at:]]), len(body), removed, merged))
    columns = list(zip(*rows, strict=True)) or [()] * 4
    kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return pa.StructArray.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], KEPT.fieldNames()
    )


def remove_repeated_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` without the bytes that lie in a string of 200 bytes occurring more than once.

    Adds, in place of columns of the same names: ``kept`` (the bytes left, as binary, since a cut
    may fall within a character), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs).

    - All strings are judged on the texts as given, so no copy of a repeated passage stays.
    - A NULL or empty text has no bytes. Strings never cross from one document to the next.
    - Rows that repeat a ``doc_id`` and its text are copies of each other. A ``doc_id`` stands for
      one text. Rows with a NULL ``doc_id`` are neither compared nor changed.
    """
    spans = repeated_spans(spark, docs).select(F.col("doc_id").alias("_id"), F.col("spans").alias("_spans"))
    result = docs.join(spans, F.col("doc_id") == F.col("_id"), "left").withColumn(
        "_result", without_spans(text_bytes(), F.col("_spans"))
    )
    return replace_columns(result, {c: F.col(f"_result.{c}") for c in KEPT.fieldNames()}).drop(
        "_id", "_spans", "_result"
    )


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, how many repeated passages took, and the hash of the rest."""
    return remove_repeated_passages(spark, read_documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", sha256_hex(F.col("kept")).alias("kept_sha256")
    )
