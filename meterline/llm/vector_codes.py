"""Compress vectors to short codes: one byte for each part of a vector.

A vector is cut into equal parts, and each part is replaced by the nearest entry of a
codebook for its position. Codebooks are learned by alternating assignment and averaging,
in whole numbers, so the result does not depend on how rows are dealt to tasks.

The nearest entry is found by equal-average search. The squared difference of two parts'
sums, divided by their length, never exceeds their squared distance. Entries are sorted by
sum and visited outward from the part's own sum, until that bound strictly exceeds the best
distance on both sides. The entry found is the nearest of all, ties included.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.documents import SALTS, materialize, replace_columns
from meterline.sources.tables import read_table

#: Steps that one unit of a component is divided into.
SCALE = 1024
#: Whole components are held within this, so that distances fit into 64 bits.
MOST = 1 << 26
#: Entries visited on each side before the bound is looked at again.
STRIDE = 4


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the entry nearest to each part; ties go to the lower index."""
    by_sum = np.argsort(book.sum(axis=1), kind="stable")
    entries, sums = book[by_sum], book[by_sum].sum(axis=1)
    own, width = parts.sum(axis=1), max(1, parts.shape[1])
    best = np.full(len(parts), np.iinfo(np.int64).max)
    index = np.full(len(parts), len(book))
    start = np.searchsorted(sums, own)
    for side in (-1, 1):
        left = np.arange(len(parts))  # parts still searching on this side
        at = start - (side < 0)
        while len(left):
            for _ in range(STRIDE):
                inside = (at >= 0) & (at < len(book))
                here, place = left[inside], at[inside]
                gap = parts[here] - entries[place]
                distance = np.einsum("ij,ij->i", gap, gap)
                better = (distance < best[here]) | ((distance == best[here]) & (by_sum[place] < index[here]))
                best[here[better]], index[here[better]] = distance[better], by_sum[place[better]]
                at = at + side
            inside = (at >= 0) & (at < len(book))
            left, at = left[inside], at[inside]
            open_ = (own[left] - sums[at]) ** 2 <= best[left] * width
            left, at = left[open_], at[open_]
    return index, best


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    flat = batch["whole"].flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(batch.num_rows, -1)


def _summing(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For a task's vectors: count and component sums of the parts nearest to each entry."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            vectors = _matrix(batch)
            for k, part in enumerate(np.split(vectors, len(books), axis=1)):
                index, _ = nearest_entries(part, books[k])
                np.add.at(total[k], index, np.column_stack([np.ones(len(part), np.int64), part]))
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel()[places])], ["place", "total"])

    return sums


def whole_vectors(rows: DataFrame, column: str, parts: int) -> DataFrame:
    """``rows`` with ``whole``, the vector as whole numbers; unusable vectors are left out.

    Left out are NULL and empty vectors, those with a NULL, NaN or infinite component, and
    those whose length is not a multiple of ``parts``.
    """
    vector = F.col(f"`{column}`")
    usable = (F.size(vector) > 0) & (F.size(vector) % parts == 0)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(
        vector, lambda x: F.floor(F.least(F.greatest(x.cast("double") * SCALE, F.lit(-MOST)), F.lit(MOST))).cast("long")
    )
    return replace_columns(rows.where(vector.isNotNull() & usable & finite), {"whole": whole})


def learn_codebooks(rows: DataFrame, id_column: str, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, component) learned from all ``whole`` vectors of ``rows``.

    They start as the vectors with the smallest ids. In each round every part goes to its
    nearest entry, and an entry becomes the floored mean of its parts; one without parts
    stays. Only the sums, one per entry and component, reach Spark's driver.
    """
    first = rows.orderBy(id_column, "whole").select("whole").limit(entries).collect()
    books = np.array([r.whole for r in first], np.int64)
    books = np.stack(np.split(books, parts, axis=1))
    for _ in range(rounds):
        sums = rows.select("whole").mapInArrow(_summing(books), "place long, total long")
        found = sums.groupBy("place").agg(F.sum("total").alias("total")).toPandas()
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        total.ravel()[found["place"].to_numpy(np.int64)] = found["total"].to_numpy(np.int64)
        count = total[:, :, :1]
        books = np.where(count > 0, total[:, :, 1:] // np.maximum(count, 1), books)
    return books


def compress_vectors(
    spark: SparkSession,
    rows: DataFrame,
    column: str = "embedding",
    id_column: str = "vec_id",
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
) -> tuple[DataFrame, np.ndarray]:
    """``rows`` with ``code`` (bytes) and ``error`` (squared distance to the original), and the codebooks.

    ``entries`` is at most 256. Distances are in steps of 1/1024. ``code`` and ``error``
    take the place of columns of the same names.

    - Unusable vectors (see :func:`whole_vectors`) have no code and are left out. So are
      vectors of another length than the one with the smallest id.
    - Components beyond 65,536 count as that.
    - Fewer vectors than ``entries`` give smaller codebooks; none give an empty result.
    - Repeated rows each count and each come back.
    """
    usable = materialize(spark, whole_vectors(rows, column, parts), "whole-vectors")
    first = usable.orderBy(id_column, "whole").select(F.size("whole")).first()
    usable = usable.where(F.size("whole") == (first[0] if first else 0))
    books = learn_codebooks(usable, id_column, parts, entries, rounds) if first else np.zeros((parts, 0, 0), np.int64)

    @F.arrow_udf("code binary, error long")
    def coded(vectors: pa.Array) -> pa.Array:
        matrix = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        found = [nearest_entries(p, books[k]) for k, p in enumerate(np.split(matrix, parts, axis=1))]
        codes = np.column_stack([index for index, _ in found]).astype(np.uint8)
        errors = sum(distance for _, distance in found)
        return pa.StructArray.from_arrays(
            [pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors, pa.int64())], ["code", "error"]
        )

    result = usable.withColumn("_coded", coded("whole"))
    result = replace_columns(result, {c: F.col(f"_coded.{c}") for c in ("code", "error")})
    return result.drop("_coded", "whole"), books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimals, comma-joined by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: its code in hex, its error, the error of all vectors of its label, and the codebooks' digest.

    The error by label shows which kinds of content the codes serve badly.
    """
    coded, books = compress_vectors(spark, read_table(spark, tables_dir, "embeddings"))
    coded = materialize(spark, coded.select("vec_id", "label", "code", "error"), "vector-codes")
    # The vectors of one label are spread over several tasks.
    by_label = (
        coded.groupBy(F.col("label").alias("of"))
        .agg(F.sum("error").alias("label_error"))
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    )
    salt = F.pmod(F.xxhash64("vec_id"), F.lit(SALTS)).cast("int")
    same = F.col("label").eqNullSafe(F.col("of")) & (F.col("salt") == F.col("place"))
    return coded.withColumn("salt", salt).join(by_label, same).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks_digest(books)).alias("codebooks_sha256"),
    )
