"""Group near-duplicate documents by MinHash sketches and exact comparison.

A document's set is its distinct two-word shingles. Two documents are linked when the
Jaccard likeness of their sets is at least 0.8, and linked documents form a group.

Sketches come from fast similarity sketching: in each round every shingle is hashed to
a coordinate with a value that grows by round, so a few passes fill all coordinates
of an ordinary text, and the later rounds visit each coordinate in turn, so that even a
set of one shingle fills them. Bands of six equal coordinates make two sets candidates; with
45 bands, a pair at likeness 0.8 is missed about once in a million.

Documents with equal sets collapse into one node first. Nodes that share a band are compared
on their full sets, family by family (see :mod:`meterline.llm.bucket_links`), so pairs are
never written out and none between groups stays unchecked.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.llm.bucket_links import grouped_documents
from meterline.llm.documents import materialize, read_documents, text_bytes
from meterline.llm.shingles import MIX_A, MIX_B, mixed, shingle_hashes

BANDS, BAND_ROWS = 45, 6
#: Likeness that links two documents, in percent.
LIKENESS = 80
#: Words in a shingle.
WIDTH = 2


def similarity_sketch(hashes: np.ndarray, size: int) -> np.ndarray:
    """``size`` coordinates, each equal for two sets with a chance of their likeness."""
    sketch = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    step = max(1, 2 * size // max(1, len(hashes)))  # rounds at a time, for small sets
    low = np.uint64(0xFFFFFFFF)
    for first in range(0, 2 * size, step):
        rounds = np.arange(first, min(first + step, 2 * size), dtype=np.uint64)[:, None]
        drawn = mixed(hashes[None, :] + (rounds + np.uint64(1)) * MIX_A)
        place = (drawn >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)
        place = np.where(rounds < size, place, rounds - np.uint64(size))
        np.minimum.at(sketch, place.ravel().astype(np.int64), (rounds << np.uint64(32) | drawn & low).ravel())
        if int(sketch.max()) >> 32 < 2 * size:
            break
    return sketch


def band_keys(sketch: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band, different between bands."""
    keys = np.arange(1, bands + 1, dtype=np.uint64) * MIX_B
    for column in sketch.reshape(bands, rows).T:
        keys = mixed(keys * MIX_A + column)
    return keys.view(np.int64)


SKETCH = T.StructType(
    [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("set_key", T.BinaryType()),
        T.StructField("buckets", T.ArrayType(T.LongType())),
    ]
)


@F.arrow_udf(SKETCH)
def sketched(texts: pa.Array) -> pa.Array:
    sizes, keys, bands = [], [], []
    for text in texts:
        hashes = shingle_hashes(text.as_py(), WIDTH)
        sizes.append(len(hashes))
        keys.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
        bands.append(band_keys(similarity_sketch(hashes, BANDS * BAND_ROWS), BANDS, BAND_ROWS) if len(hashes) else [])
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
        ["n_shingles", "set_key", "buckets"],
    )


def near_duplicate_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The group of near duplicates each row of ``docs`` belongs to.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of the
    group) and ``kept`` (true for that document).

    - A text with one word has that word as its only shingle. NULL, empty and blank
      texts have none and are linked with nothing.
    - Rows that repeat a ``doc_id`` and its text are copies with one id, all kept or
      none. A ``doc_id`` stands for one text.
    - A NULL ``doc_id`` has no group (NULL) and is kept.
    """
    sketches = materialize(
        spark, docs.select("doc_id", sketched(text_bytes()).alias("s")).select("doc_id", "s.*"), "sketches"
    )
    found = grouped_documents(spark, docs, sketches, WIDTH, LIKENESS)
    return found.withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents of ``docs`` that stay when one document of each group does."""
    dropped = near_duplicate_groups(spark, docs).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the size of its shingle set, its group, and whether it is the one to keep."""
    return near_duplicate_groups(spark, read_documents(spark, tables_dir))
