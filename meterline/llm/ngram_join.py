"""Join documents whose word n-gram sets are similar, missing none.

A document's set is its distinct four-word shingles; two documents are linked when 100 *
intersection size >= 85 * union size. Candidates come from a partition of the universe of
shingle hashes, so every link is found with certainty and not with a chance.

Sets are banded by size. Between two linked sets whose smaller one is in a band, at most d
shingles differ, and the band's universe is cut into d + 1 ranges. By the pigeonhole
principle some range then holds the same subset of both, and its hash is a bucket they share.

Not all subsets are worth the same. Every set with nothing in some range would share the
bucket of the empty subset, so that subset gets no bucket. A set with k empty ranges pays for
it where it is cheap: the subsets of its first ranges, up to the k-th with two shingles or more,
are also indexed by their one-deletion neighbourhood, which meets subsets that differ by one
shingle. That keeps the search complete:

    If two linked sets agree in f ranges, all empty, the other d + 1 - f ranges hold at
    most d differences. So at most f - 1 of them hold two or more, and among any f ranges
    that are not empty, at least one holds exactly one difference.

Buckets are then searched for links on the full sets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.bucket_links import grouped_documents
from meterline.llm.documents import materialize, read_documents, text_bytes
from meterline.llm.shingles import MIX_A, MIX_B, MIX_C, mixed, shingle_hashes

#: Words in a shingle, and the likeness that links two documents, in percent.
WIDTH, LIKENESS = 4, 85


def size_bands(likeness: int, largest: int = 1 << 40) -> np.ndarray:
    """The smallest size in each band. A set linked to one in a band is in it or the next.

    A band's largest size is about half as much again as its smallest. Narrower bands would put
    more sets into two of them, and wider ones would need more ranges for the smaller sets.
    """
    lows = [1]
    while lows[-1] <= largest:
        lows.append(max(lows[-1] * 3 // 2, lows[-1] * 100 // likeness) + 1)
    return np.array(lows)


def _band_buckets(hashes: np.ndarray, band: int, ranges: int) -> np.ndarray:
    """Buckets of one set (sorted 64-bit hashes) in a band whose universe has ``ranges`` ranges."""
    place = np.arange(ranges, dtype=np.uint64)
    stops = np.append(np.searchsorted(hashes, place * np.uint64((1 << 64) // ranges)), len(hashes))
    sizes = np.diff(stops)
    spread = mixed(hashes * MIX_C)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread, dtype=np.uint64)])
    subsets = sums[stops[1:]] - sums[stops[:-1]]  # whatever order, the same subset has the same sum
    seeds = mixed((np.uint64(band) << np.uint64(44)) + place + np.uint64(1))
    same = mixed(subsets * MIX_A + seeds)
    empty = int((sizes == 0).sum())
    if not empty:
        return same
    roomy = np.flatnonzero(sizes > 1)
    enough = len(roomy) >= empty
    last = roomy[empty - 1] + 1 if enough else ranges
    at = np.repeat(np.arange(last), sizes[:last])
    shorter = subsets[at] - spread[: stops[last]]
    whole = np.flatnonzero(sizes[:last])
    near = np.concatenate(
        [mixed(shorter * MIX_B + seeds[at])[sizes[at] > 1], mixed(subsets[whole] * MIX_B + seeds[whole])]
    )
    # A set with too few full ranges to pay for its empty ones keeps their buckets.
    return np.unique(np.concatenate([same[sizes > 0] if enough else same, near]))


def set_buckets(hashes: np.ndarray, likeness: int, lows: np.ndarray) -> np.ndarray:
    """All buckets of a set: those of its size band, and of the one below if links reach there."""
    own = int(np.searchsorted(lows, len(hashes), "right")) - 1
    found = [np.zeros(0, np.uint64)]
    reaches = own > 0 and 100 * (int(lows[own]) - 1) >= likeness * len(hashes)
    for band in (own - 1, own) if reaches else (own,):
        differing = (int(lows[band + 1]) - 1) * (100 - likeness) // likeness
        if differing:  # else only equal sets are linked
            found.append(_band_buckets(hashes, band, differing + 1))
    return np.concatenate(found).view(np.int64)


def similar_document_groups(
    spark: SparkSession, docs: DataFrame, width: int = WIDTH, likeness: int = LIKENESS
) -> DataFrame:
    """The group of similar documents each row of ``docs`` belongs to.

    Returns ``doc_id``, ``n_shingles`` (set size) and ``component_id``, the smallest
    ``doc_id`` that links lead to, its own included.

    - A text with fewer words than a shingle has all its words as its only shingle. NULL,
      empty and blank texts have none and are linked with nothing.
    - Rows that repeat a ``doc_id`` and its text are copies with one id and each come
      back. A ``doc_id`` stands for one text. A NULL ``doc_id`` has no group (NULL).
    """
    lows = size_bands(likeness)

    @F.arrow_udf("n_shingles long, set_key binary, buckets array<long>")
    def indexed(texts: pa.Array) -> pa.Array:
        sizes, keys, buckets = [], [], []
        for text in texts:
            hashes = shingle_hashes(text.as_py(), width)
            sizes.append(len(hashes))
            keys.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
            buckets.append(set_buckets(hashes, likeness, lows) if len(hashes) else [])
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
            ["n_shingles", "set_key", "buckets"],
        )

    index = docs.select("doc_id", indexed(text_bytes()).alias("s")).select("doc_id", "s.*")
    return grouped_documents(spark, docs, materialize(spark, index, "ngram-index"), width, likeness)


def similar_document_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the size of its set of four-word shingles and its group."""
    return similar_document_groups(spark, read_documents(spark, tables_dir))
