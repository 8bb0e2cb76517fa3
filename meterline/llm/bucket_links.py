"""Groups of documents with similar shingle sets, from buckets that similar ones share.

An operator gives every document some buckets such that two documents to be linked have
one in common. This module finds the links among them exactly, without writing out a
bucket's pairs, which grow with the square of its size.

Every bucket has a head, the member that shares most buckets with others, which in a
group of near copies is one close to all of them. A head and the members of its buckets are
a family. A family is compared within tasks: the head with all, and then only members
still apart from it, each with those outside its own part. Tasks return the links that
join parts, at most one for each member. Families too large for a task are cut into blocks,
and each pair of blocks is a task's work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.components import connected_components
from meterline.llm.documents import materialize, salted_join, text_bytes
from meterline.llm.shingles import shingle_hashes

#: Shingles of a family that one task compares at a time, 8 bytes each.
BLOCK_SHINGLES = 4_000_000
CELL = ["head", "low", "high"]


def joining_links(sets: list[np.ndarray], likeness: int) -> list[tuple[int, int]]:
    """Index pairs of ``sets`` that are linked and join all that links join, a spanning forest.

    Two sets are linked if 100 * intersection size >= ``likeness`` * union size. The first
    set should be close to most others; only those apart from it cost a further comparison.
    """
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        return [(0, 1)] if 100 * common >= likeness * (sizes.sum() - common) else []
    starts = np.concatenate([[0], np.cumsum(sizes)])
    values, ids = np.unique(np.concatenate(sets), return_inverse=True)
    marked, part, links = np.zeros(len(values), bool), np.arange(len(sets)), []
    for k in range(len(sets)):
        if k and part[k] == part[0]:
            continue
        own = ids[starts[k] : starts[k + 1]]
        marked[own] = True
        common = np.add.reduceat(marked[ids], starts[:-1], dtype=np.int64)
        marked[own] = False
        linked = np.flatnonzero((100 * common >= likeness * (sizes + sizes[k] - common)) & (part != part[k]))
        others, first = np.unique(part[linked], return_index=True)
        links += [(k, int(linked[f])) for f in first]
        part[np.isin(part, others)] = part[k]
    return links


def _compared(width: int, likeness: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The joining links of each family block, from rows sorted by it, its head first."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, nodes, sets = None, [], []

        def links() -> list[tuple[int, int]]:
            return [(nodes[a], nodes[b]) for a, b in joining_links(sets, likeness)] if len(sets) > 1 else []

        for batch in batches:
            found = []
            cells = zip(*(batch[c].to_pylist() for c in CELL))
            for now, node, body in zip(cells, batch["node"].to_pylist(), batch["body"]):
                if now != cell:
                    found += links()
                    cell, nodes, sets = now, [], []
                nodes.append(node)
                sets.append(shingle_hashes(body.as_py(), width))
            yield _links(found)
        yield _links(links())

    return compare


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    columns = np.array(pairs, np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["u", "v"])


def families(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """``head, node`` for every node and head that share a bucket, heads themselves included.

    ``rows`` has ``bucket, node``. Buckets with one node are left out.
    """
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = materialize(spark, rows.join(sizes, "bucket"), "shared-buckets")
    central = shared.groupBy("node").agg(F.sum("size").alias("weight"))
    weighed = shared.select("bucket", "node").join(central, "node")
    heads = weighed.groupBy("bucket").agg(F.max(F.struct("weight", "node"))["node"].alias("head"))
    return shared.select("bucket", "node").join(heads, "bucket").select("head", "node").distinct()


def linked_groups(
    spark: SparkSession, sets: DataFrame, texts: DataFrame, width: int, likeness: int
) -> DataFrame:
    """``node, component`` for every node linked with another one.

    ``sets`` has ``node, n_shingles, buckets``, and ``texts`` has ``node, body``. Links are
    those between nodes with a common bucket.
    """
    rows = sets.select("node", F.explode("buckets").alias("bucket"))
    members = materialize(spark, families(spark, rows), "families")
    sized = members.join(sets.select("node", "n_shingles"), "node")
    blocks = sized.groupBy("head").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")
    )
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    cells = (
        members.join(blocks, "head")
        .withColumn("block", block)
        .withColumn("other", F.explode(others))
        .select("head", "node", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    dealt = (
        cells.join(texts, "node")
        .withColumn("member", F.col("node") != F.col("head"))
        .repartition(*CELL)
        .sortWithinPartitions(*CELL, "member", "node")
    )
    links = dealt.select(*CELL, "node", "body").mapInArrow(_compared(width, likeness), "u long, v long")
    return connected_components(spark, links)


def grouped_documents(
    spark: SparkSession, docs: DataFrame, sketches: DataFrame, width: int, likeness: int
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``sketches``.

    ``sketches`` has a row for each of ``docs``: ``doc_id``, ``n_shingles``, ``set_key``
    (equal for equal sets) and ``buckets``. ``component_id`` is the smallest ``doc_id`` that
    links lead to. Documents with equal sets count as one node until the end. A document
    without shingles has no links, and a NULL ``doc_id`` no component.
    """
    usable = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    sets = usable.groupBy("set_key").agg(
        F.min("doc_id").alias("node"),
        F.count("*").alias("copies"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("buckets").alias("buckets"),
    )
    texts = docs.select(F.col("doc_id").alias("node"), text_bytes().alias("body"))
    groups = linked_groups(spark, sets, texts, width, likeness)
    shared = (
        sets.select("set_key", "node", "copies")
        .join(groups, "node", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .select("set_key", F.coalesce("component", "node").alias("component"))
    )
    known = salted_join(usable.select("doc_id", "n_shingles", "set_key"), shared, "set_key", "left")
    alone = sketches.where("doc_id IS NULL OR n_shingles = 0").withColumn("component", F.col("doc_id"))
    found = known.select("doc_id", "n_shingles", "component").union(
        alone.select("doc_id", "n_shingles", "component")
    )
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
