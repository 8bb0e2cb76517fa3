"""Connected components of a large graph, by repeated star joins.

Each round first links every node's larger neighbours to its smallest neighbour, then
every node's smaller neighbours to their smallest. Edges turn into stars around the
smallest node of each component, in about log(n) rounds. A round is two joins and two
aggregations; its edges are written out, so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.documents import materialize


def _linked_to_smallest(edges: DataFrame, small: bool) -> DataFrame:
    """One star step over ``u, v`` rows; ``small`` looks at neighbours below a node only."""
    both = edges.union(edges.select("v", "u"))
    near = both.where("v < u") if small else both
    smallest = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = near.join(smallest, "u")
    linked = moved.where("v <> m" if small else "v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if small:
        linked = linked.union(smallest.select("u", F.col("m").alias("v")))
    return linked.where("u <> v").distinct()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``u, v``, longs).

    ``component`` is the smallest node reachable. Direction, repeats, loops and NULLs
    in the edges do not matter; nodes without a partner are left out.
    """
    edges = materialize(spark, edges.select("u", "v").where("u <> v").distinct(), "edges")
    before = None
    while True:
        state = edges.agg(
            F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        before = state
        large = _linked_to_smallest(edges, small=False)
        edges = materialize(spark, _linked_to_smallest(large, small=True), "edges")
