"""Mix document sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents. A document's virtual finish time is
its source's cumulative size divided by the source's weight, so reading all queues
in order of finish time keeps them in proportion to their weights at every point.
The mix is that order, cut where the total budget is spent. A source that runs out
starts over, up to a number of repeats; what it cannot give, the others take over
in proportion to their weights.

The running sums are split by hash buckets: sums per source and bucket are added up
first, and each bucket's rows then continue from the sum before it. So a source
that holds most of the documents is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.documents import WORD_PATTERN, read_documents, replace_columns

#: Pieces each source's queue is split into.
BUCKETS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def cycled_weights(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """``source, weight``: sources in code point order, NULL last, take ``weights`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.get(cycle, place % len(weights)))
    )


def source_targets(sources: DataFrame, budget_share: float, max_repeats: int) -> DataFrame:
    """Add ``target`` to ``source, source_size, weight``, one row per source.

    All sources fill at a speed given by their weight until the budget is spent; one
    that reaches ``max_repeats`` times its size stops. With sources ordered by when
    they stop, the common level is the largest of the levels got by taking the first
    0, 1, 2, ... of them as full.
    """
    everything = Window.partitionBy()
    by_stop = Window.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_first())
    before = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("_cap").over(everything) * (budget_share / max_repeats) - F.coalesce(
        F.sum("_cap").over(before), F.lit(0.0)
    )
    open_weight = F.sum("weight").over(by_stop.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumn("_cap", F.col("source_size").cast("double") * max_repeats)
        .withColumn("_level", left / open_weight)
        .withColumn("_level", F.max("_level").over(everything))
        .withColumn("target", F.least("_cap", F.col("weight") * F.col("_level")))
        .drop("_cap", "_level")
    )


def mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with how often the mix takes each document, and when.

    ``weights`` has one positive ``weight`` per ``source``. The mix takes
    ``budget_share`` times the words of all documents. Adds, in place of columns of
    the same names: ``size`` (words), ``source_size``, ``target`` (the source's share of
    the budget), ``weight``, ``copies``, ``taken`` (``size * copies``) and ``finish``
    (virtual finish time of the first copy).

    - Documents are taken whole; a source's last one is in if at least half of it
      lies within the target, so a source misses its target by half a document at most.
    - NULL is a source like any other. A source without a weight is left out.
    - A document without words has size 0 and takes no budget.
    - The shuffle depends on ``doc_id`` and ``seed`` only, so reruns agree. Rows that
      repeat a ``doc_id`` are documents of their own.
    """
    shuffled = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = replace_columns(docs, {"size": word_count(F.col("text"))}).withColumns(
        {"_bucket": F.pmod(shuffled, F.lit(BUCKETS)), "_order": shuffled}
    )
    buckets = sized.groupBy("source", "_bucket").agg(F.sum("size").alias("_sum"))
    sources = buckets.groupBy("source").agg(F.sum("_sum").alias("source_size"))
    weighted = sources.join(
        weights.select(F.col("source").alias("_s"), "weight"), F.col("source").eqNullSafe(F.col("_s"))
    ).drop("_s")
    targets = source_targets(weighted, budget_share, max_repeats)

    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        buckets.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
        .join(
            targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))
        )
        .select(
            F.col("source").alias("_source"), F.col("_bucket").alias("_b"), "_before",
            F.col("source_size").alias("_source_size"), F.col("target").alias("_target"),
            F.col("weight").alias("_weight"),
        )
    )
    queue = (
        Window.partitionBy("source", "_bucket")
        .orderBy("_order", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = sized.withColumn("_upto", F.sum("size").over(queue)).join(
        starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_b"))
    )
    end = F.col("_before") + F.col("_upto")
    middle = end - F.col("size") / 2
    copies = reduce(
        Column.__add__,
        [
            (middle + e * F.col("_source_size") <= F.col("_target")).cast("long")
            for e in range(max_repeats)
        ],
    )
    return replace_columns(
        placed,
        {
            "source_size": F.col("_source_size"),
            "target": F.col("_target"),
            "weight": F.col("_weight"),
            "copies": copies,
            "taken": copies * F.col("size"),
            "finish": end / F.col("_weight"),
        },
    ).drop("_bucket", "_order", "_upto", "_source", "_b", "_before", "_source_size", "_target", "_weight")


def mixed_documents(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """The mix itself: one row per copy taken, in order of virtual finish time.

    The columns of ``docs``, then ``copy`` (0 for the first) and ``finish``, which take
    the place of columns of the same names. Takes the options of ``mix_plan``.
    """
    lap = F.col("source_size") / F.col("weight")
    copies = (
        mix_plan(docs, weights, **options)
        .where("copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), (F.col("copies") - 1).cast("int"))))
        .withColumn("finish", F.col("finish") + F.col("copy") * lap)
    )
    kept = [f"`{c}`" for c in docs.columns if c not in ("copy", "finish")]
    return copies.select(*kept, "copy", "finish").orderBy("finish", "doc_id", "copy")


def source_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, in the order of the mix: its size, its source's target, and the words taken."""
    docs = read_documents(spark, tables_dir)
    return (
        mix_plan(docs, cycled_weights(docs))
        .select("doc_id", "size", "source_size", "target", "taken", "source", "finish")
        .orderBy("finish", "doc_id")
    )
