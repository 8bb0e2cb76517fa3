"""Fingerprint documents by the content words that follow common words (SpotSigs).

Common words such as "the" or "und" are spread evenly over running text and are rare
in menus and lists. One right before a content word is an anchor; an anchor with the next two
content words is a spot signature. The set of signatures describes a document, and the likeness of two
documents is the Jaccard likeness of their sets.

A fingerprint is the sorted sequence of the 32-bit hashes of the whole set, however long the
text, so every signature that an edit adds or removes shows in it.

Everything is DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.documents import read_documents, sha256_hex

#: Words that anchor a signature: the most common ones of English, German, French and Spanish.
COMMON_WORDS = """
a an and are as at be but by for from had has have he his in is it its not of on or she that the their
they this to was were which with you
als am auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit nicht sich sie sind
und von war wie zu zum
au aux avec ce dans de des du elle en est et il je la le les leur ne ou par pas plus pour qu que qui se son
sont sur un une
al como con del el ella ellos era esta este ha lo los las más no para pero por su sus una y
""".split()

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _high_half(hashed: Column) -> Column:
    """The upper 32 bits as an int, which takes half the room of a long when sets are shuffled."""
    return F.shiftright(hashed, 32).cast("int")


def spot_hashes(text: Column) -> Column:
    """Sorted distinct hashes of a text's signatures.

    A text without common words takes every word as an anchor, so that any two words
    tell texts apart. A text without words has its own hash as its only signature, and a
    NULL or empty text has none.
    """
    common = sorted(set(COMMON_WORDS))

    def with_anchor(words: Column) -> Column:
        """Content words, each with the common word right before it, or NULL."""
        before = F.concat(F.array(F.lit(None).cast("string")), words)
        pairs = F.zip_with(
            words, before, lambda w, b: F.struct(w.alias("w"), F.when(b.isin(common), b).alias("anchor"))
        )
        return F.filter(pairs, lambda x: x["w"].isNotNull() & ~x["w"].isin(common))

    def chained(content: Column) -> Column:
        following = F.slice(content, 2, F.greatest(F.size(content), F.lit(1)))
        number = lambda a, b: _high_half(F.xxhash64(a["anchor"], a["w"], b["w"]))
        spots = F.filter(
            F.zip_with(content, following, lambda a, b: F.when(a["anchor"].isNotNull(), number(a, b))),
            lambda x: x.isNotNull(),
        )
        return _let(spots, lambda s: F.when(F.size(s) > 0, s).otherwise(F.zip_with(content, following, number)))

    words = F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))
    own = F.when(text != "", F.array(_high_half(F.xxhash64(text))))
    found = _let(_let(words, with_anchor), chained)
    none = F.array().cast("array<int>")
    return _let(
        F.coalesce(found, none),
        lambda f: F.sort_array(F.array_distinct(F.when(F.size(f) > 0, f).otherwise(F.coalesce(own, none)))),
    )


def likeness(first: Column, second: Column) -> Column:
    """Jaccard likeness of two sets of hashes, from 0 to 1; two empty sets are alike."""

    def of(both: Column) -> Column:
        either = F.size(first) + F.size(second) - both
        return F.when(either == 0, 1.0).otherwise(both / either)

    return _let(F.size(F.array_intersect(first, second)), of)


def fingerprint(hashes: Column) -> Column:
    """A set of hashes as text: hexadecimal numbers separated by blanks."""
    unsigned = lambda x: x.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))
    return F.array_join(F.transform(hashes, lambda x: F.lower(F.hex(unsigned(x)))), " ")


def similar_documents(queries: DataFrame, docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``query_id, doc_id, likeness``: the documents at least ``threshold`` like each query.

    Sets that differ more in length than the threshold allows are never compared: documents are
    partitioned by length class, and a query looks into its own and the neighbouring ones. Within a
    class, alike sets must share one of their first hashes, so only those are joined. Likeness is
    exact. Rows with a NULL id and texts without signatures are not compared.
    """
    step = -math.log(threshold)

    def prefixed(frame: DataFrame, name: str) -> DataFrame:
        sets = frame.select(F.col("doc_id").alias(name), spot_hashes(F.col("text")).alias(f"{name}_set"))
        size = F.size(f"{name}_set")
        first = F.slice(f"{name}_set", 1, size - F.ceil(size * threshold - 1e-9).cast("int") + 1)
        return sets.where(F.col(name).isNotNull() & (size > 0)).select(
            "*", F.floor(F.log(size) / step).alias("length"), F.explode(first).alias("hash")
        )

    near = F.explode(F.array(*[F.col("length") + i for i in (-1, 0, 1)])).alias("length")
    looked_up = prefixed(queries, "query").select("query", "query_set", "hash", near)
    return (
        looked_up.join(prefixed(docs, "doc"), ["length", "hash"])
        .where(F.least(F.size("query_set"), F.size("doc_set")) >= threshold * F.greatest(F.size("query_set"), F.size("doc_set")))
        .select(F.col("query").alias("query_id"), F.col("doc").alias("doc_id"), likeness(F.col("query_set"), F.col("doc_set")).alias("likeness"))
        .where(F.col("likeness") >= threshold - 1e-9)
        .distinct()
    )


def with_next(spark: SparkSession, rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with ``next``: ``columns`` of the row with the next lower ``doc_id``; the last gets the first.

    Rows are split into ranges of ``doc_id``. The order is found within each range, and the last
    row of a range takes the first one of the range below.
    """
    pieces = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = rows.approxQuantile("doc_id", [i / pieces for i in range(1, pieces)], 0.1 / pieces) if pieces > 1 else []
    edges = F.array(*[F.lit(int(b)) for b in sorted(set(bounds))]).cast("array<bigint>")
    above = F.size(F.filter(edges, lambda b: b < F.col("doc_id")))
    ranged = rows.withColumn("_range", F.when(F.col("doc_id").isNull(), -1).otherwise(above))

    # Where ids repeat, the row with the smaller text comes first.
    tops = ranged.groupBy("_range").agg(F.max("doc_id").alias("_top"))
    heads = (
        ranged.join(F.broadcast(tops), ["_range"])
        .where(F.col("doc_id").eqNullSafe(F.col("_top")))
        .groupBy("_range")
        .agg(F.min(F.struct("text", *columns)).alias("head"))
    )
    down = Window.orderBy(F.col("_range").desc())
    first = F.first("head").over(down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    below = heads.select("_range", F.coalesce(F.lead("head").over(down), first).alias("_below"))
    within = Window.partitionBy("_range").orderBy(F.col("doc_id").desc(), "text")
    return (
        ranged.withColumn("_next", F.lead(F.struct("text", *columns)).over(within))
        .join(below, "_range")
        .withColumn("next", F.coalesce("_next", "_below"))
        .drop("_range", "_next", "_below")
    )


def fingerprint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its fingerprint, and how it holds up when the last third of the text is exchanged.

    The last third is replaced by the start of the next document, in descending order of
    ``doc_id``. ``near_edited`` is the likeness to that edited text, and ``near_next`` the
    likeness to the next document.
    """
    docs = read_documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(spark, docs.withColumn("spots", spot_hashes(F.col("text"))), ["spots"])
    n = F.char_length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), n - third), F.substring(F.col("next.text"), F.lit(1), third)
    )
    return (
        pairs.select("doc_id", n.cast("long").alias("n_chars"), "spots", "next.spots", edited.alias("edited"))
        .toDF("doc_id", "n_chars", "own", "following", "edited")
        .withColumn("changed", spot_hashes(F.col("edited")))
        .select(
            "doc_id",
            "n_chars",
            sha256_hex(F.col("edited")).alias("edited_sha256"),
            fingerprint(F.col("own")).alias("fingerprint"),
            fingerprint(F.col("changed")).alias("edited_fingerprint"),
            likeness(F.col("own"), F.col("changed")).alias("near_edited"),
            likeness(F.col("own"), F.col("following")).alias("near_next"),
        )
    )
