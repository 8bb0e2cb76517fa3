"""Find benchmark passages in training documents with a positional inverted index.

The index holds, per term, the documents and word positions where it occurs. It is
kept only for terms that a lookup needs: for every window of ten consecutive words of
a benchmark item, the two words that are rarest in the training documents. Each
posting's position is shifted by the word's position in the item; where the shifted
lists of two rare words meet, the item may lie in the document along that diagonal.
The words there are then compared one by one, so only exact phrases count.

Everything is DataFrame expressions. Document words are never joined as text: only
postings of rare terms are shuffled, and a word in a third of all documents is looked
up only if a window has nothing rarer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.documents import materialize, read_documents, replace_columns, sha256_hex
from meterline.sources.tables import read_table

#: A word: a run of ASCII digits, ASCII letters and any characters beyond ASCII.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Consecutive words that make a match.
WINDOW_WORDS = 10


def words_of(text: Column) -> Column:
    """The words of a text in order, as written; NULL has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TERM_PATTERN), F.lit(0))


def exact_terms(words: Column) -> Column:
    """Words with A-Z lower-cased and nothing else changed."""
    return F.transform(words, lambda w: F.translate(w, UPPER, LOWER))


def folded(text: Column) -> Column:
    """Text lower-cased in full, each character alike wherever it stands.

    A capital sigma becomes one of two small ones by its neighbours, which differ between
    a word and the text around it, so it is replaced first.
    """
    return F.lower(F.replace(text, F.lit("Σ"), F.lit("σ")))


def term_positions(texts: DataFrame, key: str) -> DataFrame:
    """``key, position, term`` for every word.

    Terms are folded in full, which is faster than lower-casing A-Z alone and can only add
    candidates: equal words stay equal.
    """
    return texts.select(key, F.posexplode(words_of(folded(F.col("text")))).alias("position", "term"))


def item_phrases(benchmark: DataFrame) -> DataFrame:
    """``item_id, item_words``: the exact terms of every item that has words."""
    return (
        benchmark.select("item_id", exact_terms(words_of(F.col("text"))).alias("item_words"))
        .where(F.size("item_words") > 0)
        .distinct()
        .withColumn("phrase", F.xxhash64("item_id", "item_words"))
    )


def rare_positions(phrases: DataFrame, frequency: DataFrame, window: int, picks: int = 2) -> DataFrame:
    """``term, phrase, item_position, single`` of the words to look up.

    Every window of ``window`` words picks the ``picks`` positions whose terms are rarest.
    A window with a term that no document has cannot occur and picks nothing.
    """
    words = phrases.select(
        "phrase", F.size("item_words").alias("n"), F.posexplode("item_words").alias("item_position", "word")
    ).withColumn("term", folded(F.col("word")))
    counted = words.join(frequency, "term", "left")
    first = F.greatest(F.lit(0), F.col("item_position") - window + 1)
    last = F.greatest(F.lit(0), F.least(F.col("item_position"), F.col("n") - window))
    in_windows = counted.withColumn("start", F.explode(F.sequence(first, last)))
    by_window = Window.partitionBy("phrase", "start")
    return (
        in_windows.withColumn("found", F.count("frequency").over(by_window))
        .withColumn("of", F.count("*").over(by_window))
        .withColumn("place", F.row_number().over(by_window.orderBy("frequency", "item_position")))
        .where((F.col("found") == F.col("of")) & (F.col("place") <= picks))
        .select("term", "phrase", "item_position", (F.col("of") == 1).alias("single"))
        .distinct()
    )


def candidate_diagonals(docs: DataFrame, phrases: DataFrame, window: int) -> DataFrame:
    """``doc_id, phrase, diagonal``: where the rare words of a window line up in a document."""
    item_terms = phrases.select(F.explode("item_words").alias("word")).select(folded(F.col("word")).alias("term"))
    postings = term_positions(docs.where("doc_id IS NOT NULL"), "doc_id")
    frequency = (
        postings.select("term")
        .join(item_terms.distinct(), "term", "left_semi")
        .groupBy("term")
        .agg(F.count("*").alias("frequency"))
    )
    # Written first, so that the join knows its size and need not shuffle postings if it is small.
    lookups = materialize(docs.sparkSession, rare_positions(phrases, frequency, window), "lookups")
    return (
        postings.join(lookups, "term")
        .groupBy("doc_id", "phrase", (F.col("position") - F.col("item_position")).alias("diagonal"))
        .agg(
            F.min("item_position").alias("low"),
            F.max("item_position").alias("high"),
            F.max("single").alias("single"),
        )
        .where("low < high OR single")
        .select("doc_id", "phrase", "diagonal")
    )


def phrase_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with the benchmark passages each document holds.

    A match is ``window`` consecutive words of an item, or a whole item of fewer
    words, compared with A-Z lower-cased. Adds ``n_words`` and ``matches``, an array of
    ``item_id`` and ``positions`` (the document's words hit), in place of columns of the
    same names; ``matches`` is empty for a clean document.

    - Items without words match nothing. Items with a NULL id match like others.
    - A NULL or empty text has no words. A NULL ``doc_id`` is never looked up.
    - Rows that repeat a ``doc_id`` are each compared by their own text.
    """
    phrases = item_phrases(benchmark)
    found = (
        candidate_diagonals(docs, phrases, window)
        .join(phrases, "phrase")
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.collect_list(F.struct("item_id", "diagonal", "item_words")).alias("_found"))
    )
    words = docs.join(found, F.col("doc_id") == F.col("_id"), "left").withColumn(
        "_words", words_of(F.col("text"))
    )

    def compare(candidate: Column) -> Column:
        item, diagonal = candidate["item_words"], candidate["diagonal"]
        n = F.least(F.lit(window), F.size(item))
        skip = F.greatest(F.lit(0), -diagonal)  # words of the item before the document starts
        part = exact_terms(F.slice("_words", diagonal + skip + 1, F.size(item) - skip))
        same = F.zip_with(part, F.slice(item, skip + 1, F.size(item) - skip), lambda a, b: a == b)
        # Runs of equal words, as (end of the run, its length so far) per position.
        runs = F.aggregate(
            same,
            F.struct(F.lit(0).alias("run"), F.array().cast("array<int>").alias("runs")),
            lambda acc, equal: F.struct(
                F.when(equal, acc["run"] + 1).otherwise(0).alias("run"),
                F.array_append(
                    acc["runs"], F.when(equal, acc["run"] + 1).otherwise(0)
                ).alias("runs"),
            ),
        )["runs"]
        ends = F.filter(
            F.transform(runs, lambda run, i: F.when(run >= n, diagonal + skip + i)),
            lambda end: end.isNotNull(),
        )
        hit = F.array_distinct(
            F.flatten(F.transform(ends, lambda end: F.sequence(end - n + 1, end)))
        )
        return F.struct(candidate["item_id"].alias("item_id"), hit.alias("positions"))

    nothing = F.array().cast("array<struct<item_id:string,positions:array<int>>>")
    matches = F.coalesce(
        F.filter(F.transform("_found", compare), lambda m: F.size(m["positions"]) > 0), nothing
    )
    return replace_columns(words, {"n_words": F.size("_words"), "matches": matches}).drop(
        "_id", "_found", "_words"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns."""
    clean = phrase_matches(docs, benchmark, window).where(F.size("matches") == 0)
    matched = docs.columns
    if {"n_words", "matches"} & set(matched):
        keep = docs.select("*", F.col("doc_id").alias("_kept"))
        return keep.join(clean.select(F.col("doc_id").alias("_kept")), "_kept", "left_semi").drop("_kept")
    return clean.select(*[f"`{c}`" for c in matched])


def proximity_matches(docs: DataFrame, benchmark: DataFrame, terms: int = 4, slop: int = 30) -> DataFrame:
    """``doc_id, item_id, position``: places where an item's rarest words lie close together.

    Finds reworded passages that share no phrase. The item's ``terms`` rarest distinct
    words must all occur, in any order, within ``slop`` words; ``position`` is the first
    word of each such place. Items with fewer distinct words need all of them.
    """
    phrases = item_phrases(benchmark)
    item_terms = phrases.select(
        "phrase", F.explode(F.array_distinct(F.transform("item_words", folded))).alias("term")
    )
    postings = term_positions(docs.where("doc_id IS NOT NULL"), "doc_id")
    frequency = (
        postings.join(item_terms.select("term").distinct(), "term", "left_semi")
        .groupBy("term")
        .agg(F.count("*").alias("frequency"))
    )
    rarest = Window.partitionBy("phrase").orderBy("frequency", "term")
    picked = (
        item_terms.join(frequency, "term", "left")
        .withColumn("place", F.row_number().over(rarest))
        .where(F.col("place") <= terms)
        .withColumn("needed", F.count("*").over(Window.partitionBy("phrase")))
        .select("term", "phrase", "needed")
    )
    ahead = Window.partitionBy("doc_id", "phrase").orderBy("position").rangeBetween(0, slop - 1)
    return (
        postings.join(picked, "term")
        .withColumn("near", F.size(F.collect_set("term").over(ahead)))
        .where("near = needed")
        .join(phrases.select("phrase", "item_id"), "phrase")
        .select("doc_id", "item_id", "position")
    )


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many lie in benchmark passages, and of which items."""
    matches = phrase_matches(
        read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark")
    )
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    hit = F.size(F.array_distinct(F.flatten(F.transform("matches", lambda m: m["positions"]))))
    return matches.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        hit.cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        sha256_hex(F.array_join(items, ",")).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
