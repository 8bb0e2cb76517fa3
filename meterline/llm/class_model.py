"""Score documents with a class-based bigram language model (Brown et al.).

Words are assigned to classes by exchange clustering: each word in turn may move to the
class where it raises the likelihood of the training text most. A text's probability is that
of its class transitions times that of each word within its class.

Every word of the training texts is clustered by its own neighbours, in two steps:

1. The 1,000 most frequent words, and groups of the others by their last two bytes, are
   exchanged one after another on the driver. This needs a matrix of 1,513 rows at most.
2. Each other word starts in the class of its group and moves to its own best class. Words are
   exchanged side by side by Spark, from a table of how often each class stands next to each word.

Counts and classes of all words stay in a table. Tasks get those of frequent words, and the
others are joined to the documents' rare words. A word never seen has the class of its group.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from meterline.llm.documents import materialize, read_documents, text_bytes

#: The token after a text's last word.
END = b""
#: The most frequent words, whose classes are found first.
FIRST_WORDS = 1000
#: Share of all tokens from which a word's count and class are sent along with the model.
SENT_SHARE = 5e-7
#: Groups of rarer words, by the hash of their last two bytes.
ENDINGS = 512
CLASSES = 64
EXCHANGES = 8
#: Tokens that the overall shares of the classes weigh after each class.
SMOOTHING = 16


def tokens_of(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]  # both treat ASCII only


def coded_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """``tokens_of`` many texts at once: the different tokens, the index of each token in them, and tokens per text."""
    whole = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.binary()).view(pa.string())))
    # Splitting after a last space gives the end, which is empty.
    split = pc.ascii_split_whitespace(pc.binary_join_element_wise(whole, pc.if_else(pc.equal(whole, ""), "", " "), ""))
    found = split.flatten().view(pa.binary()).dictionary_encode()
    return found.dictionary, found.indices.to_numpy().astype(np.int64), split.value_lengths().to_numpy().astype(np.int64)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` over all texts; each task sends one row per word and batch."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, ids, _ = coded_tokens(batch.column(0))
            yield pa.record_batch([words, pa.array(np.bincount(ids, minlength=len(words)), pa.int64())], ["word", "n"])

    partial = docs.select(text_bytes()).mapInArrow(count_batches, "word binary, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Units:
    """What is clustered first: the end of a text, frequent words, and groups of rarer words."""

    words: dict[bytes, int]

    def __len__(self) -> int:
        return len(self.words) + ENDINGS

    def of(self, word: bytes) -> int:
        known = self.words.get(word)
        return len(self.words) + zlib.crc32(word[-2:]) % ENDINGS if known is None else known

    def of_each(self, words: pa.Array) -> np.ndarray:
        known = pc.index_in(words, pa.array(self.words, pa.binary())).fill_null(-1).to_numpy()
        endings = pc.binary_slice(words, -2).dictionary_encode()
        group = np.array([zlib.crc32(e) % ENDINGS for e in endings.dictionary.to_pylist()], np.int64)
        return np.where(known < 0, len(self.words) + group[endings.indices.to_numpy()], known)


def unit_bigrams(docs: DataFrame, units: Units) -> DataFrame:
    """``u, v, n``: how often unit ``v`` follows unit ``u``; a text starts after an end."""
    size = len(units)

    def pair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, ids, _ = coded_tokens(batch.column(0))
            ids = units.of_each(words)[ids]
            before = np.concatenate([[units.of(END)], ids[:-1]])[: len(ids)]
            pairs, n = np.unique(before * size + ids, return_counts=True)
            yield pa.record_batch(
                [pa.array(pairs // size, pa.int32()), pa.array(pairs % size, pa.int32()), pa.array(n, pa.int64())],
                ["u", "v", "n"],
            )

    partial = docs.select(text_bytes()).mapInArrow(pair_batches, "u int, v int, n long")
    return partial.groupBy("u", "v").agg(F.sum("n").alias("n"))


def _plogp(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-9))


def best_class(own: int, after: np.ndarray, before: np.ndarray, self_n: float, table: np.ndarray) -> int:
    """The class that gives the training text the highest likelihood if one unit moves there.

    ``after`` and ``before`` count the unit's neighbours by class, itself left out;
    ``table`` counts class bigrams, with the unit in class ``own``.
    """
    rest = table.astype(float)
    rest[own] -= after
    rest[:, own] -= before
    rest[own, own] -= self_n
    diagonal = np.diagonal(rest)
    gain = (_plogp(rest + after) - _plogp(rest)).sum(axis=1)
    gain += (_plogp(rest + before[:, None]) - _plogp(rest)).sum(axis=0)
    gain += _plogp(diagonal + after + before + self_n) + _plogp(diagonal)
    gain -= _plogp(diagonal + after) + _plogp(diagonal + before)
    # Tokens of each class as first and as second word; the unit's neighbours stay where they are.
    firsts, seconds = rest.sum(axis=1) + before, rest.sum(axis=0) + after
    for total, moved in ((firsts, after.sum()), (seconds, before.sum())):
        gain -= _plogp(total + moved + self_n) - _plogp(total)
    best = int(gain.argmax())
    return best if gain[best] > gain[own] + 1e-6 else own


def exchange_clustering(
    follows: np.ndarray, classes: int = CLASSES, rounds: int = EXCHANGES, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """The class of each unit, and the class bigram counts.

    ``follows[u, v]`` counts unit ``v`` after unit ``u``. Every round gives each unit, the most
    frequent first, the chance to change its class; the rounds end when none does.
    """
    size = len(follows)
    class_of = np.random.default_rng(seed).integers(0, classes, size)
    member = np.eye(classes)[class_of]
    table = member.T @ follows @ member
    order = np.argsort(-follows.sum(axis=0), kind="stable")
    for _ in range(rounds):
        moved = 0
        for unit in order:
            own, self_n = class_of[unit], follows[unit, unit]
            after = np.bincount(class_of, follows[unit], classes)
            before = np.bincount(class_of, follows[:, unit], classes)
            after[own] -= self_n
            before[own] -= self_n
            best = best_class(own, after, before, self_n, table)
            if best != own:
                for target, sign in ((own, -1), (best, 1)):
                    table[target] += sign * after
                    table[:, target] += sign * before
                    table[target, target] += sign * self_n
                class_of[unit] = best
                moved += 1
        if not moved:
            break
    return class_of, table


def best_classes(
    own: np.ndarray, after: np.ndarray, before: np.ndarray, self_n: np.ndarray, table: np.ndarray
) -> np.ndarray:
    """``best_class`` of many units at once, each as if it alone moved.

    ``after`` and ``before`` have a row per unit. Only classes that stand next to a unit are
    looked at, which are few for a rare word.
    """
    units = np.arange(len(own))
    gain = np.zeros(after.shape)
    for near, other, counts in ((after, before, table.T), (before, after, table)):
        unit, c = np.nonzero(near)
        n = near[unit, c]
        rest = counts[c].astype(float)
        rest[np.arange(len(unit)), own[unit]] -= n
        mine = np.flatnonzero(c == own[unit])
        rest[mine] -= other[unit[mine]]
        rest[mine, c[mine]] -= self_n[unit[mine]]
        if len(unit):
            starts = np.flatnonzero(np.diff(unit, prepend=-1))
            gain[unit[starts]] += np.add.reduceat(_plogp(rest + n[:, None]) - _plogp(rest), starts)
        totals = np.repeat(counts.sum(axis=0)[None].astype(float), len(own), axis=0)
        moved = near.sum(axis=1) + self_n
        totals[units, own] -= moved
        gain -= _plogp(totals + moved[:, None]) - _plogp(totals)
    diagonal = np.repeat(np.diagonal(table)[None].astype(float), len(own), axis=0)
    diagonal[units, own] -= after[units, own] + before[units, own] + self_n
    gain += _plogp(diagonal + after + before + self_n[:, None]) + _plogp(diagonal)
    gain -= _plogp(diagonal + after) + _plogp(diagonal + before)
    best = gain.argmax(axis=1)
    return np.where(gain[units, best] > gain[units, own] + 1e-6, best, own)


def word_neighbours(docs: DataFrame, units: Units, class_of: np.ndarray, classes: int) -> DataFrame:
    """``word, near``: the neighbours of each word but the first ones, a row per 2,000 texts.

    ``near`` has ``256 * n + slot`` for each slot that occurs. Slot ``c`` counts class ``c`` right
    before the word, slot ``classes + c`` right after it, and the last slot the word after itself.
    """
    slots = 2 * classes + 1

    def near_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Fewer texts at a time bound the memory of a task.
        for texts in (b.column(0).slice(at, 2000) for b in batches for at in range(0, len(b), 2000)):
            words, ids, _ = coded_tokens(texts)
            # The last token is an end, which also stands before the first text.
            ids = np.concatenate([ids[-1:], ids])
            unit = units.of_each(words)
            kind, later = class_of[unit], unit >= len(units.words)
            first, second = ids[:-1], ids[1:]
            same = first == second
            into = (second * slots + np.where(same, slots - 1, kind[first]))[later[second]]
            out = (first * slots + classes + kind[second])[later[first] & ~same]
            keys, n = np.unique(np.concatenate([into, out]), return_counts=True)
            word, starts = np.unique(keys // slots, return_index=True)
            near = pa.ListArray.from_arrays(
                pa.array(np.append(starts, len(keys)), pa.int32()), pa.array(256 * n + keys % slots, pa.int64())
            )
            yield pa.record_batch([words.take(pa.array(word)), near], ["word", "near"])

    return docs.select(text_bytes()).mapInArrow(near_batches, "word binary, near array<long>")


def summed_neighbours(batches: Iterator[pa.RecordBatch], slots: int) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Words and their counts by slot, each word once, from rows of ``word, near`` sorted by word."""
    last, held = [], np.zeros((0, slots))
    for whole in batches:
        for at in range(0, len(whole), 1000):
            batch = whole.slice(at, 1000)
            found, near = batch.column(0).dictionary_encode(), batch.column(1)
            words = found.dictionary.to_pylist()
            row = np.repeat(found.indices.to_numpy(), near.value_lengths().to_numpy())
            packed = near.flatten().to_numpy()
            counts = np.bincount(row * np.int64(slots) + packed % 256, packed // 256, len(words) * slots)
            counts = counts.reshape(-1, slots)
            # The rows of a word may go on in the next batch.
            if last == words[:1]:
                counts[0] += held[0]
            else:
                words, counts = last + words, np.concatenate([held, counts])
            last, held = words[-1:], counts[-1:]
            if len(words) > 1:
                yield words[:-1], counts[:-1]
    if last:
        yield last, held


def exchanged_words(neighbours: DataFrame, units: Units, class_of: np.ndarray, table: np.ndarray) -> DataFrame:
    """``word, n, class``: the count and best class of each word in ``neighbours``.

    A word has at most one row per 2,000 texts, so no word weighs much among all others. Its rows
    are added up as they arrive, in memory that does not grow with them.
    """
    classes = len(table)

    def exchange_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, counts in summed_neighbours(batches, 2 * classes + 1):
            # Every token has one before it, so these add up to the word's count.
            before, after, self_n = counts[:, :classes], counts[:, classes:-1], counts[:, -1]
            own = class_of[np.array([units.of(w) for w in words], np.int64)]
            best = best_classes(own, after, before, self_n, table)
            total = (before.sum(axis=1) + self_n).astype(np.int64)
            yield pa.record_batch(
                [pa.array(words, pa.binary()), pa.array(total), pa.array(best, pa.int32())], ["word", "n", "class"]
            )

    by_word = neighbours.repartition("word").sortWithinPartitions("word")
    return by_word.mapInArrow(exchange_batches, "word binary, n long, class int")


@dataclass
class ClassModel:
    """The part of the model that every task gets; all of it is of bounded size."""

    units: Units
    #: Count and class of each frequent word.
    sent: dict[bytes, tuple[int, int]]
    n_tokens: int
    n_words: int
    #: The classes of units, for words never seen.
    class_of: np.ndarray
    #: log10 of the chance of each class after each class, and of the tokens in each class.
    step: np.ndarray
    mass: np.ndarray

    def find_each(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The count and class of each word; words that were not sent have count 0 and the class of their unit."""
        n, kind = np.array([self.sent.get(w, (0, 0)) for w in words.to_pylist()], np.int64).reshape(-1, 2).T
        return n, np.where(n == 0, self.class_of[self.units.of_each(words)], kind)


def learn_words(
    spark: SparkSession, training: DataFrame, classes: int = CLASSES
) -> tuple[ClassModel, DataFrame]:
    """A model that lacks only its steps, and the table of all words with count and class."""
    counts = materialize(spark, word_counts(training), "word-counts")
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    most = counts.orderBy(F.length("word") > 0, F.desc("n"), "word").limit(FIRST_WORDS + 1).collect()
    first = {bytes(r.word): r.n for r in most}
    units = Units({w: i for i, w in enumerate(first or [END])})
    size = len(units)

    pairs = unit_bigrams(training, units).toArrow()
    follows = np.zeros((size, size))
    follows[pairs["u"].to_numpy(), pairs["v"].to_numpy()] = pairs["n"].to_numpy()
    class_of, table = exchange_clustering(follows, classes)
    later_words = exchanged_words(word_neighbours(training, units, class_of, classes), units, class_of, table)
    first_words = spark.createDataFrame(
        [(w, n, int(class_of[units.of(w)])) for w, n in first.items()], later_words.schema
    )
    words = materialize(spark, later_words.union(first_words), "word-classes")

    is_sent = (F.col("n") >= SENT_SHARE * n_tokens) | (F.length("word") == 0)
    sent = {bytes(w): (n, c) for w, n, c in words.where(is_sent).select("word", "n", "class").collect()}
    # One word never seen per group counts as a token.
    mass = np.bincount(class_of[len(units.words) :], minlength=classes).astype(float)
    for c, n in words.groupBy("class").agg(F.sum("n")).collect():
        mass[c] += n
    if not n_tokens:
        mass[class_of[units.of(END)]] += 1
    model = ClassModel(
        units, sent, int(n_tokens), int(n_words), class_of, np.zeros((classes, classes)), np.log10(np.maximum(mass, 1e-300))
    )

    return model, words


def learn_steps(model: ClassModel, sequences: DataFrame) -> None:
    """Give the model the chance of each class after each class in the training ``sequences``."""
    classes, mass = len(model.mass), 10**model.mass
    table = np.zeros((classes, classes))
    for pair, n in class_bigrams(sequences, model).collect():
        table[divmod(pair, classes)] = n
    step = (table + SMOOTHING * mass / mass.sum()) / (table.sum(axis=1, keepdims=True) + SMOOTHING)
    model.step = np.log10(np.maximum(step, 1e-300))


def fit(spark: SparkSession, training: DataFrame, classes: int = CLASSES) -> tuple[ClassModel, DataFrame]:
    """The model of the ``training`` texts, and the table of all words with count and class."""
    model, words = learn_words(spark, training, classes)
    learn_steps(model, class_sequences(spark, training, model, words))
    return model, words


def class_sequences(spark: SparkSession, docs: DataFrame, model: ClassModel, words: DataFrame) -> DataFrame:
    """Each row's text as classes, with sums over its words' counts.

    Returns ``doc_id, n_tokens, n_known, base, within, classes``, written out as a table.
    ``classes`` has a byte per token.
    """

    @F.arrow_udf(
        "n_tokens long, n_known long, base double, within double, classes binary, rare array<struct<at int, word binary>>"
    )
    def sent_part(texts: pa.Array) -> pa.Array:
        words, tokens, lengths = coded_tokens(texts)
        documents = np.split(tokens, np.cumsum(lengths)[:-1]) if len(texts) else []
        n, kind = model.find_each(words)
        kind = kind.astype(np.uint8)
        base, within = np.log10(n + 1.0), np.log10(np.maximum(n, 1))
        rows, at = [], [np.zeros(0, np.int64)]
        for ids in documents:
            at.append(np.flatnonzero(n[ids] == 0))
            rows.append(
                (len(ids), len(ids) - len(at[-1]), float(base[ids].sum()), float(within[ids].sum()), kind[ids].tobytes())
            )
        places = pa.StructArray.from_arrays(
            [pa.array(np.concatenate(at), pa.int32()), words.take(pa.array(tokens[n[tokens] == 0]))], ["at", "word"]
        )
        columns = list(zip(*rows, strict=True)) or [()] * 5
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary()]
        return pa.StructArray.from_arrays(
            [
                *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                pa.ListArray.from_arrays(pa.array(np.cumsum([len(x) for x in at]), pa.int32()), places),
            ],
            ["n_tokens", "n_known", "base", "within", "classes", "rare"],
        )

    parts = materialize(
        spark,
        docs.select("doc_id", F.monotonically_increasing_id().alias("row"), sent_part(text_bytes()).alias("s")).select(
            "doc_id", "row", "s.*"
        ),
        "class-sequences",
    )
    found = (
        parts.select("row", F.inline("rare"))
        .join(words, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("more_known"),
            F.sum(F.log10(F.col("n") + F.lit(1.0))).alias("more_base"),
            F.sum(F.log10("n")).alias("more_within"),
            F.collect_list(F.col("at").cast("long") * 256 + F.col("class")).alias("found"),
        )
    )
    total = lambda name: (F.col(name) + F.coalesce(f"more_{name.removeprefix('n_')}", F.lit(0))).alias(name)
    whole = parts.join(found, "row", "left").select(
        "doc_id", "n_tokens", total("n_known"), total("base"), total("within"), with_found("classes", "found").alias("classes")
    )
    return materialize(spark, whole, "whole-sequences")


@F.arrow_udf(BinaryType())
def with_found(classes: pa.Array, found: pa.Array) -> pa.Array:
    """The classes of each text, with those in ``found``: ``256 * position + class`` of rare words."""
    rows = []
    for known, places in zip(classes, found, strict=True):
        if not places.is_valid:
            rows.append(known.as_py())
            continue
        sequence, own = np.frombuffer(known.as_py(), np.uint8).copy(), places.values.to_numpy()
        sequence[own // 256] = own % 256
        rows.append(sequence.tobytes())
    return pa.array(rows, pa.binary())


def _sequences(classes: pa.Array, start: int) -> Iterator[np.ndarray]:
    """The classes of each text, after that of a text's end."""
    for known in classes:
        yield np.frombuffer(bytes([start]) + known.as_py(), np.uint8).astype(np.int64)


def class_bigrams(sequences: DataFrame, model: ClassModel) -> DataFrame:
    """``pair, n``: how often class ``pair % classes`` follows class ``pair // classes``."""
    size, start = len(model.mass), int(model.class_of[model.units.of(END)])

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for s in _sequences(batch.column(0), start):
                total += np.bincount(s[:-1] * size + s[1:], minlength=size * size)
        pairs = np.flatnonzero(total)
        yield pa.record_batch([pa.array(pairs, pa.int32()), pa.array(total[pairs])], ["pair", "n"])

    partial = sequences.select("classes").mapInArrow(count_batches, "pair int, n long")
    return partial.groupBy("pair").agg(F.sum("n").alias("n"))


def score_documents(spark: SparkSession, docs: DataFrame, model: ClassModel, words: DataFrame) -> DataFrame:
    """The log10 probability of every row's text, by the model and by word counts alone.

    Returns ``doc_id, n_tokens, n_known, base_score, score``. The base gives each token
    ``(c + 1) / (N + V + 1)``, with ``c`` its count, ``N`` all tokens and ``V`` all words in training.

    - A NULL or empty text is the end token alone.
    - A word never seen has count 0 and the class of its last two bytes.
    - Rows that repeat a ``doc_id`` are scored one by one.
    """
    return score_sequences(class_sequences(spark, docs, model, words), model)


def score_sequences(sequences: DataFrame, model: ClassModel) -> DataFrame:
    start = int(model.class_of[model.units.of(END)])
    chance = model.step - model.mass

    @F.arrow_udf("double")
    def steps(classes: pa.Array) -> pa.Array:
        return pa.array([float(chance[s[:-1], s[1:]].sum()) for s in _sequences(classes, start)], pa.float64())

    norm = F.log10(F.lit(float(model.n_tokens + model.n_words + 1)))
    return sequences.select(
        "doc_id",
        "n_tokens",
        "n_known",
        (F.col("base") - F.col("n_tokens") * norm).alias("base_score"),
        (F.col("within") + steps("classes")).alias("score"),
    )


def fluency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its log10 probability; a seventh of the documents is held out from training."""
    docs = read_documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model, words = learn_words(spark, docs.where(~held_out))
    # All texts become classes once, for learning the steps as well as for the scores.
    sequences = class_sequences(spark, docs, model, words)
    learn_steps(model, sequences.where(~held_out))
    return score_sequences(sequences, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
