"""Identify the language of documents with a bidirectional recurrent network over bytes.

The network labels every letter position of a text; a word's labels are averaged and
all words of a document are pooled to one probability per language. Words are runs of
ASCII letters and bytes beyond ASCII, read one by one, so each distinct word of a batch
runs through the network once however often it occurs. The whole text counts.

The network is trained on the driver from a bounded sample of labelled documents; its
weights are a few tens of kilobytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.llm.byte_gru import ByteGru, train
from meterline.llm.documents import read_documents, replace_columns, text_bytes

#: Bounds of the training sample: documents, and distinct words of them, per language.
SAMPLE_DOCS, SAMPLE_WORDS = 300, 20_000
#: Longer words are read in pieces of so many bytes.
PIECE = 24
#: Language of a text without letters.
UNDETERMINED = "und"

#: A-Z become a-z, and every other ASCII byte that is no letter becomes a space.
LETTERS = bytes(
    b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    words = text.translate(LETTERS).split(b" ")
    if len(max(words, key=len)) > PIECE:
        words = [w[i : i + PIECE] for w in words for i in range(0, len(w), PIECE)]
    return [w for w in words if w]


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def split_words(texts: pa.Array) -> pa.Array:
    return pa.array([words_of(t.as_py()) for t in texts], pa.list_(pa.binary()))


def train_language_model(labelled: DataFrame, **options) -> ByteGru | None:
    """A network fitted to ``text`` and ``lang``; None if no row has both, with letters.

    Learns from ``SAMPLE_DOCS`` documents a language, chosen by the hash of their text.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    # Twice the share needed, by hash, so that only about the sample is sorted.
    order = F.xxhash64("text")
    share = known.groupBy("lang").agg((2.0 * SAMPLE_DOCS / F.count("*")).alias("share"))
    # One row a language, so whole texts are filtered where they are.
    near = known.join(F.broadcast(share), "lang").where(F.pmod(order, F.lit(1 << 20)) < F.col("share") * (1 << 20))
    by_hash = Window.partitionBy("lang").orderBy(order, "text")
    sample = near.withColumn("place", F.row_number().over(by_hash)).where(f"place <= {SAMPLE_DOCS}")
    words = (
        sample.select("lang", F.explode(split_words(text_bytes())).alias("word"))
        .groupBy("lang", "word")
        .count()
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("word"))))
        .where(f"place <= {SAMPLE_WORDS}")
    )
    rows = sorted((r["lang"], bytes(r["word"]), r["count"]) for r in words.drop("place").collect())
    if not rows:
        return None
    labels = sorted({r[0] for r in rows})
    label = np.array([labels.index(r[0]) for r in rows])
    weight = np.array([r[2] for r in rows], float)
    weight /= np.bincount(label, weight)[label]  # languages count alike
    return train(ByteGru(labels), [r[1] for r in rows], label, weight, **options)


def word_scores(model: ByteGru, words: list[bytes], chunk: int = 2048) -> np.ndarray:
    """Mean log-probabilities over the positions of each word: (words, labels)."""
    scores = np.empty((len(words), len(model.labels)), np.float32)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        for i in range(0, len(at), chunk):
            part = at[i : i + chunk]
            table = np.frombuffer(b"".join([words[k] for k in part]), np.uint8).reshape(len(part), -1)
            scores[part] = model.log_probabilities(table).mean(axis=1)
    return scores


def identified(model: ByteGru | None) -> Column:
    """The ``lang_pred`` and ``score`` of a text column given as bytes."""

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        index: dict[bytes, int] = {}
        documents = []
        for text in texts:
            body = text.as_py()
            words = words_of(body) if model else []
            if words and max(map(max, words)) > 127 and not any(c.isalpha() for c in body.decode("utf-8", "replace")):
                words = []
            documents.append(np.array([index.setdefault(w, len(index)) for w in words], np.int64))
        scores = word_scores(model, list(index)) if index else None
        names, chances = [], []
        for words in documents:
            if not len(words):
                names.append(UNDETERMINED)
                chances.append(0.0)
                continue
            total = scores[words].sum(axis=0, dtype=float)
            chance = np.exp(total - total.max())
            names.append(model.labels[int(total.argmax())])
            chances.append(float(chance.max() / chance.sum()))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(chances, pa.float64())], ["lang_pred", "score"]
        )

    return predict(text_bytes())


def identify_languages(docs: DataFrame, model: ByteGru | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, in place of columns of the same names.

    ``score`` is the probability of ``lang_pred``, from 0 to 1. A NULL text, one without a
    letter, or any text without a model is ``und`` with score 0. Only the text counts, so equal
    texts get equal results.
    """
    result = docs.withColumn("_language", identified(model))
    return replace_columns(
        result, {c: F.col(f"_language.{c}") for c in ("lang_pred", "score")}
    ).drop("_language")


def in_known_language(docs: DataFrame, model: ByteGru | None, min_score: float = 0.5) -> DataFrame:
    """The documents with letters whose language is more likely than ``min_score``."""
    found = docs.withColumn("_language", identified(model))
    return found.where(
        (F.col("_language.lang_pred") != UNDETERMINED) & (F.col("_language.score") >= min_score)
    ).drop("_language")


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its predicted language; a quarter of the documents is held out from training."""
    docs = read_documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
