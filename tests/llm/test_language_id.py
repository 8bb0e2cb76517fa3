import numpy as np
import pytest

from meterline.llm.byte_gru import ByteGru
from meterline.llm.language_id import (
    identify_languages,
    in_known_language,
    language_report,
    train_language_model,
    words_of,
)

SCHEMA = "doc_id long, text string, lang string, score string"


def test_gradients_match_differences():
    model = ByteGru(["a", "b", "c"], hidden=3)
    model.weights = {k: v.astype(float) for k, v in model.weights.items()}
    words = np.frombuffer(b"abcabdxyz", np.uint8).reshape(3, 3)
    label = np.array([0, 1, 2])
    _, grad = model.gradients(words, label)
    for name, weights in model.weights.items():
        for at in [np.unravel_index(np.abs(grad[name]).argmax(), weights.shape), (0,) * weights.ndim]:
            old = weights[at]
            losses = []
            for step in (1e-3, -1e-3):
                weights[at] = old + step
                losses.append(model.gradients(words, label)[0])
            weights[at] = old
            assert grad[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-3, abs=1e-4)


def test_held_out_accuracy(spark, data_dir):
    result = language_report(spark, data_dir)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = result.join(docs.where("lang IS NOT NULL"), "doc_id").where("held_out AND lang_pred <> 'und'").collect()
    assert len(rows) > 30
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    german = "der Hund und die Katze schlafen nicht weil der Mond scheint"
    spanish = "el perro y la luna que brilla en los campos de la noche"
    known = spark.createDataFrame([(1, german, "de", None), (2, spanish, "es", None), (3, german, None, None)], SCHEMA)
    model = train_language_model(known, steps=150)
    rows = [(1, german, None, "x"), (2, None, "de", "x"), (3, "", None, "x"), (4, "12 -- ... ¿¡", None, "x"), (5, "漢字", None, "x"), (6, "nicht" * 40_000, None, "x"), (7, spanish, None, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    result = identify_languages(docs, model)
    assert result.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    got = {r.doc_id: r.lang_pred for r in result.collect()}
    assert [got[i] for i in (1, 2, 3, 4, 7)] == ["de", "und", "und", "und", "es"]
    assert got[5] in ("de", "es")
    kept = in_known_language(docs, model)
    assert kept.columns == docs.columns
    assert {1, 7} <= {r.doc_id for r in kept.collect()} <= {1, 5, 6, 7}


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None, None)], SCHEMA)
    assert train_language_model(docs) is None
    assert [r.lang_pred for r in identify_languages(docs, None).collect()] == ["und"]
    assert identify_languages(docs.limit(0), None).collect() == []


def test_long_words_are_read_whole():
    assert b"".join(words_of(b"ab" * 100 + b" Cd1")) == b"ab" * 100 + b"cd"
