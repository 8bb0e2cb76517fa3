import random

import pytest
from pyspark.sql import functions as F

from meterline.llm.mixing import cycled_weights, mix_plan, mixed_documents, source_mix_report

SCHEMA = "doc_id long, text string, source string, size string"


def targets_by_steps(sizes, weights, budget, repeats):
    """Share the budget by weight; fix the sources above their cap; share again."""
    target, open_sources = {}, set(sizes)
    while open_sources:
        left = budget - sum(target.values())
        share = {s: left * weights[s] / sum(weights[x] for x in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > repeats * sizes[s]}
        if not full:
            return target | share
        target |= {s: repeats * sizes[s] for s in full}
        open_sources -= full
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    rows = [
        (i, " ".join("w" * rng.randint(1, 60)), rng.choice(["a"] * 6 + ["b", "c", None]), "clash")
        for i in range(3000)
    ]
    rows += [(3000, None, "a", None), (3001, "", "é", None), (3002, "one word", "é", None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_targets_and_taken(docs):
    weights = cycled_weights(docs)
    assert {r.source: r.weight for r in weights.collect()} == {
        "a": 3.0, "b": 1.0, "c": 2.0, "é": 3.0, None: 1.0,
    }
    rows = mix_plan(docs, weights).collect()
    assert len(rows) == 3003
    sizes, taken, target = {}, {}, {}
    for r in rows:
        assert r.taken == r.copies * r.size <= 2 * r.size
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    assert all(r.source_size == sizes[r.source] for r in rows)
    expected = targets_by_steps(
        sizes, {r.source: r.weight for r in weights.collect()}, 1.5 * sum(sizes.values()), 2
    )
    assert target == pytest.approx(expected)
    for source in sizes:
        assert abs(taken[source] - target[source]) <= 30


def test_mix_keeps_proportions_in_every_part(docs):
    weights = cycled_weights(docs).where("source IN ('a', 'b')")
    mixed = mixed_documents(docs.where("source IN ('a', 'b')"), weights)
    assert mixed.columns == ["doc_id", "text", "source", "size", "copy", "finish"]
    rows = mixed.collect()
    assert [r.finish for r in rows] == sorted(r.finish for r in rows)
    words = {"a": 0, "b": 0}
    for r in rows[: len(rows) // 4]:
        words[r.source] += len(r.text.split()) if r.text else 0
    assert words["a"] / words["b"] == pytest.approx(3, rel=0.1)
    assert rows == mixed_documents(docs.where("source IN ('a', 'b')").repartition(7), weights).collect()


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mix_plan(empty, cycled_weights(empty)).collect() == []
    same = spark.createDataFrame([(1, "a b", "s", None)] * 4 + [(None, "c d", "s", None)], SCHEMA)
    total = mix_plan(same, cycled_weights(same)).agg(F.sum("taken")).first()[0]
    assert abs(total - 15) <= 1


def test_report(docs, spark, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    report = source_mix_report(spark, scratch)
    assert report.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    assert report.count() == 3003
