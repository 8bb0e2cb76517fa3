import random

import numpy as np

from meterline.llm.components import connected_components
from meterline.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    similarity_sketch,
)
from meterline.llm.shingles import shingle_hashes, shingles

SCHEMA = "doc_id long, text string, component_id string"


def components(nodes, links):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def corpus():
    """Chains of edits: neighbours in a chain are alike, its ends are not."""
    rng = random.Random(11)
    rows, doc_id = [], 0
    for chain in range(25):
        words = [f"w{rng.randint(0, 400)}" for _ in range(rng.choice([12, 60, 300]))]
        for _ in range(rng.choice([1, 2, 14])):
            rows.append((doc_id, rng.choice([" ", "\n", "\t "]).join(words)))
            doc_id += 1
            words = list(words)
            for _ in range(max(1, len(words) // 25)):
                words[rng.randrange(len(words))] = f"c{chain}x{rng.randint(0, 10**6)}"
    rows += [(doc_id + i, rows[0][1].upper()) for i in range(40)]
    rows += [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "One"), (905, "one one"), (906, "one one one")]
    rows += [(907, "é b"), (908, "É b"), (909, "long " * 60_000)]
    rng.shuffle(rows)
    return rows


def test_groups_equal_those_of_all_pairs(spark):
    rows = corpus()
    sets = {i: shingles((t or "").encode()) for i, t in rows}
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    expected = components(sets, links)
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    got = {r.doc_id: r for r in near_duplicate_groups(spark, docs).collect()}
    assert {k: r.component_id for k, r in got.items()} == expected
    assert {k: r.n_shingles for k, r in got.items()} == {k: len(v) for k, v in sets.items()}
    assert all(r.kept == (r.component_id == k) for k, r in got.items())
    kept = drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


def test_sketch_estimates_likeness():
    a = np.arange(1, 1001, dtype=np.uint64) * np.uint64(7919)
    for size in (1000, 4):
        for shared in (0.5, 0.75):
            x, y = a[: int(size * (1 + shared) / 2)], a[int(size * (1 - shared) / 2) : size]
            same = np.mean(similarity_sketch(x, 4000) == similarity_sketch(y, 4000))
            assert abs(same - len(np.intersect1d(x, y)) / size) < 0.05
    assert len(shingle_hashes(b"a b a b a")) == 2


def test_missing_ids_and_empty_table(spark):
    rows = [(None, "same text here", None), (None, "same text here", None), (1, "same text here", None), (1, "same text here", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in near_duplicate_groups(spark, docs).collect()]
    assert sorted(got, key=str) == sorted([(None, 2, None, True)] * 2 + [(1, 2, 1, True)] * 2, key=str)
    assert drop_near_duplicates(spark, docs).count() == 4
    assert near_duplicate_groups(spark, docs.limit(0)).collect() == []


def test_components_of_a_path_and_a_star(spark):
    path = [(i + 1, i) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 60)] + [(None, 5), (7, 7)]
    edges = spark.createDataFrame(path + star, "u long, v long")
    got = {r.node: r.component for r in connected_components(spark, edges).collect()}
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(60)}
