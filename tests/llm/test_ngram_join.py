import random

import numpy as np
import pytest

from meterline.llm.bucket_links import joining_links
from meterline.llm import bucket_links
from meterline.llm.ngram_join import set_buckets, similar_document_groups, size_bands
from meterline.llm.shingles import shingles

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
    """Chains of edited copies, a large group around one text, and odd texts."""
    rng = random.Random(4)
    rows, doc_id = [], 0
    for chain in range(30):
        words = [f"w{rng.randint(0, 3000)}" for _ in range(rng.choice([9, 30, 80, 400]))]
        for _ in range(rng.choice([1, 3, 12])):
            rows.append((doc_id, " ".join(words)))
            doc_id += 1
            words = list(words)
            for _ in range(max(1, len(words) // 60)):
                words[rng.randrange(len(words))] = f"c{rng.randint(0, 10**6)}"
    words = [f"g{k}" for k in range(150)]
    for _ in range(80):
        copy = list(words)
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(150)] = f"e{rng.randint(0, 10**6)}"
        rows.append((doc_id, "\n".join(copy)))
        doc_id += 1
    rows += [(900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "One\ttwo"), (905, "one two three four"), (906, "two one")]
    rows += [(907, "very " * 50_000), (908, " ".join(map(str, range(9000)))), (909, " ".join(map(str, range(40, 9040))))]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("block", [4_000_000, 3000])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(bucket_links, "BLOCK_SHINGLES", block)
    rows = corpus()
    sets = {i: shingles((t or "").encode(), 4) for i, t in rows}
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    found = similar_document_groups(spark, docs).collect()
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert {r.doc_id: r.component_id for r in found} == components(sets, links)


def test_every_link_has_a_common_bucket():
    rng = np.random.default_rng(2)
    for likeness in (80, 85):
        lows = size_bands(likeness)
        for _ in range(6000):
            size = int(rng.integers(1, 90))
            whole = np.unique(rng.integers(0, 1 << 64, size, np.uint64))
            most = size * (100 - likeness) // likeness  # as many differences as a link may have
            lost = int(rng.integers(0, most + 1))
            other = np.unique(np.append(rng.permutation(whole)[lost:], rng.integers(0, 1 << 64, most - lost, np.uint64)))
            common = len(np.intersect1d(whole, other))
            if 100 * common < likeness * (len(whole) + len(other) - common) or np.array_equal(whole, other):
                continue
            assert np.intersect1d(set_buckets(whole, likeness, lows), set_buckets(other, likeness, lows)).size


def test_joining_links_span_each_part():
    sets = [np.array(s, np.uint64) for s in ([1, 2, 3], [1, 2, 3, 4], [9, 8], [8, 9], [5])]
    assert components(range(5), joining_links(sets, 70)) == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4}


def test_repeated_rows_missing_ids_and_empty_table(spark):
    rows = [(None, "a b c d e", None), (5, "a b c d e", None), (5, "a b c d e", None), (3, "A b c\nd e", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted(map(tuple, similar_document_groups(spark, docs).collect()), key=str)
    assert found == [(3, 2, 3), (5, 2, 3), (5, 2, 3), (None, 2, None)]
    assert similar_document_groups(spark, docs.limit(0)).collect() == []
