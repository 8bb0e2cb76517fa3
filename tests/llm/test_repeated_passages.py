import hashlib
import random
from collections import Counter

import pytest

from meterline.llm import repeated_passages
from meterline.llm.repeated_passages import remove_repeated_passages, repeated_passage_report

SCHEMA = "doc_id long, text string, n_bytes string"


def corpus():
    rng = random.Random(6)
    say = lambda n: "".join(rng.choice("etaoin shrdlué\n") for _ in range(n))
    shared = [say(rng.choice([150, 205, 400, 900])) for _ in range(12)]
    rows = []
    for i in range(80):
        parts = [say(rng.randint(0, 400))]
        for _ in range(rng.randint(0, 3)):
            text = rng.choice(shared)
            parts += [text[rng.randint(0, 60) : len(text) - rng.randint(0, 60)], say(rng.randint(0, 90))]
        rows.append((i, "".join(parts)))
    rows += [(200 + i, rows[3][1]) for i in range(5)]
    rows += [(300, None), (301, ""), (302, "a" * 199), (303, "a" * 201), (304, "ab" * 3000), (305, "é" * 100)]
    return rows


def plain(rows, length=200):
    texts = {i: (t or "").encode() for i, t in rows}
    count = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    out = {}
    for doc_id, text in texts.items():
        hit = bytearray(len(text) + 1)
        for i in range(len(text) - length + 1):
            if count[text[i : i + length]] > 1:
                hit[i : i + length] = b"\1" * length
        kept = bytes(b for b, h in zip(text, hit) if not h)
        spans = sum(h and not before for h, before in zip(hit, b"\0" + hit))
        out[doc_id] = (len(text), sum(hit), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("most", [5_000, 3])
def test_matches_all_strings_counted(spark, scratch, monkeypatch, most):
    monkeypatch.setattr(repeated_passages, "MOST_SEGMENTS", most)
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 3_000)
    rows = corpus()
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in repeated_passage_report(spark, scratch).collect()}
    expected = plain(rows)
    assert sum(x[1] > 0 for x in expected.values()) > 40
    assert got == expected


def test_missing_ids_and_empty_table(spark):
    text = "".join(map(chr, range(40, 126))) * 3
    docs = spark.createDataFrame([(None, text, "x"), (1, text, "x"), (1, text, "x")], SCHEMA)
    result = remove_repeated_passages(spark, docs)
    assert result.columns == ["doc_id", "text", "kept", "n_bytes", "n_removed", "n_spans"]
    assert sorted((r.doc_id or 0, r.n_removed) for r in result.collect()) == [(0, 0), (1, 258), (1, 258)]
    assert remove_repeated_passages(spark, docs.limit(0)).collect() == []


def test_texts_that_share_an_id(spark):
    passage = "".join(map(chr, range(40, 126))) * 3
    rows = [(1, "short", "x"), (1, "a" * 50 + passage + "b" * 300, "x"), (2, "c" * 90 + passage + "d", "x")]
    found = remove_repeated_passages(spark, spark.createDataFrame(rows, SCHEMA)).where("doc_id = 2").first()
    assert (found.n_removed, found.n_spans, bytes(found.kept)) == (258, 1, b"c" * 90 + b"d")
