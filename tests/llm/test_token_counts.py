import base64
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterline.llm.token_counts import bpe_token_count, commit_batch, token_totals

CHANGES = "source string, lang string, tokenizer string, old_tokens long, new_tokens long, n_tokens string"


def totals(spark, root):
    return {tuple(r)[:3]: tuple(r)[3:] for r in token_totals(spark, root).collect()}


def test_totals_follow_inserts_revisions_and_deletes(spark, scratch):
    rng = random.Random(1)
    live, number = {}, 0
    assert totals(spark, f"{scratch}/none") == {}
    for batch in range(4):
        changes = []
        for _ in range(60):
            action = rng.choice(["insert", "insert", "revise", "delete"]) if live else "insert"
            new = rng.randint(0, 50)
            if action == "insert":
                number += 1
                live[number] = (rng.choice(["a", "b", None]), rng.choice(["en", None]), "v1", new)
                changes.append((*live[number][:3], None, new, "x"))
            else:
                doc = rng.choice(sorted(live))
                *group, old = live.pop(doc)
                if action == "revise":
                    live[doc] = (*group, new)
                changes.append((*group, old, new if action == "revise" else None, "x"))
        frame = spark.createDataFrame(changes, CHANGES)
        assert commit_batch(spark, scratch, f"day-{batch}", frame)
        assert not commit_batch(spark, scratch, f"day-{batch}", frame)  # sent again
    documents, tokens = Counter(), Counter()
    for *group, n in live.values():
        documents[tuple(group)] += 1
        tokens[tuple(group)] += n
    assert totals(spark, scratch) == {g: (documents[g], tokens[g]) for g in documents}


def test_a_batch_that_broke_off_is_written_anew(spark, scratch):
    frame = spark.createDataFrame([("a", "en", "v1", None, 5, None)], CHANGES)
    frame.withColumn("n_tokens", F.lit(99).cast("long")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{scratch}/batch=one")
    assert totals(spark, scratch) == {}
    assert commit_batch(spark, scratch, "one", frame)
    assert totals(spark, scratch) == {("a", "en", "v1"): (1, 5)}
    with pytest.raises(ValueError):
        commit_batch(spark, scratch, "../one", frame)


def test_tokens_of_a_small_vocabulary(spark, scratch):
    """Bytes 0-255, then the merges "ab" and "abc"."""
    tokens = [bytes([b]) for b in range(256)] + [b"ab", b"abc"]
    with open(f"{scratch}/vocabulary", "w") as file:
        file.writelines(f"{base64.b64encode(t).decode()} {i}\n" for i, t in enumerate(tokens))
    texts = [(1, "abc"), (2, "abcab c"), (3, ""), (4, None), (5, "é"), (6, "abc" * 30_000)]
    frame = spark.createDataFrame(texts, "id long, text string")
    counted = frame.withColumn("n", bpe_token_count(spark, f"{scratch}/vocabulary", F.col("text")))
    assert {r.id: r.n for r in counted.collect()} == {1: 1, 2: 4, 3: 0, 4: 0, 5: 2, 6: 30_000}
