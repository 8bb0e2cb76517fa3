import hashlib
import random
import re

from meterline.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    phrase_matches,
    proximity_matches,
)

DOCS = "doc_id long, text string, n_words string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def terms(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def plain(docs, items, window=10):
    """Every window of every item compared at every place of every document."""
    out = {}
    for doc_id, text in docs:
        words, hit, found = terms(text), set(), set()
        for item_id, item_text in items:
            item = terms(item_text)
            n = min(window, len(item))
            windows = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found.add(item_id)
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[doc_id] = (len(words), len(hit), len(found), digest, bool(hit))
    return out


def tables():
    rng = random.Random(3)
    vocabulary = ["the", "of", "and"] * 8 + [f"w{i}" for i in range(60)] + ["Éa", "ß9", "K"]
    say = lambda n: rng.choices(vocabulary, k=n)
    items = [(f"item{i}", " ".join(say(rng.randint(1, 40)))) for i in range(30)]
    items += [("none", " - "), ("null", None), ("one", "unheard"), ("same", "a a a a a a a a a a a a")]
    items += [("item3", items[3][1]), ("three", "very Short item")]
    docs = []
    for i in range(150):
        words = say(rng.randint(0, 120))
        for _ in range(rng.randint(0, 3)):
            part = terms(rng.choice(items)[1])
            cut = rng.randint(0, 4)
            at = rng.randint(0, len(words))
            words[at:at] = part[cut : len(part) - rng.randint(0, 4)]
        docs.append((i, rng.choice([" ", "  ", ", "]).join(rng.choice([w, w.upper()]) if w.isascii() else w for w in words)))
    docs += [(900, None), (901, ""), (902, "A a " * 20), (903, "unheard"), (904, " very-short.ITEM! " * 2)]
    docs += [(905, "x " * 40_000 + items[5][1])]
    # A capital sigma lower-cases by what stands around it.
    items += [("greek", "ΑΣ Β")]
    docs += [(906, "ΑΣ.Β"), (907, "ΑΣ Β"), (908, "ας β")]
    return docs, items


def test_matches_every_window_compared(spark, scratch):
    docs, items = tables()
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in contamination_report(spark, scratch).collect()}
    expected = plain(docs, items)
    assert sum(x[4] for x in expected.values()) > 50
    assert got == expected


def test_clean_documents_stay_with_their_columns(spark):
    docs, items = tables()
    frame = spark.createDataFrame([(*d, "clash") for d in docs], DOCS)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    clean = drop_contaminated(frame, benchmark)
    assert clean.columns == frame.columns
    expected = {k for k, v in plain(docs, items).items() if not v[4]}
    assert {r.doc_id for r in clean.collect()} == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words", None), (None, "some words", None)], DOCS)
    none = spark.createDataFrame([], "item_id string, text string")
    assert [r.matches for r in phrase_matches(docs, none).collect()] == [[], []]
    items = spark.createDataFrame([("a", "some words")], "item_id string, text string")
    assert phrase_matches(docs.limit(0), items).collect() == []


def test_reworded_passage_is_found_by_proximity(spark):
    docs = spark.createDataFrame(
        [
            (1, "it was the zebra that in the end ate every quince of the orchard keeper", None),
            (2, "zebra " + "the " * 50 + "quince orchard keeper", None),
        ],
        DOCS,
    )
    items = spark.createDataFrame([("z", "the orchard keeper saw the zebra eat the quince")], "item_id string, text string")
    found = proximity_matches(docs, items.selectExpr("item_id", "'orchard keeper the zebra quince' AS text"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, "z")}
