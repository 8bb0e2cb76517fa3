import hashlib
from collections import defaultdict

from meterline.llm.line_dedup import dedup_lines, shared_lines_report

SCHEMA = "doc_id long, text string, lang string, n_lines string"
FOOTER = "All rights reserved by nobody."


def plain(rows, min_chars=20, min_docs=3):
    """The rule written out over a list of rows."""
    key = lambda line: line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [
            x
            for x in lines
            if len(key(x)) < min_chars
            or len(holders[key(x)]) < min_docs
            or doc_id == max(holders[key(x)])
        ]
        out[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


ROWS = [
    (1, f"first\n{FOOTER}\nown line of the first document"),
    (2, f"  {FOOTER.upper()}\t\nsecond\n{FOOTER}"),
    (3, f"{FOOTER}\r\n\nthird"),
    (4, None),
    (5, ""),
    (6, "in two documents only, so it stays"),
    (7, "in two documents only, so it stays\nÉÉÉÉÉÉÉÉÉÉ"),
    (8, "ééééééééééééééééééééé\n" * 3),
    (9, "ÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉ\nshort"),
    (10, "short\n" + "x" * 300_000),
    (11, "short"),
]


def test_matches_the_rule_written_out(spark):
    docs = spark.createDataFrame([(*r, "en", "clash") for r in ROWS], SCHEMA)
    result = dedup_lines(docs)
    assert result.columns == ["doc_id", "text", "lang", "n_lines", "n_dropped"]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in result.collect()}
    assert got == plain(ROWS)
    assert got[3][0].startswith(FOOTER) and got[2] == ("second", 3, 2)


def test_repeated_and_missing_ids(spark):
    rows = [(1, FOOTER), (1, FOOTER), (2, FOOTER), (None, FOOTER)]
    docs = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    assert [r.n_dropped for r in dedup_lines(docs).collect()] == [0, 0, 0, 0]


def test_empty_table(spark):
    assert dedup_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_report_over_a_table_folder(spark, scratch):
    spark.createDataFrame(ROWS, "doc_id long, text string").write.parquet(
        f"{scratch}/documents.parquet"
    )
    got = {r.doc_id: r.kept_sha256 for r in shared_lines_report(spark, scratch).collect()}
    assert got == {k: hashlib.sha256(v[0].encode()).hexdigest() for k, v in plain(ROWS).items()}
