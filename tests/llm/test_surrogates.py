import re

from meterline.llm.surrogates import Surrogates, distinct_surrogates, entities, luhn, replace_personal_data

SCHEMA = "doc_id long, text string, n_replaced string"
# All personal data below is made up for the test.
TEXT = (
    'Mail ann.lee9@mail.example.com or +1 (202) 555-0143, ask Mrs. Anna Schmidt. Card 4111 1111 1111 1111, '
    'host 10.20.30.40, token = "04dbebab91ab85687d33eeaaf9ac699e1188f962". Frau Schmidt, Господин Иванов.'
)


def test_what_is_found():
    found = {(kind, value) for _, _, kind, value in entities(TEXT)}
    assert found == {
        ("email", "ann.lee9@mail.example.com"),
        ("phone", "+1 (202) 555-0143"),
        ("given female", "Anna"),
        ("surname", "Schmidt"),
        ("surname", "Иванов"),
        ("card", "4111 1111 1111 1111"),
        ("ip", "10.20.30.40"),
        ("secret", "04dbebab91ab85687d33eeaaf9ac699e1188f962"),
    }
    assert entities("In 1999, 300.400.500.600 of 12,000 people; version 1.2.3; keys: a; Mr no name") == []


def test_format_is_kept(spark):
    docs = spark.createDataFrame([(1, TEXT, "x"), (2, "Again ann.lee9@mail.example.com", "x"), (3, None, "x"), (4, "", "x"), (5, "x" * 200_000, None), (None, "10.20.30.40", None)], SCHEMA)
    result = replace_personal_data(spark, docs, "key")
    assert result.columns == docs.columns
    got = {r.doc_id: r for r in result.collect()}
    assert [got[i].n_replaced for i in (1, 2, 3, 4, 5)] == [9, 1, 0, 0, 0]
    assert got[3].text is None and got[4].text == "" and got[None].text != "10.20.30.40"
    text = got[1].text
    match = re.fullmatch(
        r'Mail ([a-z]{3}\.[a-z]{3}\d)(@[a-z]{4}\.[a-z]{7}\.com) or \+1 \(\d{3}\) \d{3}-\d{4}, ask Mrs\. [A-Z][a-z]+ ([A-Z][a-z]+)\. '
        r'Card (\d{4} \d{4} \d{4} \d{4}), host \d+\.\d+\.\d+\.\d+, token = "[0-9a-f]{40}"\. Frau ([A-Z][a-z]+), Господин [А-Я][а-я]+\.',
        text,
    )
    assert match and match[3] == match[5] and luhn(match[4]) == 0
    assert got[2].text == f"Again {match[1]}{match[2]}"
    for _, _, _, value in entities(TEXT):
        assert value not in text
    again = {r.doc_id: r.text for r in replace_personal_data(spark, docs, "key").collect()}
    assert again == {k: r.text for k, r in got.items()}
    assert replace_personal_data(spark, docs, "other").where("doc_id = 1").first().text != text


def test_clashes_are_resolved(spark):
    names = [f"Name{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(300)]
    values = [("given male", n) for n in names] + [("surname", n) for n in names]
    values += [("email", f"{i:02}@mail{i % 3}.example.com") for i in range(100)]
    frame = spark.createDataFrame(values, "kind string, value string")
    rows = distinct_surrogates(spark, frame, Surrogates("key")).collect()
    assert len(rows) == len(values) == len({(r.kind, r.surrogate) for r in rows})
    assert not {(r.kind, r.surrogate) for r in rows} & set(values)


def test_empty_table(spark):
    assert replace_personal_data(spark, spark.createDataFrame([], SCHEMA), "key").collect() == []
