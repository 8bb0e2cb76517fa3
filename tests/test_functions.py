"""Column expressions: JSON decoding, event time, UTC calendar and quota labels."""

from __future__ import annotations

from pyspark.sql import functions as F

from meterline.functions.time import duration_seconds, event_time, hour_fields, utc_calendar
from meterline.functions.verdict import quota_label
from meterline.operators.decode import decode_messages, undecodable_messages

# Made-up raw values covering each decoding rule.
DECODE_CASES = [
    ('{"timestamp":1613397600,"id":"u","antenna_id":"a","bytes":5,"app":"x","z":1}', (1613397600, "u", "a", 5, "x")),
    ("{oops", (None,) * 5),
    (None, (None,) * 5),
    ('{"id":"u","bytes":5}', (None, "u", None, 5, None)),
    ('{"timestamp":"2021-02-15T14:00:00Z","id":"u","bytes":5}', (None, "u", None, 5, None)),
    ('{"timestamp":1,"id":7,"bytes":"5"}', (1, "7", None, None, None)),
    ('{"timestamp":1,"id":"u","bytes":1.5}', (1, "u", None, None, None)),
    ('{"timestamp":1772411322,"id":"ef","antenna_id":"21","by', (None,) * 5),
    ('[{"id":"u"}]', (None,) * 5),
    ("{'id':'u'}", (None,) * 5),
    ('{"id":"u"} trailing', (None,) * 5),
    ('{"id":true,"bytes":true}', (None, "true", None, None, None)),
    ('{"bytes":99999999999999999999}', (None,) * 5),
    ('{"ID":"u","App":"x"}', (None,) * 5),
    ('{"timestamp":1772411322000}', (1772411322000, None, None, None, None)),
    (' { "app" : " caf\\u00e9 " , "id" : null } ', (None, None, None, None, " café ")),
    ('{"bytes":NaN}', (None,) * 5),
    ('{"id":1.50,"x":{}}', (None, "1.50", None, None, None)),
    ('{"x":{"id":2.50,"y":[3]}, "app" : 1e3 ,"bytes":4}', (None, None, None, 4, "1e3")),
    ('{"id":7.0,"app":"{\\"id\\":8.0"}', (None, "7.0", None, None, '{"id":8.0')),
    ('{"id":7.0,"app":"{', (None,) * 5),
    ('"text"', (None,) * 5),
]


def test_decode_rules(spark):
    rows = [((v.encode("utf-8") if v is not None else None), i) for i, (v, _) in enumerate(DECODE_CASES)]
    df = spark.createDataFrame(rows, "value binary, n int")
    got = {r["n"]: tuple(r)[:5] for r in decode_messages(df, keep=["n"]).collect()}
    for i, (value, expected) in enumerate(DECODE_CASES):
        assert got[i] == expected, value


def test_undecodable_keeps_only_records_without_any_field(spark):
    # Made-up records: partition, offset, value.
    rows = [
        (0, 1, b'{"id":"u"}'),
        (0, 2, b"{oops"),
        (1, 3, None),
        (1, 4, b'{"other":1}'),
        (2, 5, b"\xff\xfe{"),
    ]
    df = spark.createDataFrame(rows, "partition int, offset long, value binary").withColumn(
        "timestamp", F.current_timestamp()
    )
    got = {(r["partition"], r["offset"]): r["value_text"] for r in undecodable_messages(df).collect()}
    assert set(got) == {(0, 2), (1, 3), (1, 4), (2, 5)}
    assert got[(1, 3)] is None
    assert got[(2, 5)] == "��{"


def test_utc_calendar_and_event_time(spark):
    # 1771885302000 is a millisecond stamp read as seconds: year 58118.
    values = [(0,), (1613397600,), (1613401199,), (-1,), (None,), (1771885302000,), (9_300_000_000_000,)]
    df = spark.createDataFrame(values, "timestamp long")
    out = df.select(
        "timestamp",
        F.unix_seconds(event_time("timestamp")).alias("t"),
        *[c.alias(n) for n, c in utc_calendar("timestamp").items()],
    ).collect()
    got = {r["timestamp"]: (r["t"], r["year"], r["month"], r["day"], r["hour"]) for r in out}
    assert got[0] == (0, 1970, 1, 1, 0)
    assert got[1613397600] == (1613397600, 2021, 2, 15, 14)
    assert got[1613401199] == (1613401199, 2021, 2, 15, 14)
    assert got[-1] == (-1, 1969, 12, 31, 23)
    assert got[None] == (None, None, None, None, None)
    assert got[1771885302000] == (1771885302000, 58118, 10, 23, 17)
    assert got[9_300_000_000_000] == (None, None, None, None, None)


def test_calendar_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        row = spark.createDataFrame([(1613397600,)], "timestamp long").select(
            *[c.alias(n) for n, c in utc_calendar("timestamp").items()]
        ).first()
        assert tuple(row) == (2021, 2, 15, 14)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_quota_label(spark):
    df = spark.createDataFrame(
        [(101, 100), (100, 100), (99, 100), (None, 100), (5, None)], "total_bytes long, quota long"
    )
    got = [r[0] for r in df.select(quota_label()).collect()]
    assert got == ["fraude", " no fraude", " no fraude", None, None]


def test_hour_fields_convert_offsets():
    assert hour_fields("2026-02-25T15:30:00+01:00") == {"year": 2026, "month": 2, "day": 25, "hour": 14}
    assert hour_fields("2026-02-25T00:10:00-02:00") == {"year": 2026, "month": 2, "day": 25, "hour": 2}
    assert duration_seconds("5 minutes") == 300 and duration_seconds("1 hour") == 3600


def test_event_time_accepts_seconds_timestamps_and_wall_clock(spark):
    from meterline.functions.time import event_time_of

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(1613397600,)], "timestamp long")
        as_ts = df.select(F.timestamp_seconds("timestamp").alias("timestamp"))
        as_ntz = spark.sql("SELECT TIMESTAMP_NTZ '2021-02-15 14:00:00.25' AS timestamp")
        got = [
            d.select(F.unix_micros(event_time_of(d)).alias("u")).first()["u"]
            for d in (df, as_ts, as_ntz)
        ]
        assert got == [1613397600_000000, 1613397600_000000, 1613397600_250000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
