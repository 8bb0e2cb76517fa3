"""Property tests: the fast paths agree with plain versions on random small inputs.

All generated ids, emails and values are made up by the tests.
"""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterline.operators.decode import decode_messages
from meterline.schemas import MESSAGE_SCHEMA

T0 = 1772409600  # 2026-03-02 00:00:00 UTC

ids = st.sampled_from(["a", "b", "c", "d", None])
user_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", None]),
        st.just("n"),
        st.sampled_from(["x@m", "y@m", "X@m", None]),
        st.sampled_from([100, 5000, None]),
    ),
    max_size=8,
)
times = st.one_of(
    st.none(),
    st.integers(T0 - 7200, T0 + 7200),
    st.just((T0 + 30) * 1000),  # a millisecond stamp read as seconds
)
event_rows = st.lists(
    st.tuples(
        times,
        ids,
        st.sampled_from(["A", "B", None]),
        st.one_of(st.none(), st.integers(-50, 10_000)),
        st.sampled_from(["web", "Web", " web", None]),
    ),
    max_size=25,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
# Each rollup example runs eight Spark jobs; fewer examples keep the suite short.
ROLLUP_SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _norm(df, cols):
    out = df.select(*[F.unix_micros(c).alias(c) if c == "date" else F.col(c) for c in cols])
    return sorted((tuple(r) for r in out.collect()), key=repr)


# Nested values come back as Spark's compact JSON, which escapes characters
# outside the Basic Multilingual Plane and spells control characters its own
# way; nested text sticks to printable BMP characters, top-level text does not.
nested_text = st.text(
    alphabet=st.characters(min_codepoint=0x20, max_codepoint=0xFFFF, blacklist_categories=("Cs",)),
    max_size=4,
)
scalars = st.one_of(st.none(), st.booleans(), st.integers(-(2**70), 2**70))
nested = st.recursive(
    st.one_of(scalars, nested_text),
    lambda inner: st.one_of(
        st.lists(inner, max_size=3), st.dictionaries(nested_text, inner, max_size=3)
    ),
    max_leaves=5,
)
json_values = st.one_of(scalars, st.text(max_size=6), st.lists(nested, max_size=3), st.dictionaries(nested_text, nested, max_size=3))
fields = st.sampled_from(["timestamp", "id", "antenna_id", "bytes", "app", "Id", "extra"])
objects = st.dictionaries(fields, json_values, max_size=6)


def _expected(obj):
    """The decoding rules, written out for one parsed object."""

    def whole(v):
        return v if isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63 else None

    def text(v):
        if v is None:
            return None
        return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)

    return (
        whole(obj.get("timestamp")),
        text(obj.get("id")),
        text(obj.get("antenna_id")),
        whole(obj.get("bytes")),
        text(obj.get("app")),
    )


@SETTINGS
@given(st.lists(st.tuples(objects, st.booleans()), min_size=1, max_size=20))
def test_decoding_follows_the_rules(spark, docs):
    values, expected = [], []
    for obj, truncate in docs:
        text = json.dumps(obj, ensure_ascii=False)
        if truncate and len(text) > 2:
            text = text[: len(text) // 2]  # cut short: no longer one complete object
            expected.append((None,) * 5)
        else:
            expected.append(_expected(obj))
        values.append(text.encode("utf-8"))
    rows = [(None, v, "t", 0, i, None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = {r["offset"]: tuple(r)[:5] for r in decode_messages(df, keep=["offset"]).collect()}
    assert [got[i] for i in range(len(values))] == expected
