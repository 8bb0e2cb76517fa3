"""Decoding of raw usage records.

Each record's ``value`` holds one JSON object with the event fields. Decoding is
lenient per field (a badly typed member becomes NULL and leaves the others
intact) but strict per document: anything that is not one complete JSON object
gives NULL in every field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.schemas import EVENT_COLUMNS, EVENT_SCHEMA

# Parser settings that hold Spark's JSON reader to standard JSON: no single
# quotes and no NaN or Infinity literals.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}

# A member whose text is wanted, holding a bare number.
_NUMBER_AS_TEXT = (
    r'(?<!\\)"(id|antenna_id|app)"(\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])'
)
# One object without others inside it.
_FLAT_OBJECT = r"^[^{]*\{[^{]*$"
# The parts of any JSON text: strings, marks, and what stands between them.
_JSON_PARTS = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[{}\[\]:,"]|[^{}\[\]:,"]+'
_NUMBER = r"^\s*-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\s*$"
_END = "_end"
_CLOSED_EVENT = T.ArrayType(T.StructType([*EVENT_SCHEMA.fields, T.StructField(_END, T.StringType())]))


def value_text(value: str | Column = "value") -> Column:
    """Record bytes as UTF-8 text; invalid sequences become U+FFFD."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def _numbers_quoted(text: Column) -> Column:
    """``text`` with the bare numbers of the wanted members quoted, nested values left alone.

    Goes through the text part by part and keeps count of the depth.
    """

    def step(state: Column, part: Column) -> Column:
        top, after_colon = state["depth"] == 1, state["value"]
        names = [f'"{c}"' for c in ("id", "antenna_id", "app")]
        wanted = top & after_colon & state["named"] & part.rlike(_NUMBER)
        return F.struct(
            (
                state["depth"]
                + F.when(part.isin("{", "["), 1).when(part.isin("}", "]"), -1).otherwise(0)
            ).alias("depth"),
            F.when(top & ~after_colon & part.startswith('"'), part.isin(names)).otherwise(state["named"]).alias("named"),
            F.when(top & part.isin(":", ","), part == ":").otherwise(after_colon).alias("value"),
            F.concat(state["text"], F.when(wanted, F.concat(F.lit('"'), F.btrim(part, F.lit(" \t\r\n")), F.lit('"'))).otherwise(part)).alias("text"),
        )

    start = F.struct(
        F.lit(0).alias("depth"), F.lit(False).alias("named"), F.lit(False).alias("value"), F.lit("").alias("text")
    )
    return F.aggregate(F.regexp_extract_all(text, F.lit(_JSON_PARTS), F.lit(0)), start, step)["text"]


def decode_event(value: str | Column = "value") -> Column:
    """Struct of the five event fields decoded from a record's JSON ``value``.

    ``timestamp`` and ``bytes`` need a JSON integer within 64 bits; ``id``,
    ``antenna_id`` and ``app`` take a JSON string as is and any other JSON value
    as its text. Member names match exactly.
    """
    text = value_text(value)
    # The parser would render numbers anew; quoted, they keep their text.
    quoted = F.when(
        text.rlike(_FLAT_OBJECT), F.regexp_replace(text, _NUMBER_AS_TEXT, r'"$1"$2"$3"')
    ).otherwise(_numbers_quoted(text))
    # The parser stops after the first complete value and ignores what follows. As the first
    # of two array elements, the text must be one value for the second to be found: a mark
    # that no record can hold, since it is the text's own hash.
    mark = F.hex(F.xxhash64(text))
    closed = F.concat(F.lit("["), quoted, F.lit(f',{{"{_END}":"'), mark, F.lit('"}]'))
    parsed = F.from_json(closed, _CLOSED_EVENT, STRICT_JSON)
    complete = F.filter(
        F.array(parsed), lambda p: (F.size(p) == 2) & (F.get(p, F.lit(1))[_END] == mark)
    )
    event = F.get(F.get(complete, F.lit(0)), F.lit(0))
    return event


def no_usable_field(prefix: str = "") -> Column:
    """True when every decoded event field (``prefix`` + name) is NULL."""
    cond = F.lit(True)
    for c in EVENT_COLUMNS:
        cond = cond & F.col(prefix + c).isNull()
    return cond
