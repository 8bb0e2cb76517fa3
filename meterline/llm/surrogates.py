"""Replace personal data in documents with surrogates that read alike.

Detected are e-mail addresses, phone numbers, IP addresses, card numbers, secrets
such as access tokens, and names after a title. A surrogate depends on a secret key and on the
value, so a value has the same surrogate wherever it occurs (coreference). It keeps the format: digits
stay digits, letters keep their case, a valid card number stays valid, and names
keep their gender and script.

Two values never share a surrogate, and no surrogate is a value that occurs in the
documents. All distinct values are collected in a table, clashing ones draw again until none is left,
and drawing again also makes short values longer, so that there is always room.
"""

from __future__ import annotations

import hmac
import re
import secrets
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.documents import materialize, read_documents, replace_columns

#: Setting with the secret key; without it, each run draws its own.
KEY_SETTING = "spark.meterline.surrogateKey"

TITLES = {
    "female": ["Mrs", "Ms", "Miss", "Frau", "Señora", "Sra", "Madame", "Mme", "Госпожа", "г-жа"],
    "male": ["Mr", "Herr", "Señor", "Sr", "Monsieur", "Господин", "г-н"],
}
GIVEN_NAMES = {
    ("female", "latin"): ["Alma", "Clara", "Edith", "Flora", "Greta", "Irma", "Leonie", "Marta", "Nora", "Selma"],
    ("male", "latin"): ["Arno", "Bruno", "Conrad", "Edgar", "Felix", "Hugo", "Leon", "Moritz", "Oscar", "Victor"],
    ("female", "cyrillic"): ["Алла", "Вера", "Дарья", "Злата", "Инна", "Лада", "Майя", "Нина", "Рада", "Яна"],
    ("male", "cyrillic"): ["Борис", "Вадим", "Глеб", "Егор", "Захар", "Игнат", "Лев", "Марк", "Назар", "Платон"],
}
SYLLABLES = {
    "latin": ["ba", "den", "fal", "ger", "hol", "kir", "lan", "mer", "nor", "pel", "ros", "tam", "ver", "win", "zan"],
    "cyrillic": ["ба", "ден", "гор", "жин", "кал", "лов", "мер", "нат", "пет", "рос", "сан", "тов", "фед", "чер", "ян"],
}

_capital = r"[A-ZÀ-ÖØ-ÞА-ЯЁ][^\W\d_]+"
_titles = "|".join(sorted(TITLES["female"] + TITLES["male"], key=len, reverse=True))
#: What is detected, in order of precedence. The value is the first group.
PATTERNS = {
    "secret": re.compile(
        r"(?:[Tt]oken|TOKEN|[Ss]ecret|SECRET|[Pp]assword|PASSWORD|[Kk]ey|KEY)\s*[=:]\s*[\"']?([A-Za-z0-9_\-/+.]{12,})"
    ),
    "email": re.compile(r"(?<![\w.+-])([\w.+-]+@[\w-]+(?:\.[\w-]+)+)"),
    "ip": re.compile(r"(?<![\d.])(\d{1,3}(?:\.\d{1,3}){3})(?![\d]|\.\d)"),
    "phone": re.compile(
        r"(?<![\w+])(\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}"
        r"|\(\d{3}\) ?\d{3}[ -]\d{4}|\d{3}-\d{3}-\d{4})(?!\d)"
    ),
    "card": re.compile(r"(?<!\d)(?<!\d[ -])(\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7})(?!\d)"),
    "name": re.compile(rf"(?<!\w)((?:{_titles})\.?\s+{_capital}(?:\s+{_capital})?)"),
}
#: A character without which a pattern cannot match.
NEEDS = {"email": "@", "ip": "."}


def entities(text: str) -> list[tuple[int, int, str, str]]:
    """``start, end, kind, value`` of what is replaced, in order and without overlaps."""
    taken: list[tuple[int, int, str, str]] = []
    for kind, pattern in PATTERNS.items():
        if NEEDS.get(kind, "") not in text:
            continue
        for match in pattern.finditer(text):
            start, end = match.span(1)
            if kind == "ip" and any(int(x) > 255 for x in match[1].split(".")):
                continue
            if any(start < e and s < end for s, e, _, _ in taken):
                continue
            taken += _name_parts(match[1], start) if kind == "name" else [(start, end, kind, match[1])]
    return sorted(taken)


def _name_parts(name: str, start: int) -> list[tuple[int, int, str, str]]:
    """A title's given name, if there are two names, and surname, each replaced by itself."""
    title, *names = [(m.start() + start, m.end() + start, m[0]) for m in re.finditer(r"\S+", name)]
    gender = "female" if title[2].rstrip(".") in TITLES["female"] else "male"
    kinds = [f"given {gender}", "surname"] if len(names) == 2 else ["surname"]
    return [(s, e, kind, value) for kind, (s, e, value) in zip(kinds, names, strict=True)]


class Surrogates:
    """Draws surrogates from a secret key."""

    def __init__(self, key: str) -> None:
        self.key = key.encode()

    def _numbers(self, *parts: object) -> Iterator[int]:
        block = 0
        while True:
            message = "\0".join(map(str, (*parts, block))).encode()
            yield from hmac.digest(self.key, message, "sha256")
            block += 1

    def _redrawn(self, value: str, numbers: Iterator[int], hexadecimal: bool = False) -> str:
        """Each digit and letter drawn anew within its kind, all else kept."""
        out = []
        for c in value:
            n = next(numbers) * 256 + next(numbers)
            if hexadecimal:
                out.append("0123456789abcdef"[n % 16])
            elif c.isdigit():
                out.append(str(n % 10))
            elif c.isalpha():
                letter = chr(97 + n % 26)
                out.append(letter.upper() if c.isupper() else letter)
            else:
                out.append(c)
        return "".join(out)

    def draw(self, kind: str, value: str, attempt: int = 0) -> str:
        """The surrogate of a value; later attempts give others, and from the third on longer ones."""
        numbers = self._numbers(kind, value, attempt)
        longer = "".join(str(next(numbers) % 10) for _ in range(max(0, attempt - 1)))
        if kind == "email":
            name, _, domain = value.partition("@")
            labels, dot, top = domain.rpartition(".")
            return f"{self._redrawn(name, numbers)}{longer}@{self._redrawn(labels, self._numbers('domain', domain))}{dot}{top}"
        if kind == "ip":
            return ".".join(str(next(numbers) % 254 + 1) for _ in range(4))
        if kind == "phone":
            country = re.match(r"\+\d{1,3}(?=\D)|", value)[0]
            return country + self._redrawn(value[len(country) :], numbers) + longer
        if kind == "card":
            drawn = self._redrawn(value, numbers) + longer
            return _with_check_digit(drawn) if luhn(value) == 0 else drawn
        if kind == "secret":
            return self._redrawn(value, numbers, re.fullmatch(r"[0-9a-f]+", value) is not None) + longer
        script = "cyrillic" if "Ѐ" <= value[0] <= "ӿ" else "latin"
        if kind == "surname":
            parts = [SYLLABLES[script][next(numbers) % 15] for _ in range(3 + attempt // 2)]
            return "".join(parts).capitalize()
        names = GIVEN_NAMES[kind.split()[1], script]
        return "-".join(names[next(numbers) % len(names)] for _ in range(1 + attempt // 2))


def luhn(number: str) -> int:
    """The check sum of a card number: 0 if it is valid."""
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(digits)) % 10


def _with_check_digit(number: str) -> str:
    start = number[:-1]
    return start + str(-luhn(start + "0") % 10)


def distinct_surrogates(spark: SparkSession, values: DataFrame, surrogates: Surrogates) -> DataFrame:
    """``kind, value, attempt, surrogate`` for distinct ``kind, value`` rows, without clashes."""

    @F.arrow_udf("string")
    def draw(kinds: pa.Array, originals: pa.Array, attempts: pa.Array) -> pa.Array:
        rows = zip(kinds.to_pylist(), originals.to_pylist(), attempts.to_pylist(), strict=True)
        return pa.array([surrogates.draw(*row) for row in rows], pa.string())

    drawn = values.withColumn("attempt", F.lit(0)).withColumn("surrogate", draw("kind", "value", "attempt"))
    while True:
        drawn = materialize(spark, drawn, "surrogates")
        real = drawn.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        first = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "value"))["value"].alias("first"))
        judged = drawn.join(first, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
        clash = F.col("real").isNotNull() | (F.col("value") != F.col("first"))
        if judged.where(clash).isEmpty():
            return drawn
        again = judged.select("kind", "value", (F.col("attempt") + clash.cast("int")).alias("attempt"))
        drawn = again.withColumn("surrogate", draw("kind", "value", "attempt"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``n_replaced`` in place of a column of that name.

    - A NULL text stays NULL, with 0 replaced.
    - Equal values get equal surrogates in all documents, whatever their ids, which may
      repeat. In rows with a NULL ``doc_id``, surrogates are drawn without the check for clashes.
    """
    surrogates = Surrogates(key)

    @F.arrow_udf("array<struct<kind string, value string>>")
    def detected(texts: pa.Array) -> pa.Array:
        found = [[{"kind": k, "value": v} for _, _, k, v in entities(t.as_py() or "")] for t in texts]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())])))

    @F.arrow_udf("text string, n_replaced long")
    def replaced(texts: pa.Array, redrawn: pa.Array) -> pa.Array:
        out, counts = [], []
        for text, again in zip(texts, redrawn, strict=True):
            body, parts, at = text.as_py(), [], 0
            attempts = {(x["kind"], x["value"]): x["attempt"] for x in again.as_py() or ()}
            found = entities(body or "")
            for start, end, kind, value in found:
                parts += [body[at:start], surrogates.draw(kind, value, attempts.get((kind, value), 0))]
                at = end
            out.append("".join([*parts, body[at:]]) if found else body)
            counts.append(len(found))
        return pa.StructArray.from_arrays(
            [pa.array(out, pa.string()), pa.array(counts, pa.int64())], ["text", "n_replaced"]
        )

    places = materialize(
        spark, docs.select("doc_id", F.explode(detected("text")).alias("e")).select("doc_id", "e.*").distinct(), "entities"
    )
    drawn = distinct_surrogates(spark, places.select("kind", "value").distinct(), surrogates)
    # Documents only need to know of values that drew again. Written first, so that the
    # join knows their size and moves no texts if they are few.
    again = materialize(
        spark,
        places.join(drawn.where("attempt > 0"), ["kind", "value"])
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.collect_list(F.struct("kind", "value", "attempt")).alias("_again")),
        "redrawn",
    )
    result = docs.join(again, F.col("doc_id") == F.col("_id"), "left").withColumn(
        "_result", replaced(F.col("text"), F.col("_again"))
    )
    columns = replace_columns(result, {c: F.col(f"_result.{c}") for c in ("text", "n_replaced")})
    return columns.select(*[f"`{c}`" for c in docs.columns if c != "n_replaced"], "n_replaced")


def surrogate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and how many values that were."""
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    return replace_personal_data(spark, read_documents(spark, tables_dir), key).select(
        "doc_id", "n_replaced", "text"
    )
