"""Shared helpers: the test data folder and comparison against plain SQL run by DuckDB."""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def data_dir(name: str) -> str:
    """A folder of test tables, such as ``sf0.01`` or ``odd``, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with a view per table of the folder."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal_select(schema: list[tuple[str, str]]) -> str:
    cols = []
    for name, kind in schema:
        q = f'"{name}"'
        if "TIMESTAMP" in kind:
            cols.append(f"epoch_us({q}) AS {q}")
        elif kind in ("DOUBLE", "FLOAT"):
            cols.append(f"round({q}, 9) AS {q}")
        else:
            cols.append(q)
    return ", ".join(cols)


def diff_with_sql(df: DataFrame, sql: str, tables_dir: str) -> tuple[int, int, int]:
    """(rows only in ``df``, rows only in ``sql``, rows in ``df``), as multisets.

    The Spark result goes through Parquet so that any timestamp, even far
    beyond year 9999, compares as epoch microseconds.
    """
    out = tempfile.mkdtemp(prefix="result-")
    df.write.mode("overwrite").parquet(out + "/r")
    con = duckdb_over(tables_dir)
    files = glob.glob(out + "/r/*.parquet")
    if files:
        con.sql(f"CREATE VIEW result AS SELECT * FROM read_parquet('{out}/r/*.parquet')")
    else:
        cols = ", ".join(f'NULL AS "{f.name}"' for f in df.schema.fields)
        con.sql(f"CREATE VIEW result AS SELECT {cols} WHERE false")
    con.sql(f"CREATE VIEW expected AS {sql}")
    exp_schema = [(r[0], r[1]) for r in con.sql("DESCRIBE expected").fetchall()]
    res_schema = dict((r[0], r[1]) for r in con.sql("DESCRIBE result").fetchall())
    assert [c for c, _ in exp_schema] == df.columns, (df.columns, exp_schema)
    res_sel = _normal_select([(c, res_schema[c]) for c, _ in exp_schema])
    exp_sel = _normal_select(exp_schema)
    only_r = con.sql(
        f"SELECT count(*) FROM (SELECT {res_sel} FROM result EXCEPT ALL SELECT {exp_sel} FROM expected)"
    ).fetchall()[0][0]
    only_e = con.sql(
        f"SELECT count(*) FROM (SELECT {exp_sel} FROM expected EXCEPT ALL SELECT {res_sel} FROM result)"
    ).fetchall()[0][0]
    n = con.sql("SELECT count(*) FROM result").fetchall()[0][0]
    return only_r, only_e, n


def is_timestamp(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, T.TimestampType)
