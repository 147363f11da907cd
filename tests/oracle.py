"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(source_dir, "*.parquet"))):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, source_dir: str, sql: str, ordered: bool = False,
                     rel: float = 1e-9) -> int:
    """Assert equal column names and equal rows (as multisets unless ``ordered``)."""
    want_cols, want = duckdb_rows(source_dir, sql)
    got_rows = spark_df.collect()
    assert list(spark_df.columns) == want_cols, (spark_df.columns, want_cols)
    got = [tuple(_norm(v) for v in r) for r in got_rows]
    want = [tuple(_norm(v) for v in r) for r in want]
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_close(a, b, rel) for a, b in zip(g, w)), (g, w)
    return len(got)


def exchanges(df, capsys) -> list[str]:
    """The shuffles that Spark plans for ``df``, each with the columns it moves."""
    capsys.readouterr()
    df.explain("formatted")
    return [part for part in capsys.readouterr().out.split("\n\n") if part.lstrip().startswith("(") and ") Exchange\n" in part]
