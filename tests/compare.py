"""Comparing a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``data_dir``."""
    con = duckdb.connect()
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(spark_df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, keys: Iterable[str] = (),
                rel: float = 1e-7, abs_: float = 1e-9) -> None:
    """Asserts that the Spark rows equal the SQL rows as multisets, column order by name."""
    cols, got = rows_of(spark_df)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert sorted(names) == sorted(cols), (names, cols)
    idx = [names.index(c) for c in cols]
    want = [tuple(r[i] for i in idx) for r in want]
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    keys = list(keys)
    if keys:
        ki = [cols.index(k) for k in keys]
        got.sort(key=lambda r: [str(r[i]) for i in ki])
        want.sort(key=lambda r: [str(r[i]) for i in ki])
    else:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, rel, abs_) for a, b in zip(g, w)), f"\nspark {g}\nsql   {w}"
