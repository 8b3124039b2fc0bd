"""Comparison helpers: DuckDB views over a data folder and an order-insensitive row check."""

from __future__ import annotations

import math
import os

TABLES = ["league", "team", "game", "boxscore", "team_pitching_counts", "batter_counts",
          "passenger", "car", "flower"]


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple("" if x is None else (f"{x:.6g}" if isinstance(x, float) else str(x))
                 for x in row)


def assert_same_rows(spark_rows, duck_rows, rel=1e-9, abs_tol=1e-9):
    """Order-insensitive comparison of two row lists, floats within a tolerance."""
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (ra, rb)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (ra, rb)
            else:
                assert x == y, (ra, rb)


def compare_with_sql(df, data_dir: str, sql: str, **tol):
    con = duck(data_dir)
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert cols == df.columns, (cols, df.columns)
    assert_same_rows([tuple(r) for r in df.collect()], expected, **tol)
