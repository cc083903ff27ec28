"""Comparing a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("ad_trial", "trial_csv", "score_requests", "arm_scores", "model_features", "report_files")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False):
        out.append(tuple(_norm(v) if not (isinstance(v, float) and math.isnan(v)) else None for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, sql: str, folder: str, rel_tol: float = 1e-9, abs_tol: float = 1e-6) -> None:
    got = spark_df.toPandas()
    want = duck(folder).execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is None and y is None, (a, b)
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=abs_tol), (a, b)
            else:
                assert x == y, (a, b)
