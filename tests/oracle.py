"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("circuits", "constructors", "drivers", "races", "results", "qualifying",
          "pit_stops", "lap_times")


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 6))
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x) for x in v))
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return (1, tuple(_norm(x) for x in v.tolist()))
    if isinstance(v, pd.Timestamp):
        return (1, v.to_pydatetime().replace(tzinfo=None).isoformat())
    if isinstance(v, dt.datetime):
        return (1, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (1, dt.datetime(v.year, v.month, v.day).isoformat())
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, int):
        return (1, float(v))
    return (1, str(v))


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pd.notna(pdf[columns]), None)
    return sorted(tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False))


def assert_matches(df, root: str, sql: str, ignore: tuple = (), ordered_by: list | None = None):
    """Same multiset of rows (floats to 6 places), same column names."""
    got = df.toPandas()
    want = duck(root, sql)
    cols = [c for c in got.columns if c not in ignore]
    assert [c for c in want.columns if c not in ignore] == cols, (list(want.columns), cols)
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w), (len(g), len(w))
    assert g == w, next((a, b) for a, b in zip(g, w) if a != b)
