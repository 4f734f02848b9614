"""Helpers to compare a job's rows with its reference SQL run by DuckDB."""

from __future__ import annotations

import math

import pandas as pd

TABLES = ["survey_fy22", "survey_fy23", "variable_roles", "area_shapes", "fit_estimates"]


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tolist"):
        v = v.tolist()
        if not isinstance(v, (list, tuple)):
            return _norm(v)
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v))
                 for v in row)


def compare_frames(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-6,
                   abs_tol: float = 1e-9) -> list[str]:
    """Order-insensitive comparison; returns a list of differences (empty when equal)."""
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(want.columns)}")
        return problems
    if len(got) != len(want):
        problems.append(f"row counts differ: {len(got)} vs {len(want)}")
    a = sorted((tuple(_norm(v) for v in r) for r in got.itertuples(index=False)), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in want.itertuples(index=False)), key=_key)
    for ra, rb in zip(a, b):
        for ca, cb, name in zip(ra, rb, got.columns):
            if isinstance(ca, float) or isinstance(cb, float):
                if ca is None or cb is None:
                    if ca is not cb:
                        problems.append(f"{name}: {ca} vs {cb} in {ra}")
                elif not math.isclose(ca, cb, rel_tol=rel, abs_tol=abs_tol):
                    problems.append(f"{name}: {ca} vs {cb} in {ra}")
            elif ca != cb and not (isinstance(ca, tuple) and isinstance(cb, tuple)
                                   and len(ca) == len(cb)
                                   and all(x == y or (isinstance(x, float) and math.isclose(x, y, rel_tol=rel))
                                           for x, y in zip(ca, cb))):
                problems.append(f"{name}: {ca!r} vs {cb!r} in {ra}")
        if len(problems) > 10:
            break
    return problems
