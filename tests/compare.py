"""Comparison of Spark results with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import re
from pathlib import Path

import duckdb

PACKAGE = Path(__file__).resolve().parent.parent / "gavel"
INPUT_TABLES = (
    "lots",
    "auctions",
    "fuels",
    "displacements",
    "drivetrains",
    "transmissions",
    "kpi_daily",
    "projections",
    "projection_log",
    "bid_forecasts",
)


def reference_sql(name: str) -> str | None:
    """The reference SQL file ``<name>.sql`` beside the library code, if there is one.

    A query over another one names it in braces.
    """
    hits = sorted(PACKAGE.rglob(f"{name}.sql"))
    return re.sub(r"\{([a-z_]+)\}", lambda m: reference_sql(m[1]), hits[0].read_text()) if hits else None


def duckdb_rows(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, dict):
        return ("map", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, list) and v and isinstance(v[0], tuple) and len(v[0]) == 2:
        return ("map", tuple(sorted((k, _norm(x)) for k, x in v)))
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def spark_rows(df):
    names = df.columns
    rows = [tuple(r[c] for c in names) for r in df.collect()]
    return names, rows


def diff(spark_df, base: str, sql: str, tol: float = 1e-9, rounded: tuple[str, ...] = ()) -> str | None:
    """None when the rows agree as multisets (floats within ``tol``), else a description."""
    s_names, s_rows = spark_rows(spark_df)
    d_names, d_rows = duckdb_rows(base, sql)
    if [n.lower() for n in s_names] != [n.lower() for n in d_names]:
        return f"columns differ: {s_names} vs {d_names}"
    a = sorted((tuple(_norm(v) for v in r) for r in s_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=_key)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs reference {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, tol)]
    if bad:
        return f"{len(bad)} rows differ, first: spark {bad[0][0]} vs reference {bad[0][1]}"
    return None
