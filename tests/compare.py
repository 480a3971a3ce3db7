"""Helpers to compare a Spark result with a DuckDB reference result as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

INPUT_TABLES = ("sessions", "leads", "lead_changes", "ya_ads", "vk_ads")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def same_bag(a: list[tuple], b: list[tuple], tol: float = 1e-9) -> tuple[bool, str]:
    """Compare two bags of rows; floats compare with a relative tolerance."""
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    na = sorted((tuple(_norm(x) for x in r) for r in a), key=_key)
    nb = sorted((tuple(_norm(x) for x in r) for r in b), key=_key)
    for ra, rb in zip(na, nb):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=tol, abs_tol=tol):
                    return False, f"{ra} != {rb}"
            elif x != y:
                return False, f"{ra} != {rb}"
    return True, ""


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]
