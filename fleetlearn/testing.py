"""Comparing a Spark result with SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame


def duckdb_views(base: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with every table of ``base`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), repr(x)) for x in row)


def normalized_rows(rows, places: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=_key)


def compare(df: DataFrame, sql: str, base: str, places: int = 6) -> tuple[bool, str]:
    """True when the Spark rows equal the DuckDB rows (as multisets, doubles rounded)."""
    con = duckdb_views(base)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = normalized_rows(cur.fetchall(), places)
    spark_rows = df.select(*names).collect() if set(names) <= set(df.columns) else df.collect()
    got = normalized_rows([tuple(r) for r in spark_rows], places)
    if got == expected:
        return True, f"{len(got)} rows"
    exp_c, got_c = Counter(expected), Counter(got)
    missing = list((exp_c - got_c).elements())[:3]
    extra = list((got_c - exp_c).elements())[:3]
    return False, f"spark {len(got)} rows, duckdb {len(expected)} rows; missing {missing}; extra {extra}"
