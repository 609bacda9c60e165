"""Helpers to compare a job's rows with the rows of its reference SQL."""

from __future__ import annotations

import datetime
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("publications", "grants", "organisations", "patents", "datasets")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over views named after the corpus tables in ``folder``."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.{digits}g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.asDict().items()))
    return v


def normalise(rows, digits: int = 9) -> Counter:
    """Rows as a multiset with numbers rounded to ``digits`` significant digits."""
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def differences(spark_rows, sql_rows, digits: int = 9, show: int = 5) -> str:
    """Empty when both row multisets agree, else a short description of the difference."""
    a, b = normalise(spark_rows, digits), normalise(sql_rows, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return (
        f"{sum(a.values())} rows vs {sum(b.values())} reference rows\n"
        f"  only in job: {only_a}\n  only in reference: {only_b}"
    )
