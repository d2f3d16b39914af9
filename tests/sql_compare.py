"""Comparison of a DataFrame with the result of SQL run by DuckDB over the same stored tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["observations", "taxon_payloads", "conservation_criteria", "ecosystem_pages", "name_fixes"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


def _pair_within_tolerance(missing: list, extra: list) -> tuple[list, list]:
    """Drop missing/extra pairs that differ only by floating-point rounding."""
    left = []
    pool = list(extra)
    for row in missing:
        match = next((i for i, other in enumerate(pool)
                      if len(other) == len(row) and all(_close(a, b) for a, b in zip(row, other))), None)
        if match is None:
            left.append(row)
        else:
            pool.pop(match)
    return left, pool


def differences(spark_df, folder: str, sql: str, limit: int = 5) -> list[str]:
    """Human-readable differences between the DataFrame and the SQL result; empty when equal."""
    cols, expected = duckdb_rows(folder, sql)
    got_cols = spark_df.columns
    problems = []
    if [c.lower() for c in got_cols] != [c.lower() for c in cols]:
        problems.append(f"columns differ: {got_cols} vs {cols}")
        return problems
    got = normalised(tuple(r) for r in spark_df.collect())
    want = normalised(expected)
    if sum(got.values()) != sum(want.values()):
        problems.append(f"row count {sum(got.values())} vs {sum(want.values())}")
    missing = list((want - got).elements())
    extra = list((got - want).elements())
    missing, extra = _pair_within_tolerance(missing, extra)
    for r in missing[:limit]:
        problems.append(f"missing {r}")
    for r in extra[:limit]:
        problems.append(f"extra {r}")
    return problems
