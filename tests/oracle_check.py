"""Comparing a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime

import duckdb

TABLES = ("lab_files", "file_lines", "graded_samples", "forest_models", "forest_nodes")


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.sql("SET enable_progress_bar = false")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).fetchall()


def _norm(v):
    if isinstance(v, bool) or v is None or isinstance(v, (str, datetime)):
        return v
    if isinstance(v, (int,)):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if hasattr(v, "__float__"):
        return _norm(float(v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def same_rows(spark_rows, sql_rows) -> tuple[bool, str]:
    a = Counter(tuple(_norm(x) for x in r) for r in spark_rows)
    b = Counter(tuple(_norm(x) for x in r) for r in sql_rows)
    if a == b:
        return True, ""
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return False, f"{sum(a.values())} vs {sum(b.values())} rows; spark only {only_a}; sql only {only_b}"
