"""Shared helpers for tests: DuckDB over the estate tables and row comparison."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("db_objects", "object_deps", "script_files", "query_log", "job_configs", "type_codes")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def row_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df, columns):
    out = []
    for r in df.select(*columns).collect():
        out.append(tuple(v.asDict() if hasattr(v, "asDict") else v for v in r))
    return out
