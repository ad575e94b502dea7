"""Comparison helpers for tests: rows as sorted, normalised tuples; DuckDB over the test tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["stg_logs", "dim_users", "dim_actions", "fact_user_actions", "loaded_batches", "log_files", "log_lines", "merged_users", "merged_facts"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(values) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in values), key=repr)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def assert_same_rows(spark_df, expected_rows) -> None:
    got, want = rows_of(spark_df.collect()), rows_of(expected_rows)
    extra = [r for r in got if r not in want][:3]
    missing = [r for r in want if r not in got][:3]
    assert got == want, f"{len(got)} rows vs {len(want)} expected; extra {extra}; missing {missing}"
