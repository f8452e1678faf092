"""Compare Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
from pyspark.sql import Row

TABLES = ("score_lines", "landed_files", "exam_results")


def normalise(value):
    """Plain, hashable Python values for Spark and DuckDB results alike."""
    if isinstance(value, Row):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 9)
    return value


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over the tables of ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [normalise(r) for r in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [normalise(r) for r in df.collect()]


def assert_same(df, sql: str, tables_dir: str) -> None:
    """The Spark DataFrame and the SQL give the same columns and the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, tables_dir)
    assert s_cols == d_cols
    s, d = Counter(s_rows), Counter(d_rows)
    missing = list((d - s).elements())[:5]
    extra = list((s - d).elements())[:5]
    assert s == d, f"{len(s_rows)} vs {len(d_rows)} rows; missing {missing}; extra {extra}"
