"""Helpers that compare a Spark result with a DuckDB result as unordered multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["sheet_cells", "workbook_files", "region_bounds"]


def duckdb_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else str(x))) for x in row)


def _same(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def diff_rows(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and a SQL result; empty when equal."""
    cur = con.execute(sql)
    sql_cols = [d[0] for d in cur.description]
    sql_rows = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    problems = []
    if list(spark_df.columns) != sql_cols:
        problems.append(f"columns differ: spark={spark_df.columns} sql={sql_cols}")
        return problems
    spark_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    if len(spark_rows) != len(sql_rows):
        problems.append(f"row count spark={len(spark_rows)} sql={len(sql_rows)}")
    a = sorted(spark_rows, key=_key)
    b = sorted(sql_rows, key=_key)
    for ra, rb in zip(a, b):
        if not all(_same(x, y) for x, y in zip(ra, rb)):
            problems.append(f"spark={ra}\n   sql={rb}")
            if len(problems) >= limit:
                break
    return problems
