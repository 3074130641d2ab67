"""Comparing a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb

PROJECT_TABLES = ["search_queries", "search_hits", "raw_repo_payloads", "repo_history",
                  "staging_cleaned"]


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, Decimal):
        return round(float(v), places)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    return v


def normalize(rows, places: int = 9) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def diff(spark_rows, spark_cols, duck_rows, duck_cols, places: int = 9) -> str:
    """Empty when both sides hold the same multiset of rows and columns."""
    if list(spark_cols) != list(duck_cols):
        return f"columns differ: spark {list(spark_cols)} duckdb {list(duck_cols)}"
    a, b = normalize(spark_rows, places), normalize(duck_rows, places)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return (f"rows differ: spark {sum(a.values())} duckdb {sum(b.values())}; "
            f"only in spark {only_a}; only in duckdb {only_b}")
