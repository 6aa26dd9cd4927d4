"""Compare a Spark result with a DuckDB statement over the same landed tables."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("care_providers", "file_uploads", "authorizations", "attendance")


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def diff(spark_df, tables_dir: str, sql: str, limit: int = 5) -> str:
    """Empty string when both sides hold the same multiset of rows, else a short report."""
    cols, drows = duck_rows(tables_dir, sql)
    srows = spark_rows(spark_df, cols)
    a = Counter(tuple(_norm(v) for v in r) for r in srows)
    b = Counter(tuple(_norm(v) for v in r) for r in drows)
    if a == b:
        return ""
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return f"columns={cols}\nspark={len(srows)} duckdb={len(drows)}\nonly spark: {only_s}\nonly duckdb: {only_d}"
