"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

LIB_DIR = Path(__file__).resolve().parent.parent / "dropline"
SQL_DIRS = [LIB_DIR / "plans", LIB_DIR / "streaming"]
TABLES = ["drop_files", "fs_events", "ingest_routes", "remote_entries", "topic_messages", "orders", "documents",
          "remote_feeds", "remote_fetches"]


def reference_sql(name: str) -> str:
    for d in SQL_DIRS:
        if (d / f"{name}.sql").exists():
            return (d / f"{name}.sql").read_text()
    raise KeyError(name)


def sql_names() -> list[str]:
    return sorted(p.stem for d in SQL_DIRS for p in d.glob("*.sql"))


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.date):
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(norm(x) for x in r) for r in df.collect()]


def diff(spark_df, folder: str, sql: str, limit: int = 5) -> str:
    """Empty string when the multisets of rows agree (columns by name), else a description."""
    scols, srows = spark_rows(spark_df)
    dcols, drows = duckdb_rows(folder, sql)
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return f"columns differ: spark={scols} duckdb={dcols}"
    a = Counter(srows)
    b = Counter(tuple(norm(x) for x in r) for r in drows)
    if a == b:
        return ""
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return (f"spark={sum(a.values())} duckdb={sum(b.values())}\n only spark: {only_s}\n only duckdb: {only_d}")
