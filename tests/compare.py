"""Helpers that compare a Spark result with a DuckDB reference over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

TABLES = (
    "transactions", "feed_responses", "feed_records", "data_quality_flags", "subjects", "prefectures",
    "municipalities", "stations", "property_types", "fx_rates", "fx_daily", "archived_flags",
)


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(base_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def multiset(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_result, duck_result, digits: int = 9) -> str | None:
    (sc, sr), (dc, dr) = spark_result, duck_result
    if [c.lower() for c in sc] != [c.lower() for c in dc]:
        return f"columns differ: {sc} vs {dc}"
    a, b = multiset(sr, digits), multiset(dr, digits)
    if a == b:
        return None
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return f"rows differ ({len(sr)} vs {len(dr)}): spark-only {only_s} duckdb-only {only_d}"
