"""Helpers for comparing Spark results with answers of SQL statements."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

from wardflow.sources.schemas import CARE, FEEDS


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with one view per raw feed."""
    con = duckdb.connect()
    for name in FEEDS + CARE:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in records)


def diff(spark_rows, ref_rows, limit: int = 5) -> str:
    a, b = rows_of(spark_rows), rows_of(ref_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark only: {only_a}\nsql only: {only_b}"


def same_rows(spark_rows, ref_rows) -> bool:
    return rows_of(spark_rows) == rows_of(ref_rows)


def make(spark, feed: str, rows: list[dict]):
    """A small DataFrame of ``feed`` with the declared schema; missing columns are null."""
    from wardflow.sources.schemas import schema
    sch = schema(feed)
    data = [tuple(r.get(f.name) for f in sch.fields) for r in rows]
    return spark.createDataFrame(data, sch)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
