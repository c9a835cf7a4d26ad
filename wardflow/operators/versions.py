"""Picking one row per key.

Both helpers are aggregations, so Spark combines rows map-side before the
shuffle: a key repeated millions of times leaves each map task as a single
row, and a hot key cannot overload one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: str,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """The row with the greatest ``order`` for each non-null ``key``.

    Rows that tie on (key, order) must be identical copies, so which one is
    kept does not matter.  Only ``columns`` (default: all) are carried, which
    keeps the shuffle narrow; without text among them, rows are hashed and not sorted.
    """
    cols = [c for c in (columns if columns is not None else df.columns)
            if c not in (key, order)]
    return (df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.max(order).alias(order), *[F.max_by(c, order).alias(c) for c in cols]))


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per value of ``key``, for feeds whose rows equal in ``key`` are copies."""
    return df.dropDuplicates([key])
