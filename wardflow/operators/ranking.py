"""Top-n rows per key and whole-table top-n.

``row_number() <= n`` over a key lets Spark insert a partial group limit
before the shuffle (``WindowGroupLimit``), so each map task forwards at most
``n`` rows per key and a heavy key stays cheap.  Orderings always end with a
unique column, so ties are resolved the same way on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column],
                  n: int, rank_col: str = "rank") -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows under a total order (planned as a single top-k)."""
    return df.orderBy(*order).limit(n)


def restrict_to(df: DataFrame, keys: DataFrame | None, column: str) -> DataFrame:
    """Rows whose ``column`` appears in ``keys`` (a one-column frame); all if None."""
    if keys is None:
        return df
    k = keys.select(F.col(keys.columns[0]).alias(column))
    return df.join(k, column, "left_semi")
