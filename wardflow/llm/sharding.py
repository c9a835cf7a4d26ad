"""Stable shards by jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.tables import staged

SLICE_ROWS = 50_000


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key: its last jump below ``shards``.

    A key's jumps don't depend on the number of shards, so one shard more only
    takes the keys whose next jump lands on it.
    """
    keys = keys.astype(np.uint64)
    shard = np.zeros(len(keys), np.int64)
    after = np.zeros(len(keys), np.int64)
    while (moving := after < shards).any():
        shard[moving] = after[moving]
        keys[moving] = keys[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        spread = float(1 << 31) / ((keys[moving] >> np.uint64(33)).astype(np.float64) + 1.0)
        after[moving] = ((shard[moving] + 1) * spread).astype(np.int64)
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard of a key of any type; equal keys share one, nulls too."""

    @F.pandas_udf("int")
    def of(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump(hashes.to_numpy(), shards), dtype="int32")

    return of(F.xxhash64(key))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``slot``: gapless numbers from 0 within each ``shard``.

    Shards are cut into slices by a hash of the ``order`` columns; slices are counted, and
    rows numbered within a slice after those before it, so no task holds a shard.
    ``rows`` is read twice and should be a stored table.
    """
    slices = max(1, rows.count() // SLICE_ROWS)
    rows = rows.withColumn("slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    counts = rows.groupBy("shard", "slice").agg(F.count("*").alias("n"))
    starts = counts.withColumn("start", F.sum("n").over(
        Window.partitionBy("shard").orderBy("slice")) - F.col("n")).drop("n")
    place = F.row_number().over(Window.partitionBy("shard", "slice").orderBy(*order))
    return rows.withColumn("place", place).join(starts, ["shard", "slice"]).withColumn(
        "slot", F.col("start") + F.col("place") - 1).drop("slice", "start", "place")


def sharded(docs: DataFrame, shards: int = 8) -> DataFrame:
    """The documents with the ``shard`` of their id (a column of that name is replaced)."""
    return docs.withColumn("shard", shard_of(F.col("doc_id"), shards))


def shard_listing(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per document: its size, checksum, shard, slot in the shard, and shard if there were one more.

    The size is the text's UTF-8 bytes plus one.  Null texts count as empty; null ids share a shard.
    """
    text = F.coalesce("text", F.lit(""))
    own = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                      F.crc32(text.cast("binary")).alias("text_crc32"),
                      shard_of(F.col("doc_id"), shards).alias("shard"),
                      shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"))
    return numbered(staged(own, "shards"), ["doc_id", "text_crc32", "size"])
