"""Lazy access to the raw feeds of one data folder.

A data folder holds one Parquet dataset per feed, named ``<feed>.parquet``.
Reading is lazy: nothing is scanned until a query runs, and Catalyst prunes
columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.sources.schemas import DDL, schema


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One feed with its declared schema (columns matched by name)."""
    return spark.read.schema(schema(name)).parquet(feed_path(data_dir, name))


class Feeds:
    """The raw feeds of one folder, each as a lazy DataFrame."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        if name not in DDL:
            raise KeyError(f"unknown feed {name!r}")
        return read_feed(self.spark, self.data_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in DDL:
            return self.table(name)
        raise AttributeError(name)
