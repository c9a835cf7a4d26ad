"""Streaming sources and exactly-once sinks built on snapshot tables.

A feed is read with Structured Streaming's file source; new files in the
feed folder become new micro-batches.  Sinks are ``foreachBatch`` functions
that publish one snapshot (or one appended part) per batch id.  A batch
replayed after a failure finds its commit and does nothing, and the
stream's checkpoint records which files were consumed, so a restart
neither loses nor repeats a record.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.sources.schemas import schema
from wardflow.sources.store import TableStore, _Fs


def _stream_path(spark: SparkSession, path: str) -> str:
    """The file source needs a folder or a glob; a single file is matched by a glob."""
    fs = _Fs(spark)
    jp = fs.path(path)
    if fs.exists(path) and fs.fs(jp).getFileStatus(jp).isFile():
        return path[:-1] + f"[{path[-1]}]"
    return path


def read_feed_stream(spark: SparkSession, path: str, feed: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw feed as a stream, with its declared schema."""
    reader = spark.readStream.schema(schema(feed))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(spark, path))


def batch_id(epoch: int) -> str:
    return f"{epoch:012d}"


def upsert_sink(store: TableStore, table: str) -> Callable:
    """``foreachBatch`` function for a keyed table kept as a change log.

    The batch carries the newest value of every key it touched (from a
    streaming aggregate in update mode).  It is appended as one part tagged
    with the batch id, so a batch costs work in proportion to its own size,
    not to the table's; :func:`read_upserted` keeps the newest row per key.
    """
    def append(batch: DataFrame, epoch: int) -> None:
        tagged = batch.withColumn("_batch", F.lit(epoch).cast("long"))
        store.write(f"{table}/parts/{batch_id(epoch)}", tagged, "0")
    return append


def read_upserted(store: TableStore, table: str, keys: Sequence[str]) -> DataFrame | None:
    """The current keyed table: per key, the row of the latest batch (None if empty)."""
    paths = _part_paths(store, table)
    if not paths:
        return None
    log = store.spark.read.schema(store.spark.read.parquet(paths[0]).schema).parquet(*paths)
    cols = [c for c in log.columns if c not in (*keys, "_batch")]
    return (log.groupBy(*keys)
            .agg(F.max_by(F.struct(*cols), F.col("_batch")).alias("_v"))
            .select(*keys, "_v.*"))


def _part_numbers(store: TableStore, table: str) -> list[int]:
    fs = _Fs(store.spark)
    return sorted(int(n) for n in fs.list_names(f"{store.root}/{table}/parts") if n.isdigit())


def _part_paths(store: TableStore, table: str) -> list[str]:
    paths = []
    for n in _part_numbers(store, table):
        try:
            paths.append(store.current_path(f"{table}/parts/{batch_id(n)}"))
        except FileNotFoundError:
            continue
    return paths


def append_sink(store: TableStore, table: str) -> Callable:
    """``foreachBatch`` function: add the batch's rows as one part of ``table``."""
    def append(batch: DataFrame, epoch: int) -> None:
        store.write(f"{table}/parts/{batch_id(epoch)}", batch, "0")
    return append


def read_appended(store: TableStore, table: str) -> DataFrame | None:
    """All committed parts of an appended table (None before the first part)."""
    paths = _part_paths(store, table)
    if not paths:
        return None
    return store.spark.read.parquet(*paths)


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, in as many batches as the source makes, then stop."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
