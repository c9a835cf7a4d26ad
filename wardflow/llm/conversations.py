"""The tree of shared beginnings of conversations, built by peeling turns off their ends.

Work starts at the greatest depth at which different conversations still agree.  At each
depth the conversations that end there join what is left of the longer ones; equal
beginnings become the nodes of that depth, then their last turn is stripped and the next
depth groups them again.  What a node needs from below is added up on the way, so every
node is met once.  Ends that only copies of one conversation share need no grouping.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.tables import staged

#: A node with more children is looked up through a broadcast; at most one node in as many is that busy.
BUSY_CHILDREN = 10_000
SUMS = ("n_convs", "n_children", "n_leaves", "saved_bytes")


def _paths(turns: DataFrame) -> DataFrame:
    """Each conversation's turns, hashed, as one array; ``upto`` is the running total of text bytes."""
    said = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    hashed = said.select("conv_id", "turn", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "role", "text").alias("b"),
                         F.octet_length("text").cast("long").alias("size"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = hashed.select("conv_id", F.struct(F.row_number().over(order).alias("place"), "a", "b", F.sum("size").over(running).alias("upto")).alias("t"))
    return placed.groupBy("conv_id").agg(F.transform(F.array_sort(F.collect_list("t")), lambda t: t.dropFields("place")).alias("path"))


def _upto(depth: Column) -> Column:
    """Text bytes of the first ``depth`` turns of ``path``."""
    return F.coalesce(F.get("path", (depth - 1).cast("int"))["upto"], F.lit(0))


def _key(*parts: Column) -> Column:
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))


def _first_turns(depth: int) -> Column:
    return F.slice("path", 1, max(depth, 0))


def _shared_depth(whole: DataFrame) -> int:
    """The greatest depth at which two different conversations agree."""
    low, high = 0, whole.agg(F.coalesce(F.max("depth"), F.lit(0))).first()[0]
    while low < high:
        middle = (low + high + 1) // 2
        alike = whole.where(F.col("depth") >= middle).groupBy(_key(_first_turns(middle)).alias("node")).count().where("count > 1")
        low, high = (low, middle - 1) if alike.isEmpty() else (middle, high)
    return low


def _levels(whole: DataFrame, shared: int) -> list[DataFrame]:
    """The nodes of each depth from ``shared`` up to the root."""
    saved = (F.col("n_convs") - 1) * (_upto(F.col("depth")) - _upto(F.lit(shared)))
    left = whole.where(F.col("depth") > shared).select(
        _first_turns(shared).alias("path"), "conv_id", "n_convs", F.lit(1).alias("n_children"), F.lit(1).alias("n_leaves"), saved.alias("saved_bytes"))
    levels = []
    for depth in range(shared, -1, -1):
        ended = whole.where(F.col("depth") == depth).select("path", "conv_id", "n_convs", *[F.lit(0).alias(c) for c in SUMS[1:]])
        nodes = left.unionByName(ended).groupBy("path").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in SUMS])
        own = (F.col("n_convs") - 1) * (_upto(F.lit(depth)) - _upto(F.lit(depth - 1)))
        nodes = staged(nodes.withColumn("n_leaves", F.greatest("n_leaves", F.lit(1))).withColumn("saved_bytes", F.col("saved_bytes") + own), "level")
        levels.append(nodes.select(F.lit(depth).alias("depth"), _key(F.col("path")).alias("node"),
                                   _key(_first_turns(depth - 1)).alias("above"), "conv_id", *SUMS))
        left = nodes.select(_first_turns(depth - 1).alias("path"), "conv_id", "n_convs", F.lit(1).alias("n_children"), "n_leaves", "saved_bytes")
    return levels


def prefix_tree(turns: DataFrame, members: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and the conversations that end at each: ``(node, conv_id)``.

    ``turns`` has ``conv_id, turn, role, text``; ``members`` may name conversations without
    turns.  Every distinct sequence of first turns (role and text) is a node, from the root
    without any.  A node has its ``depth``, the smallest ``conv_id`` below it and that of the
    node above (null for the root), the number of conversations that begin with it, of
    children and of childless nodes below, and ``saved_bytes``: how many bytes of text needn't
    be stored or encoded again because conversations share its turns or those below.

    Turns are ordered by number, nulls first, and ties by content; repeated rows are turns of
    their own.  Null roles and texts count as empty, rows without ``conv_id`` are left out, other
    columns ignored.  Without conversations there are no nodes.  A conversation's turns must
    fit in memory at some 30 bytes each, and each shared depth takes a shuffle.
    """
    paths = _paths(turns)
    if members is not None:
        named = members.where("conv_id IS NOT NULL").select("conv_id").distinct()
        paths = paths.join(named, "conv_id", "full").withColumn(
            "path", F.coalesce("path", F.array().cast(paths.schema["path"].dataType)))
    paths = staged(paths, "paths")
    whole = staged(paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
                   .withColumn("depth", F.size("path")), "whole")
    shared = _shared_depth(whole)
    levels = _levels(whole, shared)
    inner = levels[0]
    for level in levels[1:]:
        inner = inner.unionByName(level)

    at = F.col("at")
    ends = whole.where(F.col("depth") > shared).select("*", F.explode(F.sequence(F.lit(shared + 1), "depth")).alias("at")).select(
        at.alias("depth"), F.when(at == F.col("depth"), _key(F.col("path"))).otherwise(_key(F.col("conv_id"), at)).alias("node"),
        _key(_first_turns(shared)).alias("above"), "conv_id", "n_convs", (at < F.col("depth")).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * (_upto(F.col("depth")) - _upto(at - 1))).alias("saved_bytes"))
    named = _with_parents(inner.where("depth > 0").unionByName(ends.where(F.col("depth") == shared + 1)), inner)
    nodes = named.unionByName(inner.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))).unionByName(
        ends.where(F.col("depth") > shared + 1).withColumn("parent_conv_id", F.col("conv_id"))).drop("above")
    return nodes, paths.select(_key(F.col("path")).alias("node"), "conv_id")


def _with_parents(nodes: DataFrame, inner: DataFrame) -> DataFrame:
    parents = inner.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("siblings"))
    busy = F.broadcast(parents.where(F.col("siblings") > BUSY_CHILDREN))
    rest = nodes.join(busy, "above", "left_anti").join(parents.where(F.col("siblings") <= BUSY_CHILDREN), "above")
    return nodes.join(busy, "above").unionByName(rest).drop("siblings")


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of each node's conversations: ``(node, digest)``.

    Ids are joined in pieces of up to 4,096, and the pieces hashed one after the other, so
    that a node where very many conversations end needs no memory for their list.
    """
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    pieces = ends.groupBy("node.a", "node.b", F.shiftright("conv_id", 12).alias("piece")).agg(F.array_join(ids, ",").alias("ids"))
    return pieces.repartition("a", "b").sortWithinPartitions("a", "b", "piece").select("a", "b", "ids").mapInArrow(
        _digests, "a long, b long, digest string").select(F.struct("a", "b").alias("node"), "digest")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, running = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key == node:
                running.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, running.hexdigest()))
            node, running = key, hashlib.sha256(ids.encode())
        if done:
            yield _rows(done)
    if node:
        yield _rows([(*node, running.hexdigest())])


def _rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, digest = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digest)], ["a", "b", "digest"])
