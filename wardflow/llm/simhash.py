"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

Documents whose 64-bit fingerprints differ in few bits are linked, and the
links' connected components are the groups of near-duplicates.

Over all 64 bits, the distance of unrelated fingerprints to any vantage point
is 32 give or take 4, so a triangle bound at radius 4 prunes next to nothing.
Fingerprints are therefore dealt to shards by their distance within a band of
bits: if two of them differ in at most ``radius`` bits, they have distance
zero in at least one of ``radius + 1`` bands.  Every fingerprint goes to one
shard per band, so close pairs that fall apart in one band meet in another and
the search is exact.  Shards that hold too many fingerprints are dealt again by
bands of their remaining bits, and a vantage-point tree searches each shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.components import connected_components
from wardflow.llm.tables import staged

SHARD_ROWS = 8192
BATCH_ROWS = 40_000
LEAF = 48


def fingerprint(text: str | None, shingle_words: int) -> int:
    """A bit is 1 if it is set in over half the XXH64 hashes of the text's word shingles."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    k = min(shingle_words, len(words))
    n = len(words) - k + 1
    set_bits = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 15):  # blocks, for texts of any length
        block = words[start:start + (1 << 15) + k - 1]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42)
                           for s in zip(*(block[i:] for i in range(k)), strict=False)], np.uint64)
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                                  bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(set_bits * 2 > n, bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprints(text, shingle_words: int):
    """Column with the fingerprint of a text column, as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def hook(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union-find on arrays: joins the sets of ``a[i]`` and ``b[i]``; ``roots`` stays flat."""
    while True:
        ra, rb = roots[a], roots[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(roots, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(roots, up := roots[roots]):
            roots[:] = up


def link_close(prints: np.ndarray, shards: list[np.ndarray], radius: int) -> np.ndarray:
    """For each fingerprint, the index of its set's root after linking all close pairs in a shard.

    ``shards`` holds index arrays.  A vantage-point tree halves each one by
    distance to a vantage point; the outer half's rim, within ``radius`` of the
    boundary, is searched with the inner half as well.
    """
    roots = np.arange(len(prints))
    leaves, todo = [], list(shards)
    while todo:
        ids = todo.pop()
        if len(ids) <= LEAF:
            leaves.append(ids)
            continue
        away = np.bitwise_count(prints[ids] ^ prints[ids[0]])
        near = ids[away <= radius]
        hook(roots, near, np.full(len(near), ids[0]))
        middle = np.median(away)
        inner, outer = ids[away <= middle + radius], ids[away > middle]
        if max(len(inner), len(outer)) < 0.9 * len(ids):
            todo += [inner, outer]
            continue
        for start in range(0, len(ids), 64):  # no bound separates these: compare them in blocks
            rows = ids[start:start + 64]
            rest = ids[start:]
            close = np.bitwise_count(prints[rows][:, None] ^ prints[rest]) <= radius
            i, j = np.nonzero(close & (roots[rows][:, None] != roots[rest]))
            hook(roots, rows[i], rest[j])
    if leaves:
        ids = np.concatenate(leaves)
        leaf = np.repeat(np.arange(len(leaves)), [len(x) for x in leaves])
        for step in range(1, max(len(x) for x in leaves)):
            same = leaf[step:] == leaf[:-step]
            a, b = ids[step:][same], ids[:-step][same]
            close = np.bitwise_count(prints[a] ^ prints[b]) <= radius
            hook(roots, a[close], b[close])
    return roots


def bands(mask: int, count: int) -> list[int]:
    """``mask``'s set bits in ``count`` masks of near-equal size."""
    bits = [i for i in range(64) if mask >> i & 1]
    return [sum(1 << int(b) for b in part) for part in np.array_split(bits, count)]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def close_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``radius`` bits of each other.

    ``prints`` has distinct longs, ``fingerprint``.  Each batch of shards returns
    a spanning forest, never the pairs.
    """
    free = {0: (1 << 64) - 1}  # path of bands -> bits that its shards leave open
    rows = prints.select("fingerprint", F.lit(0).alias("path"), F.lit(0).cast("long").alias("fixed"))
    dealt = None
    for level in range(3):
        masks = {p: bands(m, radius + 1) for p, m in free.items()}
        below = {p: [p * (radius + 1) + i + 1 for i in range(radius + 1)] for p in masks}
        options = F.create_map(*[x for p, ms in masks.items() for x in (
            F.lit(p), F.array(*[F.struct(F.lit(q).alias("path"), F.lit(signed(~free[p] & (1 << 64) - 1 | m)).alias("mask"))
                                for q, m in zip(below[p], ms, strict=True)]))])
        free = {q: free[p] & ~m for p, ms in masks.items() for q, m in zip(below[p], ms, strict=True)}
        rows = rows.select("fingerprint", F.explode(options[F.col("path")]).alias("o")).select(
            "fingerprint", "o.path", F.col("fingerprint").bitwiseAND(F.col("o.mask")).alias("fixed"))
        if level < 2:
            large = rows.groupBy("path", "fixed").count().where(F.col("count") > SHARD_ROWS).drop("count")
            large = staged(large, "shards")
            fits = rows.join(large, ["path", "fixed"], "left_anti")
            rows = rows.join(large, ["path", "fixed"], "left_semi")
        else:
            fits = rows
        dealt = fits if dealt is None else dealt.unionByName(fits)
    batches = max(1, prints.count() * (radius + 1) // BATCH_ROWS)

    def search(table: pa.Table) -> pa.Table:
        path, fixed, own = (table[c].to_numpy() for c in ("path", "fixed", "fingerprint"))
        order = np.lexsort((fixed, path))
        path, fixed = path[order], fixed[order]
        found, at = np.unique(own[order], return_inverse=True)
        starts = np.flatnonzero((path[1:] != path[:-1]) | (fixed[1:] != fixed[:-1])) + 1
        roots = link_close(found.view(np.uint64), np.split(at, starts), radius)
        linked = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table({"a": found[linked], "b": found[roots[linked]]})

    return (dealt.withColumn("batch", F.pmod(F.xxhash64("path", "fixed"), F.lit(batches)))
            .groupBy("batch").applyInArrow(search, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``fingerprint``, ``root``, ``component_id``.

    ``root`` is the smallest fingerprint that links reach and tells groups apart, also where
    ids are null or repeat; ``component_id`` is the smallest ``doc_id`` of the group.  Only bytes A-Z
    are lower-cased; words are separated by ASCII white space.  Null, empty and
    blank texts have fingerprint zero and are linked like any other.  Repeated
    rows each give a row.  Null ids never name a component unless it has no other.
    """
    own = staged(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                             fingerprints(F.col("text"), shingle_words).alias("fingerprint")), "prints")
    classes = own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    trees = connected_components(close_links(classes.select("fingerprint"), radius))
    rooted = classes.join(trees, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first_id")
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return own.join(rooted.join(named, "root"), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "root", "component_id")
