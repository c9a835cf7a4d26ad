"""Removing long repeated passages, byte for byte, by induced suffix sorting.

Of all suffixes only a sample is sorted: each ``LENGTH``-byte string is represented
by its anchor, the ``ANCHOR``-byte string in it with the smallest hash, so equal
strings have equal anchors at equal distance and meet in one shard.  There the
suffixes that start at anchors are sorted with the lengths of their common
prefixes, and so are the bytes before them, read backwards.  Strings that start ``r``
bytes before an anchor are then equal if both orders put them in one class, which
gives every other suffix its place without sorting it.

Anchors are counted first, and bytes are shuffled only around those that repeat.
Spark's shuffle files are the external memory: a task holds one batch of anchors.
An anchor in very many different surroundings would outgrow a task, so each
string around it is hashed and counted by itself instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.decontamination import PROBES, filter_places, seed_filter
from wardflow.llm.tables import staged
from wardflow.llm.words import BYTE_CODES, slices

LENGTH, ANCHOR = 400, 200
REACH = LENGTH - ANCHOR
PIECE = 1 << 20
BATCH_ROWS = 30_000
#: Anchors with more different surroundings than this are not sorted in one task.
CROWDED = 3_000
BASE = 0x2545F4914F6CDD1D


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2^64."""
    ahead, back = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    ahead[0] = back[0] = 1
    return np.cumprod(ahead, dtype=np.uint64), np.cumprod(back, dtype=np.uint64)


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of all strings in pieces that end at ``ends``: hash, place, first and last string start."""
    none = np.empty(0, np.int64)
    if len(data) < LENGTH:
        return none.view(np.uint64), none, none, none
    ahead, back = powers(len(data))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_CODES[data] * ahead, dtype=np.uint64)])
    grams = (sums[ANCHOR:] - sums[:-ANCHOR]) * back[:len(data) - ANCHOR + 1]
    grams ^= grams >> np.uint64(32)
    grams *= PROBES[1]
    bits = np.uint64(len(data).bit_length())
    order = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    width = REACH + 1
    padded = np.concatenate([order, np.full(-len(order) % width, ~np.uint64(0))]).reshape(-1, width)
    before = np.minimum.accumulate(padded, axis=1).ravel()
    after = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = np.arange(len(data) - LENGTH + 1)
    starts = starts[ends[np.searchsorted(ends, starts, side="right")] >= starts + LENGTH]
    if not len(starts):
        return none.view(np.uint64), none, none, none
    at = (np.minimum(after[starts], before[starts + REACH]) & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)))
    last = np.append(first[1:], len(at)) - 1
    return grams[at[first]], at[first], starts[first], starts[last]


def pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts, long ones in overlapping pieces: data, ends, row and offset in the text."""
    parts, rows, offsets = [], [], []
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        for at in range(0, max(0, len(text or b"") - LENGTH + 1), PIECE):
            parts.append(text[at:at + PIECE + LENGTH - 1])
            rows.append(row)
            offsets.append(at)
    ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
    return np.frombuffer(b"".join(parts), np.uint8), ends, np.array(rows, np.int64), np.array(offsets, np.int64)


def anchor_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in slices(batch["text"]):
            data, ends, _, _ = pieces(texts)
            yield pa.RecordBatch.from_pydict({"seed": anchors(data, ends)[0].view(np.int64)})


def anchored_strings(docs: DataFrame, known) -> DataFrame:
    """For anchors that may be in the filter ``known``: where they are, and the bytes of all their strings."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, table = known.value
        for batch in batches:
            for row, texts in slices(batch["text"]):
                data, ends, rows, offsets = pieces(texts)
                grams, at, first, last = anchors(data, ends)
                places = filter_places(grams, bits)
                kept = np.flatnonzero((table[places >> 6] >> (places & 63).astype(np.uint64) & np.uint64(1)).all(axis=0))
                grams, at, first, last = grams[kept], at[kept], first[kept], last[kept]
                piece = np.searchsorted(ends, at, side="right")
                source, raw = pa.array(row + rows[piece] if len(kept) else kept), data.tobytes()
                start = np.append(0, ends)[piece]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].take(source), "text_hash": batch["text_hash"].take(source),
                    "at": (at - start + offsets[piece] if len(kept) else kept), "anchor": grams.view(np.int64),
                    "before": (at - first).astype(np.int32),
                    "bytes": pa.array([raw[a:b + LENGTH] for a, b in zip(first.tolist(), last.tolist(), strict=True)], pa.binary())})

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        cut, "doc_id long, text_hash long, at long, anchor long, before int, bytes binary")


def common_prefixes(rows: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of byte strings, and each one's common prefix with the one before it."""
    table = np.frombuffer(b"".join(r.ljust(width, b"\0") for r in rows), np.uint8).reshape(-1, width)
    order = np.argsort(table.view(f"S{width}").ravel(), kind="stable")
    shared = np.zeros(len(rows), np.int64)
    for i in range(1, len(rows), 4096):
        differ = table[order[i:i + 4096]] != table[order[i - 1:i + 4095][:len(order[i:i + 4096])]]
        shared[i:i + 4096] = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return order, shared


def repeated_reach(anchor: np.ndarray, before: np.ndarray, strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the least and greatest distance before its anchor at which a string starts that another row has too."""
    keys = [a.tobytes() for a in anchor.astype(">i8")]
    right, right_shared = common_prefixes([k + s[b:] for k, s, b in zip(keys, strings, before, strict=True)], 8 + LENGTH)
    left, left_shared = common_prefixes([k + s[:b][::-1] for k, s, b in zip(keys, strings, before, strict=True)], 8 + REACH)
    nearest = before + LENGTH - np.array([len(s) for s in strings])
    low, high = np.full(len(strings), LENGTH), np.full(len(strings), -1)
    right_class, left_class = np.empty(len(strings), np.int64), np.empty(len(strings), np.int64)
    for r in range(REACH + 1):
        own = np.flatnonzero((nearest <= r) & (r <= before))
        if len(own) < 2:
            continue
        right_class[right] = np.cumsum(right_shared < 8 + LENGTH - r)
        left_class[left] = np.cumsum(left_shared < 8 + r)
        both = right_class[own] * (len(strings) + 1) + left_class[own]
        order = np.argsort(both, kind="stable")
        same = both[order[1:]] == both[order[:-1]]
        again = own[order[np.append(same, False) | np.append(False, same)]]
        low[again] = np.minimum(low[again], r)
        high[again] = r
    return low, high


def crowded_reach(found: DataFrame) -> DataFrame:
    """What ``repeated_reach`` finds, by counting the hash of every string: ``anchor``, ``string``, ``low`` and ``high``.

    Rows are dealt by whole strings, so the number of an anchor's surroundings doesn't matter.
    """
    distinct = found.groupBy("anchor", "string", "before", "bytes").agg(F.count("*").alias("copies"))
    nearest = F.col("before") + LENGTH - F.length("bytes")
    each = distinct.select("anchor", "string", "before", "bytes", "copies", F.explode(F.sequence(nearest, "before")).alias("r"))
    hashed = each.select("anchor", "string", "copies", "r", F.xxhash64(
        F.substring(F.col("bytes"), F.col("before") - F.col("r") + 1, F.lit(LENGTH))).alias("hash"))
    again = hashed.groupBy("anchor", "r", "hash").agg(F.sum("copies").alias("n")).where("n > 1").drop("n")
    return hashed.join(again, ["anchor", "r", "hash"], "left_semi").groupBy("anchor", "string").agg(
        F.min("r").cast("long").alias("low"), F.max("r").cast("long").alias("high"))


def by_crowding(found: DataFrame) -> tuple[DataFrame, DataFrame | None, int]:
    """Strings of anchors that fit a task, those of crowded anchors if there are any, and batches for the first."""
    sizes = staged(found.select("anchor", "string").distinct().groupBy("anchor").count(), "anchor-sizes")
    crowded = F.broadcast(sizes.where(F.col("count") > CROWDED).select("anchor"))
    rows = sizes.where(F.col("count") <= CROWDED).agg(F.sum("count")).first()[0] or 0
    batches = max(1, rows // BATCH_ROWS)
    if crowded.isEmpty():
        return found, None, batches
    return found.join(crowded, "anchor", "left_anti"), found.join(crowded, "anchor", "left_semi"), batches


def repeated_spans(docs: DataFrame) -> DataFrame:
    """One row per document with repeats: ``doc_id``, ``text_hash`` and ``spans``, unmerged (start, end) pairs."""
    seeds = docs.select("text").mapInArrow(anchor_hashes, "seed long")
    repeated = staged(seeds.groupBy("seed").count().where("count > 1").select("seed"), "anchors")
    known = docs.sparkSession.sparkContext.broadcast(seed_filter(repeated))
    found = staged(anchored_strings(docs, known).withColumn("string", F.xxhash64("before", "bytes")), "strings")
    fitting, crowded, batches = by_crowding(found)
    distinct = fitting.groupBy("anchor", "string", "before", "bytes").agg(F.count("*").alias("copies"))

    def search(table: pa.Table) -> pa.Table:
        before, copies = table["before"].to_numpy().astype(np.int64), table["copies"].to_numpy()
        strings = table["bytes"].to_pylist()
        low, high = repeated_reach(table["anchor"].to_numpy(), before, strings)
        whole = copies > 1
        low = np.where(whole, before + LENGTH - np.array([len(s) for s in strings]), low)
        high = np.where(whole, before, high)
        kept = high >= 0
        return pa.table({"anchor": table["anchor"].filter(kept), "string": table["string"].filter(kept), "low": low[kept], "high": high[kept]})

    reach = distinct.withColumn("batch", F.pmod(F.xxhash64("anchor"), F.lit(batches))).groupBy("batch").applyInArrow(
        search, "anchor long, string long, low long, high long")
    if crowded is not None:
        reach = reach.unionByName(crowded_reach(crowded))
    span = F.struct((F.col("at") - F.col("high")).alias("start"), (F.col("at") - F.col("low") + LENGTH).alias("end"))
    return (found.drop("bytes", "before").join(reach, ["anchor", "string"]).groupBy("doc_id", "text_hash")
            .agg(F.collect_list(span).alias("spans")))


def merged(spans) -> list[tuple[int, int]]:
    """Maximal runs that the (start, end) pairs cover."""
    runs: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans) if spans is not None else ():
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return [(a, b) for a, b in runs]


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that stay.

    Every byte goes that is covered by a 400-byte string which also starts elsewhere, in any
    document or the same one.  All copies go, the first too.  Null texts count as empty; texts
    under 400 bytes stay whole; repeated rows are copies of each other.
    """
    own = docs.select("doc_id", "text")
    spans = repeated_spans(own.where("text IS NOT NULL")).withColumnsRenamed({"doc_id": "d", "text_hash": "h"})

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, pairs in zip(texts, found, strict=True):
            data, runs = (text or "").encode("utf-8"), merged(pairs)
            edges = [0, *(x for run in runs for x in run), len(data)]
            rows.append((len(data), sum(b - a for a, b in runs), len(runs),
                         b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    joined = own.join(spans, F.col("doc_id").eqNullSafe(F.col("d")) & (F.xxhash64("text") == F.col("h")), "left")
    return joined.select("doc_id", cut("text", "spans").alias("c")).select("doc_id", "c.*")
