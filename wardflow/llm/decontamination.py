"""Benchmark decontamination with spaced seeds.

Every window of ``WINDOW`` words is hashed under fixed masks, each of which
ignores some of its positions.  The positions form four interleaved groups and a
mask keeps two of them, so a window that differs from a benchmark's in up to two
words still agrees with it under at least one mask: two words spoil at most two
groups.  Equal hashes are joined, then the two windows are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.tables import staged
from wardflow.llm.words import slices, word_hashes

WINDOW = 13
SUBSTITUTIONS = 2
GROUPS = 4
MASKS = tuple(combinations(range(GROUPS), GROUPS - SUBSTITUTIONS))
PLACE_FACTORS = np.random.default_rng(13).integers(1, 1 << 63, WINDOW, np.uint64) | np.uint64(1)
#: The filter of benchmark seeds has at most 2^27 bits (16 MB), however large the benchmarks are.
MAX_FILTER_BITS = 27
PROBES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
SCHEMA = "row long, text_hash long, start int, seed long, words array<int>"


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word and seeds (one per mask) of every window, and all word hashes with them."""
    words, row = word_hashes(texts)
    n = len(words) - WINDOW + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty((len(MASKS), 0), np.uint64), words
    at = np.flatnonzero(row[:n] == row[WINDOW - 1:])
    parts = np.zeros((GROUPS, n), np.uint64)
    for i, factor in enumerate(PLACE_FACTORS):
        parts[i % GROUPS] += words[i:i + n] * factor
    seeds = np.stack([sum(parts[g] for g in mask) + np.uint64(k) for k, mask in enumerate(MASKS)])[:, at]
    seeds ^= seeds >> np.uint64(31)
    return row[at], at, seeds * PROBES[0], words


def filter_places(seeds: np.ndarray, bits: int) -> np.ndarray:
    """The places of each seed in a filter of 2^``bits`` bits, one per probe."""
    return (seeds * PROBES[:, None] >> np.uint64(64 - bits)).astype(np.int64)


def seed_filter(seeds: DataFrame) -> tuple[int, np.ndarray]:
    """Bloom filter of a column of seeds: its size as a power of two, and its 64-bit words."""
    bits = min(MAX_FILTER_BITS, max(16, (seeds.count() * 128).bit_length()))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.unique(filter_places(batch["seed"].to_numpy().view(np.uint64), bits))
            yield pa.RecordBatch.from_pydict({"word": at >> 6, "bit": (at & 63).astype(np.int32)})

    words = (seeds.select("seed").mapInArrow(places, "word long, bit int").groupBy("word")
             .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("value")).toArrow())
    table = np.zeros(1 << (bits - 6), np.int64)
    table[words["word"].to_numpy()] = words["value"].to_numpy()
    return bits, table.view(np.uint64)


def seeded_windows(rows: DataFrame, known=None) -> DataFrame:
    """Windows of ``text`` by seed, for ``row`` ids; only those that may be in the filter ``known``."""

    def seeded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, table = known.value if known else (0, None)
        for batch in batches:
            for first, texts in slices(batch["text"]):
                row, at, seeds, words = windows(texts)
                hit, found = np.tile(np.arange(len(at)), len(MASKS)), seeds.ravel()
                for probe in range(len(PROBES) if known else 0):
                    place = (found * PROBES[probe] >> np.uint64(64 - bits)).astype(np.int64)
                    kept = table[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1) > 0
                    hit, found = hit[kept], found[kept]
                start = at[hit]
                own = (words[start[:, None] + np.arange(WINDOW)] & np.uint64(0xFFFFFFFF)).astype(np.uint32)
                first_word = np.searchsorted(row, row[hit])
                source = pa.array(first + row[hit])
                yield pa.RecordBatch.from_pydict({
                    "row": batch["row"].take(source), "text_hash": batch["text_hash"].take(source),
                    "start": (start - at[first_word]).astype(np.int32),
                    "seed": found.view(np.int64),
                    "words": pa.ListArray.from_arrays(np.arange(len(hit) + 1, dtype=np.int32) * WINDOW,
                                                      own.view(np.int32).ravel())})

    return rows.select(F.col("row").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        seeded, SCHEMA)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per passage of 13 words or more that a document shares with a benchmark item.

    Columns: ``doc_id``, ``text_hash``, ``item_id``, ``first_word``, ``end_word`` (the span in
    the document, in words) and ``substitutions`` (the fewest in one of its windows).  Up to
    two of 13 words may differ; case and punctuation don't count.  A passage that stands in
    several items gives a row for each.  Texts under 13 words, null and empty ones match nothing;
    repeated documents are reported once.  Empty tables give an empty one, and other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").alias("row"), "text").where("text IS NOT NULL")
    windows_of_items = staged(seeded_windows(items).select("row", "seed", "words").distinct(), "windows")
    seeds = staged(windows_of_items.select("seed", "words").distinct(), "seeds")
    known = docs.sparkSession.sparkContext.broadcast(seed_filter(seeds))
    keyed = docs.select(F.col("doc_id").alias("row"), "text").where("text IS NOT NULL")
    hits = seeded_windows(keyed, known)
    differing = F.size(F.filter(F.zip_with("words", "item_words", lambda a, b: a != b), lambda x: x))
    # items are looked up only once the hits are down to one row per place and window of words
    alike = (hits.join(seeds.withColumnRenamed("words", "item_words"), "seed")
             .select(F.col("row").alias("doc_id"), "text_hash", "start", F.col("item_words").alias("words"), differing.alias("substitutions"))
             .where(F.col("substitutions") <= SUBSTITUTIONS).distinct())
    holders = windows_of_items.select(F.col("row").alias("item_id"), "words").distinct()
    found = alike.join(holders, "words").groupBy("doc_id", "text_hash", "item_id", "start").agg(F.min("substitutions").alias("substitutions"))
    in_text = Window.partitionBy("doc_id", "text_hash", "item_id").orderBy("start")
    opens = F.coalesce((F.col("start") > F.lag("start").over(in_text) + WINDOW).cast("int"), F.lit(1))
    return (found.withColumn("opens", opens).withColumn("passage", F.sum("opens").over(in_text))
            .groupBy("doc_id", "text_hash", "item_id", "passage")
            .agg(F.min("start").alias("first_word"), (F.max("start") + WINDOW).alias("end_word"),
                 F.min("substitutions").alias("substitutions")).drop("passage"))
