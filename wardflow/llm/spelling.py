"""Grouping spelling variants: words of a corpus that differ by one inserted, deleted or replaced character.

Two words are one edit apart if their common prefix and suffix together reach the
longer one's length minus one.  Words that agree before and after a range of places lie
in one tile; there, blocks of words are compared as padded matrices of code points.
Where too many words share a tile, the range is halved until few do, so that no word
meets all others and no common beginning or ending fills one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.tables import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Most words in a tile, and how many words and code points one matrix holds.
TILE_WORDS, BLOCK_WORDS, BLOCK_CHARS = 1024, 128, 1 << 20
TASK_ROWS = 100_000


def lower_ascii(word: Column) -> Column:
    """The word with only A-Z in lower case."""
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(
        F.translate(word, UPPER, LOWER))


def words_of(docs: DataFrame) -> DataFrame:
    """One row ``(doc_id, word)`` per run of Latin letters, A-Z in lower case; null and empty texts have none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit("[A-Za-zÀ-ÿ]+"), F.lit(0))).alias("word"))
    return runs.withColumn("word", lower_ascii(F.col("word")))


def near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs ``(word, near, near_n)``, in both directions, from rows sorted by tile."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows])
        tiles = rows["tile"].to_numpy()
        whole = int(np.searchsorted(tiles, tiles[-1])) if len(tiles) else 0  # the last tile may go on
        if whole:
            yield from _tiled_pairs(rows.slice(0, whole))
        rest = rows.slice(whole)
    if rest is not None and len(rest):
        yield from _tiled_pairs(rest)


def _tiled_pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    rows = rows.combine_chunks()
    tiles = rows["tile"].to_numpy()
    ends = np.searchsorted(tiles, tiles, side="right")
    words = rows["word"].to_pylist()
    size, lo, hi = (rows[c].to_numpy() for c in ("size", "lo", "hi"))
    step = max(1, min(BLOCK_WORDS, BLOCK_CHARS // max(map(len, words))))
    for a in range(0, len(rows), step):
        a_end = min(a + step, len(rows))
        block = _code_points(words[a:a_end])
        for b in range(a, int(ends[a_end - 1]), step):
            b_end = min(b + step, len(rows))
            longer, prefix, near = _one_edit(block, block if b == a else _code_points(words[b:b_end]))
            near &= (tiles[a:a_end, None] == tiles[None, b:b_end]) & (longer == size[a:a_end, None])
            # every pair counts in the one tile whose range holds the place of its edit
            near &= (prefix >= lo[a:a_end, None]) & (prefix < hi[a:a_end, None])
            left, right = np.nonzero(np.triu(near, 1) if a == b else near)
            if len(left):
                left, right = np.append(left + a, right + b), np.append(right + b, left + a)
                yield from pa.table({"word": rows["word"].take(left), "near": rows["word"].take(right),
                                     "near_n": rows["n"].take(right)}).to_batches()


def _code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lengths of the words, their code points (a padded column per word), and those of the words read backwards."""
    sizes = np.array([len(w) for w in words])
    rows = [np.array(side, f"<U{sizes.max()}").view(np.uint32).reshape(len(words), -1).T
            for side in (words, [w[::-1] for w in words])]
    small = np.uint8 if rows[0].max() < 256 else np.uint32
    return sizes, rows[0].astype(small, "C"), rows[1].astype(small, "C")


def _one_edit(left: tuple, right: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The longer length and common prefix of every left with every right word, and whether they are one edit apart."""
    longer = np.maximum(left[0][:, None], right[0][None, :])
    close = np.abs(left[0][:, None] - right[0][None, :]) <= 1
    prefix, suffix = _agreement(left[1], right[1]), _agreement(left[2], right[2])
    return longer, prefix, close & (prefix < longer) & (prefix.astype(np.int32) + suffix >= longer - 1)


def _agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading code points every word of ``a`` shares with every word of ``b``, up to the padding."""
    shared = np.zeros((a.shape[1], b.shape[1]), np.uint8 if len(a) < 256 else np.int32)
    alike = np.ones(shared.shape, bool)
    for left, right in zip(a, b, strict=False):
        alike &= left[:, None] == right[None, :]
        alike &= (left != 0)[:, None]
        if not alike.any():
            break
        shared += alike
    return shared


def _tile() -> Column:
    """Words with one value agree outside places ``lo`` to ``hi`` of the longer word of a pair, of ``size``."""
    after = F.col("size") - F.col("hi")
    return F.xxhash64("size", "lo", "hi", F.substring("word", F.lit(1), F.col("lo")),
                      F.substring("word", F.char_length("word") - after + 1, after))


def near_pairs(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for every ordered pair of different ``(word, n)`` that are one edit apart."""
    sized = words.select("word", "n", F.explode(F.array(F.char_length("word"), F.char_length("word") + 1)).alias("size"))
    half = F.ceil(F.col("size") / 2).cast("int")
    ranges = F.array(F.struct(F.lit(0).alias("lo"), half.alias("hi")), F.struct(half.alias("lo"), F.col("size").alias("hi")))
    left = sized.select("*", F.explode(ranges).alias("r")).select("word", "n", "size", "r.*").where("lo < hi")
    tiles = None
    while True:
        left = staged(left.withColumn("tile", _tile()), "tiles")
        # a range of one place is never split: its words differ in that character alone
        full = staged(left.where("hi - lo > 1").groupBy("tile").count().where(F.col("count") > TILE_WORDS).select("tile"), "full-tiles")
        split = not full.isEmpty()
        ready = left.join(full, "tile", "left_anti") if split else left
        tiles = ready if tiles is None else tiles.unionByName(ready)
        if not split:
            break
        middle = F.floor((F.col("lo") + F.col("hi")) / 2).cast("int")
        halves = F.array(F.struct("lo", middle.alias("hi")), F.struct(middle.alias("lo"), "hi"))
        left = left.join(full, "tile", "left_semi").select("word", "n", "size", F.explode(halves).alias("r")).select(
            "word", "n", "size", "r.*").where("lo < hi")
    tasks = tiles.count() // TASK_ROWS + 1
    return tiles.repartition(tasks, "tile").sortWithinPartitions("tile").mapInArrow(
        near_words, "word string, near string, near_n long")


def spelling_variants(words: DataFrame, least_chars: int = 5, least_count: int = 3, dominance: int = 2) -> DataFrame:
    """One row per distinct word: ``word, form, root, n, n_near, form_n``.

    ``words`` has a column ``word`` with one row per occurrence; those of fewer than
    ``least_chars`` characters or ``least_count`` occurrences are left out, nulls too.
    A word's ``form`` is the most frequent word one edit away (ties: the smallest by
    code point) if it occurs at least ``dominance`` times as often, else null.  ``root``
    follows forms to the last; a word without a form is its own.  An empty table gives
    an empty one; other columns are ignored.
    """
    known = staged(words.where(F.char_length("word") >= least_chars).groupBy("word").agg(F.count("*").alias("n"))
                   .where(F.col("n") >= least_count), "words")
    near = near_pairs(known).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best"))
    form_n = -F.col("best.order")
    usual = form_n >= dominance * F.col("n")
    found = staged(known.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.form")).alias("form"),
        F.when(usual, form_n).alias("form_n")), "forms")
    return found.join(_last_forms(found), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _last_forms(found: DataFrame) -> DataFrame:
    """``(word, root)`` for words with a form.  Each round doubles the steps that are followed."""
    steps = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = staged(steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                F.col("further").isNotNull().alias("moved")), "roots")
        if steps.where("moved").isEmpty():
            return steps.drop("moved")
        steps = steps.drop("moved")
