"""Removing repeated lines across documents, near copies included, with MinHash.

Lines are compared by the set of their character shingles.  Only shingles that start a
word or a part of a URL enter the signature, and all in scripts without blanks, which keeps
it to a few rows per line; the check of a candidate pair takes all shingles.  Signatures are built while documents are
scanned, with copies of a line combined before the shuffle, and no text is
shuffled but that of candidates.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.components import connected_components
from wardflow.llm.tables import staged

#: Minima per line, and the three that make up each band, before the one that sorts it: a line pair that
#: shares two thirds of its signature shingles meets in one of the bands with probability 0.99.
MINIMA, BANDS, BAND_ROWS = 24, 14, 3
SHINGLE_CHARS = 5
#: Nine characters after a blank or separator, or five from any character beyond Latin, Greek and Cyrillic.
#: The letters taken after it can't start another, which spares a look at each.
SIGNATURE_SHINGLE = r"(?s)(?=((?<![^\s/.:=?&#_-])\S.{8}|[^\x00-\u052F].{4}))(?:[a-z]+|.)"
#: Words of 64 bits in a line's sketch.
SKETCH_WORDS = 16
#: Members of a bucket that one task compares with the others.
BUCKET_PART = 1000
_RANDOM = np.random.default_rng(41)
FLIPS = _RANDOM.integers(0, 1 << 31, MINIMA).tolist()
BAND_MINIMA = [_RANDOM.choice(MINIMA, BAND_ROWS + 1, replace=False).tolist() for _ in range(BANDS)]


def plain(line: Column) -> Column:
    return F.lower(F.btrim(line, F.lit(" \t\r")))


def shingles(line: Column) -> Column:
    """Character shingles, repeats included; a shorter line is its own."""
    return F.when(F.length(line) < SHINGLE_CHARS, F.array(line)).otherwise(
        F.regexp_extract_all(line, F.lit(f"(?s)(?=({'.' * SHINGLE_CHARS}))."), F.lit(1)))


def neighbours(lines: DataFrame) -> DataFrame:
    """Every bucket's lines but its first: ``band``, ``id``, ``previous`` and ``first``.

    A bucket is sorted by a further minimum, which brings similar lines together.
    """
    starts = F.regexp_extract_all("line", F.lit(SIGNATURE_SHINGLE), F.lit(1))
    hashes = lines.select("id", F.explode(starts).alias("s")).select("id", F.shiftrightunsigned(F.xxhash64("s"), 33).alias("h"))
    minima = hashes.groupBy("id").agg(*[F.min(F.col("h").bitwiseXOR(F.lit(flip))).alias(f"m{i}") for i, flip in enumerate(FLIPS)])
    bands = minima.select("id", F.explode(F.array(*[
        F.struct(F.xxhash64(F.lit(b), *[f"m{i}" for i in picked]).alias("band"), F.col(f"m{further}").alias("further"))
        for b, (*picked, further) in enumerate(BAND_MINIMA)])).alias("b")).select("id", "b.*")
    bucket = Window.partitionBy("band").orderBy("further", "id")
    return bands.select("band", "id", F.lag("id").over(bucket).alias("previous"),
                        F.first("id").over(bucket.rowsBetween(Window.unboundedPreceding, 0)).alias("first")).where("previous IS NOT NULL")


def sketches(texts: DataFrame) -> DataFrame:
    """Per line, ``sketch``: its number of different shingles, and their parity in each of ``64 * SKETCH_WORDS`` cells."""
    hashes = texts.select("id", F.explode(F.array_distinct(shingles(F.col("line")))).alias("s")).select("id", F.xxhash64("s").alias("h"))
    word, bit = F.col("h").bitwiseAND(F.lit(SKETCH_WORDS - 1)), F.expr("shiftleft(1L, cast(shiftrightunsigned(h, 58) as int))")
    return hashes.groupBy("id").agg(F.count("*").alias("n"), *[
        F.bit_xor((word == k).cast("long") * bit).alias(f"w{k}") for k in range(SKETCH_WORDS)]).select(
        "id", F.struct("n", *[f"w{k}" for k in range(SKETCH_WORDS)]).alias("sketch"))


def differing_bits(x: str, y: str) -> Column:
    return reduce(add, [F.bit_count(F.col(f"{x}.w{k}").bitwiseXOR(F.col(f"{y}.w{k}"))) for k in range(SKETCH_WORDS)])


def most_differing(x: str, y: str, least: float) -> Column:
    """The most shingles that only one of two similar lines can have."""
    return (1 - least) / (1 + least) * (F.col(f"{x}.n") + F.col(f"{y}.n")) + 1e-6


def similar_pairs(pairs: DataFrame, marks: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Those of the pairs ``(a, b)`` whose shingle sets have Jaccard ``least`` or more.

    Sketches that differ in too many bits rule a pair out.  Where they differ in so few that
    dissimilar lines do so with a chance below 1e-12, they settle it; the others are compared by shingles.
    """
    seen = pairs.join(marks.withColumnsRenamed({"id": "a", "sketch": "x"}), "a").join(marks.withColumnsRenamed({"id": "b", "sketch": "y"}), "b")
    judged = seen.select("a", "b", (F.col("x.n") + F.col("y.n")).alias("both"), differing_bits("x", "y").alias("bits"),
                         most_differing("x", "y", least).alias("most")).where("bits <= most")
    # of ``most`` shingles, ``hidden`` pairs would have to share a cell
    hidden = (F.col("most") - F.col("bits")) / 2
    sure = hidden * F.log(2 * 64 * SKETCH_WORDS * hidden / (np.e * F.col("most") * F.col("most"))) > 28
    judged = staged(judged.select("a", "b", "both", F.coalesce(sure, F.lit(False)).alias("sure")), "judged")
    sides = judged.where("NOT sure").join(texts.withColumnsRenamed({"id": "a", "line": "line_a"}), "a").join(
        texts.withColumnsRenamed({"id": "b", "line": "line_b"}), "b")
    shared = F.size(F.array_intersect(shingles(F.col("line_a")), shingles(F.col("line_b"))))
    return judged.where("sure").select("a", "b").union(sides.where(shared * (1 + least) >= least * F.col("both") - 1e-9).select("a", "b"))


def unlinked_pairs(met: DataFrame, roots: DataFrame, marks: DataFrame, least: float) -> DataFrame:
    """All pairs ``(a, b)`` that share a bucket but no component, unless their sketches rule them out.

    Buckets of up to three lines have no pair that wasn't compared.  Large ones are
    split, and each part meets the whole bucket in a task of its own.  Lines that
    share several buckets come from the first of them only.
    """
    members = met.select("band", "id").union(met.select("band", "first").distinct())
    placed = members.join(roots, F.col("id") == F.col("node"), "left").select("band", "id", F.coalesce("root", "id").alias("root"))
    mixed = placed.groupBy("band").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high")).where(
        "n > 3 AND low < high").select("band", F.ceil(F.col("n") / BUCKET_PART).cast("int").alias("parts"))
    unlike = placed.join(mixed, "band").groupBy("id", "root").agg(F.collect_list(F.struct("band", "parts")).alias("buckets"))
    rows = staged(unlike.join(marks, "id").select(
        F.struct("id", "root", "sketch", F.col("buckets.band").alias("bands")).alias("line"), F.explode("buckets").alias("bucket")).select("line", "bucket.*"), "mixed")
    x = rows.select("band", F.pmod(F.xxhash64("line.id"), "parts").cast("int").alias("part"), F.col("line").alias("x"))
    y = rows.select("band", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("line").alias("y"))
    similar = differing_bits("x.sketch", "y.sketch") <= most_differing("x.sketch", "y.sketch", least)
    first = F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("band")
    return x.join(y, ["band", "part"]).where((F.col("x.root") < F.col("y.root")) & similar & first).select(
        F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))


def similar_lines(lines: DataFrame, least: float) -> DataFrame:
    """Links ``(a, b)`` that join all different lines whose shingle sets have Jaccard ``least`` or more.

    ``lines`` has ``id``, the hash of ``line``, and may repeat both.  Lines that share a band
    are compared in two passes.  First each meets the first of its bucket and its predecessor
    there.  Then all pairs of a bucket that aren't linked yet, directly or through others, meet.
    """
    met = staged(neighbours(lines), "buckets")
    near = staged(met.select("id", F.explode(F.array("previous", "first")).alias("other")).select(
        F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).where("a <> b").distinct(), "pairs")
    wanted = met.select(F.explode(F.array("id", "first")).alias("id")).distinct()
    texts = staged(lines.join(wanted, "id", "left_semi").groupBy("id").agg(F.min("line").alias("line")), "lines")
    marks = staged(sketches(texts), "sketches")
    roots = connected_components(similar_pairs(near, marks, texts, least))
    others = similar_pairs(unlinked_pairs(met, roots, marks, least), marks, texts, least)
    return roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(others)


def repeated_lines(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id``, ``n_lines`` and ``removed_lines``, the numbers (from 0) of lines to drop.

    Equal lines, and different ones linked by a similarity of ``least``, form a component that
    keeps its first line by document id and place.  Case and outer blanks don't count; blank
    lines stay.  Null and empty texts have no lines.  Rows that repeat a document id and
    its text are treated alike.  An empty table gives an empty one; other columns are ignored.
    """
    split = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).select(
        "doc_id", "row", F.posexplode_outer(F.split(F.when(F.col("text") != "", F.col("text")), "\n")).alias("line_no", "line"))
    lines = split.withColumn("line", plain(F.col("line"))).withColumn("id", F.when(F.col("line") != "", F.xxhash64("line")))
    roots = connected_components(similar_lines(lines.where("id IS NOT NULL").select("id", "line"), least))
    place = F.coalesce("doc_id", F.lit((1 << 63) - 1)).cast("decimal(20,0)") * F.lit(1 << 31).cast("decimal(10,0)") + F.col("line_no")
    own = staged(lines.select("doc_id", "row", "line_no", place.alias("place"), "id"), "places")
    named = own.join(roots, F.col("id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "id"))
    first = named.where("root IS NOT NULL").groupBy("root").agg(F.min("place").alias("first"))
    dropped = F.when(F.col("place") > F.col("first"), F.col("line_no"))
    return named.join(first, "root", "left").groupBy("row").agg(
        F.min("doc_id").alias("doc_id"), F.count("line_no").alias("n_lines"),
        F.sort_array(F.collect_list(dropped)).alias("removed_lines")).drop("row")


def without_lines(text: Column, removed: Column) -> Column:
    """The text without the lines of those numbers."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(removed, i)), "\n")
