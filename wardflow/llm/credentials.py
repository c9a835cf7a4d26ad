"""Finding secrets in documents, also those that only their company gives away.

Assigned passwords, access key ids and long hexadecimal strings are reported wherever they
stand.  A random-looking word, a user name or the address of a service is no secret by
itself.  It is reported where the parts that complete it start within reach: a user name
needs a secret, a secret needs a name or key id, and an address needs both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.tables import staged

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Each kind's pattern and part, in the order in which spans that start together are listed.
KINDS = {
    "assign": (ASSIGNED, "secret"),
    "access": ("AKIA[A-Z0-9]{16,}", "name"),
    "hex": ("[0-9a-f]{24,}", "secret"),
    "user": (r"""(?i)\b(?:user(?:name|_id)?|login|account|client_id|key_id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.+-]{3,}""", "name"),
    "random": ("[A-Za-z0-9+/_-]{20,}={0,2}", "secret"),
    "address": (r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+|\b[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?::[0-9]{1,5})?\b""", "address"),
}
ALONE = ("assign", "access", "hex")
#: An assigned value has at least so many characters.
VALUE_CHARS = 6
#: Characters between the starts of parts that belong together.
REACH = 300


def _matches(text: Column, kind: str) -> Column:
    """The matches of a kind, each with the number of characters since the one before."""
    pattern = KINDS[kind][0]
    gaps = F.transform(F.split(text, pattern), F.char_length)
    found = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    return F.when(text.rlike(pattern), F.struct(F.lit(kind).alias("kind"), found.alias("found")))


def _spans(parts: DataFrame) -> DataFrame:
    """``(row, kind, part, alone, start, end)`` of every match that may count."""
    kinds = parts.select("row", F.explode("parts").alias("p")).where("p IS NOT NULL")
    each = kinds.select("row", "p.kind", F.posexplode("p.found").alias("i", "m")).where("m.found IS NOT NULL")
    up_to = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    size = F.char_length("m.found")
    placed = each.select("row", "kind", "m.found", size.alias("size"), F.sum(F.col("m.gap") + size).over(up_to).alias("end"))
    short = (F.col("kind") == "assign") & (F.char_length(F.regexp_extract("found", ASSIGNED, 2)) < VALUE_CHARS)
    word = (F.col("kind") == "random") & ~(F.col("found").rlike("[0-9]") & F.col("found").rlike("[A-Za-z]"))
    part = F.create_map(*[F.lit(v) for k, (_, p) in KINDS.items() for v in (k, p)])[F.col("kind")]
    return placed.where(~short & ~word).select("row", "kind", part.alias("part"), F.col("kind").isin(*ALONE).alias("alone"),
                                               (F.col("end") - F.col("size")).alias("start"), "end")


def _linked(spans: DataFrame) -> DataFrame:
    """The spans that stand alone, and the others that have what completes them within reach.

    A part that starts inside a span that stands alone is no part of its own.
    """
    order = Window.partitionBy("row").orderBy("start")
    covered = F.coalesce(F.max(F.when(F.col("alone"), F.col("end"))).over(order) > F.col("start"), F.lit(False))
    own = spans.withColumn("covered", covered).where("alone OR NOT covered")
    near = order.rangeBetween(-REACH, REACH)
    own = own.withColumn("has_name", F.max(F.col("part") == "name").over(near)).withColumn(
        "has_secret", F.max(F.col("part") == "secret").over(near))
    return own.where("alone OR CASE part WHEN 'name' THEN has_secret WHEN 'secret' THEN has_name ELSE has_name AND has_secret END")


def found_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, its secrets in order.

    A span has ``start`` and ``end`` (characters from 0, end exclusive), its ``kind`` and whether it
    stands ``alone``.  Null and empty texts have none; rows that repeat are reported each; an empty
    table gives an empty one; columns other than ``doc_id`` and ``text`` are ignored.
    """
    parts = staged(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                               F.array(*[_matches(F.col("text"), kind) for kind in KINDS]).alias("parts")), "parts")
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = _linked(_spans(parts)).groupBy("row").agg(F.array_sort(F.collect_list(
        F.struct("start", rank.alias("rank"), "kind", "end", "alone"))).alias("spans"))
    return parts.select("row", "doc_id").join(spans, "row", "left").select(
        "doc_id", F.coalesce(F.transform("spans", lambda s: s.dropFields("rank")), F.array()).alias("spans"))
