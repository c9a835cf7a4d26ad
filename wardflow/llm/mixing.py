"""Mixing sources to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.tables import staged

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SLICE_BITS = 12


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Adds ``target``: ``total`` shared by ``weight``, at most ``max_epochs`` times ``source_size``.

    Sources whose share lies above their cap are clamped to it, and what they
    leave is shared among the others in proportion, until none is above.  If all
    are clamped, the targets add up to less than ``total``.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        over = cap <= F.col("weight") * F.lit(level)
        spent, open_weight, count = sources.agg(
            F.sum(F.when(over, cap).otherwise(0.0)), F.sum(F.when(over, 0.0).otherwise(F.col("weight"))),
            F.count_if(over)).first()
        if count == clamped or not open_weight:
            break
        level, clamped = (total - spent) / open_weight, count
    full = F.lit(True) if not open_weight else over
    return sources.withColumn("target", F.when(full, cap).otherwise(F.col("weight") * F.lit(level)))


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Weights dealt in turn to the sources in code point order, null last; one row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.array(*map(F.lit, weights))[place % len(weights)])


def draw(seed: int) -> Column:
    """A document's place in the seeded sampling order: 63 bits of a hash of its id and text."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)


def mixing_plan(docs: DataFrame, weigh=cyclic_weights, max_epochs: float = 3.0, seed: int = 7) -> DataFrame:
    """One row per source: size, weight, target, whole repetitions and the last draw of the part one.

    The mix is as large as the corpus.  A fractional repetition takes documents in
    seeded order until its share of the source's words is reached, so it misses the
    target by half a document at most.  The order is cut into slices whose sums
    are aggregated first; only the slice in which the share ends is summed row by row.
    """
    sized = staged(docs.select("source", word_count(F.col("text")).alias("size"), draw(seed).alias("draw")), "sizes")
    sources = staged(weigh(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = water_fill(sources, total, max_epochs).withColumn("whole", F.floor(rate)).withColumn(
        "part", (rate - F.col("whole")) * F.col("source_size"))
    piece = F.shiftright("draw", 63 - SLICE_BITS)
    slices = sized.groupBy("source", piece.alias("slice")).agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("slice")) - F.col("words")
    last = (slices.withColumn("before", before)
            .join(plan.select(F.col("source").alias("s"), "part"), F.col("source").eqNullSafe(F.col("s")))
            .where("part > before AND part <= before + words")
            .select("s", "slice", "before", "part"))
    running = F.col("before") + F.sum("size").over(Window.partitionBy("s", "slice").orderBy("draw"))
    cut = (sized.join(last, F.col("source").eqNullSafe(F.col("s")) & (piece == F.col("slice")))
           .select("s", "slice", "before", "part", "draw", "size").withColumn("running", running)
           .groupBy("s").agg(F.max(F.when(F.col("running") - F.col("size") / 2 <= F.col("part"), F.col("draw"))).alias("inside"),
                             F.first("slice").alias("slice")))
    first_of_slice = F.shiftleft(F.col("slice"), 63 - SLICE_BITS) - 1
    return staged(plan.join(cut, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "source_size", "weight", "target", "whole",
        F.coalesce("inside", first_of_slice, F.lit(-1)).alias("last_draw")), "mix")


def repetitions(docs: DataFrame, plan: DataFrame, seed: int = 7) -> DataFrame:
    """``row`` (the document), its source's plan and ``repeats``, how often the mix takes it."""
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), draw(seed).alias("draw"))
    sources = plan.select(F.struct("*").alias("plan"))
    return own.join(sources, F.col("row.source").eqNullSafe(F.col("plan.source")), "left").select(
        "row", "plan", (F.col("plan.whole") + (F.col("draw") <= F.col("plan.last_draw")).cast("long")).alias("repeats"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns it came with.

    Null texts have no words and are repeated with their source; null sources form
    one source.  An empty table gives an empty one.
    """
    taken = repetitions(docs, mixing_plan(docs, **options), options.get("seed", 7))
    return taken.where("repeats > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select("row.*")
