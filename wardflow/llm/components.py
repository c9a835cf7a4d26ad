"""Connected components of a graph of links: distributed union-find by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.tables import staged


def connected_components(links: DataFrame) -> DataFrame:
    """One row ``(node, root)`` per linked node other than the roots themselves.

    ``links`` has two long columns, ``a`` and ``b``; the root is the smallest
    node of a component.  Each round hangs the larger neighbours of every node
    on its smallest neighbour, then does the same for the smaller ones; rounds
    needed grow with the logarithm of a component's width.  Only the smallest
    neighbour is aggregated (combined before the shuffle), so a node with
    very many links does not gather them in one task.  Null nodes and links
    of a node to itself are ignored; an empty table gives an empty one.
    """
    stars = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(), "links")
    before = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                           F.col("m").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        stars = staged(
            hung.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least).distinct(), "links")
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
