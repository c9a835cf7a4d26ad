"""Nearest neighbours by inner product with a vantage-point tree per shard.

The largest inner product is the smallest Euclidean distance once every vector
gets one more component that brings it to the longest vector's length, so the
triangle inequality holds and can prune branches.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.tables import staged

LEAF = 512
SHARD_ROWS = 20_000
QUERY_ROWS = 4_000


def usable(vector: Column) -> Column:
    """True for vectors that aren't null, empty or zero and hold finite numbers only."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class VantageTree:
    """Halves its points by distance to a vantage point, down to leaves of ``LEAF`` points."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.root = self.grow(np.arange(len(points)))

    def grow(self, ids: np.ndarray):
        if len(ids) <= LEAF:
            return ids
        away = np.linalg.norm(self.points[ids] - self.points[ids[0]], axis=1)
        border = np.median(away)
        inner = away <= border
        if inner.all():
            return ids
        return self.points[ids[0]], border, self.grow(ids[inner]), self.grow(ids[~inner])

    def nearest(self, queries: np.ndarray, k: int, score: Callable[[np.ndarray, np.ndarray], np.ndarray],
                factor: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Scores and indices of the ``k`` points found for each query, the greatest ``score`` first.

        ``score(queries, points)`` gives the exact measure of pairs of indices; it must fall as
        the distance grows.  Ties go to the smaller index, so distances only select what is
        scored, with room for their rounding.  A branch is skipped if the triangle bound times ``factor``
        is beyond the k-th best so far: 1 is exact, more skips branches that may hold neighbours.
        """
        best = np.full((len(queries), k), np.inf)
        scores, found = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1)
        norms, own = (self.points ** 2).sum(axis=1), (queries ** 2).sum(axis=1)
        slack = 1e-9 * max(norms.max(initial=0), own.max(initial=0))

        def compare(ids: np.ndarray, rows: np.ndarray) -> None:
            away = np.maximum(own[rows][:, None] + norms[ids] - 2 * queries[rows] @ self.points[ids].T, 0)
            limit = np.partition(np.hstack([best[rows], away]), k - 1, axis=1)[:, k - 1] + slack
            row, at = np.nonzero(away <= limit[:, None])
            held_row, held = np.nonzero(found[rows] >= 0)
            row_all = np.append(row, held_row)
            id_all = np.append(ids[at], found[rows][held_row, held])
            score_all = np.append(score(rows[row], ids[at]), scores[rows][held_row, held])
            away_all = np.append(away[row, at], best[rows][held_row, held])
            order = np.lexsort((id_all, -score_all, row_all))
            sorted_rows = row_all[order]
            place = np.arange(len(order)) - np.searchsorted(sorted_rows, sorted_rows)
            kept, place = order[place < k], place[place < k]
            target = rows[row_all[kept]], place
            best[target], scores[target], found[target] = away_all[kept], score_all[kept], id_all[kept]

        def visit(node, rows: np.ndarray) -> None:
            if not len(rows):
                return
            if isinstance(node, np.ndarray):
                for at in range(0, len(node), LEAF):
                    compare(node[at:at + LEAF], rows)
                return
            point, border, inner, outer = node
            away = np.linalg.norm(queries[rows] - point, axis=1)
            inside = away <= border
            visit(inner, rows[inside])
            visit(outer, rows[~inside])
            near = factor * np.abs(away - border) <= np.sqrt(best[rows].max(axis=1) + slack) + np.sqrt(slack)
            visit(outer, rows[inside & near])
            visit(inner, rows[~inside & near])

        visit(self.root, np.arange(len(queries)))
        return scores, found


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, factor: float = 1.0) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``is_query`` picks, itself left out.

    ``vectors`` has ``vec_id`` and ``embedding``.  Columns: ``query_id``, ``rank`` from 1, ``vec_id``,
    ``score`` in double precision; ties go to the smaller id.  Vectors that are null, zero or
    hold null or non-finite numbers take no part.  Equal vectors are searched once and
    stand for their ``k + 1`` smallest ids, which is all that can ever rank.
    """
    ids = Window.partitionBy("embedding").orderBy("vec_id")
    own = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks")).where(
        usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    own = staged(own, "vectors")
    ranked = own.select("vec_id", "embedding").withColumn("place", F.row_number().over(ids)).where(F.col("place") <= k + 1)
    points = staged(ranked.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                    .withColumn("point", F.col("ids")[0]), "points")
    asked = own.where("asks").groupBy("embedding").agg(F.min("vec_id").alias("question"))
    rows, longest = points.agg(F.count("*"), F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))).first()
    shards = max(1, -(-rows // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    longest = longest or 1.0

    def search(key, data: pd.DataFrame, questions: pd.DataFrame) -> pd.DataFrame:
        if data.empty or questions.empty:
            return pd.DataFrame({"question": [], "point": [], "score": []})
        data = data.sort_values("point", ignore_index=True)
        x, q = np.stack(data["embedding"].to_numpy()), np.stack(questions["embedding"].to_numpy())
        rest = np.sqrt(np.maximum(longest - (x ** 2).sum(axis=1), 0))
        aim = q * (np.sqrt(longest) / np.linalg.norm(q, axis=1))[:, None]

        def products(asks: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.concatenate([(q[asks[i:i + 65536]] * x[at[i:i + 65536]]).sum(axis=1) for i in range(0, len(at), 65536)] or [np.empty(0)])
        scores, found = VantageTree(np.column_stack([x, rest])).nearest(np.column_stack([aim, np.zeros(len(q))]), k + 1, products, factor)
        asks, place = np.nonzero(found >= 0)
        return pd.DataFrame({"question": questions["question"].to_numpy()[asks], "point": data["point"].to_numpy()[found[asks, place]],
                             "score": scores[asks, place]})

    data = points.select("point", "embedding", F.pmod(F.xxhash64("point"), F.lit(shards)).alias("shard"),
                         F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    questions = asked.select("question", "embedding", F.pmod(F.xxhash64("question"), F.lit(blocks)).cast("int").alias("block"),
                             F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"))
    found = data.groupBy("shard", "block").cogroup(questions.groupBy("shard", "block")).applyInPandas(
        search, "question long, point long, score double")
    best = Window.partitionBy("question").orderBy(F.desc("score"), "point")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    named = found.join(points.select("point", F.explode("ids").alias("vec_id")), "point")
    asking = own.where("asks").select("embedding", F.col("vec_id").alias("query_id")).join(asked, "embedding").select("query_id", "question")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asking.join(named, "question").where("query_id <> vec_id").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
