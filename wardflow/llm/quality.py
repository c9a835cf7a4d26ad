"""Quality scores from how well a text compresses with dictionaries of good and of bad text."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A dictionary explains what follows it closely, so long texts are compressed piece by piece.
PIECE = 8192
DICTIONARY_BYTES = 900 << 10
LEVEL = 9


@dataclass
class CompressionClassifier:
    """Two dictionaries and the line that turns a size difference into a log-odds."""

    good: bytes
    bad: bytes
    slope: float = 1.0
    offset: float = 0.0

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        return [zstandard.ZstdCompressor(dict_data=d, write_content_size=False, write_dict_id=False)
                for d in (zstandard.ZstdCompressionDict(x, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                          for x in (self.good, self.bad)) if d.precompute_compress(level=LEVEL) is None]

    def __getstate__(self):
        return {k: v for k, v in vars(self).items() if k != "compressors"}

    def difference(self, text: str | None) -> float:
        """Extra bytes that the bad dictionary needs over the good one, as a share of both; 0 if empty."""
        data = (text or "").encode("utf-8", "replace")
        good, bad = (sum(len(c.compress(data[i:i + PIECE])) for i in range(0, len(data), PIECE)) for c in self.compressors)
        return (bad - good) / max(1, bad + good)

    def probability(self, differences: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * differences + self.offset, -30, 30)))


def calibrate(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one value, by Newton's method with a slight pull towards zero."""
    scale = values.std() or 1.0
    x = np.column_stack([values / scale, np.ones(len(values))])
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-2, x.T @ (labels - p) - 1e-2 * w)
    return w[0] / scale, w[1]


def train(docs: DataFrame, labels: DataFrame, per_label: int = 4000, seed: int = 17) -> CompressionClassifier:
    """Fits dictionaries and calibration on ``per_label`` texts of each ``quality`` at most, drawn by a hash.

    Only ids and hashes of ``docs`` are joined with ``labels``; the sample is then small
    enough to be sent to the texts.

    Even places fill the dictionaries with passages, odd ones calibrate, so no text is
    judged by a dictionary that holds it.  Without labels every score is 0.5.
    """
    draw = F.xxhash64(F.lit(seed), "text")
    start = F.pmod(draw, F.greatest(F.length("text") - PIECE + 1, F.lit(1))).cast("int") + 1
    texts = docs.where("text <> ''").select("doc_id", draw.alias("draw"), F.substring(F.col("text"), start, F.lit(PIECE)).alias("text"))
    labelled = texts.select("doc_id", "draw").join(labels.where("quality IN (0, 1)").select("doc_id", "quality"), "doc_id")
    counts = labelled.groupBy("quality", "draw").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
    shares = dict(counts.groupBy("quality").agg(F.sum("n")).collect())
    drawn = counts.withColumn("place", F.row_number().over(Window.partitionBy("quality").orderBy("draw"))).where(
        F.col("place") <= per_label).drop("n")
    sample = (texts.join(F.broadcast(drawn), ["doc_id", "draw"]).dropDuplicates(["quality", "place"])
              .orderBy("quality", "place").toPandas())
    held = []
    for label in (1, 0):
        texts = [t.encode("utf-8", "replace") for t in sample["text"][(sample["quality"] == label) & (sample["place"] % 2 == 0)]]
        each = max(512, DICTIONARY_BYTES // max(1, len(texts)))
        held.append(b"\n".join(t[:each] for t in texts)[:DICTIONARY_BYTES] or b"\n" * 8)
    model = CompressionClassifier(*held)
    rest = sample[sample["place"] % 2 == 1]
    labels = rest["quality"].to_numpy()
    if len(set(labels)) < 2:
        return CompressionClassifier(*held, slope=0.0)
    slope, offset = calibrate(np.array([model.difference(t) for t in rest["text"]]), labels)
    drawn = np.log(max(1, (labels == 1).sum()) / max(1, (labels == 0).sum()))
    return CompressionClassifier(*held, slope=slope, offset=offset + np.log(shares[1] / shares[0]) - drawn)


def quality_score(text: Column, model: CompressionClassifier) -> Column:
    """Probability that a text is good; null and empty texts get that of no difference."""

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probability(np.array([model.difference(t) for t in texts], float)))

    return of(text)
