"""Language identification by a bidirectional gated recurrent network over bytes.

A step reads four bytes, each through its own table of input weights, and the
network labels every step.  A document's probabilities are the mean over all
of its steps.  Texts are cut into chunks that run side by side as lanes of one
array, so a text of any length is read whole in bounded memory.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRIDE = 4
STEPS = 48
UNITS = 16
LANES = 4096
UNKNOWN = "und"


def lanes_of(data: bytes, steps: int = STEPS) -> np.ndarray:
    """``data`` as rows of ``steps`` x ``STRIDE`` bytes, the last one padded with zeros."""
    width = steps * STRIDE
    return np.frombuffer(data + bytes(-len(data) % width), np.uint8).reshape(-1, steps, STRIDE)


class Direction:
    """One gated recurrent layer that reads its lanes in the order given."""

    def __init__(self, rng: np.random.Generator):
        self.table = rng.normal(0, 0.3, (STRIDE * 256, 3 * UNITS)).astype(np.float32)
        self.loop = rng.normal(0, 0.25, (UNITS, 3 * UNITS)).astype(np.float32)

    def run(self, codes: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each step, from ``codes`` (steps, lanes, STRIDE); ``trace`` gets what learning needs."""
        state = np.zeros((codes.shape[1], UNITS), np.float32)
        states = np.empty((*codes.shape[:2], UNITS), np.float32)
        for t, code in enumerate(codes):
            given = self.table[code[:, 0]]
            for s in range(1, STRIDE):
                given += self.table[code[:, s]]
            looped = state @ self.loop
            gates = np.tanh((given[:, :2 * UNITS] + looped[:, :2 * UNITS]) * 0.5) * 0.5 + 0.5
            keep, reset = gates[:, :UNITS], gates[:, UNITS:]
            fresh = np.tanh(given[:, 2 * UNITS:] + reset * looped[:, 2 * UNITS:])
            if trace is not None:
                trace.append((state, keep, reset, fresh, looped[:, 2 * UNITS:]))
            state = fresh + keep * (state - fresh)
            states[t] = state
        return states

    def learn(self, codes: np.ndarray, trace: list, slopes: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time: gradients of both weight arrays from those of the states."""
        loop, inputs = np.zeros_like(self.loop), np.empty((*codes.shape[:2], 3 * UNITS), np.float32)
        slope = np.zeros_like(slopes[0])
        for t in range(len(codes) - 1, -1, -1):
            state, keep, reset, fresh, looped = trace[t]
            slope = slope + slopes[t]
            on_fresh = slope * (1 - keep) * (1 - fresh * fresh)
            on_keep = slope * (state - fresh) * keep * (1 - keep)
            on_reset = on_fresh * looped * reset * (1 - reset)
            back = np.hstack([on_keep, on_reset, on_fresh * reset])
            inputs[t] = np.hstack([on_keep, on_reset, on_fresh])
            loop += state.T @ back
            slope = slope * keep + back @ self.loop.T
        flat, codes = inputs.reshape(-1, 3 * UNITS), codes.reshape(-1, STRIDE)
        table = np.concatenate([np.eye(256, dtype=np.float32)[codes[:, s] - 256 * s].T @ flat for s in range(STRIDE)])
        return [table, loop]


class ByteNetwork:
    """Labels every step of a text with probabilities over ``names``."""

    def __init__(self, names: list[str], seed: int = 3):
        rng = np.random.default_rng(seed)
        self.names = names
        self.ahead, self.behind = Direction(rng), Direction(rng)
        self.out = rng.normal(0, 0.2, (2 * UNITS + 1, len(names))).astype(np.float32)

    @staticmethod
    def codes(lanes: np.ndarray) -> np.ndarray:
        return lanes.transpose(1, 0, 2).astype(np.intp) + 256 * np.arange(STRIDE)

    def label(self, codes: np.ndarray, traces=(None, None)) -> tuple[np.ndarray, np.ndarray]:
        both = np.concatenate([self.ahead.run(codes, traces[0]), self.behind.run(codes[::-1], traces[1])[::-1],
                               np.ones((*codes.shape[:2], 1), np.float32)], axis=2)
        odds = np.exp(np.clip(both @ self.out, -30, 30))
        return both, odds / odds.sum(axis=2, keepdims=True)

    def fit(self, lanes: np.ndarray, labels: np.ndarray, rounds: int = 110, batch: int = 192, seed: int = 5) -> None:
        """Adam on cross-entropy at every step, over random batches of lanes."""
        rng = np.random.default_rng(seed)
        weights = [self.ahead.table, self.ahead.loop, self.behind.table, self.behind.loop, self.out]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for k in range(1, rounds + 1):
            pick = rng.integers(0, len(lanes), batch)
            codes, traces = self.codes(lanes[pick]), ([], [])
            both, odds = self.label(codes, traces)
            odds[:, np.arange(batch), labels[pick]] -= 1
            odds /= odds.shape[0] * batch
            slopes = odds @ self.out.T
            found = [*self.ahead.learn(codes, traces[0], slopes[..., :UNITS]),
                     *self.behind.learn(codes[::-1], traces[1], slopes[::-1, :, UNITS:2 * UNITS]),
                     both.reshape(-1, both.shape[2]).T @ odds.reshape(-1, odds.shape[2])]
            for w, g, m, s in zip(weights, found, means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= 0.02 * (m / (1 - 0.9 ** k)) / (np.sqrt(s / (1 - 0.99 ** k)) + 1e-8)

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities of each text over its steps; zero for empty texts."""
        total = np.zeros((len(texts), len(self.names)))
        steps = np.array([-(-len(t) // STRIDE) for t in texts])
        lanes = [lanes_of(t) for t in texts]
        owner = np.repeat(np.arange(len(texts)), [len(x) for x in lanes])
        left = np.concatenate([steps[i] - STEPS * np.arange(len(x)) for i, x in enumerate(lanes)]) if texts else owner
        lanes = np.concatenate(lanes) if texts else np.empty((0, STEPS, STRIDE), np.uint8)
        for at in range(0, len(lanes), LANES):
            own = slice(at, at + LANES)
            odds = self.label(self.codes(lanes[own]))[1]
            odds *= (np.arange(STEPS)[:, None] < left[own])[..., None]
            np.add.at(total, owner[own], odds.sum(axis=0))
        return total / np.maximum(steps, 1)[:, None]


def train(docs: DataFrame, per_language: int = 400, seed: int = 11) -> ByteNetwork | None:
    """A network fitted on ``per_language`` documents of each ``lang`` at most, drawn by a hash.

    Each gives one passage of 384 characters from a hashed place.  None if no
    document has both a text and a language.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    start = F.pmod(draw, F.greatest(F.length("text") - 383, F.lit(1))).cast("int") + 1
    sample = (docs.where("lang IS NOT NULL AND text <> ''").select("lang", draw.alias("draw"),
                                                                 F.substring(F.col("text"), start, F.lit(384)).alias("text"))
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text")))
              .where(F.col("place") <= per_language).orderBy("lang", "place").toPandas())
    if sample.empty:
        return None
    names = sorted(sample["lang"].unique())
    lanes = [lanes_of(t.encode("utf-8", "replace")) for t in sample["text"]]
    lanes = [x[:-1] if len(x) > 1 else x for x in lanes]
    labels = np.repeat(np.searchsorted(names, sample["lang"].to_numpy(object)), [len(x) for x in lanes])
    network = ByteNetwork(names)
    by_label = [np.flatnonzero(labels == i) for i in range(len(names))]
    even = np.concatenate([np.resize(x, max(map(len, by_label))) for x in by_label])
    network.fit(np.concatenate(lanes)[even], labels[even])
    return network


def has_letter(text: Column) -> Column:
    """False for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def language_of(text: Column, network: ByteNetwork | None) -> Column:
    """Struct ``lang`` and ``score`` of a text column; ``und`` and 0 if it is null or has no letter."""
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if network is None:
        return nothing

    @F.pandas_udf("lang string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        data = [t.encode("utf-8", "replace") if t else b"" for t in texts]
        odds = np.concatenate([network.pooled(data[i:i + 256]) for i in range(0, len(data), 256)]) if data else np.zeros((0, 1))
        return pd.DataFrame({"lang": np.array(network.names, object)[odds.argmax(axis=1)], "score": np.minimum(odds.max(axis=1), 1.0)})

    return F.when(has_letter(text), of(text)).otherwise(nothing)
