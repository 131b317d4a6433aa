"""Toxicity scores from positive and unlabelled texts.

Only confirmed toxic texts count as labelled. All other text is unlabelled: most
of it clean, some toxic. With a class prior p the risk of a classifier on clean
text equals its risk of calling unlabelled text clean less p times that of
calling toxic text clean. The true risk cannot be below zero; while the estimate is, it
counts as zero, so that the classifier does not learn the unlabelled texts by
heart.

The classifier is logistic over the words of a text, each word hashed to one of
a fixed number of weights and counted once however often it occurs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.llm.wordhash import chunks, word_hashes

#: Weights of the classifier; words that share one are not told apart.
WEIGHTS = 1 << 20
#: Most toxic and most unlabelled texts that the classifier is fitted on, drawn at random.
MAX_POSITIVE, MAX_UNLABELLED = 6_000, 18_000

#: Standard deviations by which a word's share of toxic texts must differ to count.
DEVIATIONS = 5.0
#: Pull of each weight towards zero.
PENALTY = 3e-4
#: Size of the first steps in fitting.
RATE = 0.5


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float
    prior: float


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct weight numbers of each text's words, and where texts start."""
    hashes, bounds = word_hashes(column, letters=True)
    places = (hashes % np.uint64(WEIGHTS)).astype(np.int64)
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keys = np.unique(rows * WEIGHTS + places)
    return keys % WEIGHTS, np.searchsorted(keys, np.arange(len(bounds)) * WEIGHTS)


def _totals(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0.0], np.cumsum(values)))
    return sums[starts[1:]] - sums[starts[:-1]]


def _telling(positive: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """Weight numbers whose share of toxic texts differs from that of the others by more than chance allows."""
    p, u = (np.bincount(np.concatenate(x), minlength=WEIGHTS) for x in (positive, unlabelled))
    n, m = len(positive), len(unlabelled)
    both = (p + u + 1) / (n + m + 2)
    return np.flatnonzero(np.abs(p / n - u / m) > DEVIATIONS * np.sqrt(both * (1 - both) * (1 / n + 1 / m)))


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, epochs: int = 60, seed: int = 0) -> ToxicityModel:
    """Fit the weights of telling words by stochastic steps on the non-negative risk estimate."""
    weights, bias = np.zeros(WEIGHTS), float(np.log(prior / (1 - prior)))
    if not positive or not unlabelled:
        return ToxicityModel(weights, bias, prior)
    telling = _telling(positive, unlabelled)
    place = np.full(WEIGHTS, -1)
    place[telling] = np.arange(len(telling))

    def table(rows: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(rows), len(telling) + 1), np.float32)
        out[:, -1] = 1  # for the bias
        for i, row in enumerate(rows):
            out[i, place[row][place[row] >= 0]] = 1
        return out

    toxic, free = table(positive), table(unlabelled)
    own, slope = np.append(np.zeros(len(telling)), bias), np.full(len(telling) + 1, 1e-6)
    rng = np.random.default_rng(seed)
    steps = max(1, min(20, len(toxic) // 32))
    for _ in range(epochs):
        for p, u in zip(*(np.array_split(rng.permutation(len(x)), steps) for x in (toxic, free))):
            a, b = (1 / (1 + np.exp(-np.clip(x @ own, -30, 30))) for x in (toxic[p], free[u]))
            clean_risk = prior * np.log(1 - a).mean() - np.log(1 - b).mean()
            clean_pull = b @ free[u] / len(u) - prior * (a @ toxic[p]) / len(p)
            pull = prior * ((a - 1) @ toxic[p]) / len(p) + (clean_pull if clean_risk >= 0 else 0)
            pull[:-1] += PENALTY * own[:-1]
            slope += pull**2
            own -= RATE * pull / np.sqrt(slope)
            own[-1] = min(own[-1], -0.01)  # a text without any telling word is more likely clean
    weights[telling] = own[:-1]
    return ToxicityModel(weights, float(own[-1]), prior)


def train_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Fit on the texts that ``labels`` calls ``toxic`` and on all others as unlabelled.

    ``labels`` has the key and ``toxic``, true or false; a key that has both
    counts as toxic. The prior is the share of toxic texts among labelled ones,
    kept within 1 and 50 hundredths. Of all texts about ``MAX_POSITIVE`` and
    ``MAX_UNLABELLED`` at most are drawn by a hash of their key, and only these
    are read in full. Without any toxic text, every text scores below one half.
    """
    known = labels.groupBy(F.col(key).alias("key")).agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    keys = docs.select(F.col(key).alias("key")).join(known, "key", "left")
    counts = keys.agg(F.count("*").alias("all"), F.count("toxic").alias("known"), F.count_if("toxic").alias("toxic")).first()
    prior = min(max(counts["toxic"] / counts["known"] if counts["known"] else 0.0, 0.01), 0.5)
    toxic = F.coalesce("toxic", F.lit(False))
    shares = MAX_POSITIVE / max(counts["toxic"], 1), MAX_UNLABELLED / max(counts["all"] - counts["toxic"], 1)
    place = F.pmod(F.xxhash64("key", F.lit("drawn")), F.lit(1_000_000)) / 1_000_000
    drawn = keys.select("key", toxic.alias("toxic")).where(place < F.when(F.col("toxic"), shares[0]).otherwise(shares[1])).distinct()
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).join(F.broadcast(drawn), "key").select("toxic", "text")

    def describe(batches):
        for b in batches:
            for c in chunks(b):
                places, starts = _features(c.column("text"))
                rows = [places[x:y].astype(np.int32).tobytes() for x, y in zip(starts[:-1], starts[1:])]
                yield pa.RecordBatch.from_arrays([c.column("toxic"), pa.array(rows, pa.binary())], names=["toxic", "places"])

    rows = texts.mapInArrow(describe, "toxic boolean, places binary").collect()
    positive, unlabelled = ([np.frombuffer(r.places, np.int32) for r in rows if r.toxic == which] for which in (True, False))
    return fit(positive, unlabelled, prior)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of a text column from 0 to 1; null and empty texts score by the bias alone."""
    weights, bias = model.weights.astype(np.float32), model.bias

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = []
        for c in chunks(pa.RecordBatch.from_arrays([texts], names=["text"])):
            places, starts = _features(c.column(0))
            parts.append(1 / (1 + np.exp(-np.clip(_totals(weights[places], starts) + bias, -30, 30))))
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score(text.cast("string"))
