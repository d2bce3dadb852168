"""Toxicity scores from a linear classifier on character n-grams.

Features are the distinct n-grams (3 to 5 bytes, lower case) of a whole text,
hashed into a fixed number of buckets. Each is scaled by its naive Bayes
log-count ratio between toxic and clean training texts; a logistic regression
on the scaled features is trained on labelled rows. Training takes a bounded
sample of the labelled rows and runs in one task; scoring runs where the texts
are read and keeps no more than one text's features in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NGRAMS = (3, 4, 5)
HASH_BITS = 20
#: Most labelled rows that training reads of each class.
MAX_TOXIC_ROWS = 2000
MAX_CLEAN_ROWS = 4000
#: A feature counts if it is in this many training texts and its ratio is this many deviations from 0.
MIN_TEXTS = 5
MIN_DEVIATIONS = 4.0
STEPS = 200
STEP_SIZE = 0.1
PENALTY = 1e-4

#: ASCII upper case to lower case, every ASCII blank to a space.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLD[9:14] = 32


@dataclass(frozen=True)
class ToxicityModel:
    """Hash buckets with their weights, and the score of a text without any of them."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def ngram_buckets(text: str | None) -> np.ndarray:
    """The hash bucket of every n-gram of the text, with repeats."""
    raw = np.frombuffer(f" {text or ''} ".encode(), dtype=np.uint8)
    codes = FOLD[raw].astype(np.uint64)
    packed, found = codes, []
    for n in range(2, max(NGRAMS) + 1):
        packed = (packed[:-1] << np.uint64(8)) | codes[n - 1 :]
        if n in NGRAMS:
            found.append((packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - HASH_BITS))
    return np.concatenate(found).astype(np.int32)


def fit(texts: list[str | None], toxic: np.ndarray, toxic_share: float) -> ToxicityModel:
    """Train on texts with 0/1 labels.

    `toxic_share` is the share of toxic rows among all labelled rows; it sets
    the score of texts without known features. If either class is missing,
    every text gets that share as its score.
    """
    share = min(max(toxic_share, 1e-6), 1 - 1e-6)
    prior = float(np.log(share / (1 - share)))
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(np.zeros(0, np.int32), np.zeros(0), prior)
    found = [np.unique(ngram_buckets(t)) for t in texts]
    row = np.repeat(np.arange(len(found), dtype=np.int32), [len(x) for x in found])
    bucket = np.concatenate(found)
    del found
    size = 1 << HASH_BITS
    in_toxic = np.bincount(bucket[toxic[row] == 1], minlength=size)
    in_clean = np.bincount(bucket, minlength=size) - in_toxic
    n_toxic, n_clean = toxic.sum(), (1 - toxic).sum()
    ratio = np.log((in_toxic + 1) / (n_toxic + 2)) - np.log((in_clean + 1) / (n_clean + 2))
    seen = in_toxic + in_clean
    kept = np.flatnonzero((seen >= MIN_TEXTS) & (np.abs(ratio) * np.sqrt(seen) >= MIN_DEVIATIONS))
    place = np.full(size, -1, np.int32)
    place[kept] = np.arange(len(kept))
    feature = place[bucket]
    row, feature = row[feature >= 0], feature[feature >= 0]
    scale = ratio[kept]

    # Logistic regression by full-batch gradient steps, each weight with its own step size.
    row_weight = np.where(toxic == 1, 0.5 / n_toxic, 0.5 / n_clean)
    weights, bias = np.zeros(len(kept)), 0.0
    seen_slope, seen_bias = np.full(len(kept), 1e-6), 1e-6
    for _ in range(STEPS):
        margin = np.bincount(row, (weights * scale)[feature], len(toxic)) + bias
        error = (_sigmoid(margin) - toxic) * row_weight
        slope = np.bincount(feature, error[row], len(kept)) * scale + PENALTY * weights
        seen_slope += slope**2
        weights -= STEP_SIZE * slope / np.sqrt(seen_slope)
        seen_bias += error.sum() ** 2
        bias -= STEP_SIZE * error.sum() / np.sqrt(seen_bias)
    # Classes weighed the same in training; their true odds go back into the bias.
    return ToxicityModel(kept.astype(np.int32), weights * scale, float(bias + min(prior, 0.0)))


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the texts of `docs` (doc_id, text) that `labels` (doc_id, toxic 0/1) marks.

    Reads MAX_TOXIC_ROWS and MAX_CLEAN_ROWS rows of the two classes at most,
    picked by a hash of the id, so reruns agree. Rows with a NULL id or label
    take no part.
    """
    marked = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    share = marked.agg(F.avg("toxic")).first()[0] or 0.0
    picked = None
    for label, most in ((1, MAX_TOXIC_ROWS), (0, MAX_CLEAN_ROWS)):
        some = marked.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        picked = some if picked is None else picked.union(some)
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")

    def fit_once(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if parts:
            rows = pd.concat(parts).sort_values(["doc_id", "text"])
            model = fit(rows["text"].tolist(), rows["toxic"].to_numpy(), share)
            yield pd.DataFrame(
                {
                    "buckets": [model.buckets.tobytes()],
                    "weights": [model.weights.tobytes()],
                    "bias": [model.bias],
                }
            )

    fitted = sample.repartition(1).mapInPandas(
        fit_once, "buckets binary, weights binary, bias double"
    ).collect()
    if not fitted:
        return fit([], np.zeros(0), share)
    return ToxicityModel(
        np.frombuffer(fitted[0]["buckets"], np.int32),
        np.frombuffer(fitted[0]["weights"], np.float64),
        fitted[0]["bias"],
    )


def toxicity_score(df: DataFrame, model: ToxicityModel, text: Column | str = "text") -> Column:
    """A column with the chance, from 0 to 1, that the text is toxic. NULL text counts as empty."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(shared.value)
        for texts in batches:
            yield pd.Series([scorer(t) for t in texts], dtype="float64")

    return score(text)


class Scorer:
    """Scores texts, each whole, with lookup tables made once."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.place = np.full(1 << HASH_BITS, -1, np.int32)
        self.place[model.buckets] = np.arange(len(model.buckets))
        self.last = np.zeros(len(model.buckets), np.int32)

    def __call__(self, text: str | None) -> float:
        feature = self.place[ngram_buckets(text)]
        feature = feature[feature >= 0]
        # Repeats count once: of equal features, only the last written position matches itself.
        order = np.arange(len(feature), dtype=np.int32)
        self.last[feature] = order
        once = feature[self.last[feature] == order]
        return float(_sigmoid(self.model.weights[once].sum() + self.model.bias))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
