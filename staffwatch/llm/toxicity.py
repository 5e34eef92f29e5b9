"""Score texts for toxicity with subword embeddings and a linear softmax.

A text is the bag of the distinct character n-grams of its words. Their embeddings are averaged
and a linear softmax reads the average; embeddings and softmax are trained together. A misspelt
word that was never seen still shares most n-grams, and so most of its vector, with the known one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from staffwatch.llm.common import labelled_sample
from staffwatch.llm.ngrams import hashed_ngrams, pieces

BUCKETS, SIZES = 1 << 16, (3, 4, 5)
THRESHOLD = 0.7


def distinct_ngrams(text: bytes | None) -> np.ndarray:
    seen = np.zeros(BUCKETS, bool)
    for piece in pieces(text):
        for size in SIZES:
            seen[hashed_ngrams(piece, size, BUCKETS)] = True
    return np.flatnonzero(seen)


@dataclass
class ToxicityModel:
    weights: np.ndarray  # per n-gram: its embedding times the difference of the softmax rows
    bias: float

    def logit(self, bag: np.ndarray) -> float:
        # The mean is scaled by the root of the count, or a few words would drown in long texts.
        return float(self.weights[bag].sum() / np.sqrt(max(len(bag), 1))) + self.bias

    def score(self, bag: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.logit(bag), -50, 50))))


def fit(bags: Sequence[np.ndarray], toxic: np.ndarray, share: float, dims: int = 4,
        epochs: int = 8, rate: float = 0.1, batch: int = 64, seed: int = 5) -> ToxicityModel:
    """Train embeddings and softmax by adaptive gradient steps over small batches.

    ``share`` is the share of toxic texts outside the sample, which is balanced. A fifth of the
    sample stays out of training and sets the bias at which ``THRESHOLD`` separates best.
    """
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(bags))
    check, learn = order[: len(bags) // 5], order[len(bags) // 5 :]
    vectors = rng.normal(0, 0.1, (BUCKETS, dims)).astype(np.float32)
    heads, bias = rng.normal(0, 0.1, (dims, 2)).astype(np.float32), np.zeros(2, np.float32)
    past = np.zeros_like(vectors)
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(learn), max(1, len(learn) // batch)):
            sizes = np.array([len(bags[r]) for r in rows])
            rows, sizes = rows[sizes > 0], sizes[sizes > 0]
            if not len(rows):
                continue
            ids, owner = np.concatenate([bags[r] for r in rows]), np.repeat(np.arange(len(rows)), sizes)
            unit = (1 / np.sqrt(sizes)).astype(np.float32)[:, None]
            bag = np.add.reduceat(vectors[ids], np.cumsum([0, *sizes[:-1]]), axis=0) * unit
            off = bag @ heads + bias
            off = np.exp(off - off.max(1, keepdims=True))
            off /= off.sum(1, keepdims=True)
            off[np.arange(len(rows)), toxic[rows]] -= 1
            off /= len(rows)
            back = (off @ heads.T * unit)[owner]
            heads -= rate * (bag.T @ off)
            bias -= rate * off.sum(0)
            grown = np.stack([np.bincount(ids, back[:, d], BUCKETS) for d in range(dims)], 1)
            past += grown**2
            vectors -= (rate * grown / (np.sqrt(past) + 1e-8)).astype(np.float32)
    model = ToxicityModel(vectors @ (heads[:, 1] - heads[:, 0]), float(bias[1] - bias[0]))
    return ToxicityModel(model.weights, model.bias + _shift(
        np.array([model.logit(bags[r]) for r in check]), toxic[check], share))


def _shift(logits: np.ndarray, toxic: np.ndarray, share: float) -> float:
    """What to add to the logits so that the threshold has the best F1 at the true share."""
    cut = np.log(THRESHOLD / (1 - THRESHOLD))
    if not len(logits) or toxic.min() == toxic.max():
        return 0.0
    weight = np.where(toxic == 1, share / (toxic == 1).mean(), (1 - share) / (toxic == 0).mean())
    edges = np.sort(logits)
    edges = (edges[1:] + edges[:-1]) / 2
    right = np.array([(weight * toxic)[logits >= e].sum() for e in edges])
    f1 = 2 * right / (np.array([weight[logits >= e].sum() for e in edges]) + (weight * toxic).sum())
    return float(cut - np.median(edges[f1 >= f1.max() - 1e-9]))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "toxic", rows: int = 4000) -> ToxicityModel:
    """Fit on about ``rows`` labelled texts, as many toxic as not; whole texts are read.

    The sample is picked among the labels and bounds what is joined and reaches the driver. Rows without a label are ignored; labels of one
    class only give a model that always predicts it.
    """
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([distinct_ngrams(t).astype(np.uint16).tobytes() for t in texts])

    labels = labels.select(key, label).where(F.col(label).isin(0, 1))
    share = labels.agg(F.avg(label)).first()[0]
    if share is None or share in (0, 1):
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 10.0 if share else -10.0)
    sample = F.broadcast(labelled_sample(labels, key, label, rows))
    got = (docs.select(key, text).join(sample, key).orderBy(key)
           .select(label, F.pandas_udf(counted, "binary")(F.col(text).cast("binary"))).collect())
    return fit([np.frombuffer(r[1], np.uint16).astype(np.int64) for r in got],
               np.array([r[0] for r in got]), share)


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of each whole text; null and empty texts get the bias alone."""
    sent = SparkSession.active().sparkContext.broadcast(model)

    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([sent.value.score(distinct_ngrams(t)) for t in texts], dtype=float)

    return F.pandas_udf(scored, "double")(text.cast("binary"))
