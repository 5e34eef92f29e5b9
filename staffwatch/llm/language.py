"""Identify a text's language by error-correcting output codes over byte n-grams.

Every language has a codeword of bits. One binary n-gram classifier per bit says which half of
the languages a text belongs to. The decoder picks the codeword with the least loss over all
bits, weighted by how reliable each bit's classifier is, so a few wrong bits do no harm. A text
whose two best codewords are nearly as good is flagged as ambiguous. A text in several languages
or in one that was never taught leaves bits undecided, so that no codeword fits it well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from staffwatch.llm.common import labelled_sample
from staffwatch.llm.ngrams import ngram_counts

BUCKETS, SIZES = 4096, (2, 3)
UNKNOWN = "und"


def codewords(n: int, seed: int = 11) -> np.ndarray:
    """One row of +1 and -1 per language, far apart from each other.

    Up to five languages take every way to split them in two; more take the best of many random
    codes of eight bits per doubling.
    """
    if n <= 5:
        splits = range(1, max(2, 1 << (n - 1)))
        return np.array([[1 if i and s >> (i - 1) & 1 else -1 for s in splits] for i in range(n)])
    rng, best, apart = np.random.default_rng(seed), None, -1
    for _ in range(200):
        code = rng.choice([-1, 1], (n, 8 * int(np.ceil(np.log2(n)))))
        gram = code @ code.T - 2 * code.shape[1] * np.eye(n, dtype=int)
        nearest = (code.shape[1] - gram.max()) // 2
        if nearest > apart and (np.abs(code.sum(0)) < n).all():
            best, apart = code, nearest
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray  # n-gram bucket x bit
    bias: np.ndarray
    trust: np.ndarray  # of each bit

    def predict(self, counts: np.ndarray, margin: float = 0.1,
                ) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Language, confidence from 0 to 1, whether it is ambiguous, and fit, per row of counts.

        The fit is the mean probability (geometric, by trust) of the bits of the language's codeword.
        """
        bits = features(counts) @ self.weights + self.bias
        loss = np.logaddexp(0, -bits[:, None, :] * self.code[None]) @ self.trust
        likely = np.exp(loss.min(1, keepdims=True) - loss)
        likely /= likely.sum(1, keepdims=True)
        ranked = np.sort(likely, 1)
        gap = ranked[:, -1] - (ranked[:, -2] if likely.shape[1] > 1 else 0)
        fit = np.exp(-loss.min(1) / max(self.trust.sum(), 1e-9))
        return [self.languages[i] for i in loss.argmin(1)], ranked[:, -1], gap < margin, fit


def features(counts: np.ndarray) -> np.ndarray:
    """Square roots of n-gram shares: rows of unit length."""
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)


def fit(counts: np.ndarray, labels: list[str], steps: int = 300, rate: float = 20.0,
        decay: float = 1e-5) -> LanguageModel:
    """Train one logistic classifier per bit by gradient descent with momentum."""
    languages = sorted(set(labels))
    code = codewords(len(languages))
    x, at = features(counts), {name: i for i, name in enumerate(languages)}
    rows = np.array([at[name] for name in labels])
    want = (code[rows] > 0).astype(np.float32)
    share = 1 / np.bincount(rows)[rows]  # every language weighs the same
    share = (share / share.sum())[:, None].astype(np.float32)
    weights, bias = np.zeros((x.shape[1], code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)
    speed, tilt = np.zeros_like(weights), np.zeros_like(bias)
    for _ in range(steps):
        off = (1 / (1 + np.exp(-(x @ weights + bias))) - want) * share
        speed = 0.9 * speed - rate * (x.T @ off + decay * weights)
        tilt = 0.9 * tilt - off.sum(0)
        weights += speed
        bias += tilt
    right = (((x @ weights + bias > 0) == (want > 0)) * share).sum(0)
    trust = np.log((right + 0.01) / (1.01 - right))
    return LanguageModel(languages, code, weights, bias, np.maximum(trust, 0) / max(trust.max(), 1e-9))


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
          rows: int = 3000) -> LanguageModel:
    """Fit the classifiers on about ``rows`` labelled documents, as many of each language.

    The sample bounds what reaches the driver; whole texts are counted on the executors. Rows without a
    language or a letter are ignored. Where none is left, as in an empty table, the model knows no
    language, and every text is ``und`` to it.
    """
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([ngram_counts(t, SIZES, BUCKETS).tobytes() for t in texts])

    sample = labelled_sample(labelled.where(F.col(text).rlike(r"\p{L}")), key, lang, rows)
    got = sample.select(lang, F.pandas_udf(counted, "binary")(F.col(text).cast("binary"))).collect()
    if not got:
        return LanguageModel([], *[np.zeros((0, 0))] * 4)
    return fit(np.stack([np.frombuffer(r[1], np.float32) for r in got]), [r[0] for r in got])


def language_of(text: Column, model: LanguageModel, margin: float = 0.1) -> Column:
    """A struct per text: ``lang``, ``score`` (0 to 1), ``ambiguous`` and ``fit`` (0 to 1).

    Null texts and texts without a letter are ``und`` with score and fit 0 and are not ambiguous, as
    are all texts to a model that knows no language.
    """
    sent = SparkSession.active().sparkContext.broadcast(model)

    def judged(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, lettered in batches:
            lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            ambiguous, fit = np.zeros(len(texts), bool), np.zeros(len(texts))
            rows = np.flatnonzero(lettered.to_numpy(bool) & bool(sent.value.languages))
            for some in np.array_split(rows, len(rows) // 512 + 1):
                if len(some):
                    counts = np.stack([ngram_counts(texts.iloc[i], SIZES, BUCKETS) for i in some])
                    lang[some], score[some], ambiguous[some], fit[some] = sent.value.predict(counts, margin)
            yield pd.DataFrame({"lang": lang, "score": score, "ambiguous": ambiguous, "fit": fit})

    return F.pandas_udf(judged, "lang string, score double, ambiguous boolean, fit double")(
        text.cast("binary"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))
