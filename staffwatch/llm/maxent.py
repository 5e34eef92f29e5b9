"""Score texts with a hashed maximum-entropy language model.

The next word's probability has two factors. A softmax over word classes reads hashed features of
the words before it: the last word, the last two, and the one before the last on its own. Within
its class a word's share is its smoothed count. Classes group words of like frequency, so the
softmax stays small whatever the vocabulary.

Word counts cover the whole corpus and stay distributed: only the most frequent words, which make
up most of any text, travel to every task; the counts of all others are joined by their hash.
Training runs in rounds. Every task takes gradient steps over its share of the texts, and the
tasks' weights are averaged into the next round's start.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from staffwatch.llm.common import stored
from staffwatch.llm.wordhash import mix, word_hashes

FREQUENT = 1 << 17  # words whose counts every task holds
CLASSES, BUCKETS = 24, 1 << 15
STEP = 1 << 13  # words scored or learned from at once
END = np.array([0x5EED], np.uint64)  # stands for the end of a text, and for what precedes its start
ROUNDS = 2
PARTS = 8


def tokens(text: bytes | None) -> np.ndarray:
    """The text's word hashes and one end mark."""
    return np.concatenate((word_hashes(text), END))


@dataclass
class Vocabulary:
    """Counts of the most frequent words, their classes, and the size of every class."""

    keys: np.ndarray  # sorted hashes
    counts: np.ndarray
    classes: np.ndarray
    log_mass: np.ndarray  # log10 of each class's smoothed count
    total: int  # words learned from
    distinct: int

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of each word and whether it is there; the last class holds all others."""
        at = np.minimum(np.searchsorted(self.keys, words), len(self.keys) - 1)
        return at, self.keys[at] == words

    def class_of(self, words: np.ndarray) -> np.ndarray:
        at, known = self.find(words)
        return np.where(known, self.classes[at], CLASSES - 1)


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (hash) and ``n`` for every word of the texts, end marks included."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                word, n = np.unique(np.concatenate([tokens(t) for t in batch["text"]]), return_counts=True)
                yield pd.DataFrame({"word": word.view(np.int64), "n": n})

    texts = docs.select(F.col(text).cast("binary").alias("text"))
    return texts.mapInPandas(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame, frequent: int = FREQUENT) -> Vocabulary:
    """Keep the ``frequent`` commonest words and deal them into classes of like frequency."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(frequent).toPandas()
    n = top["n"].to_numpy(np.int64)
    keys = top["word"].to_numpy(np.int64).view(np.uint64)
    if not len(n):
        n, keys = np.zeros(1, np.int64), END
    reach = np.cumsum(np.sqrt(n + 1.0))
    classes = np.minimum((reach / reach[-1] * (CLASSES - 1)).astype(np.int64), CLASSES - 2)
    mass = np.bincount(classes, n + 1.0, CLASSES)
    mass[-1] = max(total + distinct + 1 - mass.sum(), 1)
    order = np.argsort(keys)
    return Vocabulary(keys[order], n[order], classes[order], np.log10(np.maximum(mass, 1)), total, distinct)


def features(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashed history of every word: three buckets each. ``starts``: where texts begin."""
    last = np.concatenate((END, words[:-1]))
    last[starts] = END[0]
    before = np.concatenate((END, last[:-1]))
    before[starts] = END[0]
    hashed = np.stack((mix(last), mix(last * np.uint64(3) + mix(before)), mix(before + np.uint64(7))), 1)
    return (hashed & np.uint64(BUCKETS - 1)).astype(np.int64)


def class_odds(weights: np.ndarray, history: np.ndarray) -> np.ndarray:
    """Log-probability (natural) of every class after each history; the last row is the bias."""
    z = weights[history].sum(1) + weights[-1]
    z -= z.max(1, keepdims=True)
    return z - np.log(np.exp(z).sum(1, keepdims=True))


def learn(weights: np.ndarray, past: np.ndarray, history: np.ndarray, classes: np.ndarray,
          rate: float = 0.2) -> None:
    """One adaptive gradient step, in place."""
    off = np.exp(class_odds(weights, history))
    off[np.arange(len(classes)), classes] -= 1
    off /= len(classes) ** 0.5
    flat = history.ravel()
    order = np.argsort(flat, kind="stable")
    rows, cuts = np.unique(flat[order], return_index=True)
    slope = np.add.reduceat(off[order // 3], cuts, axis=0)
    rows = np.append(rows, len(weights) - 1)
    slope = np.concatenate((slope, off.sum(0, keepdims=True)))
    past[rows] += slope**2
    weights[rows] -= rate * slope / np.sqrt(past[rows] + 1e-3)


def _joined(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """All words of some texts in a row, and where each text begins."""
    own = [tokens(t) for t in texts]
    return np.concatenate(own), np.cumsum([0, *map(len, own[:-1])])


def train(docs: DataFrame, known: Vocabulary, text: str = "text", rounds: int = ROUNDS) -> np.ndarray:
    """Class weights learned from every text once, in ``rounds`` disjoint shares of the texts."""
    context = docs.sparkSession.sparkContext
    words = context.broadcast(known)
    weights = np.zeros((BUCKETS + 1, CLASSES), np.float32)
    texts = docs.select(F.col(text).cast("binary").alias("text"))
    for turn in range(rounds):
        start = context.broadcast(weights)

        def stepped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own, seen = start.value.copy(), 0
            past = np.zeros_like(own)
            for batch in batches:
                for some in np.array_split(batch["text"], len(batch) // 256 + 1):
                    if len(some):
                        row, starts = _joined(some)
                        history, classes = features(row, starts), words.value.class_of(row)
                        for a in range(0, len(row), STEP):
                            learn(own, past, history[a : a + STEP], classes[a : a + STEP])
                        seen += len(row)
            if seen:
                yield pd.DataFrame({"part": range(PARTS), "seen": float(seen), "weights": [
                    (p * np.float32(seen)).tobytes() for p in np.array_split(own, PARTS)]})

        def added(parts: pd.DataFrame) -> pd.DataFrame:
            total = sum(np.frombuffer(w, np.float32).astype(np.float64) for w in parts["weights"])
            return pd.DataFrame({"part": parts["part"][:1], "weights": [
                (total / parts["seen"].sum()).astype(np.float32).tobytes()]})

        share = F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn
        got = (texts.where(share).mapInPandas(stepped, "part int, seen double, weights binary")
               .groupBy("part").applyInPandas(added, "part int, weights binary").orderBy("part").collect())
        if got:
            weights = np.concatenate([np.frombuffer(r.weights, np.float32).reshape(-1, CLASSES) for r in got])
    return weights


def score_texts(docs: DataFrame, learn_from: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the rows where the SQL condition ``learn_from`` holds, and score every row.

    Returns ``key, n_tokens, n_known, train_tokens, base_score, score``: words with the end mark,
    those seen in training, the training words, and the log10 probability of the text by smoothed
    counts alone and by the model. Null and empty texts are an end mark. Repeated rows are scored
    alike, each on its own; extra columns are ignored; an empty table gives no rows.
    """
    counts = stored(count_words(docs.where(learn_from), text), "word-counts")
    known = vocabulary(counts)
    weights = train(docs.where(learn_from), known, text)
    context = docs.sparkSession.sparkContext
    words, learned = context.broadcast(known), context.broadcast(weights)

    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocab = words.value
        logs = np.log10(vocab.counts + 1.0)
        for texts in batches:
            parts = []
            for some in np.array_split(texts, len(texts) // 256 + 1):
                if not len(some):
                    continue
                row, starts = _joined(some)
                at, there = vocab.find(row)
                classes, history = np.where(there, vocab.classes[at], CLASSES - 1), features(row, starts)
                odds = np.concatenate([
                    np.take_along_axis(class_odds(learned.value, history[a : a + STEP]),
                                       classes[a : a + STEP, None], 1)[:, 0]
                    for a in range(0, len(row), STEP)]).astype(np.float64) / np.log(10)
                common = np.add.reduceat(np.where(there, logs[at], 0), starts)
                rare = np.split(row.view(np.int64), starts[1:])
                parts.append(pd.DataFrame({
                    "n_tokens": np.diff(np.append(starts, len(row))),
                    "n_common": np.add.reduceat((there & (vocab.counts[at] > 0)).astype(np.int64), starts),
                    "common": common, "history": np.add.reduceat(odds - vocab.log_mass[classes], starts),
                    "rare": [r[~t] for r, t in zip(rare, np.split(there, starts[1:]), strict=True)]}))
            yield pd.concat(parts) if parts else pd.DataFrame(
                columns=["n_tokens", "n_common", "common", "history", "rare"])

    scored = F.pandas_udf(scored, "n_tokens long, n_common long, common double, history double, rare array<long>")
    rows = stored(docs.select(F.col(key).alias("id"), scored(F.col(text).cast("binary")).alias("s"))
                  .select("id", "s.*", F.monotonically_increasing_id().alias("row")), "text-scores")
    rare = (rows.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log")))
    shares = F.col("common") + F.coalesce("rare_log", F.lit(0.0))
    return rows.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(key), "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(known.total).cast("long").alias("train_tokens"),
        (shares - F.col("n_tokens") * float(np.log10(known.total + known.distinct + 1))).alias("base_score"),
        (shares + F.col("history")).alias("score"))
