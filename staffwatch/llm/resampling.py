"""Draw documents that read like a target collection (importance resampling over hashed features).

A feature is a run of words; its bucket is its CRC-32 modulo the number of buckets. A bucket that holds
more of the target's features than of the corpus's has a positive gain. A document's weight is its mean
gain. Noise that the document's id decides is added, and the highest scores are drawn, which draws
documents without repeats in proportion to the exponential of their weights.

Most words of a text are few different ones. Their CRC states, and the CRCs of frequent pairs, are
looked up in a vocabulary that every task gets; every other feature's CRC is worked out on the spot. The
vocabulary decides how fast features are hashed, never what they hash to.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from staffwatch.llm.common import stored

# Digits, letters and all bytes of other characters make up words; A-Z count as a-z.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                   for c in range(256))
HEAD = 20_000  # entries of the vocabulary for words, and of that for pairs
HEAD_BYTES = 64  # a longer word or pair has no entry, which bounds the vocabulary to a few MB


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class Words(dict):
    """The CRC state behind each word: looked up for frequent ones, else worked out."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


def hashed(words: Sequence[bytes], longest: int, known: Words, pairs: dict[tuple[bytes, bytes], int]) -> np.ndarray:
    """CRC-32 of all runs of 1 to ``longest`` words, joined by one space."""
    states, out = list(map(known.__getitem__, words)), []
    for n in range(1, longest + 1):
        if n == 2:
            found = map(pairs.get, zip(words, words[1:]))
            states = [crc32(b" " + w, s) if p is None else p for p, s, w in zip(found, states, words[1:])]
        elif n > 2:
            states = [crc32(b" " + w, s) for s, w in zip(states, words[n - 1 :])]
        out.append(np.array(states, np.uint32))
    return np.concatenate(out)


def frequent(docs: DataFrame, text: str, longest: int) -> tuple[Words, dict[tuple[bytes, bytes], int]]:
    """The vocabulary: CRCs of the most frequent words and pairs over all texts.

    A batch of texts reports what makes up at least one in ``HEAD`` of its words, so it reports at most
    ``HEAD`` of either kind, and whatever is as frequent in all texts is reported by some batch.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, total = (Counter(), Counter()), 0
            for value in batch["text"].to_pylist():
                words = words_of(value)
                total += len(words)
                seen[0].update(words)
                if longest > 1:
                    seen[1].update(b" ".join(p) for p in zip(words, words[1:]))
            rows = [(w, n) for c in seen for w, n in c.items() if n * HEAD >= total and len(w) <= HEAD_BYTES]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in
                                              enumerate((pa.binary(), pa.int64()))], ["feature", "n"])

    counts = docs.select(F.col(text).cast("binary").alias("text")).mapInArrow(count, "feature binary, n long").groupBy(
        "feature").agg(F.sum("n").alias("n"))
    is_pair, top = F.instr(F.col("feature").cast("string"), " ") > 0, [F.desc("n"), F.asc("feature")]
    rows = counts.where(~is_pair).orderBy(*top).limit(HEAD)
    if longest > 1:
        rows = rows.union(counts.where(is_pair).orderBy(*top).limit(HEAD))
    features = [bytes(r["feature"]) for r in rows.collect()]
    return (Words({f: crc32(f) for f in features if b" " not in f}),
            {tuple(f.split(b" ")): crc32(f) for f in features if b" " in f})


def featurize(docs: DataFrame, vocabulary, key: str | None, text: str, longest: int, buckets: int) -> DataFrame:
    """``key, n_words, n_features, buckets`` of every text, written once; buckets are packed numbers."""
    sent, packed = docs.sparkSession.sparkContext.broadcast(vocabulary), np.min_scalar_type(buckets - 1)

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, pairs = sent.value
        for batch in batches:
            words = [words_of(t) for t in batch["text"].to_pylist()]
            found = [(hashed(w, longest, known, pairs) % buckets).astype(packed) for w in words]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(map(len, words), pa.int64()), pa.array(map(len, found), pa.int64()),
                 pa.array([f.tobytes() for f in found], pa.binary())], ["key", "n_words", "n_features", "buckets"])

    rows = docs.select((F.col(key) if key else F.lit(0)).alias("key"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return stored(rows.mapInArrow(hash_texts, f"key {kind}, n_words long, n_features long, buckets binary"), "features")


def totals(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features each bucket holds: every task sums its own, Spark sums the tasks'."""
    packed = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(buckets, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch["buckets"].to_pylist()), packed), minlength=buckets)
        full = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(held[full])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(
            F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket a thousand times the logarithm of the target's share over the corpus's, both smoothed."""
    size, s_all, t_all = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(features: DataFrame, gain: np.ndarray) -> DataFrame:
    """``key, n_words, n_features, weight``: the floored mean gain, 0 without features."""
    sent, packed = features.sparkSession.sparkContext.broadcast(gain), np.min_scalar_type(len(gain) - 1)

    def mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [int(sent.value[np.frombuffer(b, packed)].sum()) // max(len(b) // packed.itemsize, 1)
                    for b in batch["buckets"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["key"], batch["n_words"], batch["n_features"], pa.array(sums, pa.int64())],
                                             ["key", "n_words", "n_features", "weight"])

    kind = features.schema["key"].dataType.simpleString()
    return features.mapInArrow(mean, f"key {kind}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` words or more, those most like ``target``.

    Per row of ``docs``: ``key``, ``n_features``, ``weight``, ``score`` and ``rank``, which counts the drawn
    rows from 1 (highest score, then smallest key) and is null for all others. The same seed draws the
    same documents. Null and empty texts have no features and weight 0. Rows that share a key share their
    noise. Other columns are ignored; an empty target favours rare buckets, empty ``docs`` give no rows.
    """
    vocabulary = frequent(docs, text, longest)
    features = featurize(docs, vocabulary, key, text, longest, buckets)
    wanted = totals(featurize(target, vocabulary, None, text, longest, buckets), buckets)
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit("")))
    place = (F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(place)))
    scored = stored(weigh(features, gains(totals(features, buckets), wanted)).select(
        "*", (F.col("weight") + noise).alias("score")), "resampling")

    # Scores are whole numbers in a range of some ten thousand, whatever the input; so counts by score
    # give each score's first rank, and no task orders more than the documents of one score.
    long_enough = F.col("n_words") >= least_words
    by_score = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    counts = scored.where(long_enough).groupBy("score").agg(F.count("*").alias("n"))
    draw = scored.where(long_enough).count() * percent // 100
    above = counts.select("score", F.coalesce(F.sum("n").over(by_score), F.lit(0)).alias("above")).where(F.col("above") < draw)
    firsts = {r["score"]: r["above"] for r in above.collect()}
    cut = min(firsts, default=None)
    row = F.row_number().over(Window.partitionBy("score").orderBy(F.asc_nulls_last("key")))
    starts = F.broadcast(docs.sparkSession.createDataFrame(list(firsts.items()), "score long, above long"))
    near = F.coalesce(long_enough & (F.col("score") >= F.lit(cut)), F.lit(False))
    drawn = scored.where(near).withColumn("row", row).join(starts, "score").select(
        "key", "n_features", "weight", "score", (F.col("above") + F.col("row")).alias("rank"))
    rank = F.when(F.col("rank") <= draw, F.col("rank"))
    return drawn.union(scored.where(~near).select("key", "n_features", "weight", "score", F.lit(None).cast("long"))).select(
        F.col("key").alias(key), "n_features", "weight", "score", rank.alias("rank"))
