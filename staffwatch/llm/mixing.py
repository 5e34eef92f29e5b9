"""Mix sources to target weights by fitting each source's word budget exactly.

Documents are counted by source and exact length. A source whose target exceeds its size is
taken whole once or more; what remains of the target is a subset-sum problem over the length
counts. The same share of every length fills most of it, and a bounded-knapsack dynamic
programme picks how many documents of which lengths close the rest. Where that misses the target,
as with a few very long documents, a search over all documents, largest first, decides anew.
Documents of a length are then picked in the order of a seeded hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from staffwatch.llm.common import WORD, stored

CAP = 3
WINDOW = 1 << 15  # words of a budget that the dynamic programme closes
SUMS = 1 << 23  # sums that the search over all documents may hold, over all its steps


def share_targets(sizes: dict[str | None, int], weights: Sequence[float] = (5, 2, 1),
                  cap: float = CAP) -> dict[str | None, float]:
    """Words each source should give: the total of all sizes shared by weight.

    Weights repeat over the sources in code-point order, a null source last. No target exceeds
    ``cap`` times its source's size; the excess is shared again among the other sources.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: float(weights[i % len(weights)]) for i, s in enumerate(names)}
    left, free, out = float(sum(sizes.values())), set(names), {}
    while free:
        unit = left / sum(weight[s] for s in names if s in free)
        over = [s for s in names if s in free and unit * weight[s] > cap * sizes[s]]
        if not over:
            return out | {s: unit * weight[s] for s in free}
        for s in over:
            out[s] = float(cap * sizes[s])
            left -= out[s]
            free.discard(s)
    return out


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int,
               window: int = WINDOW) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest ``budget``.

    The same share of every length is kept where it can meet the budget as nearly as the lengths'
    common divisor allows. Otherwise all documents are searched for the nearest sum on either side.
    """
    lengths, counts = lengths.astype(np.int64), counts.astype(np.int64)
    total = int((lengths * counts).sum())
    if budget <= 0 or total == 0:
        return np.zeros(len(lengths), dtype=np.int64)
    if budget >= total:
        return counts
    take = fit_share(lengths, counts, budget, window)
    step = int(np.gcd.reduce(lengths[counts > 0]))
    off = abs(budget - int((take * lengths).sum()))
    if off <= min(budget % step, -budget % step):
        return take
    return search_sums(lengths, counts, budget, take)


def in_powers(count: int) -> list[int]:
    """Group sizes that add up to ``count`` and, in some choice, to every smaller number."""
    groups, n = [], 1
    while count > 0:
        groups.append(min(n, count))
        count -= n
        n *= 2
    return groups


def search_sums(lengths: np.ndarray, counts: np.ndarray, budget: int, take: np.ndarray,
                room: int = SUMS) -> np.ndarray:
    """The choice of documents nearest ``budget``, or ``take`` if none is nearer.

    Builds all sums that can still come nearer than the best one, largest groups of documents
    first. The result is exact while a step has at most ``room`` sums divided by the number of
    groups; beyond that, sums spread evenly over the range go on.
    """
    groups = sorted(((n * int(lengths[i]), i, n) for i in np.flatnonzero(lengths > 0)
                     for n in in_powers(int(counts[i]))), reverse=True)
    most, rest = max(room // len(groups), 16), sum(words for words, _, _ in groups)
    best, end, at = abs(budget - int((take * lengths).sum())), None, 0
    steps = [np.zeros(1, np.int64)]
    if budget < best:
        best, end = budget, 0
    for k, (words, _, _) in enumerate(groups, 1):
        rest -= words
        sums = np.union1d(steps[-1], steps[-1] + words)
        near = int(np.abs(sums - budget).argmin())
        if abs(int(sums[near]) - budget) < best:
            best, end, at = abs(int(sums[near]) - budget), k, int(sums[near])
        steps.append(sums)
        if best == 0:
            break
        sums = sums[(sums < budget + best) & (sums + rest > budget - best)]
        if len(sums) > most:
            # The lowest and the highest of each stretch, so that both ends of the range stay.
            stretch = (sums - sums[0]) // ((int(sums[-1]) - int(sums[0])) // (most // 2) + 1)
            turn = np.flatnonzero(np.diff(stretch)) + 1
            sums = sums[np.unique(np.concatenate(([0], turn - 1, turn, [len(sums) - 1])))]
        if not len(sums):
            break
        steps[-1] = sums
    if end is None:
        return take
    take = np.where(lengths > 0, 0, take)
    for k in range(end, 0, -1):
        words, i, n = groups[k - 1]
        before = steps[k - 1]
        place = np.searchsorted(before, at)
        if place == len(before) or before[place] != at:
            take[i] += n
            at -= words
    return take


def fit_share(lengths: np.ndarray, counts: np.ndarray, budget: int, window: int) -> np.ndarray:
    """Documents of each length, near the same share of all, with at most ``budget`` words.

    Takes that share first, then long documents while more than ``window`` words are missing, and
    closes the rest by dynamic programming over the documents left.
    """
    total = int((lengths * counts).sum())
    take = np.minimum((counts * (budget / total)).astype(np.int64), counts)
    left = budget - int((take * lengths).sum())
    order = [i for i in np.argsort(-lengths) if lengths[i] > 0]
    for i in order:
        if left <= window:
            break
        n = min(int(counts[i] - take[i]), (left - window) // int(lengths[i]) + 1,
                left // int(lengths[i]))
        take[i] += n
        left -= n * int(lengths[i])
    parts = []  # (length index, documents) with the counts split into powers of two
    for i in reversed(order):
        parts += [(i, n) for n in in_powers(min(int(counts[i] - take[i]), left // int(lengths[i])))]
    limit, sums, steps = (1 << (min(left, 2 * window) + 1)) - 1, 1, []
    for i, n in parts:
        grown = (sums | (sums << (n * int(lengths[i])))) & limit
        if grown != sums:
            steps.append((i, n, sums))
            sums = grown
        if sums >> min(left, 2 * window) & 1:
            break
    at = sums.bit_length() - 1
    for i, n, before in reversed(steps):
        if not before >> at & 1:
            take[i] += n
            at -= n * int(lengths[i])
    return take


def mix_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), cap: int = CAP, seed: int = 7,
             key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Per document: its size in words, its source's size and target, and its copies in the mix.

    Returns ``key, source, size, source_size, target, copies``. Null and empty texts have no
    words and get no copies unless their source is taken whole. Repeated rows are documents of
    their own; extra columns are ignored; an empty table gives an empty plan. The same rows and
    seed give the same mix. Per-source sums reach the driver, one row a source.
    """
    spark = docs.sparkSession
    sized = stored(docs.select(
        F.col(key).alias("key"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("order"),
    ).withColumn("part", F.pmod("order", F.lit(256)).cast("int")), "mix-sizes")
    cells = sized.groupBy("source", "size", "part").agg(F.count("*").alias("n"))
    sizes = {r.source: r.words for r in
             sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    targets = share_targets(sizes, weights, cap)
    shares = spark.createDataFrame(
        [(s, sizes[s], float(t)) for s, t in targets.items()],
        "source string, source_size long, target double")

    def fit_source(counted: pd.DataFrame) -> pd.DataFrame:
        name = counted["source"].iloc[0]
        name = None if pd.isna(name) else name
        size, target = sizes[name], targets[name]
        rounds = min(int(target // size), cap) if size else 0
        counted = counted.sort_values("size")
        picked = fit_budget(counted["size"].to_numpy(), counted["n"].to_numpy(),
                            round(target) - rounds * size)
        return counted.assign(rounds=rounds, picked=picked)[["source", "size", "rounds", "picked"]]

    picks = (cells.groupBy("source", "size").agg(F.sum("n").alias("n"))
             .groupBy("source").applyInPandas(
                 fit_source, "source string, size long, rounds long, picked long"))
    # Documents of one length can be very many, so each (length, hash part) is ranked alone
    # and starts after the documents of the parts before it.
    before = (Window.partitionBy("source", "size").orderBy("part")
              .rowsBetween(Window.unboundedPreceding, -1))
    cells = cells.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0)))
    same = lambda a, b, names: [a[c].eqNullSafe(b[c]) for c in names]
    quota = (cells.join(picks, same(cells, picks, ["source", "size"]))
             .select(cells["source"], cells["size"], "part", "rounds",
                     (F.col("picked") - F.col("earlier")).alias("room")))
    ranked = sized.withColumn("place", F.row_number().over(
        Window.partitionBy("source", "size", "part").orderBy("order", "key")))
    planned = (ranked.join(quota, same(ranked, quota, ["source", "size", "part"]))
               .select("key", ranked["source"], ranked["size"],
                       (F.col("rounds") + (F.col("place") <= F.col("room")).cast("long"))
                       .alias("copies")))
    return (planned.join(shares, planned["source"].eqNullSafe(shares["source"]))
            .select(F.col("key").alias(key), planned["source"].alias(source), "size",
                    "source_size", "target", "copies"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), cap: int = CAP, seed: int = 7,
        key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed corpus: every document as many times as its plan says, with all its columns.

    Rows that share a key are one document here and each gets that document's copies.
    """
    plan = (mix_plan(docs, weights, cap, seed, key, text, source)
            .groupBy(F.col(key).alias("_mixed_key")).agg(F.max("copies").alias("_mixed_copies"))
            .where("_mixed_copies > 0"))
    return (docs.join(plan, docs[key].eqNullSafe(plan["_mixed_key"]))
            .withColumn("_mixed_copy", F.explode(F.sequence(F.lit(1), F.col("_mixed_copies"))))
            .drop("_mixed_key", "_mixed_copies", "_mixed_copy"))
