"""Nearest neighbours by inner product, along several shifted Hilbert curves.

Each curve orders all vectors by the Hilbert key of a random projection with a random shift. Spark
range-partitions the vectors by key; every query is compared with the windows of keys around it,
and the finds of all curves merge. That gives a good floor for the score of the k-th neighbour.
A last pass reranks against all vectors in blocks of the first curve: a block is skipped when its
centre and radius show that nothing in it can reach a query's floor. On vectors with structure
that skips most blocks; where directions are spread evenly no index can, and the pass stays exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from staffwatch.llm.common import stored

CURVES, AXES, BITS = 3, 8, 7
WINDOW = 1024
QUERIES_AT_ONCE = 16_384
FOUND = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of every grid cell (rows of non-negative integers) along the Hilbert curve."""
    x = cells.astype(np.int64).T.copy()
    step = 1 << (bits - 1)
    while step > 1:
        for i in range(len(x)):
            high = (x[i] & step) > 0
            swapped = np.where(high, 0, (x[0] ^ x[i]) & (step - 1))
            x[0] ^= np.where(high, step - 1, swapped)
            if i:
                x[i] ^= swapped
        step >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    step = 1 << (bits - 1)
    while step > 1:
        turn ^= np.where(x[-1] & step, step - 1, 0)
        step >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> bit & 1)
    return key


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Keys of vectors along one curve: projected, scaled to the grid, and shifted."""
    rng = np.random.default_rng(curve)
    spread = vectors @ rng.normal(0, 1, (vectors.shape[1], AXES))
    spread /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    cells = (spread / 6 + 0.5 + rng.uniform(-0.1, 0.1, AXES)) * (1 << BITS)
    return hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1))


def takes_part(vector: Column) -> Column:
    """Whether a vector is there, has only finite components, and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, ids: np.ndarray,
            vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of each query that reach its floor; ties go to the smaller id."""
    centre = vectors.mean(0)
    radius = np.linalg.norm(vectors - centre, axis=1).max()
    lengths = np.linalg.norm(queries, axis=1)
    # Products computed in another order differ by far less than this.
    slack = 1e-12 * lengths * np.linalg.norm(vectors, axis=1).max()
    able = np.flatnonzero(queries @ centre + lengths * radius >= floors - slack)
    parts = []
    for some in np.array_split(able, len(able) * len(ids) // (1 << 21) + 1):
        near = queries[some] @ vectors.T
        near[query_ids[some][:, None] == ids] = -np.inf
        least = floors[some]
        if len(ids) > k:
            least = np.maximum(least, np.partition(near, -k, axis=1)[:, -k])
        q, v = np.nonzero((near >= (least - slack[some])[:, None]) & (near > -np.inf))
        # The product above may differ in the last bits between equal vectors; this one cannot.
        score = np.concatenate([(queries[some[q[a : a + 65536]]] * vectors[v[a : a + 65536]]).sum(1)
                                for a in range(0, max(len(q), 1), 65536)])
        order = np.lexsort((ids[v], -score, q))
        q, v, score = q[order], v[order], score[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        parts.append(pd.DataFrame({"query_id": query_ids[some[q]], "vec_id": ids[v], "score": score})[place < k])
    return pd.concat(parts)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(table: DataFrame, is_query: str, k: int = 20, key: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of every row where the SQL condition ``is_query`` holds.

    Returns ``query_id, rank, vec_id, score``, nearest first. Vectors that are null, zero or hold
    a null or non-finite component take no part, nor do rows without a key or with a vector of
    another length than most. Equal vectors are separate neighbours. Fewer than ``k`` other rows
    give them all; an empty table gives none. Extra columns are ignored.
    """
    spark = table.sparkSession
    rows = (table.where(F.col(key).isNotNull() & takes_part(F.col(vector)))
            .select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"),
                    F.expr(is_query).alias("asks")))
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def keyed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            keys = np.stack([curve_keys(_matrix(vectors), c) for c in range(CURVES)], 1)
            yield pd.Series(list(keys))

    rows = stored(rows.where(F.size("v") == usual.n)
                  .withColumn("keys", F.pandas_udf(keyed, "array<long>")("v"))
                  .repartitionByRange(F.col("keys")[0], "id").sortWithinPartitions(F.col("keys")[0], "id"),
                  "curve-order")

    def windowed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch])
            while len(held) > WINDOW:  # windows overlap by half
                yield around(held.iloc[:WINDOW])
                held = held.iloc[WINDOW // 2 :]
        if held is not None and len(held):
            yield around(held)

    def around(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["asks"].to_numpy(bool)
        vectors, ids = _matrix(rows["v"]), rows["id"].to_numpy()
        return nearest(ids[asks], vectors[asks], np.full(asks.sum(), -np.inf), ids, vectors, k)

    near = None
    for curve in range(CURVES):
        place = F.col("keys")[curve]
        found = (rows.repartitionByRange(place, "id").sortWithinPartitions(place, "id")
                 .select("id", "v", "asks").mapInPandas(windowed, FOUND))
        near = found if near is None else near.union(found)
    floors = (_best(near.dropDuplicates(["query_id", "vec_id"]), k).groupBy("query_id")
              .agg(F.when(F.count("*") == k, F.min("score")).alias("floor")))
    queries = stored(rows.where("asks").select("id", "v").join(floors, F.col("id") == F.col("query_id"), "left")
                     .select("id", "v", F.coalesce("floor", F.lit(float("-inf"))).alias("floor")), "queries")

    slices, out = -(-queries.count() // QUERIES_AT_ONCE), spark.createDataFrame([], FOUND)
    for part in range(slices):
        asked = queries.where(F.pmod(F.xxhash64("id"), F.lit(slices)) == part).toPandas()
        if len(asked):
            sent = spark.sparkContext.broadcast(
                (asked["id"].to_numpy(), _matrix(asked["v"]), asked["floor"].to_numpy()))

            def reranked(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
                for batch in batches:
                    for a in range(0, len(batch), WINDOW):
                        rows = batch.iloc[a : a + WINDOW]
                        yield nearest(*sent.value, rows["id"].to_numpy(), _matrix(rows["v"]), k)

            out = out.union(rows.select("id", "v").mapInPandas(reranked, FOUND))
    return _best(out, k).select("query_id", "rank", "vec_id", "score")
