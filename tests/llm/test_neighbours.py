"""Nearest neighbours against a scan of all pairs, and the curve's own properties."""

import numpy as np
import pytest

from staffwatch.llm.neighbours import hilbert_keys, nearest, search


def test_consecutive_keys_are_neighbouring_cells():
    for axes, bits in ((2, 4), (3, 3)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), -1).reshape(-1, axes)
        keys = hilbert_keys(cells, bits)
        assert sorted(keys.tolist()) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_search_equals_a_scan_of_all_pairs(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 1, (2600, 12))
    vectors[300:1500] = vectors[7]  # very many equal vectors
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    bad = [None, [0.0] * 12, [float("nan")] * 12, [float("inf")] * 12, [1.0, None] * 6, [1.0, 2.0], []]
    rows += [(5000 + 20 * i, v, 0) for i, v in enumerate(bad)] + [(None, [9.0] * 12, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    got = {}
    for r in search(table, "vec_id % 20 = 0", k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
    assert set(got) == set(range(0, 2600, 20))
    for q in got:
        score = (vectors * vectors[q]).sum(1)
        score[q] = -np.inf
        order = np.lexsort((np.arange(2600), -score))[:10]
        assert got[q] == [(int(i), round(float(score[i]), 9)) for i in order]


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [-1.0, 0.5]), (2, [0.5, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in search(table, "vec_id = 0").orderBy("rank").collect()] == [(0, 1, 2, 0.5), (0, 2, 1, -1.0)]
    assert search(table.limit(1), "true").count() == 0
    assert search(table.limit(0), "true").count() == 0


@pytest.mark.parametrize("length", [1e-6, 1.0, 8e4, 1e6])
def test_vectors_of_any_length_keep_all_their_neighbours(length):
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, length, (3000, 64))
    vectors[1000:1040] = vectors[5]  # equal scores at the floor
    ids, asked, exact = np.arange(3000), np.arange(0, 3000, 15), []
    for q in asked:
        score = (vectors[q] * vectors).sum(1)
        score[q] = -np.inf
        exact.append(np.lexsort((ids, -score))[:20])
    floors = np.array([(vectors[q] * vectors[best[-1]]).sum() for q, best in zip(asked, exact, strict=True)])
    blocks = [nearest(asked, vectors[asked], floors, ids[a : a + 500], vectors[a : a + 500], 20) for a in range(0, 3000, 500)]
    for q, best in zip(asked, exact, strict=True):
        found = np.concatenate([b[b["query_id"] == q][["score", "vec_id"]].to_numpy() for b in blocks])
        assert found[np.lexsort((found[:, 1], -found[:, 0]))][:20, 1].tolist() == best.tolist()
