"""Near-duplicate groups against a comparison of every pair."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffwatch.llm.components import components
from staffwatch.llm.jaccard import PERCENT, Cells, _first_meetings, _later_meetings, linked, near_duplicates, shingles, tree_links
from staffwatch.llm.wordhash import CHUNK, word_hashes


def shingle_set(text, words=3):
    w = text.lower().split()
    return {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()


def groups(ids, edges):
    root = {i: i for i in ids}
    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in edges:
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}


def by_pairs(texts):
    sets = {i: shingle_set(t) for i, t in texts.items() if t}
    return groups(texts, [(a, b) for a, b in combinations(sets, 2) if sets[a] and
                          100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])])


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"e{rng.random()}"
    return words


def test_words_hash_alike_wherever_they_stand():
    a = word_hashes(b"one TWO\n\tthree one")
    b = word_hashes(b"x " * CHUNK + b"  Three two one " + b"y" * (CHUNK + 9) + b" one")
    assert a[0] == a[3] and len(set(a.tolist())) == 3
    assert b[-5:-2].tolist() == [a[2], a[1], a[0]] and b[-1] == a[0] and len(b) == CHUNK + 5
    assert len(word_hashes(None)) == len(word_hashes(b" \n")) == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_always_share_a_cell(percent):
    rng, cells = np.random.default_rng(0), Cells(percent)
    for n in [*range(1, 60), 150, 700, 3000]:
        for _ in range(20):
            a = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
            drop = int(rng.integers(0, n * (100 - percent) // 90 + 1))
            add = rng.integers(0, 2**63, int(rng.integers(0, n * (100 - percent) // 90 + 1))).astype(np.uint64)
            b = np.unique(np.concatenate((rng.permutation(a)[drop:], add)))
            if len(b) and linked(a, b, percent):
                assert set(cells.of(a).tolist()) & set(cells.of(b).tolist())


def test_tree_connects_what_all_pairs_connect():
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        base = [f"w{rng.random()}" for _ in range(rng.randint(20, 300))]
        texts += [" ".join(edited(rng, base, rng.randint(0, 1 + len(base) // 40))) for _ in range(12)]
    sets = [shingles(t.encode()) for t in texts]
    every = [(i, j) for i, j in combinations(range(len(sets)), 2) if linked(sets[i], sets[j], PERCENT)]
    assert groups(range(len(sets)), tree_links(sets)) == groups(range(len(sets)), every)


def test_groups_equal_a_comparison_of_every_pair(spark, monkeypatch):
    monkeypatch.setattr("staffwatch.llm.jaccard.LEAF_SHINGLES", 2000)  # so that leaves must meet
    monkeypatch.setattr("staffwatch.llm.jaccard.CELLS_A_TASK", 500)
    monkeypatch.setattr("staffwatch.llm.jaccard.LEAF_TEXTS", 3)
    rng, texts = random.Random(5), {}
    for _ in range(25):
        base = [f"w{rng.random()}" for _ in range(rng.choice([1, 2, 3, 12, 40, 200, 600]))]
        for _ in range(rng.randint(1, 14)):
            texts[len(texts)] = " ".join(edited(rng, base, rng.choice([0, 0, 1, 2, len(base) // 60])))
    texts |= {1000: None, 1001: "", 1002: " \n", 1003: "A b", 1004: "a\tB", 1005: "a", 1006: "a b c"}
    docs = spark.createDataFrame([(i, t, i) for i, t in texts.items()] + [(1003, "A b", 0), (None, "a b", 0)],
                                 "doc_id long, text string, n long")
    got = near_duplicates(docs, 3, 90).collect()
    assert len(got) == len(texts) + 2
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == by_pairs(texts)
    assert {r.doc_id: r.n_shingles for r in got if r.doc_id is not None} == {
        i: len(shingle_set(t or "")) for i, t in texts.items()}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_rows_of_a_large_family_grow_with_its_texts(spark):
    for leaves in (10, 40):
        family = spark.range(leaves * 100).selectExpr("id node", f"{leaves} leaves", "0 component", "1 weight",
                                                      "if(id < 30, id, 99) part")
        first = family.select(F.explode(_first_meetings()).alias("m")).groupBy("m").count().toPandas()["count"]
        assert len(first) == leaves and first.sum() < 1.2 * leaves * 100 and first.max() < 200
        later = _later_meetings(family, "component", 100).select("part", F.explode("meetings").alias("m")).toPandas()
        assert len(later) == leaves * 100 + 30 * leaves - 30
        assert (later[later["part"] < 30].groupby("m")["part"].nunique() == 30).all()
        assert _later_meetings(family.withColumn("part", F.lit(1)), "component", 100).isEmpty()


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 199)]
    got = components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = dict.fromkeys(range(61), 0) | dict.fromkeys(range(100, 160), 100) | {199: 199, 200: 199}
    assert {r.node: r.component for r in got} == want and len(got) == len(want)
