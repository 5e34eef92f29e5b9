"""Source mixing: targets worked by hand, budgets against exhaustive search, whole plans."""

import itertools

import numpy as np
import pytest

from staffwatch.llm.mixing import fit_budget, mix, mix_plan, share_targets


def test_targets_by_hand():
    assert share_targets({"b": 100, "a": 100, None: 100}) == {"a": 187.5, "b": 75.0, None: 37.5}
    # a would get 5/8 of 1010 but stops at 30; b and c share the other 980 two to one.
    got = share_targets({"a": 10, "b": 500, "c": 500})
    assert got == {"a": 30.0, "b": pytest.approx(980 * 2 / 3), "c": pytest.approx(980 / 3)}
    assert share_targets({"a": 0, "b": 5}) == {"a": 0.0, "b": 5.0}
    assert share_targets({}) == {}


def test_budget_is_the_nearest_reachable_sum():
    rng = np.random.default_rng(3)
    for _ in range(60):
        lengths = rng.choice(np.arange(3, 40), 4, replace=False)
        counts = rng.integers(0, 4, 4)
        total = int((lengths * counts).sum())
        reachable = {int((np.array(n) * lengths).sum())
                     for n in itertools.product(*[range(c + 1) for c in counts])}
        for budget in (0, total // 3, total // 2, total * 4 // 5, total):
            take = fit_budget(lengths, counts, budget)
            assert (take <= counts).all() and (take >= 0).all()
            assert abs(int((take * lengths).sum()) - budget) == min(abs(s - budget) for s in reachable)


@pytest.mark.parametrize("lengths, counts, budget, nearest", [
    ([100, 1000], [4, 1], 1120, 1100),
    ([50, 1_000_000], [10_000, 1], 1_200_000, 1_200_000),
    ([50, 1_000_000_000], [10_000_000, 1], 1_200_000_000, 1_200_000_000),
    ([4_000_000, 5_000_000, 7_000_000], [1, 1, 1], 9_000_000, 9_000_000),
    ([10, 95], [3, 1], 90, 95),
])
def test_few_long_documents_meet_the_budget(lengths, counts, budget, nearest):
    take = fit_budget(np.array(lengths), np.array(counts), budget)
    assert (take <= counts).all() and int((take * lengths).sum()) == nearest


def test_long_documents_beyond_the_window():
    take = fit_budget(np.array([1, 50_000]), np.array([10, 9]), 270_003)
    assert int((take * [1, 50_000]).sum()) == 250_010


def test_plan_over_odd_rows(spark):
    rows = [(i, "w " * (i % 9), "a" if i % 3 else "b", 0) for i in range(300)]
    rows += [(900, None, None, 0), (901, "", "b", 0), (902, "one two", None, 0), (902, "one two", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    plan = mix_plan(docs).collect()
    assert len(plan) == 304
    for name in ("a", "b", None):
        own = [r for r in plan if r.source == name]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 2
        assert max(r.copies for r in own) <= 3
    assert sorted(map(tuple, plan), key=str) == sorted(map(tuple, mix_plan(docs).collect()), key=str)
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    first = {r.doc_id: r.copies for r in plan}
    counted = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert {k: v for k, v in first.items() if v and k != 902} == {k: v for k, v in counted.items() if k != 902}
    assert mix_plan(docs.limit(0)).count() == 0
