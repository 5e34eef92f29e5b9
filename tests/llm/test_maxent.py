"""Language-model scores: base scores worked by hand, probabilities that add up, unseen texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from staffwatch.llm import maxent


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(maxent.vocabulary, "__defaults__", (40,))
    rng, chain = random.Random(1), {}
    for i in range(30):  # every word has two likely followers
        chain[f"w{i}"] = [f"w{rng.randrange(30)}", f"w{rng.randrange(30)}"]
    rows = []
    for i in range(900):
        words = [f"w{rng.randrange(30)}"]
        while len(words) < 60:
            words.append(rng.choice(chain[words[-1]]))
        rows.append((i, " ".join([*words, f"Rare{rng.randrange(300)}"]), 0))
    rows += [(1000, None, 0), (1001, "", 0), (1002, "never seen", 0), (1002, "never seen", 0), (None, "w1  W2\n", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score long")
    got = maxent.score_texts(docs, "doc_id < 800").collect()
    assert len(got) == len(rows)
    counts = Counter(w for i, t, _ in rows if i is not None and i < 800 for w in [*t.lower().split(), None])
    total = sum(counts.values())
    texts = {i: [*(t or "").lower().split(), None] for i, t, _ in rows}
    for r in got:
        own = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
    held = [r for r in got if r.doc_id is not None and 800 <= r.doc_id < 900]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)

    assert maxent.score_texts(docs.limit(0), "true").count() == 0


def test_class_probabilities_add_up_to_one():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 1, (maxent.BUCKETS + 1, maxent.CLASSES)).astype(np.float32)
    odds = maxent.class_odds(weights, rng.integers(0, maxent.BUCKETS, (50, 3)))
    assert np.allclose(np.exp(odds).sum(1), 1, atol=1e-5)
