"""Resampling against features hashed and counted one by one."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from staffwatch.llm.resampling import resample


def one_by_one(docs, target, longest, percent=10, least=20, buckets=10_000):
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    runs = lambda w: [crc32(" ".join(w[i : i + n]).encode()) % buckets for n in range(1, longest + 1)
                      for i in range(len(w) - n + 1)]
    s, t = (Counter(b for text in texts for b in runs(words(text))) for texts in ([d[1] for d in docs], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    out = {}
    for k, text in docs:
        found = runs(words(text))
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{k}".encode()).hexdigest()[:8], 16)
        out[k] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = [k for k, text in docs if len(words(text)) >= least]
    for rank, k in enumerate(sorted(able, key=lambda k: (-out[k][2], k))[: percent * len(able) // 100], 1):
        out[k][3] = rank
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_features_counted_one_by_one(spark, longest):
    rng = random.Random(8)
    common, rare = ["The", "of", "é", "a1", "Ünder", "文"], [f"w{k}" for k in range(3000)]
    text = lambda: rng.choice([" ", ", ", "\x00"]).join(rng.choices(common, k=rng.randint(1, 30)) + rng.choices(rare, k=rng.randint(0, 20)))
    docs = [(k, text()) for k in range(2000)] + [(5000, None), (5001, ""), (5002, "  .,"), (5003, "x " * 100_000), (5004, "y" * 100_000)]
    target = [text() for _ in range(50)] + [None, ""]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4).selectExpr("*", "text AS buckets", "1 AS score")
    got = resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == one_by_one(docs, target, longest)


def test_documents_like_the_target_are_drawn(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "repeat(IF(id % 10 = 0, 'court law judge ', 'cake oven flour '), 10) AS text")
    target = spark.createDataFrame([("the judge reads the law in court",)], "text string")
    drawn = resample(docs, target).where("rank IS NOT NULL")
    assert drawn.count() == 200
    assert drawn.where("doc_id % 10 = 0").count() > 120


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "w " * 30), (1, "w " * 30), (1, "w " * 30), (1, None)], "doc_id long, text string")
    none = docs.select("text").limit(0)
    got = resample(docs, none, percent=100).collect()
    assert sorted(r.rank or 0 for r in got) == [0, 1, 2, 3]
    assert resample(docs.limit(0), none).collect() == []
