"""Language and toxicity classifiers: accuracy on texts they have not seen. All texts are made up."""

import random

import numpy as np
from pyspark.sql import functions as F

from staffwatch.llm import language, toxicity

SOUNDS = {"aa": ["ka", "lo", "mi", "ta", "ru"], "bb": ["sch", "ung", "ein", "ver", "ö"],
          "cc": ["eau", "tre", "qui", "é", "oi"]}


def prose(rng, lang, words=40):
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_codewords_are_far_apart():
    for n in (2, 3, 4, 5, 6, 17, 60):
        code = language.codewords(n)
        apart = (code[:, None] != code[None]).sum(2) + 99 * np.eye(n, dtype=int)
        assert apart.min() >= (1 if n == 2 else max(2, code.shape[1] // 4)), n


def test_language_of_unseen_texts(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, lang), lang) for i in range(400) for lang in [rng.choice(list(SOUNDS))]]
    rows += [(900, None, "aa"), (901, "", "aa"), (902, "12 !?", "bb"), (903, "x", None), (904, "ta ka " * 400_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id % 2 = 0"))
    got = docs.withColumn("found", language.language_of(F.col("text"), model)).collect()
    held = [r for r in got if r.doc_id % 2 and r.doc_id < 900]
    assert np.mean([r.found.lang == r.lang for r in held]) > 0.97
    assert all(0 <= r.found.score <= 1 for r in got)
    assert {r.doc_id: r.found.lang for r in got if 900 <= r.doc_id <= 902} == dict.fromkeys((900, 901, 902), "und")
    assert got[-1].found.lang == "aa"
    unlearned = language.train(docs.limit(0))
    assert {r[0].lang for r in docs.select(language.language_of(docs.text, unlearned)).collect()} == {"und"}


def test_toxicity_of_unseen_texts_and_misspellings(spark):
    rng = random.Random(8)
    rude = ["grumblesnout", "wobblefop", "nitwhistle"]
    rows = []
    for i in range(900):
        words, toxic = prose(rng, rng.choice(list(SOUNDS)), 60).split(), int(i % 4 == 0)
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(rude))
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.train(docs, docs.where(~held))
    got = docs.where(held).withColumn("score", toxicity.toxicity_of(F.col("text"), model)).collect()
    assert np.mean([(r.score >= toxicity.THRESHOLD) == bool(r.toxic) for r in got]) > 0.95
    clean = prose(rng, "aa", 40)
    score = lambda text: model.score(toxicity.distinct_ngrams(text.encode()))
    assert score(clean + " grumblesnoot woblefop") > 2 * score(clean)
    odd = spark.createDataFrame([(None,), ("",)], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(toxicity.toxicity_of(F.col("text"), model)).collect())
    assert toxicity.train(docs, docs.where("toxic = 0")).score(np.zeros(0, int)) < 0.01
