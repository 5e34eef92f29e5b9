"""The corpus pipeline on a few hundred made-up documents."""

import random

import corpus_pipeline

PASSAGE = "what is the name of the long river that runs through the old town"


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(1)
    word = {"aa": ["ka", "lo", "mi", "ta", "ru"], "bb": ["sch", "ung", "ein", "ver", "mo"]}
    prose = lambda lang, n: " ".join("".join(rng.choices(word[lang], k=4)) for _ in range(n))
    rows = [(i, prose(lang, 80), lang, f"src{i % 3}", 0) for i in range(300) for lang in [rng.choice(["aa", "bb"])]]
    rows += [(400, rows[5][1], "aa", "src0", 0), (401, rows[5][1] + " ka", None, "src1", 0), (402, None, "aa", None, 0),
             (403, "12 34", "aa", "src2", 0), (404, prose("aa", 60) + " " + PASSAGE, "aa", "src0", 0), (405, PASSAGE, "aa", "src0", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == schema.replace(" long", "").replace(" string", "").split(", ")
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert set(range(406)) - set(range(300, 400)) - ids[0] == {402, 403}
    assert ids[0] - ids[1] == {400, 401}
    assert ids[1] - ids[2] == {405}
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.shard for r in out} == set(range(8)) and {r.doc_id for r in out} <= ids[2]
    assert not any(PASSAGE in r.text for r in out)


def test_texts_in_no_clear_language_go(spark):
    rng = random.Random(2)
    sounds = {"aa": ["ka", "lo", "mi", "ta", "ru"], "bb": ["sch", "ung", "ein", "ver", "mo"],
              "cc": ["eau", "tre", "qui", "oi", "ux"]}
    prose = lambda lang, n: " ".join("".join(rng.choices(sounds[lang], k=4)) for _ in range(n))
    rows = [(i, prose(lang, 80), lang) for i in range(300) for lang in [rng.choice(list(sounds))]]
    clean = [(1000 + i, prose(lang, 80), None) for i in range(60) for lang in [rng.choice(list(sounds))]]
    mixed = [(2000 + i, prose(a, 40) + " " + prose(b, 40), None)
             for i in range(60) for a, b in [rng.sample(list(sounds), 2)]]
    docs = spark.createDataFrame(rows + clean + mixed, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()}
    assert {i for i, *_ in rows + clean} <= kept
    assert len(kept & {i for i, *_ in mixed}) <= 12


def test_an_empty_table_and_columns_of_any_name(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long, size string, slot string"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    docs = spark.createDataFrame([(1, "a b", "aa", "s", 3, "large", "left")], schema)
    (row,) = corpus_pipeline.shard(spark, docs, "").collect()
    assert (row.size, row.slot, row.text) == ("large", "left", "a b") and 0 <= row.shard < 8
