"""Jobs of this package over the stored tables: each takes a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from staffwatch.llm import alignment, decontaminate, jaccard, language, maxent, mixing, neighbours, personal, resampling
from staffwatch.llm import secrets, sharding, toxicity, urls
from staffwatch.llm.common import id_bucket
from staffwatch.sources.feeds import read_table

# Hosts and path prefixes that a crawl lets in or keeps out.
CRAWL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every crawled page's host, path, winning crawl rule and verdict."""
    return urls.judge_urls(read_table(spark, sf_dir, "pages"), CRAWL_RULES)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix of all sources takes from each document."""
    return mixing.mix_plan(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
        "copies")


def shard_placement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and place of every document, with shards of near-equal bytes."""
    sized = read_table(spark, sf_dir, "documents").select(
        "doc_id", sharding.text_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.shard_records(sized).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document benchmark items share, and which items."""
    found = decontaminate.find_contamination(read_table(spark, sf_dir, "documents"),
                                             read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "items")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", "lang", (id_bucket(F.col("doc_id"), 4) == 2).alias("held_out"))
    model = language.train(docs.where("not held_out"))
    return (docs.select("doc_id", "held_out", language.language_of(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
                    "found.ambiguous"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds personal data: counts of plain finds, and all spans."""
    found = personal.find_personal_data(read_table(spark, sf_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s.startswith(kind + ":"))).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in personal.KINDS],
                        F.sha2(F.array_join("base", ","), 256).alias("base_sha256"),
                        F.array_join("spans", ",").alias("spans"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds secrets: counts of those that patterns name, and all spans."""
    found = secrets.find_secrets(read_table(spark, sf_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s.startswith(kind + ":"))).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(F.array_join("base", ","), 256).alias("base_sha256"),
                        F.array_join("spans", ",").alias("spans"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    held_out = id_bucket(F.col("doc_id"), 3) == 1
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels").where(~held_out))
    return (docs.select("doc_id", "held_out", toxicity.toxicity_of(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near copies, named by its smallest document id."""
    return jaccard.near_duplicates(read_table(spark, sf_dir, "documents"), words=3, percent=90)


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document, learned from six sevenths of them."""
    docs = read_table(spark, sf_dir, "documents").select(
        F.struct("doc_id", (id_bucket(F.col("doc_id"), 7) == 2).alias("held_out")).alias("doc"), "text")
    return maxent.score_texts(docs, "not doc.held_out", key="doc").select("doc.*", "*").drop("doc")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one."""
    return neighbours.search(read_table(spark, sf_dir, "embeddings"), "vec_id % 20 = 0")


def token_alignment(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level BPE and a sentencepiece vocabulary cut each document, and how common its links are.

    ``tokenizer_dir`` holds both files; the default is the folder that ``TOKENIZER_DIR`` names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return alignment.align(read_table(spark, sf_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model"))


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tenth of all documents that reads most like the benchmark, ranked, and every document's score."""
    return resampling.resample(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
