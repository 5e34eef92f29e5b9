"""Turn raw documents into a training corpus, stage by stage.

Every stage reads all documents that the stage before kept, written as Parquet in between:

1. ``identify_language``: documents whose language cannot be told go, as do mixed and untaught ones.
2. ``drop_near_duplicates``: of every group of near copies the smallest ``doc_id`` stays.
3. ``decontaminate``: benchmark passages are cut out; documents they dominate go.
4. ``mix_sources``: documents are dropped or repeated until sources meet their target weights.
5. ``shard``: every document gets its shard; all columns of ``documents`` stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from staffwatch.llm import decontaminate as benchmarks
from staffwatch.llm import jaccard, language, mixing, sharding
from staffwatch.llm.common import stored
from staffwatch.sources.feeds import read_table

# Least fit of a document to its language. Of held-out documents in one taught language nearly all
# reach it; most that are half in another language, or wholly in an untaught one, do not.
LEAST_FIT = 0.95


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are clearly in one language that the labelled ones teach."""
    model = language.train(docs)
    clear = ((F.col("_found.lang") != language.UNKNOWN) & ~F.col("_found.ambiguous")
             & (F.col("_found.fit") >= LEAST_FIT))
    return docs.withColumn("_found", language.language_of(F.col("text"), model)).where(clear).drop("_found")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; rows without an id stay."""
    copies = jaccard.near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return benchmarks.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources' shares of all words to their target weights."""
    return mixing.mix(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents to eight shards of near-equal bytes; their own columns stay as they are."""
    own = [c for c in docs.columns if c not in ("shard", "virtual_slot")]
    sized = docs.select("doc_id", sharding.text_bytes(F.col("text")).alias("size"), F.struct(*own).alias("document"))
    return sharding.shard_records(sized, numbered=False).select("document.*", "virtual_slot", "shard")


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
