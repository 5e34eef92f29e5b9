"""Column expressions and storage steps shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from staffwatch.session import fresh_dir

BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_A_BATCH = 1000
# Separators between words: tab, newline, vertical tab, form feed, carriage return, space.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet in the cluster's shared folder and read it back.

    Later steps then read the written rows instead of repeating the work behind them, and a
    lost executor costs only its running tasks. Python workers get few rows at a time meanwhile,
    because rows hold whole texts.
    """
    spark = df.sparkSession
    path, before = fresh_dir(spark, purpose), spark.conf.get(BATCH)
    spark.conf.set(BATCH, min(int(before), TEXTS_A_BATCH))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(BATCH, before)
    return spark.read.schema(df.schema).parquet(path)


def id_bucket(doc_id: Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``; a null id is fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def labelled_sample(labelled: DataFrame, key: str, label: str, rows: int) -> DataFrame:
    """About ``rows`` labelled rows, spread evenly over the labels, picked by a hash of the key."""
    counts = {r[0]: r[1] for r in labelled.where(F.col(label).isNotNull())
              .groupBy(label).count().collect()}
    share = F.lit(0.0)
    for name, n in counts.items():
        share = F.when(F.col(label) == F.lit(name), F.lit(rows / len(counts) / n)).otherwise(share)
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return labelled.where(F.col(label).isNotNull() & (place < share))
