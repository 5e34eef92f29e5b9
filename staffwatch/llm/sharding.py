"""Place documents in shards of near-equal bytes through a fixed set of virtual slots.

Every record hashes to one of a few thousand virtual slots for good. A small versioned table
maps slots to shards. Rebalancing edits that table: it moves whole slots and never rehashes a
record, so only the records of moved slots change their shard.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Row, SparkSession, functions as F
from pyspark.sql.window import Window

SLOTS = 4096
MAP_SCHEMA = "version int, virtual_slot int, shard int"


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text plus one for its record separator; a null text has no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def virtual_slot(key: Column, size: Column, slots: int = SLOTS) -> Column:
    """The slot a record belongs to for good: by its key, or by its size if it has no key."""
    return F.pmod(F.xxhash64(key, F.when(key.isNull(), size)), F.lit(slots)).cast("int")


def balance(loads: dict[int, int], shards: int, slots: int = SLOTS,
            current: dict[int, int] | None = None, tolerance: float = 0.01) -> dict[int, int]:
    """Map every slot to a shard so that shards hold near-equal bytes.

    Without a ``current`` map the heaviest slots are dealt first, each to the lightest shard.
    With one, slots stay where they are; they leave only shards that no longer exist or that
    hold more than the mean by ``tolerance``, lightest moves last.
    """
    order = sorted(range(slots), key=lambda s: (-loads.get(s, 0), s))
    placed = {s: d for s, d in (current or {}).items() if d < shards and s < slots}
    held = [0] * shards
    for s, d in placed.items():
        held[d] += loads.get(s, 0)
    limit = sum(loads.values()) / shards * (1 + tolerance)
    for s in order:
        if s in placed and held[placed[s]] - loads.get(s, 0) >= limit / (1 + tolerance):
            held[placed.pop(s)] -= loads.get(s, 0)
    lightest = [(b, d) for d, b in enumerate(held)]
    heapq.heapify(lightest)
    for s in order:
        if s not in placed:
            b, d = heapq.heappop(lightest)
            placed[s] = d
            heapq.heappush(lightest, (b + loads.get(s, 0), d))
    return placed


def slot_loads(sized: DataFrame, key: str = "doc_id", size: str = "size",
               slots: int = SLOTS) -> list[Row]:
    """Bytes and rows of each slot in use: at most ``slots`` rows."""
    return (sized.groupBy(virtual_slot(F.col(key), F.col(size), slots).alias("slot"))
            .agg(F.sum(size).alias("bytes"), F.count("*").alias("n")).collect())


def slot_map(spark: SparkSession, placed: dict[int, int], version: int = 1) -> DataFrame:
    """The slot-to-shard map as a table, one row per slot."""
    return spark.createDataFrame([(version, s, d) for s, d in sorted(placed.items())], MAP_SCHEMA)


def write_map(mapping: DataFrame, path: str) -> None:
    """Append one version of the map; earlier versions stay readable."""
    mapping.write.mode("append").partitionBy("version").parquet(path)


def read_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One version of the stored map, the newest by default."""
    kept = spark.read.schema(MAP_SCHEMA).parquet(path)
    if version is None:
        version = kept.agg(F.max("version")).first()[0]
    return kept.where(F.col("version") == version)


def shard_records(sized: DataFrame, shards: int = 8, key: str = "doc_id", size: str = "size",
                  slots: int = SLOTS, mapping: DataFrame | None = None,
                  numbered: bool = True) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``slot`` (place within the shard, from 0) to records.

    ``size`` names the column with a record's bytes; a null size counts as none. Columns that
    already have one of the added names are replaced. Repeated rows share a virtual slot and
    take places of their own; an empty table stays empty. Without ``mapping`` the slots are
    dealt by their bytes. Only per-slot sums reach the driver. Numbering sorts each slot's
    records in a task of its own; without it no record is shuffled and ``slot`` is left out.
    """
    loads = slot_loads(sized, key, size, slots)
    if mapping is None:
        placed = balance({r.slot: r.bytes or 0 for r in loads}, shards, slots)
    else:
        placed = {r.virtual_slot: r.shard for r in mapping.collect()}
    taken, places = [0] * (max(placed.values()) + 1), []
    for r in sorted(loads, key=lambda r: r.slot):
        places.append((r.slot, placed[r.slot], taken[placed[r.slot]]))
        taken[placed[r.slot]] += r.n
    places = sized.sparkSession.createDataFrame(
        places, "virtual_slot int, shard int, first_place long")
    out = (sized.drop("shard", "slot", "virtual_slot", "first_place")
           .withColumn("virtual_slot", virtual_slot(F.col(key), F.col(size), slots)))
    if not numbered:
        return out.join(F.broadcast(places), "virtual_slot").drop("first_place")
    in_slot = Window.partitionBy("virtual_slot").orderBy(key, size)
    return (out.withColumn("slot", F.row_number().over(in_slot).cast("long") - 1)
            .join(F.broadcast(places), "virtual_slot")
            .withColumn("slot", F.col("slot") + F.col("first_place")).drop("first_place"))
