"""Shards of near-equal bytes, gapless places, and rebalancing that moves few slots."""

from collections import defaultdict

from pyspark.sql import functions as F

from staffwatch.llm.sharding import balance, read_map, shard_records, slot_map, text_bytes, write_map
from staffwatch.session import fresh_dir


def test_bytes_are_even_and_places_have_no_gaps(spark):
    rows = [(i, "é" * (i % 50)) for i in range(4000)] + [(None, None), (None, None), (7, "x"), (7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit("old"))
    placed = shard_records(docs.withColumn("size", text_bytes(F.col("text")))).collect()
    assert len(placed) == 4004
    held, places = defaultdict(int), defaultdict(list)
    for r in placed:
        held[r.shard] += 2 * (len(r.text) if r.text and r.text != "x" else 0) + 1 + (r.text == "x")
        places[r.shard].append(r.slot)
    assert set(held) == set(range(8)) and max(held.values()) < 1.02 * min(held.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    sized = docs.withColumn("size", text_bytes(F.col("text")))
    assert shard_records(sized.limit(0)).count() == 0
    assert "slot" not in shard_records(sized, numbered=False).columns


def test_rebalancing_moves_only_what_it_must(spark):
    loads = {s: 100 + s % 7 for s in range(1000)}
    old = balance(loads, 8, 1000)
    grown = balance(loads, 9, 1000, current=old)
    moved = [s for s in old if old[s] != grown[s]]
    assert {grown[s] for s in moved} == {8} and 100 <= len(moved) <= 120
    shrunk = balance(loads, 7, 1000, current=old)
    assert all(shrunk[s] == old[s] for s in old if old[s] < 7)
    path = fresh_dir(spark, "slot-map")
    write_map(slot_map(spark, old, 1), path)
    write_map(slot_map(spark, grown, 2), path)
    assert {r.virtual_slot: r.shard for r in read_map(spark, path).collect()} == grown
    assert {r.virtual_slot: r.shard for r in read_map(spark, path, 1).collect()} == old
