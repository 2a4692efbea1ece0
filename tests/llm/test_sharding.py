"""Shards are near equal, places have no gaps, and growing moves little."""

from __future__ import annotations

import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from hirelens.llm.sharding import assign_slots, read_slot_map, shard_documents

DOCS = "doc_id long, text string, shard string, slot string"


def test_near_equal_bytes_and_places_without_gaps(spark, scratch):
    texts = ["x" * (i * 37 % 900) + "é" for i in range(3000)] + [None, "", "y" * 20_000]
    rows = [(i, t, "", "") for i, t in enumerate(texts)] + [(1, "same", "", "")] * 3 + [(None, "a", "", ""), (None, "b", "", "")]
    placed = shard_documents(spark.createDataFrame(rows, DOCS), 8, f"{scratch}/map").collect()
    assert len(placed) == len(rows)
    assert all(isinstance(r["shard"], int) and 0 <= r["shard"] < 8 for r in placed)
    sizes, places = defaultdict(int), defaultdict(list)
    for r in placed:
        sizes[r["shard"]] += r["size"]
        places[r["shard"]].append(r["slot"])
    assert max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values()) / 8
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    expected = sorted((len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t, _, _ in rows)
    assert sorted((r["size"], r["text_crc32"]) for r in placed) == expected


def test_versions_and_growth(spark, scratch):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"))
    folder = f"{scratch}/map"
    before = {r["doc_id"]: r["shard"] for r in shard_documents(docs, 4, folder).collect()}
    after = {r["doc_id"]: r["shard"] for r in shard_documents(docs, 5, folder, previous_version=1).collect()}
    moved = [i for i in before if before[i] != after[i]]
    assert len(moved) < 0.25 * len(before)
    assert sum(after[i] == 4 for i in moved) > 0.9 * len(moved)
    assert read_slot_map(spark, folder, 1).where("shard = 4").count() == 0
    assert read_slot_map(spark, folder).where("shard = 4").count() > 0


def test_empty_table(spark, scratch):
    assert shard_documents(spark.createDataFrame([], DOCS), 8, f"{scratch}/map").collect() == []
    assert assign_slots(spark.createDataFrame([], "virtual_slot int, bytes long"), 3).collect() == []
