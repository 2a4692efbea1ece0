"""The tree search against all inner products."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from hirelens.llm import topk
from hirelens.llm.topk import build_tree, search, top_k_by_product


def plain_search(rows, k: int):
    valid = {
        i: [math.floor(256 * float(x)) for x in v]
        for i, v in rows
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    result = []
    for q in (i for i in valid if i % 5 == 0):
        scored = [
            (-sum(a * b for a, b in zip(valid[q], v)), i) for i, v in valid.items() if i != q and len(v) == len(valid[q])
        ]
        result += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(result)


def test_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(topk, "VECTORS_PER_PART", 50)
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=6).astype(np.float32).tolist()) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(20)]  # ties
    rows += [(400, None), (401, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (405, [math.nan] * 6), (410, [math.inf] * 6), (415, [1.0, 2.0])]
    rows += [(420, [3.0, -2.0]), (425, []), (430, [1e6] * 6)]
    rows += [(-5, [9e5] * 6), (-7, [2e6] * 6), (-1, [1e6] * 6)]
    repeated = rows + rows[:40] * 3 + rows[-3:]
    vectors = spark.createDataFrame(repeated, "vec_id long, embedding array<float>").withColumn("score", F.lit("extra"))
    found = top_k_by_product(vectors, F.col("vec_id") % 5 == 0).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found) == plain_search(rows, 5)
    assert top_k_by_product(vectors.limit(0), F.col("vec_id") % 5 == 0).collect() == []


def test_trees_cover_their_vectors_and_prune():
    rng = np.random.default_rng(6)
    vectors = (rng.normal(size=(20, 8)) * 2000).repeat(400, axis=0) + rng.normal(size=(8000, 8)) * 20
    vectors = vectors.astype(np.int64)
    root, order = build_tree(vectors)
    nodes = [root]
    while nodes:
        node = nodes.pop()
        own = vectors[order[node.start : node.end]]
        assert np.sqrt(((own - node.centre) ** 2).sum(axis=1)).max() <= node.radius + 1e-6
        assert not node.children or sum(c.end - c.start for c in node.children) == node.end - node.start
        nodes += node.children
    compared = []
    exact = topk.exact_products
    topk.exact_products = lambda a, b: compared.append(len(a) * len(b)) or exact(a, b)
    try:
        ids = np.arange(8000)
        _, scores, _ = search(vectors[:400], ids[:400], vectors, ids, 3)
    finally:
        topk.exact_products = exact
    best = np.sort(np.where(np.eye(400, 8000, dtype=bool), -(2**62), vectors[:400] @ vectors.T), axis=1)[:, :-4:-1]
    assert sorted(map(tuple, scores.tolist())) == sorted(map(tuple, best.tolist()))
    assert sum(compared) < 0.5 * 400 * 8000


def test_pairs_of_parts_are_skipped_for_clustered_vectors(spark, monkeypatch):
    monkeypatch.setattr(topk, "VECTORS_PER_PART", 16)
    searched = []
    stored = topk.stored
    monkeypatch.setattr(topk, "stored", lambda df, job: searched.append((job, stored(df, job))) or searched[-1][1])
    rng = np.random.default_rng(5)
    centres = np.eye(8) * 10
    rows = [(i, (centres[i % 8] + rng.normal(size=8) * 0.05).tolist()) for i in range(800)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_k_by_product(vectors, F.col("vec_id") % 5 == 0).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found) == plain_search(rows, 5)
    pairs = next(table for job, table in searched if job == "topk-pairs")
    results = sum(table.count() for job, table in searched if job == "topk-found")
    parts_of_data = pairs.select("data_part").distinct().count()
    assert results < 0.5 * 160 * parts_of_data * 5  # each query would find five in every part
