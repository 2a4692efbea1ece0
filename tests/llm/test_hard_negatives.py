"""The coded search against all inner products."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from hirelens.llm import hard_negatives
from hirelens.llm.hard_negatives import Part, encode, intervals, mine_hard_negatives, pairs_of_parts


def plain_search(rows):
    valid = {
        i: (label, [math.floor(256 * float(x)) for x in v])
        for i, v, label in rows
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    result = []
    for anchor in (i for i in valid if i % 5 == 0):
        label, vector = valid[anchor]
        scored = sorted(
            (-sum(a * b for a, b in zip(vector, v)), i, other)
            for i, (other, v) in valid.items()
            if i != anchor and len(v) == len(vector)
        )
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            hard = [(i, -n) for n, i, other in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p][:10]
            result += [(anchor, positive, rank, i, -p, n) for rank, (i, n) in enumerate(hard, 1)]
    return sorted(result)


def test_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "VECTORS_PER_PART", 50)
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=6).astype(np.float32).tolist(), i % 4) for i in range(300)]
    rows += [(300 + i, rows[7][1], i % 3) for i in range(20)]  # ties
    rows += [(400, None, 1), (405, [math.nan] * 6, 1), (410, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (415, rows[3][1], None)]
    rows += [(420, [3.0, -2.0], 1), (425, [], 1), (430, [0.0] * 6, 1), (435, [1.0, 2.0], 1), (436, [0.5, 0.5], 2)]
    rows += [(-5, rows[4][1], 2), (None, rows[4][1], 2)]
    repeated = rows + [rows[0]] * 30
    schema = "vec_id long, embedding array<float>, label int"
    vectors = spark.createDataFrame(repeated, schema).withColumns({"part": F.lit("extra"), "rank": F.lit("extra")})
    found = mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == plain_search(rows)
    assert mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 5 == 0).collect() == []


def test_intervals_hold_the_products_and_leave_most_rows_out():
    rng = np.random.default_rng(6)
    vectors = np.floor(rng.normal(size=(2000, 64)) * 32).astype(np.int64)
    none = np.zeros((2000, 1), np.int64)
    rows = Part(np.arange(2000), none[:, 0], vectors, none, none, **encode(vectors))
    low, high = intervals(rows, rows, slice(0, 50))
    products = vectors[:50] @ vectors.T
    assert (low <= products).all() and (products <= high).all()
    tenth = np.sort(low, axis=1)[:, -10:-9]
    assert (high >= tenth).mean() < 0.1


def test_a_part_is_sent_to_tasks_once_however_many_parts_it_meets(spark, scratch):
    def parts(name, count):
        rows = spark.range(count).select(F.lit(4).alias("dimensions"), F.col("id").alias(f"{name}_part"), F.array(F.rand(1)).alias(name))
        rows.write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    pairs = pairs_of_parts(parts("anchors", 3), parts("rows", 40))
    assert pairs.select("anchors_part", "rows_part").distinct().count() == pairs.count() == 120
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan  # which would copy a part's vectors before they are sent
