from __future__ import annotations

from hirelens.operators.components import connected_components


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(300)] + [(7, 7), (-5, -9)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = {}
    for row in found:
        groups.setdefault(row["root"], set()).add(row["node"])
    assert sorted(map(sorted, groups.values())) == [[-9, -5], list(range(201)), list(range(1000, 1300))]


def test_nodes_can_be_texts(spark):
    links = spark.createDataFrame([("a", "b"), ("c", "b"), ("x", "y")], "a string, b string")
    groups = {}
    for row in connected_components(links).collect():
        groups.setdefault(row["root"], set()).add(row["node"])
    assert sorted(map(sorted, groups.values())) == [["a", "b", "c"], ["x", "y"]]
