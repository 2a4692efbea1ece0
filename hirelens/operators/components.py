"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.plans.workspace import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Name the component of every linked node.

    ``links`` has two columns of one type, ``a`` and ``b``. The result has one row per
    node that occurs in a link between different nodes: ``node`` and ``root``,
    where two nodes have the same root exactly if a chain of links joins them.

    In each pass every node moves to the neighbour (or itself) that comes first
    in a random order drawn for that pass, and the links are drawn again between
    the places moved to. A constant share of the nodes vanishes each time, also
    in long chains, so the number of passes grows with the logarithm of the
    longest chain. Passes are stored, so a lost executor repeats one pass only.
    """
    links = _between_different(links.select("a", "b"))
    links = stored(links, "components-links")
    roots = None
    number = 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        order = lambda c: F.struct(F.xxhash64(c, F.lit(number)).alias("place"), F.col(c).alias("node"))
        moves = (
            both.groupBy("a")
            .agg(F.min(order("b")).alias("first"))
            .select(F.col("a").alias("node"), F.least("first", order("a"))["node"].alias("root"))
        )
        moves = stored(moves, "components-moves")
        to_a = moves.select(F.col("node").alias("a"), F.col("root").alias("new_a"))
        to_b = moves.select(F.col("node").alias("b"), F.col("root").alias("new_b"))
        moved = links.join(to_a, "a").join(to_b, "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        links = stored(_between_different(moved), "components-links")
        if roots is None:
            roots = moves
        else:
            later = moves.select(F.col("node").alias("root"), F.col("root").alias("new_root"))
            roots = roots.join(later, "root", "left").select(
                "node", F.coalesce("new_root", "root").alias("root")
            )
        number += 1
    if roots is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stored(roots, "components-roots")


def _between_different(links: DataFrame) -> DataFrame:
    return (
        links.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
