"""Exact nearest vectors by inner product: a dual-tree search over cover trees."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.common import broadcast_if_small, drawn
from hirelens.plans.workspace import stored

# Vectors are indexed in parts of about this many, each a tree of its own.
VECTORS_PER_PART = 8192
# Vectors near the same one of these centres share parts. Any centres give right results;
# good ones let more pairs of parts be skipped. They are chosen from a bounded sample.
MAX_CENTRES = 256
SAMPLED_VECTORS = 4096
# Score of a missing result.
NONE = np.iinfo(np.int64).min
LEAF_SIZE = 256
CHILDREN = 8


@dataclass
class Node:
    """Vectors ``start`` to ``end`` of a tree, all within ``radius`` of ``centre``."""

    centre: np.ndarray
    radius: float
    start: int
    end: int
    children: list[Node] = field(default_factory=list)

    @property
    def norm(self) -> float:
        return float(np.sqrt(self.centre @ self.centre))


def build_tree(vectors: np.ndarray) -> tuple[Node, np.ndarray]:
    """A cover tree over the rows of ``vectors`` and the order of rows it uses.

    The centres below a node are picked farthest first, so they lie at least as
    far apart as any vector lies from the nearest of them, which it belongs to.
    """
    points = vectors.astype(np.float64)
    order = np.arange(len(points))

    def grow(start: int, end: int) -> Node:
        own = points[order[start:end]]
        distance = np.sqrt(((own - own[0]) ** 2).sum(axis=1))
        node = Node(own[0], float(distance.max()), start, end)
        if end - start <= LEAF_SIZE or not node.radius:
            return node
        nearest = np.zeros(end - start, np.int64)
        for child in range(1, CHILDREN):
            farthest = int(distance.argmax())
            if not distance[farthest]:
                break
            to_new = np.sqrt(((own - own[farthest]) ** 2).sum(axis=1))
            closer = to_new < distance
            nearest[closer] = child
            distance[closer] = to_new[closer]
        by_child = nearest.argsort(kind="stable")
        order[start:end] = order[start:end][by_child]
        borders = np.concatenate(([0], np.cumsum(np.bincount(nearest)))) + start
        node.children = [grow(a, b) for a, b in zip(borders[:-1], borders[1:]) if b > a]
        return node

    return grow(0, len(points)), order


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of all rows of ``a`` with all rows of ``b``."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:  # floating-point sums are exact up to here, and much faster
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def search(
    queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int, floor: int = NONE
):
    """Scores and ids of each query's ``k`` best rows of ``data``, best first.

    Both sides are walked together. A pair of nodes is left out if no product of
    their vectors can reach the worst k-th score in the query node. Equal scores
    go to the smaller id; a query never finds its own id. Missing results have
    the score ``NONE``. Scores below ``floor`` aren't needed and may be missing.
    """
    query_tree, query_order = build_tree(queries)
    data_tree, data_order = build_tree(data)
    queries, query_ids = queries[query_order], query_ids[query_order]
    data, data_ids = data[data_order], data_ids[data_order]
    scores = np.full((len(queries), k), NONE)
    ids = np.zeros((len(queries), k), np.int64)

    def reach(q: Node, d: Node) -> float:
        most = q.centre @ d.centre + q.norm * d.radius + q.radius * d.norm + q.radius * d.radius
        return most + 1e-9 * abs(most) + 1

    def compare(q: Node, d: Node) -> None:
        found = exact_products(queries[q.start : q.end], data[d.start : d.end])
        own = query_ids[q.start : q.end, None] == data_ids[None, d.start : d.end]
        found = np.where(own, NONE, found)
        rows = np.flatnonzero((found >= scores[q.start : q.end, -1:]).any(axis=1))
        all_scores = np.concatenate((scores[q.start + rows], found[rows]), axis=1)
        new_ids = np.broadcast_to(data_ids[d.start : d.end], found[rows].shape)
        all_ids = np.concatenate((ids[q.start + rows], new_ids), axis=1)
        best = np.lexsort((all_ids, ~all_scores), axis=1)[:, :k]  # ~x falls as x rises, without overflow
        scores[q.start + rows] = np.take_along_axis(all_scores, best, axis=1)
        ids[q.start + rows] = np.take_along_axis(all_ids, best, axis=1)

    pairs = [(reach(query_tree, data_tree), query_tree, data_tree)]
    while pairs:
        most, q, d = pairs.pop()
        if most < max(floor, scores[q.start : q.end, -1].min()):
            continue
        if not q.children and not d.children:
            compare(q, d)
        elif d.children and (not q.children or d.radius >= q.radius):
            below = [(reach(q, child), q, child) for child in d.children]
            pairs += sorted(below, key=lambda pair: pair[0])  # the most promising is taken first
        else:
            pairs += [(reach(child, d), child, d) for child in q.children]
    return query_ids, scores, ids


def _search_pair(k: int):
    def run(pair: pa.Table) -> pa.Table:
        def side(name: str) -> tuple[np.ndarray, np.ndarray]:
            members = pair[name].combine_chunks().flatten()
            vectors = members.field("vector").flatten().to_numpy()
            return members.field("vec_id").to_numpy(), vectors.reshape(len(members), -1)

        query_ids, queries = side("queries")
        data_ids, data = side("data")
        floor = pair["floor"][0].as_py()
        query_ids, scores, ids = search(queries, query_ids, data, data_ids, k, floor)
        found = scores.ravel() > NONE
        return pa.table(
            {
                "queries_part": np.full(found.sum(), pair["queries_part"][0].as_py()),
                "worst": np.full(found.sum(), scores[:, -1].min()),
                "query_id": np.repeat(query_ids, k)[found],
                "vec_id": ids.ravel()[found],
                "score": scores.ravel()[found],
            }
        )

    return run


def spread_out(vectors: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of the vectors, each picked as the farthest from those before it."""
    picked = vectors[:1]
    distance = ((vectors - picked) ** 2).sum(axis=1)
    while len(picked) < most and distance.any():
        farthest = vectors[distance.argmax()]
        picked = np.vstack((picked, farthest))
        distance = np.minimum(distance, ((vectors - farthest) ** 2).sum(axis=1))
    return picked


def near_centres(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` with the ``cell`` of their nearest centre and the ``distance`` to it, and the centres.

    Centres are the top level of the cover tree over a sample of the rows, one for each
    ``VECTORS_PER_PART`` rows up to ``MAX_CENTRES``, so that cells fill their parts. A length
    of which none was drawn has a single cell around zero and no row among the centres.
    """
    most = min(MAX_CENTRES, 1 + rows.count() // VECTORS_PER_PART)
    sample: dict[int, list] = {}
    for (vector,) in drawn(rows, SAMPLED_VECTORS, "vec_id").select("vector").limit(SAMPLED_VECTORS).collect():
        sample.setdefault(len(vector), []).append(vector)
    by_length = {length: spread_out(np.array(same, float), most) for length, same in sample.items()}

    @F.pandas_udf("cell int, distance double")
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame({"cell": 0, "distance": 0.0}, index=vectors.index)
        for length, same in vectors.groupby(vectors.map(len)):
            points = np.stack(same.to_list()).astype(np.float64)
            centres = by_length.get(length, np.zeros((1, length)))
            cell = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
            found.loc[same.index, "cell"] = cell
            found.loc[same.index, "distance"] = np.sqrt(((points - centres[cell]) ** 2).sum(axis=1))
        return found

    centres = [(length, cell, c) for length, same in by_length.items() for cell, c in enumerate(same.tolist())]
    return (
        rows.withColumn("dimensions", F.size("vector")).withColumn("near", nearest("vector")).select("*", "near.*").drop("near"),
        rows.sparkSession.createDataFrame(centres, "dimensions int, cell int, centre array<double>"),
    )


def dot(a: Column, b: Column) -> Column:
    """Inner product of two arrays; a shorter one is filled up with zeros."""
    products = F.zip_with(a, b, lambda x, y: F.coalesce(x * y, F.lit(0.0)))
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def in_parts(side: DataFrame, name: str) -> DataFrame:
    """The vectors of each cell in parts of about ``VECTORS_PER_PART``, with the part's ball.

    Repeated rows count once.
    """
    placed, centres = near_centres(side)
    side = stored(placed, "topk-cells-of-vectors")
    cells = side.groupBy("dimensions", "cell").agg((1 + F.floor(F.count("*") / VECTORS_PER_PART)).alias("slices"))
    around = F.coalesce("centre", F.array().cast("array<double>"))
    return stored(
        side.join(broadcast_if_small(stored(cells, "topk-cells")), ["dimensions", "cell"])
        .groupBy("dimensions", "cell", F.pmod(F.xxhash64("vec_id"), "slices").alias("slice"))
        .agg(F.collect_set(F.struct("vec_id", "vector")).alias(name), F.max("distance").alias("radius"))
        .join(F.broadcast(centres), ["dimensions", "cell"], "left")
        .select(
            "dimensions",
            F.monotonically_increasing_id().alias(f"{name}_part"),
            F.struct(around.alias("centre"), F.sqrt(dot(around, around)).alias("norm"), "radius").alias(f"{name}_ball"),
            name,
        ),
        f"topk-{name}",
    )


def pairs_of_parts(queries: DataFrame, data: DataFrame) -> DataFrame:
    """Each part of queries with each part of data: its ``typical`` product and the highest it can ``reach``."""
    q, d = F.col("queries_ball"), F.col("data_ball")
    most = F.col("typical") + q["norm"] * d["radius"] + q["radius"] * d["norm"] + q["radius"] * d["radius"]
    # Only the balls meet here; vectors follow for the pairs that are searched.
    pairs = queries.drop("queries").join(data.drop("data"), "dimensions")
    return pairs.withColumn("typical", dot(q["centre"], d["centre"])).select(
        "queries_part", "data_part", "typical", (most + F.abs(most) * 1e-9 + 1).alias("reach")
    )


def top_k_by_product(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scale: int = 256,
) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query.

    Components become ``floor(scale * x)``. Rows for which ``is_query`` holds are
    searched against every row but themselves. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``, ties in favour of the smaller id, and
    fewer than ``k`` rows only where there are fewer vectors.

    Vectors that are null or hold a null or non-finite component take no part,
    nor do rows with a null id. Vectors of different lengths are never compared.
    Repeated rows count once. Otherwise an id belongs to one vector.

    Each part of the queries is first searched against the part of the data with the
    highest typical product. Its worst k-th score then rules out other parts as a whole.
    """
    x = F.col(vector_column)
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    rows = stored(
        vectors.where(F.col(id_column).isNotNull() & x.isNotNull())
        .where(finite)
        .select(
            F.col(id_column).cast("long").alias("vec_id"),
            F.coalesce(is_query, F.lit(False)).alias("is_query"),
            F.transform(x, lambda c: F.floor(c.cast("double") * scale)).alias("vector"),
        ),
        "topk-vectors",
    )

    queries, data = in_parts(rows.where("is_query"), "queries"), in_parts(rows, "data")

    def searched(pairs: DataFrame) -> DataFrame:
        return stored(
            pairs.join(queries.select("queries_part", "queries"), "queries_part")
            .join(data.select("data_part", "data"), "data_part")
            .groupBy("queries_part", "data_part")
            .applyInArrow(_search_pair(k), "queries_part long, worst long, query_id long, vec_id long, score long"),
            "topk-found",
        )

    # A stated set of queries against all vectors, part by part.
    pairs = stored(pairs_of_parts(queries, data), "topk-pairs")
    first = stored(
        pairs.groupBy("queries_part").agg(F.max_by("data_part", F.struct("typical", "data_part")).alias("data_part")),
        "topk-first-pairs",
    )
    none = F.lit(int(NONE))
    found = searched(first.withColumn("floor", none))
    floors = found.groupBy("queries_part").agg(F.max("worst").alias("floor"))
    others = (
        pairs.join(first, ["queries_part", "data_part"], "left_anti")
        .join(floors, "queries_part", "left")
        .withColumn("floor", F.coalesce("floor", none))
        .where(F.col("reach") >= F.col("floor"))
        .select("queries_part", "data_part", "floor")
    )
    found = found.union(searched(others)).select("query_id", "vec_id", "score")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
