"""Hard negatives for contrastive training: rows near an anchor that have another label.

Every vector gets a few one-bit codes. The first holds the signs of the rotated
vector, each further one the signs of what the codes before it leave over, and
each code's alignment with the vector is stored beside it. Counting the bits in
which codes differ estimates the inner product of two vectors, and the lengths of
what their codes leave over bound the error by the Cauchy-Schwarz inequality. Only rows
whose interval can still hold a result are scored exactly, so the result is exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.topk import exact_products
from hirelens.plans.workspace import stored

VECTORS_PER_PART = 4096
CODES = 6  # per vector; together they leave about 2% of its length
ANCHORS_AT_ONCE = 16  # compared with one part in one step, so that the figures stay in the processor's cache
ANY_SCORE = 2**62

PART_COLUMNS = (
    "dimensions int, part long, ids array<long>, labels array<long>, vectors array<long>, lowest array<long>, "
    "highest array<long>, bits array<long>, alignment array<double>, length array<double>, rest array<double>"
)


@lru_cache(maxsize=4)
def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation, which spreads a vector's length over all its signs."""
    return np.linalg.qr(np.random.default_rng(1).normal(size=(dimensions, dimensions)))[0]


def encode(vectors: np.ndarray) -> dict[str, np.ndarray]:
    """One-bit codes of each row, their alignments, and the lengths of vector and left-over part."""
    width = max(64, -(-vectors.shape[1] // 64) * 64)
    rest = np.zeros((len(vectors), width))
    rest[:, : vectors.shape[1]] = vectors
    rest = rest @ rotation(width)
    length = np.sqrt((rest**2).sum(axis=1))
    # Each code halves the range in which what is left over of a component can lie.
    left, step = rest, np.abs(rest).max(axis=1, initial=0, keepdims=True)
    signs = []
    for _ in range(CODES):
        step = step / 2
        signs.append(np.where(left >= 0, 1.0, -1.0))
        left = left - signs[-1] * step
    codes = np.stack(signs, axis=1)
    # The alignments with the codes that together come nearest to the vector.
    products = codes @ codes.transpose(0, 2, 1)
    alignment = (np.linalg.pinv(products, hermitian=True) @ (codes @ rest[:, :, None]))[:, :, 0]
    rest = rest - (alignment[:, None] @ codes)[:, 0]
    return {
        "bits": np.packbits(codes > 0, axis=2).view(np.int64),
        "alignment": alignment,
        "length": length,
        "rest": np.sqrt((rest**2).sum(axis=1)),
    }


@dataclass
class Part:
    """Vectors with their ids, labels, codes and, for anchors, the ranges of scores they look for."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    bits: np.ndarray
    alignment: np.ndarray
    length: np.ndarray
    rest: np.ndarray

    @classmethod
    def read(cls, row: pa.Table, prefix: str) -> Part:
        flat = {
            name: row[f"{prefix}_{name}"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            for name in cls.__dataclass_fields__
        }
        count = len(flat["ids"])
        shapes = {"bits": (count, CODES, -1), "ids": count, "labels": count, "length": count, "rest": count}
        return cls(**{name: values.reshape(shapes.get(name, (count, -1))) for name, values in flat.items()})


def intervals(anchors: Part, rows: Part, some: slice) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible inner product of some anchors with all rows."""
    words = anchors.bits.shape[2]
    anchor_bits, row_bits = anchors.bits[some].view(np.uint64), np.ascontiguousarray(rows.bits.transpose(1, 2, 0)).view(np.uint64)
    row_alignment = np.ascontiguousarray(rows.alignment.T)
    # Codes with d of w bits differing have the product w - 2d.
    estimate = 64 * words * np.outer(anchors.alignment[some].sum(axis=1), row_alignment.sum(axis=0))
    for i in range(CODES):
        differing = np.zeros_like(estimate)
        for j in range(CODES):
            for word in range(words):
                differing += np.bitwise_count(anchor_bits[:, i, word, None] ^ row_bits[j, word]) * row_alignment[j]
        estimate -= 2 * anchors.alignment[some, i, None] * differing
    # a.b - a'.b' = a'.(b - b') + (a - a').b for the coded vectors a' and b', whose lengths are at most |a| + |a - a'|.
    length, rest = anchors.length[some, None], anchors.rest[some, None]
    error = (length + rest) * rows.rest + rest * rows.length
    error += 1e-9 * length * rows.length + 1e-6
    return estimate - error, estimate + error


def find_in_ranges(anchors: Part, rows: Part, k: int, same_label: bool) -> tuple[np.ndarray, ...]:
    """For each anchor and range, the ``k`` best rows with a score in that range.

    Returns anchor ids, numbers of the ranges (from 1), row ids and scores.
    """
    found: list[tuple[np.ndarray, ...]] = []
    for start in range(0, len(anchors.ids), ANCHORS_AT_ONCE):
        some = slice(start, start + ANCHORS_AT_ONCE)
        low, high = intervals(anchors, rows, some)
        allowed = (anchors.labels[some, None] == rows.labels) == same_label
        allowed &= anchors.ids[some, None] != rows.ids
        for i, anchor in enumerate(range(start, start + len(low))):
            for number, (lowest, highest) in enumerate(zip(anchors.lowest[anchor], anchors.highest[anchor]), 1):
                possible = allowed[i] & (high[i] >= lowest) & (low[i] <= highest)
                certain = low[i][possible & (low[i] >= lowest) & (high[i] <= highest)]
                if len(certain) >= k:  # k rows score at least this much
                    possible &= high[i] >= np.partition(certain, -k)[-k]
                chosen = np.flatnonzero(possible)
                scores = exact_products(anchors.vectors[anchor : anchor + 1], rows.vectors[chosen])[0]
                inside = (scores >= lowest) & (scores <= highest)
                scores, ids = scores[inside], rows.ids[chosen[inside]]
                best = np.lexsort((ids, ~scores))[:k]  # ~x falls as x rises, without overflow
                found.append((np.full(len(best), anchors.ids[anchor]), np.full(len(best), number), ids[best], scores[best]))
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    return tuple(np.concatenate(column) for column in zip(*found))


def _encoded_part(key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
    dimensions, part = (value.as_py() for value in key)
    lists = {name: members[name].combine_chunks() for name in ("vector", "lowest", "highest")}
    vectors = lists["vector"].flatten().to_numpy().reshape(len(members), -1)
    columns = {
        "ids": members["id"].to_numpy(),
        "labels": members["label"].to_numpy(),
        "vectors": vectors,
        "lowest": lists["lowest"].flatten().to_numpy(),
        "highest": lists["highest"].flatten().to_numpy(),
    } | encode(vectors)
    return pa.table(
        {"dimensions": pa.array([dimensions], pa.int32()), "part": [part]}
        | {name: pa.array([values.ravel()]) for name, values in columns.items()}
    )


def _in_parts(rows: DataFrame, prefix: str) -> DataFrame:
    """``rows`` encoded in parts of about ``VECTORS_PER_PART``, one row each."""
    count = 1 + rows.count() // VECTORS_PER_PART
    grouped = rows.groupBy(F.size("vector").alias("dimensions"), F.pmod(F.xxhash64("id"), F.lit(count)).alias("part"))
    parts = stored(grouped.applyInArrow(_encoded_part, PART_COLUMNS), f"negatives-{prefix}")
    own_names = {name: f"{prefix}_{name}" for name in parts.columns if name != "dimensions"}
    return parts.withColumnsRenamed(own_names)


def pairs_of_parts(anchors: DataFrame, rows: DataFrame) -> DataFrame:
    """Every part of the anchors with every part of the rows of the same length, one row each.

    The numbers of the parts are paired first and vectors follow by number. So a side that is
    small enough to be sent to every task is sent once, not once for each part it meets.
    """
    numbers = stored(
        anchors.select("dimensions", "anchors_part").join(rows.select("dimensions", "rows_part"), "dimensions"),
        "negatives-pairs",
    )
    return numbers.join(rows, ["dimensions", "rows_part"]).join(anchors, ["dimensions", "anchors_part"])


def _search(anchors: DataFrame, parts: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows per anchor and range: ``anchor_id, range, id, score, rank``."""

    def compare(pair: pa.Table) -> pa.Table:
        found = find_in_ranges(Part.read(pair, "anchors"), Part.read(pair, "rows"), k, same_label)
        return pa.table(dict(zip(("anchor_id", "range", "id", "score"), found)))

    # Each pair of parts is a task's work of bounded size.
    found = (
        pairs_of_parts(_in_parts(anchors, "anchors"), parts)
        .groupBy("dimensions", "rows_part", "anchors_part")
        .applyInArrow(compare, "anchor_id long, range long, id long, score long")
    )
    best_first = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    scale: int = 256,
) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    Components become ``floor(scale * x)`` and a score is the inner product. An
    anchor's positives are the ``positives`` best other rows of its label. The
    negatives of a positive are the ``negatives`` best rows of other labels whose
    score is between ``percent[0]`` and ``percent[1]`` percent of the positive's:
    near enough to be hard, far enough not to be an unmarked positive. Equal
    scores go to the smaller id. Returns ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``; pairs without such rows give none.

    Rows with a null id, label or vector, or with a null or non-finite component,
    take no part. Of rows with one id, the first by label, then vector, takes
    part. Vectors of different lengths are never compared. Labels are integers.
    """
    x = F.col(vector_column)
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    known = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & x.isNotNull()).where(finite)
    row = F.struct(
        F.col(label_column).cast("long").alias("label"),
        F.transform(x, lambda c: F.floor(c.cast("double") * scale)).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    by_id = known.select(F.col(id_column).cast("long").alias("id"), row.alias("row")).groupBy("id").agg(F.min("row").alias("row"))
    rows = stored(by_id.select("id", "row.*"), "negatives-rows")
    any_score = {"lowest": F.array(F.lit(-ANY_SCORE)), "highest": F.array(F.lit(ANY_SCORE))}
    parts = _in_parts(rows.withColumns(any_score), "rows")

    anchors = rows.where("is_anchor").drop("is_anchor")
    near = _search(anchors.withColumns(any_score), parts, positives, same_label=True)
    near = stored(
        near.select("anchor_id", F.col("rank").alias("range"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
        "negatives-positives",
    )

    def limit(rounded, share: int) -> Column:
        return rounded(F.col("positive_score") * share / 100).cast("long")

    # One range per positive; where an anchor has fewer, the others are empty.
    ranges = near.groupBy("anchor_id").pivot("range", list(range(1, positives + 1))).agg(
        F.first(limit(F.ceil, percent[0])).alias("lowest"), F.first(limit(F.floor, percent[1])).alias("highest")
    )
    limits = ranges.select(
        F.col("anchor_id").alias("id"),
        F.array(*[F.coalesce(f"{n}_lowest", F.lit(1)) for n in range(1, positives + 1)]).alias("lowest"),
        F.array(*[F.coalesce(f"{n}_highest", F.lit(0)) for n in range(1, positives + 1)]).alias("highest"),
    )
    far = _search(anchors.join(limits, "id"), parts, negatives, same_label=False)
    return far.join(near, ["anchor_id", "range"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
