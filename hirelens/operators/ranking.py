"""Top-k, per-group top-k, previews and dense positions in a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(by: str, keys: Sequence[str]) -> list[Column]:
    return [F.col(by).desc(), *[F.col(k).asc() for k in keys]]


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key; map-side partial aggregation absorbs hot keys."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, by: str, keys: Sequence[str], k: int | None, rank: str = "rank") -> DataFrame:
    """Rows ordered by ``by`` descending, then ``keys`` ascending, ranked 1..k.

    With a bound ``k`` Spark plans a ``TakeOrderedAndProject``: each task keeps
    its own best k rows and only those reach the final merge, so no global
    sort happens. The rank is numbered on at most k rows.
    """
    order = _order(by, keys)
    if k is None:
        return with_position(df, order, rank, start=1).withColumn(rank, F.col(rank).cast("int"))
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    by: str,
    keys: Sequence[str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Best ``k`` rows per group by ``by`` descending, then ``keys`` ascending.

    ``row_number() <= k`` lets Spark insert a partial ``WindowGroupLimit``
    before the shuffle, so a hot group sends at most k rows per map task to
    its reducer instead of all of its rows.
    """
    w = Window.partitionBy(*groups).orderBy(*_order(by, keys))
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position", start: int = 0) -> DataFrame:
    """Number every row by a total order without funnelling rows into one task.

    The rows are range-partitioned and sorted by ``order`` and checkpointed,
    so partitions and their order stay fixed. The per-partition row counts
    (one small row per partition) give each partition its starting offset;
    a row's position is that offset plus its index inside the partition,
    which ``monotonically_increasing_id`` carries in its lower 33 bits.
    """
    from hirelens.plans.workspace import shared_root

    shared_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    pid = F.spark_partition_id()
    sizes = dict(
        (r["pid"], r["n"])
        for r in ordered.groupBy(pid.alias("pid")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, running = [], start
    for p in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(p, 0)
    index_in_partition = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    first = F.element_at(F.lit(offsets or [start]).cast("array<bigint>"), pid + 1)
    return ordered.withColumn(name, first + index_in_partition)


def preview(df: DataFrame, order: Sequence[Column], n: int, name: str = "row_number") -> DataFrame:
    """The first ``n`` rows in a total order, numbered 1..n."""
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(name, F.row_number().over(Window.orderBy(*order)))
