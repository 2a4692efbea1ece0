"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are the leaves of one tree per group (say, per language) and the groups' roots
are the leaves of a last tree. Each tree is cut into aligned blocks, which are
hashed on their own. Then the blocks climb together: in each round, aligned groups
of blocks swap the roots of the subtrees they stand for, and every block hashes the
ancestors for itself. So after the last round each block knows the root and all
proof steps above it, and nothing has to be sent down the tree again.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.common import broadcast_if_small
from hirelens.operators.ranking import with_position
from hirelens.plans.workspace import stored

MOST_LEAVES_PER_BLOCK = 1024
MOST_BLOCKS_PER_SWAP = 16

STEP = pa.struct([("before", pa.string()), ("after", pa.string())])
PATH = "array<struct<before:string,after:string>>"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each field as its UTF-8 byte count, a colon and its text, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path; any other root means a changed row."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings_digest(path: Column) -> Column:
    """One digest for a whole proof: SHA-256 of all sibling digests from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def climb(nodes: list[str], levels: int, fanout: int) -> tuple[list[str], list[list[dict[str, str]]]]:
    """The nodes ``levels`` levels up, and for each level the step from every node on it.

    A step names the digests that its run of ``fanout`` nodes holds before and after it.
    """
    steps = []
    for _ in range(levels):
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        steps.append([{"before": "".join(run[:i]), "after": "".join(run[i + 1 :])} for run in runs for i in range(len(run))])
        nodes = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
    return nodes, steps


def path_from(place: int, steps: list[list[dict[str, str]]], fanout: int) -> list[dict[str, str]]:
    """The steps upwards from the node at ``place``."""
    return [level[place // fanout**i] for i, level in enumerate(steps)]


def _levels_within(most: int, fanout: int) -> int:
    """Levels of the highest full tree with at most ``most`` leaves, one level at least."""
    levels = 1
    while fanout ** (levels + 1) <= most:
        levels += 1
    return levels


def _levels_to_cover(count: Column, fanout: int) -> Column:
    """Levels that bring ``count`` nodes down to one."""
    powers = [fanout**i for i in range(64) if fanout**i < 2**63]
    return F.size(F.filter(F.lit(powers), lambda power: power < count))


def _block_paths(nodes: DataFrame, fanout: int) -> DataFrame:
    """Each block's root of the whole tree, and its path there: ``tree, block, root, path``.

    ``nodes`` has ``tree``, ``size`` (nodes of that tree), ``place`` (from 0) and ``digest``.
    """
    done = _levels_within(MOST_LEAVES_PER_BLOCK, fanout)
    swapped = _levels_within(MOST_BLOCKS_PER_SWAP, fanout)
    in_swap = fanout**swapped

    def hash_block(members: pa.Table) -> pa.Table:
        rows = sorted(members.select(["place", "digest", "height"]).to_pylist(), key=lambda row: row["place"])
        [root], _ = climb([row["digest"] for row in rows], min(done, rows[0]["height"]), fanout)
        first = members.slice(0, 1)
        return pa.table({name: first[name] for name in ("tree", "height", "blocks", "block")} | {"root": [root]})

    size_in_block = fanout**done
    blocks = (
        nodes.withColumns(
            {
                "height": _levels_to_cover(F.col("size"), fanout),
                "blocks": F.ceil(F.col("size") / size_in_block),
                "block": F.floor(F.col("place") / size_in_block),
            }
        )
        .groupBy("tree", "block")
        .applyInArrow(hash_block, "tree long, height int, blocks long, block long, root string")
    )
    # In the last round a block may lack a partner. Empty blocks fill the gap, so that each subtree
    # has someone to speak for it: their number is below that of the real ones.
    rounds = F.ceil(_levels_to_cover(F.col("blocks"), fanout) / swapped)
    aligned = F.pow(F.lit(float(in_swap)), F.greatest(rounds - 1, F.lit(0))).cast("long")
    filled = F.ceil(F.col("blocks") / aligned) * aligned
    blocks = stored(blocks.withColumns({"path": F.array().cast(PATH), "filled": filled}), "manifest-blocks")
    empty = blocks.withColumns({"block": F.col("block") + F.col("blocks"), "root": F.lit(None).cast("string")})
    blocks = blocks.union(empty.where("block < filled"))

    most_levels = blocks.agg(F.max("height")).first()[0] or 0
    distance = 1
    while done < most_levels:
        blocks = stored(_swap_roots(blocks, distance, in_swap, done, swapped, fanout), "manifest-round")
        distance, done = distance * in_swap, done + swapped
    return blocks.where("block < blocks").select("tree", "block", "root", "path")


def _swap_roots(blocks: DataFrame, distance: int, in_swap: int, done: int, swapped: int, fanout: int) -> DataFrame:
    """One round: blocks that lie ``distance`` apart swap their roots and hash ``swapped`` levels."""

    def hash_ancestors(members: pa.Table) -> pa.Table:
        rows = sorted(members.to_pylist(), key=lambda row: row["block"])
        levels = max(0, min(swapped, rows[0]["height"] - done))
        roots = [row["root"] for row in rows if row["root"] is not None]
        if levels and roots:
            [root], steps = climb(roots, levels, fanout)
            for place, row in enumerate(rows):
                if place < len(roots):
                    row["path"] += path_from(place, steps, fanout)
                row["root"] = root
        return pa.Table.from_pylist(rows, members.schema)

    partner = F.floor(F.col("block") / distance) % in_swap
    groups = blocks.withColumn("swap", F.col("block") - partner * distance).groupBy("tree", "swap")
    return groups.applyInArrow(hash_ancestors, f"{blocks.schema.simpleString()[7:-1]},swap:bigint").drop("swap")


def _with_paths(nodes: DataFrame, block_paths: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` with all columns of their block's row, and the whole path from each of them."""
    levels = _levels_within(MOST_LEAVES_PER_BLOCK, fanout)
    beside = [name for name in block_paths.columns if name not in ("tree", "block", "path")]

    def finish(members: pa.Table, block: pa.Table) -> pa.Table:
        members = members.sort_by("place")
        above = block["path"][0].as_py()
        within = min(levels, members["height"][0].as_py())
        _, steps = climb(members["digest"].to_pylist(), within, fanout)
        paths = [path_from(place, steps, fanout) + above for place in range(len(members))]
        for name in beside:
            members = members.append_column(name, pa.repeat(block[name][0], len(members)))
        return members.append_column("path", pa.array(paths, pa.list_(STEP)))

    nodes = nodes.withColumns(
        {"height": _levels_to_cover(F.col("size"), fanout), "block": F.floor(F.col("place") / fanout**levels)}
    )
    schema = ",".join(
        [nodes.schema.simpleString()[7:-1], *(f"{name}:{block_paths.schema[name].dataType.simpleString()}" for name in beside)]
    )
    both = nodes.groupBy("tree", "block").cogroup(block_paths.groupBy("tree", "block"))
    return both.applyInArrow(finish, f"{schema},path:{PATH}")


def merkle_proofs(
    rows: DataFrame, group: Column, key: Column, digest: Column, beside: Column | None = None, fanout: int = 2
) -> DataFrame:
    """The Merkle root over all rows, and each row's proof.

    In each ``group``, the digests of the rows ascend by ``key``. Level by level,
    every ``fanout`` consecutive nodes (the last ones may be fewer) become the SHA-256
    of their hex digests, until one is left: the group's ``subroot``. The subroots,
    ordered by group, give ``root`` in the same way.

    Returns one row per input row: ``group, key, leaf, subroot, root, path`` and
    ``beside``, a value carried along (null if not given). Each step of ``path`` has
    the digests ``before`` and ``after`` the node in its run; both are empty where it
    stands alone. ``folded_root`` checks a row against the root with it.

    Null groups form a group of their own, which comes first, as do null keys. Rows
    with equal keys are ordered by digest; repeated rows are leaves of their own.
    An empty table gives no rows. Other columns of ``rows`` take no part.
    """
    beside = F.lit(None).cast("string") if beside is None else beside
    leaves = stored(
        rows.select(group.alias("group"), key.alias("key"), digest.alias("digest"), beside.alias("beside")), "manifest-leaves"
    )
    placed = with_position(leaves, [F.col("group").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("digest").asc()])
    # A tree is known by the position of its first leaf.
    trees = stored(
        placed.groupBy(F.col("group").alias("of_group")).agg(F.min("position").alias("tree"), F.count("*").alias("size")),
        "manifest-trees",
    )
    nodes = placed.join(broadcast_if_small(trees), F.col("group").eqNullSafe(F.col("of_group"))).drop("of_group")
    nodes = stored(nodes.withColumn("place", F.col("position") - F.col("tree")).drop("position"), "manifest-nodes")
    blocks = stored(_block_paths(nodes, fanout), "manifest-subroots")

    subroots = blocks.where("block = 0").select(F.col("tree").alias("below"), F.col("root").alias("digest"))
    count = trees.count()
    tops = with_position(subroots, [F.col("below").asc()], "place").withColumns(
        {"tree": F.lit(0).cast("long"), "size": F.lit(count).cast("long")}
    )
    tops = _with_paths(tops, _block_paths(tops, fanout), fanout)
    above = stored(tops.select(F.col("below").alias("tree"), "root", F.col("path").alias("above")), "manifest-root")
    whole = blocks.withColumnRenamed("root", "subroot").join(broadcast_if_small(above), "tree")
    whole = whole.select("tree", "block", "subroot", "root", F.concat("path", "above").alias("path"))
    return _with_paths(nodes, whole, fanout).select(
        "group", "key", F.col("digest").alias("leaf"), "subroot", "root", "path", "beside"
    )
