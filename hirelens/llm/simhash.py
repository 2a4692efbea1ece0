"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.common import evaluated_once, lower_ascii
from hirelens.operators.components import connected_components
from hirelens.plans.workspace import stored

# A fingerprint is cut into parts of 16 bits; a cell holds the fingerprints with
# the same number of set bits in every part.
PART_BITS = 16
PARTS = 4
# Part counts (0 to 16) are packed in base 32, so that a step up or down in one
# part never reaches a valid cell through another part.
BASE = 32
# The fullest cell holds about 0.15% of evenly spread fingerprints. A new block
# per this many fingerprints keeps tiles at a few thousand fingerprints.
FINGERPRINTS_PER_BLOCK = 2_000_000


def shingle_hashes(text: Column, words: int) -> Column:
    """XXH64 (seed 42) of every run of ``words`` words, repeats included.

    Words are separated by ASCII white space and compared with A-Z in lower
    case. A text of fewer words gives the hash of all of them, and an empty or
    null text gives none.
    """
    trimmed = F.btrim(lower_ascii(text), F.lit(" \t\n\x0b\f\r"))
    tokens = F.when(F.length(trimmed) > 0, F.split(trimmed, "[\\x20\\x09-\\x0D]+"))
    return evaluated_once(
        tokens,
        lambda t: F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(t) - words + 1, F.lit(1))),
            lambda i: F.xxhash64(F.array_join(F.slice(t, i, words), " ")),
        ),
    )


def majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One fingerprint per list: a bit is set if over half the list's hashes have it.

    ``hashes`` holds all lists end to end and ``offsets`` their borders. Eight
    byte-wide counters share one 64-bit sum, so lists are added up in runs of at
    most 255 hashes before the counters are widened.
    """
    lengths = np.diff(offsets)
    runs = -(-lengths // 255)
    owner = np.repeat(np.arange(len(lengths)), runs)
    first_run = np.cumsum(runs) - runs
    starts = offsets[:-1][owner] + 255 * (np.arange(len(owner)) - first_run[owner])
    result = np.zeros(len(lengths), np.uint64)
    filled = np.flatnonzero(lengths)
    if not len(filled):
        return result
    lanes = np.uint64(0x0101010101010101)
    for low in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(low)) & lanes, starts)
        counts = np.add.reduceat(
            sums.view(np.uint8).reshape(-1, 8), first_run[filled], axis=0, dtype=np.int64
        )
        over = counts * 2 > lengths[filled, None]
        for byte in range(8):
            result[filled] |= over[:, byte].astype(np.uint64) << np.uint64(8 * byte + low)
    return result


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch["hashes"].fill_null([])
        lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
        offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)
        hashes = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        bits = pa.array(majority_bits(hashes, offsets).view(np.int64))
        yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": bits})


def simhash(docs: DataFrame, words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and 64-bit ``fingerprint`` of every row, over runs of ``words`` words.

    A text without words has fingerprint zero.
    """
    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"), shingle_hashes(F.col(text_column), words).alias("hashes")
    ).mapInArrow(_fingerprints, "doc_id long, fingerprint long")


def neighbour_steps(radius: int) -> list[int]:
    """Steps from a cell to the cells that may hold fingerprints within ``radius`` bits.

    Part counts that differ by more than ``radius`` in total rule out every pair
    of the two cells. Of each step and its reverse only one is listed.
    """
    steps = {
        sum(d * BASE**i for i, d in enumerate(by_part))
        for by_part in itertools.product(range(-radius, radius + 1), repeat=PARTS)
        if sum(map(abs, by_part)) <= radius
    }
    return sorted(s for s in steps if s >= 0)


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per value that joins the same values as all links ``a``-``b`` do."""
    names, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    i, j = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(names))
    while (root[i] != root[j]).any():
        lowest = np.minimum(root[i], root[j])
        np.minimum.at(root, root[i], lowest)
        np.minimum.at(root, root[j], lowest)
        while (root[root] != root).any():
            root = root[root]
    moved = root != np.arange(len(names))
    return names[moved], names[root[moved]]


def _compare_tiles(radius: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for ours, theirs in zip(batch["ours"], batch["theirs"]):
                apart = np.bitwise_count(ours[:, None] ^ theirs[None, :])
                i, j = np.nonzero(apart <= radius)
                if len(i):
                    a, b = spanning_links(ours[i], theirs[j])
                    left.append(a)
                    right.append(b)
            yield pd.DataFrame({"a": np.concatenate(left), "b": np.concatenate(right)})

    return compare


def fingerprint_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``-``b`` that join all fingerprints at most ``radius`` bits apart.

    ``fingerprints`` is a stored table of distinct values, column ``fingerprint``.
    Fingerprints are laid out in tiles of equal bit counts. Two tiles are
    compared, every value with every value, unless their bit counts alone put
    them further apart than the radius. A pair of tiles gives at most one link
    per fingerprint (a spanning tree of its matches), so a dense group doesn't
    give all of its pairs.
    """
    blocks = 1 + fingerprints.count() // FINGERPRINTS_PER_BLOCK
    value = F.col("fingerprint")
    counts = [
        F.bit_count(F.shiftrightunsigned(value, i * PART_BITS).bitwiseAND(F.lit(2**PART_BITS - 1)))
        for i in range(PARTS)
    ]
    cell = sum((c * BASE**i for i, c in enumerate(counts)), F.lit(0))
    tiles = stored(
        fingerprints.groupBy(
            cell.alias("cell"), F.pmod(F.xxhash64(value), F.lit(blocks)).alias("block")
        ).agg(F.collect_list(value).alias("ours")),
        "simhash-tiles",
    )
    steps = F.explode(F.array(*[F.lit(s) for s in neighbour_steps(radius)]))
    ours = tiles.withColumn("step", steps).withColumn("other_cell", F.col("cell") + F.col("step"))
    theirs = tiles.select(
        F.col("cell").alias("other_cell"), F.col("block").alias("other_block"), F.col("ours").alias("theirs")
    )
    pairs = ours.join(theirs, "other_cell").where((F.col("step") > 0) | (F.col("block") <= F.col("other_block")))
    return pairs.select("ours", "theirs").mapInPandas(_compare_tiles(radius), "a long, b long")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 3, radius: int = 3
) -> DataFrame:
    """Group documents whose fingerprints are joined by steps of at most ``radius`` bits.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (long) and
    ``component_id``, the smallest id in the group, the document itself included.
    Null and empty texts have fingerprint zero and are linked like any other.
    Rows with a null id are grouped too, but never name a group that has another
    id. Repeated rows are in one group. Other columns of ``docs`` are ignored.
    """
    prints = stored(simhash(docs, words, id_column, text_column), "simhash-fingerprints")
    first = stored(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct"
    )
    roots = connected_components(fingerprint_links(first.select("fingerprint"), radius))
    named = first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(named.join(groups, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
