"""Pack documents into training sequences of a fixed length by best fit."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.common import text_key
from hirelens.plans.workspace import stored

# Pieces are packed in independent lots of about this many, each in one task.
PIECES_PER_LOT = 8192


def best_fit(lengths: Sequence[int], sources: Sequence[int], clusters: Sequence[int], capacity: int) -> list[int]:
    """The bin of every piece, for pieces in falling order of length.

    Sources and clusters are small numbers, a cluster of -1 stands for a piece
    without copies. A bin holds at most one piece of a source and one of a
    cluster. Bins are kept in order of free space; the search starts at the
    tightest bin that is long enough and goes on until one has neither the
    piece's source nor its cluster in its bitmaps.
    """
    open_bins: list[tuple[int, int]] = []
    held_sources: list[int] = []
    held_clusters: list[int] = []
    placed = []
    for length, source, cluster in zip(lengths, sources, clusters):
        source_bit, cluster_bit = 1 << source, 1 << cluster if cluster >= 0 else 0
        at = bisect_left(open_bins, (length, -1))
        while at < len(open_bins):
            free, number = open_bins[at]
            if not (held_sources[number] & source_bit or held_clusters[number] & cluster_bit):
                del open_bins[at]
                break
            at += 1
        else:
            free, number = capacity, len(held_sources)
            held_sources.append(0)
            held_clusters.append(0)
        held_sources[number] |= source_bit
        held_clusters[number] |= cluster_bit
        if free > length:
            insort(open_bins, (free - length, number))
        placed.append(number)
    return placed


def _pack_lot(capacity: int):
    def pack(lot: pa.Table) -> pa.Table:
        order = np.lexsort((lot["piece"].to_numpy(), -lot["length"].to_numpy()))
        lot = lot.take(order)
        lengths = lot["length"].to_pandas()
        cluster = lot["cluster"].to_pandas()
        clusters = np.where(cluster.duplicated(keep=False), pd.factorize(cluster)[0], -1)
        sources = pd.factorize(lot["source"].to_pandas())[0]
        bins = pd.Series(best_fit(lengths.tolist(), sources.tolist(), clusters.tolist(), capacity), dtype="int64")
        offsets = lengths.groupby(bins).cumsum() - lengths
        return pa.table(
            {
                "lot": lot["lot"],
                "bin": bins.to_numpy(),
                "offset": offsets.to_numpy(np.int64),
                "doc_id": lot["doc_id"],
                "start": lot["start"],
                "length": lot["length"],
            }
        )

    return pack


def pack_documents(
    docs: DataFrame,
    capacity: int = 8192,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Place every character of every document in a sequence of ``capacity`` characters.

    A longer document is cut: full-length pieces fill sequences of their own and
    the rest is packed like a short document. A sequence never holds two pieces
    of one source or two copies of one text, so a model doesn't see repeats in
    one context. Returns ``lot``, ``bin`` (the two name a sequence), ``offset``
    (the piece's place in it), ``doc_id``, ``start`` and ``length`` (the piece's
    characters in its document, counted from 0).

    Null and empty texts are placed as pieces of length 0. Documents with a null
    source count as having one source together. Repeated rows are packed as often
    as they occur. Lots are drawn by the row's place in a stored table, so hot
    sources and copies are spread over all lots.
    """
    text = F.col(text_column)
    length = F.coalesce(F.length(text), F.lit(0))
    starts = F.sequence(F.lit(0), F.greatest(length - 1, F.lit(0)), F.lit(capacity))
    pieces = stored(
        docs.select(
            F.col(id_column).alias("doc_id"),
            F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("source"),
            text_key(text).alias("cluster"),
            length.alias("chars"),
            starts.alias("starts"),
        )
        .select("doc_id", "source", "cluster", "chars", F.explode("starts").alias("start"))
        .select("doc_id", "source", "cluster", "start", F.least(F.col("chars") - F.col("start"), F.lit(capacity)).alias("length")),
        "packing-pieces",
    )
    lots = 1 + pieces.count() // PIECES_PER_LOT
    return (
        pieces.withColumn("piece", F.monotonically_increasing_id())
        .withColumn("lot", F.pmod(F.xxhash64("piece"), F.lit(lots)))
        .groupBy("lot")
        .applyInArrow(
            _pack_lot(capacity), "lot long, bin long, offset long, doc_id long, start int, length int"
        )
    )
