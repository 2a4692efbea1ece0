"""Find benchmark passages in documents by a prefix-filtered join of word shingles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.common import broadcast_if_small, lower_ascii, text_key
from hirelens.plans.workspace import stored

# Everything but digits, lower-case letters and non-ASCII characters parts words.
WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark_words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; a null text has none."""
    return F.array_remove(F.split(F.coalesce(lower_ascii(text), F.lit("")), WORD_GAP), "")


def _shingle(words: str, start: Column, length: Column, longest: int) -> Column:
    """Hash of the ``length`` words from ``start`` (counted from 0), at most ``longest``."""
    parts = [F.when(length > k, F.get(F.col(words), start + k)) for k in range(longest)]
    return F.xxhash64(length, *parts)


def item_windows(benchmark: DataFrame, window: int, shingle: int) -> tuple[DataFrame, DataFrame]:
    """Distinct windows of the items, and the shingles of each window.

    A window is ``window`` consecutive words of an item, or all of a shorter
    one. The first table has ``window_id``, ``window`` (words) and ``items``
    (ids of the items that hold it), the second ``window_id``, ``offset``,
    ``length`` and ``shingle``.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    windows = stored(
        benchmark.select("item_id", benchmark_words(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", "words", F.explode(starts).alias("start"))
        .groupBy(F.slice("words", F.col("start"), F.lit(window)).alias("window"))
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
        .select(F.monotonically_increasing_id().alias("window_id"), "window", "items"),
        "benchmark-windows",
    )
    length = F.least(F.size("window"), F.lit(shingle))
    shingles = stored(
        windows.select("window_id", "window", length.alias("length"))
        .select("*", F.explode(F.sequence(F.lit(0), F.size("window") - F.col("length"))).alias("offset"))
        .select(
            "window_id",
            "offset",
            "length",
            _shingle("window", F.col("offset"), F.col("length"), shingle).alias("shingle"),
        ),
        "benchmark-shingles",
    )
    return windows, shingles


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 10,
    shingle: int = 5,
) -> DataFrame:
    """Report, for every document, which benchmark items it quotes and how much.

    ``benchmark`` has ``item_id`` and ``text``. A document quotes an item if it
    holds one of its windows: ``window`` consecutive words, or all words of a
    shorter item. Returns ``doc_id``, ``text_key``, ``n_words``, ``n_hit``
    (words inside any quoted window) and ``items`` (ids as text, sorted).

    The documents' shingles that occur in some window are found first and
    counted. A quoted window needs all its shingles, so only its rarest one is
    joined; its position and the document's length rule out windows that would
    not fit, and the words around it are then compared with the whole window.

    Null, empty and wordless texts have no words and quote nothing; wordless
    items are quoted by nothing. Rows with the same id and text give one row;
    null ids count as one id. With no items, every document is clean.
    """
    windows, shingles = item_windows(benchmark, window, shingle)
    lengths = [r["length"] for r in shingles.select("length").distinct().collect()]  # at most `shingle` values
    wanted = broadcast_if_small(stored(shingles.select("shingle").distinct(), "benchmark-wanted"))

    # One row per shingle, and one at position -1 that stands for the document.
    text = F.col(text_column)
    spread = (
        docs.select(
            F.col(id_column).alias("doc_id"),
            text_key(text).alias("text_key"),
            benchmark_words(text).alias("words"),
        )
        .select("*", F.explode(F.sequence(F.lit(-1), F.size("words") - 1)).alias("position"))
        .select("*", F.explode(F.array(*[F.lit(n) for n in lengths or [shingle]])).alias("length"))
    )
    is_document = F.col("position") < 0
    before = F.greatest(F.col("position") - (window - F.col("length")), F.lit(0))
    # Only the words around a position enter the join, as it may be a shuffle; rows that
    # stand for documents get keys of their own there, so they don't meet in one task.
    found = stored(
        spread.select(
            "doc_id",
            "text_key",
            F.size("words").alias("n_words"),
            "position",
            F.when(is_document, F.xxhash64("doc_id", "text_key"))
            .otherwise(_shingle("words", F.col("position"), F.col("length"), shingle))
            .alias("shingle"),
            before.alias("context_start"),
            F.when(~is_document, F.slice("words", before + 1, F.lit(2 * window))).alias("context"),
        )
        .join(wanted.withColumn("is_wanted", F.lit(True)), "shingle", "left")
        .where(is_document | F.col("is_wanted"))
        .drop("is_wanted"),
        "benchmark-found",
    )

    counts = found.where(~is_document).groupBy("shingle").count()
    rarest = (
        shingles.join(counts, "shingle", "left")
        .groupBy("window_id")
        .agg(
            F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "shingle")).alias("rarest")
        )
        .where(F.col("rarest.count") > 0)
        .join(windows, "window_id")
        .select("rarest.shingle", "rarest.offset", "window", "items")
    )
    start = F.col("position") - F.col("offset")
    end = start + F.size("window")
    quoted = (
        found.where(~is_document)
        .join(broadcast_if_small(stored(rarest, "benchmark-rarest")), "shingle")
        .where((start >= 0) & (end <= F.col("n_words")))
        .where(F.slice("context", start - F.col("context_start") + 1, F.size("window")) == F.col("window"))
        .select("doc_id", "text_key", "n_words", F.struct(start.alias("start"), end.alias("end")).alias("span"), "items")
    )
    documents = found.where(is_document).select(
        "doc_id",
        "text_key",
        "n_words",
        F.lit(None).cast("struct<start:int,end:int>").alias("span"),
        F.lit(None).cast("array<string>").alias("items"),
    )
    return (
        documents.union(quoted)
        .groupBy("doc_id", "text_key", "n_words")
        .agg(F.array_sort(F.collect_set("span")).alias("spans"), F.collect_set("items").alias("items"))
        .select(
            "doc_id",
            "text_key",
            F.col("n_words").cast("long").alias("n_words"),
            _covered("spans").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
        )
    )


def _covered(spans: str) -> Column:
    """Number of positions inside any of the spans, which are sorted by start."""
    return F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("covered"), F.lit(0).alias("upto")),
        lambda done, s: F.struct(
            (done["covered"] + F.greatest(s["end"] - F.greatest(s["start"], done["upto"]), F.lit(0))).alias("covered"),
            F.greatest(done["upto"], s["end"]).alias("upto"),
        ),
        lambda done: done["covered"],
    )
