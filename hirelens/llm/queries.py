"""The corpus operators over whole tables, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.archives import read_archives, write_archives
from hirelens.llm.common import drawn
from hirelens.llm.decontaminate import find_benchmark_passages
from hirelens.llm.line_dedup import drop_recurring_lines
from hirelens.llm.packing import pack_documents
from hirelens.llm.quality import MAX_TEXTS, fit_quality, score_quality
from hirelens.llm.sharding import shard_documents
from hirelens.llm.simhash import near_duplicates
from hirelens.llm.topk import top_k_by_product
from hirelens.llm.toxicity import MAX_TOXIC, ToxicityModel, fit_toxicity, score_toxicity
from hirelens.plans.workspace import run_folder, stored
from hirelens.sources.tables import table_path

SHARDS = 8
SEGMENT_BYTES = 16 * 1024
TOXIC_FROM = 0.5


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the checksum of its id."""
    return F.crc32(doc_id.cast("string")) % folds == fold


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and place, for eight shards of near-equal bytes."""
    placed = shard_documents(read(spark, root, "documents"), SHARDS, run_folder(spark, "slot-map"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document quotes benchmark items, and which."""
    found = find_benchmark_passages(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a third of the documents is held out from learning."""
    docs = read(spark, root, "documents")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    labels = read(spark, root, "labels").where(~held_out & F.col("quality").isNotNull())
    labels = labels.select(F.col("doc_id").alias("labelled_id"), F.col("quality").alias("label"))
    good_share = labels.agg(F.avg("label")).first()[0]
    # Bounded by the number of texts to learn from, so the texts needn't be shuffled.
    chosen = [drawn(labels.where(F.col("label") == kind), MAX_TEXTS, "labelled_id") for kind in (0, 1)]
    chosen = F.broadcast(chosen[0].union(chosen[1]))
    labelled = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("labelled_id"))
    model = fit_quality(stored(labelled.select("text", "label"), "quality-labelled"), good_share=good_share)
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return top_k_by_product(read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def recurring_lines_dropped(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that recur across unrelated documents."""
    return drop_recurring_lines(read(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 8,192 characters."""
    return pack_documents(read(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read(spark, root, "documents"), words=3, radius=3).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the documents outside the held-out fifth and their toxicity labels."""
    learnt_from = ~in_fold(F.col("doc_id"), 5, 0)
    known = labels.where(learnt_from & F.col("toxic").isNotNull())
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    # Bounded by the number of texts to learn from, so the texts needn't be shuffled.
    confirmed = drawn(known.where("toxic = 1").select("doc_id"), MAX_TOXIC, "doc_id")
    toxic = docs.join(F.broadcast(confirmed), "doc_id", "left_semi")
    return fit_toxicity(toxic.select("text"), docs.where(learnt_from).select("text"), prior)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the documents is held out from learning."""
    docs = read(spark, root, "documents")
    model = toxicity_model(docs, read(spark, root, "labels"))
    return docs.select(
        "doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"), score_toxicity(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as read back from the web archives that it was written to."""
    folder = run_folder(spark, "archives")
    write_archives(
        read(spark, root, "pages"), folder, F.col("page_id"), F.col("url"), F.col("html"), segment_bytes=SEGMENT_BYTES
    )
    return read_archives(spark, folder).select(
        F.col("key").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "intact",
    )
