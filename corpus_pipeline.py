"""From raw documents to packed training sequences, in five stages.

Each stage gets the documents that the one before it kept, as a stored table, so
a failed run can go on from the last stage that was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.common import broadcast_if_small, text_key
from hirelens.llm.decontaminate import find_benchmark_passages
from hirelens.llm.line_dedup import drop_recurring_lines
from hirelens.llm.packing import pack_documents
from hirelens.llm.queries import TOXIC_FROM, read, toxicity_model
from hirelens.llm.simhash import near_duplicates
from hirelens.llm.toxicity import score_toxicity
from hirelens.plans.workspace import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    model = toxicity_model(docs, read(spark, sf_dir, "labels"))
    return docs.where(score_toxicity(F.col("text"), model) < TOXIC_FROM)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that recur across unrelated documents."""
    return drop_recurring_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Of repeated rows with one id, one stays. Rows without an id all stay, as
    nothing could name the one to keep.
    """
    groups = near_duplicates(docs, words=3, radius=3).where(F.col("doc_id").isNotNull())
    by_id = stored(
        groups.groupBy("doc_id").agg(
            F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"), F.count("*").alias("rows")
        ),
        "pipeline-groups",
    )
    # Far fewer documents go than stay, so the texts are matched with those that go.
    going = stored(by_id.where("not stays").select("doc_id"), "pipeline-duplicates")
    kept = docs.join(broadcast_if_small(going), "doc_id", "left_anti")
    if by_id.where("stays and rows > 1").isEmpty():
        return kept
    return kept.where(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"]).union(kept.where(F.col("doc_id").isNull()))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that quote no benchmark item.

    Documents are told apart by id and text, so one that quotes an item takes no other
    with it, also where ids are null or repeated.
    """
    found = find_benchmark_passages(docs, read(spark, sf_dir, "benchmark"))
    quoting = stored(found.where("n_hit > 0").select("doc_id", "text_key").distinct(), "pipeline-quoting")
    same = docs["doc_id"].eqNullSafe(quoting["doc_id"]) & (text_key(docs["text"]) == quoting["text_key"])
    return docs.join(broadcast_if_small(quoting), same, "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every remaining document in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.lower().replace(' ', '-')}")
    return docs
