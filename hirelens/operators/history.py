"""Posting versions over time: the current-postings table and its change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.skills import SkillNormalizer
from hirelens.plans.parts import PartedTable, key_part


def latest_per_link(rows: DataFrame) -> DataFrame:
    """One row per non-null ``job_link``: the version with the greatest processing time.

    Rows equal in (job_link, last_processed_time) are copies, so the pick is
    deterministic. ``max_by`` combines map-side, so repeated scrapes of a link
    are reduced before the shuffle.
    """
    cols = rows.columns
    others = [c for c in cols if c != "job_link"]
    picked = (
        rows.where(F.col("job_link").isNotNull())
        .groupBy("job_link")
        .agg(F.max_by(F.struct(*others), "last_processed_time").alias("__v"))
    )
    return picked.select("job_link", *[F.col(f"__v.{c}").alias(c) for c in others]).select(*cols)


def latest_postings_table(path: str, parts: int = 64) -> PartedTable:
    """The stored current-postings table: the latest version of each link.

    A merge inserts new links and replaces a row only by a later one. Merging the same
    batch again changes nothing, and the result does not depend on how rows were
    batched. A batch is added to the parts that hold its links.
    """
    return PartedTable(path, key_part(parts, "job_link"), latest_per_link)


def posting_changes(postings: DataFrame) -> DataFrame:
    """Versions of a link whose title or skills differ from the version before.

    Most links have a single version and go first, before any text is shuffled.
    Exact repeats are one version (removed by an aggregation that combines
    copies map-side). Versions are then numbered in (link, time) order by a
    range-partitioned sort, and each is joined to the row numbered just
    before it: an equi-join on unique positions, so a link with a huge number
    of versions is spread over many tasks instead of one window partition.
    """
    from hirelens.operators.ranking import with_position

    time = F.col("last_processed_time")
    changing = postings.groupBy("job_link").agg(F.min(time).alias("first"), F.max(time).alias("last")).where("first < last")
    versions = (
        postings.join(changing.select("job_link"), "job_link", "left_semi")
        .groupBy("job_link", "last_processed_time")
        .agg(F.first("job_title").alias("job_title"), F.first("job_skills").alias("job_skills"))
    )
    numbered = with_position(versions, [F.col("job_link").asc(), F.col("last_processed_time").asc()], "pos")
    previous = numbered.select(
        (F.col("pos") + 1).alias("pos"),
        F.col("job_link").alias("prev_link"),
        F.col("last_processed_time").alias("previous_time"),
        F.col("job_title").alias("prev_title"),
        F.col("job_skills").alias("prev_skills"),
    )
    pairs = numbered.join(previous, "pos").where(F.col("prev_link") == F.col("job_link"))
    changes = pairs.select(
        "job_link",
        "previous_time",
        F.col("last_processed_time").alias("changed_time"),
        (~F.col("prev_title").eqNullSafe(F.col("job_title"))).alias("title_changed"),
        (~F.col("prev_skills").eqNullSafe(F.col("job_skills"))).alias("skills_changed"),
    )
    return changes.where(F.col("title_changed") | F.col("skills_changed"))


def with_extracted_skills(current: DataFrame, skills: DataFrame) -> DataFrame:
    """Current postings with the skills text of the separate extract where it has one.

    ``skills_source`` says where ``job_skills`` is from: ``extract``, ``posting`` or
    ``none``. Of several texts that the extract has for a link, the smallest counts,
    so there is one row per posting.
    """
    extract = (
        skills.where(F.col("job_link").isNotNull() & F.col("job_skills").isNotNull())
        .groupBy("job_link")
        .agg(F.min("job_skills").alias("__extracted"))
    )
    source = F.when(F.col("__extracted").isNotNull(), "extract").when(F.col("job_skills").isNotNull(), "posting")
    return (
        current.join(extract, "job_link", "left")
        .withColumn("skills_source", source.otherwise("none"))
        .withColumn("job_skills", F.coalesce("__extracted", "job_skills"))
        .select(*current.columns, "skills_source")
    )


def compare_skill_sources(current: DataFrame, extract: DataFrame, normalizer: SkillNormalizer) -> DataFrame:
    """Per link, whether its posting and the skills extract list the same normalised skills.

    ``current`` has one row per link; all rows that the extract has for a link count
    together. ``status`` is ``agrees``, ``differs``, ``no_extract`` or ``no_posting``.
    ``posting_only`` and ``extract_only`` hold the skills that only one side lists, sorted
    and never null. Rows without a link are left out; a null skills list has no skills.

    Each side is brought together by link once, and the join uses the same partitioning.
    """
    none = F.array().cast("array<string>")
    posted = normalizer.with_skill_set(current.select("job_link", "job_skills")).select(
        "job_link", F.coalesce("skill_set", none).alias("posted")
    )
    # Skills are collected one by one, so a link with very many rows is reduced before the shuffle.
    extracted = (
        normalizer.with_skill_set(extract.where(F.col("job_link").isNotNull()).select("job_link", "job_skills"))
        .select("job_link", F.explode_outer("skill_set").alias("skill"))
        .groupBy("job_link")
        .agg(F.collect_set("skill").alias("extracted"))
    )
    posting_only = F.array_sort(F.array_except(F.coalesce("posted", none), F.coalesce("extracted", none)))
    extract_only = F.array_sort(F.array_except(F.coalesce("extracted", none), F.coalesce("posted", none)))
    status = (
        F.when(F.col("extracted").isNull(), "no_extract")
        .when(F.col("posted").isNull(), "no_posting")
        .when((F.size("posting_only") > 0) | (F.size("extract_only") > 0), "differs")
        .otherwise("agrees")
    )
    return (
        posted.join(extracted, "job_link", "full")
        .select("job_link", "posted", "extracted", posting_only.alias("posting_only"), extract_only.alias("extract_only"))
        .select("job_link", status.alias("status"), "posting_only", "extract_only")
    )
