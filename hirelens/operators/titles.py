"""Job names recovered from links: the cleaned job-skills table and title filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import collapse_ws, job_name, job_name_raw, link_failure_reason, strip_ws
from hirelens.operators.ranking import count_by, top_k
from hirelens.sources.tables import SKILLS_REQUIRED, require_columns


def title_from_link(skills: DataFrame) -> DataFrame:
    """Every row's job name from its link, unstripped and stripped."""
    return skills.select(
        "job_link",
        job_name_raw(F.col("job_link")).alias("job_name_raw"),
        job_name(F.col("job_link")).alias("job_name"),
    )


def unparseable_links(skills: DataFrame) -> DataFrame:
    """Rows whose link gives an empty job name, with the first failing cause."""
    reason = link_failure_reason(F.col("job_link"))
    return skills.select("job_link", reason.alias("reason")).where(F.col("reason").isNotNull())


def clean_job_skills(skills: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The skills extract to ``(job_name, job_skills)`` rows that list skills.

    ``keep`` carries further input columns through (the models keep
    ``job_link`` as their row key). Repeated rows stay. ``job_name`` is never
    null; a link it cannot be recovered from gives ''.
    """
    require_columns(skills, SKILLS_REQUIRED, "posting_skills")
    return skills.where(F.col("job_skills").isNotNull()).select(
        job_name(F.col("job_link")).alias("job_name"), "job_skills", *keep
    )


def named_rows(cleaned: DataFrame) -> DataFrame:
    """Cleaned job-skills rows with a non-empty job name, as the models read them."""
    return cleaned.where(F.col("job_name") != "")


def exclude_titles(cleaned: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Drop rows whose job name equals a blocklist entry stripped of outer white space.

    A left anti join: Catalyst broadcasts the blocklist when its size estimate
    is small and shuffles both sides otherwise.
    """
    names = blocklist.select(strip_ws(F.col("job_name")).alias("__blocked")).where(
        F.col("__blocked").isNotNull()
    )
    return cleaned.join(names, cleaned["job_name"] == names["__blocked"], "left_anti")


def top_names(cleaned: DataFrame, n: int) -> DataFrame:
    """The ``n`` most frequent non-empty job names, count descending then name."""
    counts = count_by(named_rows(cleaned), ["job_name"], "postings")
    return top_k(counts, "postings", ["job_name"], n)


def keep_top_titles(cleaned: DataFrame, n: int = 100) -> DataFrame:
    """Rows whose non-empty job name is among the ``n`` most frequent.

    The kept names are at most ``n`` rows, so broadcasting them is bounded by
    the parameter, not by the data.
    """
    names = top_names(cleaned, n).select("job_name")
    return named_rows(cleaned).join(F.broadcast(names), "job_name", "left_semi")


def title_variants(cleaned_postings: DataFrame) -> DataFrame:
    """Title keys (case and spacing folded) posted under two or more exact spellings."""
    keyed = cleaned_postings.select(collapse_ws(F.col("job_title")).alias("title_key"), "job_title")
    # One shuffle on title_key: the distinct count is merged on the same partitioning.
    return (
        keyed.groupBy("title_key")
        .agg(
            F.count_distinct("job_title").alias("variants"),
            F.count(F.lit(1)).alias("postings"),
        )
        .where(F.col("variants") >= 2)
    )


def blocklist_candidates(cleaned_postings: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Job names that one company alone posts, in two or more locations.

    ``listed`` says whether the blocklist has the name already.
    """
    listed = blocklist.select(strip_ws(F.col("job_name")).alias("job_name"), F.lit(True).alias("listed")).distinct()
    return (
        cleaned_postings.select(job_name(F.col("job_link")).alias("job_name"), "company", "job_location")
        .where(F.col("job_name") != "")
        .groupBy("job_name")
        .agg(
            F.min("company").alias("company"),
            F.max("company").alias("__last"),
            F.count_distinct("job_location").alias("locations"),
            F.count(F.lit(1)).alias("postings"),
        )
        .where((F.col("company") == F.col("__last")) & (F.col("locations") >= 2))
        .join(listed, "job_name", "left")
        .select("job_name", "company", "locations", "postings", F.coalesce("listed", F.lit(False)).alias("listed"))
    )
