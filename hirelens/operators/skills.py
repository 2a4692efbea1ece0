"""Skill mentions, skill sets and the skill-demand reports built on them.

A *mention* is one comma-separated piece of a posting's skills list; a
*skill set* is a posting's distinct, non-empty normalised skills. Sets are
built inside the row (see ``SkillNormalizer.with_skill_set``), so every report
here is a narrow projection followed by aggregations that Spark combines
map-side before shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.skills import SkillNormalizer
from hirelens.functions.text import split_pieces, utc_date, week_start
from hirelens.operators.ranking import count_by, top_k, top_k_per_group


def explode_skills(skills: DataFrame) -> DataFrame:
    """One row per raw mention with its 1-based position; null lists give no rows."""
    return skills.select(
        "job_link", F.posexplode(split_pieces(F.col("job_skills"))).alias("position", "skill")
    ).select("job_link", (F.col("position") + 1).alias("position"), "skill")


def normalize_skills(skills: DataFrame, normalizer: SkillNormalizer) -> DataFrame:
    """One row per mention with the skill normalised; empty results stay ''."""
    return normalizer.normalize(explode_skills(skills), "skill")


def normalized_mentions(df: DataFrame, normalizer: SkillNormalizer, skills_col: str = "job_skills") -> DataFrame:
    """Normalised skill of every mention of every row, as a single ``skill`` column."""
    pieces = df.select(F.explode(split_pieces(F.col(skills_col))).alias("skill"))
    return normalizer.normalize(pieces, "skill")


def top_skills(cleaned: DataFrame, normalizer: SkillNormalizer, k: int = 20) -> DataFrame:
    """The ``k`` most mentioned normalised skills (repeats within a row count)."""
    counts = count_by(normalized_mentions(cleaned, normalizer), ["skill"], "mentions")
    return top_k(counts, "mentions", ["skill"], k)


def top_skills_raw(cleaned_postings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned raw pieces, untrimmed and case-sensitive.

    Postings extracts without a ``job_skills`` column give an empty report.
    """
    if "job_skills" not in cleaned_postings.columns:
        spark = cleaned_postings.sparkSession
        return spark.createDataFrame([], "skill string, mentions bigint, rank int")
    pieces = cleaned_postings.select(F.explode(split_pieces(F.col("job_skills"))).alias("skill"))
    return top_k(count_by(pieces, ["skill"], "mentions"), "mentions", ["skill"], k)


def pairs_of_sets(sets: DataFrame, set_col: str = "skill_set") -> DataFrame:
    """Every unordered pair (skill_a < skill_b) of each row's sorted, distinct set.

    Two generators inside the row: each element, then the elements after it.
    A set of m skills yields m(m-1)/2 rows and nothing crosses rows here.
    """
    firsts = sets.select(set_col, F.posexplode(set_col).alias("__i", "skill_a"))
    return firsts.select(
        "skill_a", F.explode(F.slice(set_col, F.col("__i") + 2, F.size(set_col))).alias("skill_b")
    )


def skill_pair_counts(cleaned: DataFrame, normalizer: SkillNormalizer) -> DataFrame:
    """Rows per unordered pair of skills in the row's skill set.

    Pairs are generated inside the row from its sorted set, and equal pairs
    are combined map-side before the shuffle.
    """
    sets = normalizer.with_skill_set(cleaned.select("job_skills"))
    return count_by(pairs_of_sets(sets), ["skill_a", "skill_b"], "postings")


def skill_cooccurrence(cleaned: DataFrame, normalizer: SkillNormalizer, k: int = 20) -> DataFrame:
    """The ``k`` skill pairs listed together in the most rows."""
    counts = skill_pair_counts(cleaned, normalizer)
    return top_k(counts, "postings", ["skill_a", "skill_b"], k)


def skill_pair_lift(cleaned: DataFrame, normalizer: SkillNormalizer, min_support: int = 20) -> DataFrame:
    """Pairs with at least ``min_support`` shared rows and their lift.

    lift = n_ab * N / (n_a * n_b), N the rows with a non-empty skill set.
    A pair can only reach the support if both of its skills do, so each set
    is first cut down to skills listed in ``min_support`` rows or more (a join
    with the per-skill counts, then one regrouping by row) and pairs are
    generated from what is left. The long tail of rare skills, which makes
    most of the pairs of long lists, never leaves its row as pairs.
    """
    sets = (
        normalizer.with_skill_set(cleaned.select("job_skills"))
        .where(F.size("skill_set") > 0)
        .select(F.monotonically_increasing_id().alias("__row"), "skill_set")
    )
    members = sets.select("__row", F.explode("skill_set").alias("skill"))
    singles = count_by(members.select("skill"), ["skill"], "n")
    total = sets.count()
    frequent = singles.where(F.col("n") >= min_support).select("skill")
    kept = (
        members.join(frequent, "skill", "left_semi")
        .groupBy("__row")
        .agg(F.sort_array(F.collect_list("skill")).alias("skill_set"))
    )
    pairs = (
        pairs_of_sets(kept)
        .groupBy("skill_a", "skill_b")
        .agg(F.count(F.lit(1)).alias("pair_postings"))
        .where(F.col("pair_postings") >= min_support)
    )
    a = singles.select(F.col("skill").alias("skill_a"), F.col("n").alias("postings_a"))
    b = singles.select(F.col("skill").alias("skill_b"), F.col("n").alias("postings_b"))
    joined = pairs.join(a, "skill_a").join(b, "skill_b")
    lift = F.col("pair_postings") * F.lit(float(total)) / (F.col("postings_a") * F.col("postings_b"))
    return joined.select(
        "skill_a", "skill_b", "pair_postings", "postings_a", "postings_b", lift.alias("lift")
    )


def skills_for_title(cleaned: DataFrame, normalizer: SkillNormalizer, k: int = 10) -> DataFrame:
    """Per non-empty job name, its ``k`` most listed skills and their share of its rows."""
    named = cleaned.where(F.col("job_name") != "").select("job_name", "job_skills")
    title_rows = count_by(named, ["job_name"], "title_postings")
    sets = normalizer.with_skill_set(named)
    per_skill = count_by(
        sets.select("job_name", F.explode("skill_set").alias("skill")), ["job_name", "skill"], "postings"
    )
    # Ranked first, so that a common name's skills are cut to k before they are shuffled.
    ranked = top_k_per_group(per_skill, ["job_name"], "postings", ["skill"], k)
    return ranked.join(title_rows, "job_name").select(
        "job_name",
        "rank",
        "skill",
        "postings",
        "title_postings",
        (F.col("postings") / F.col("title_postings")).alias("share"),
    )


def top_skills_per_company(cleaned_postings: DataFrame, normalizer: SkillNormalizer, k: int = 5) -> DataFrame:
    """Per company, the ``k`` skills listed by most of its rows."""
    rows = cleaned_postings.where(F.col("job_skills").isNotNull()).select("company", "job_skills")
    sets = normalizer.with_skill_set(rows)
    per_skill = count_by(
        sets.select("company", F.explode("skill_set").alias("skill")), ["company", "skill"], "postings"
    )
    ranked = top_k_per_group(per_skill, ["company"], "postings", ["skill"], k)
    return ranked.select("company", "rank", "skill", "postings")


def weekly_skill_trend(cleaned_postings: DataFrame, normalizer: SkillNormalizer) -> DataFrame:
    """Rows listing each skill per week of first sighting, with the week's row count."""
    rows = cleaned_postings.where(
        F.col("first_seen").isNotNull() & F.col("job_skills").isNotNull()
    ).select(week_start(utc_date("first_seen")).alias("week_start"), "job_skills")
    weeks = count_by(rows, ["week_start"], "week_postings")
    sets = normalizer.with_skill_set(rows)
    per_skill = count_by(
        sets.select("week_start", F.explode("skill_set").alias("skill")), ["week_start", "skill"], "postings"
    )
    return per_skill.join(weeks, "week_start").select("week_start", "skill", "postings", "week_postings")


def skill_vocabulary(cleaned_postings: DataFrame, normalizer: SkillNormalizer) -> DataFrame:
    """Every non-empty normalised skill: mentions, rows listing it, first and last day."""
    rows = cleaned_postings.where(F.col("job_skills").isNotNull()).select(
        utc_date("first_seen").alias("day"), "job_skills"
    )
    if normalizer.inline:
        norm = normalizer.normalized_pieces(F.col("job_skills"))
        listed = rows.select("day", F.array_remove(norm, "").alias("norm"))
        per_row = listed.select(
            "day",
            F.explode(F.array_distinct("norm")).alias("skill"),
            "norm",
        ).select(
            "day",
            "skill",
            F.size(F.filter("norm", lambda s: s == F.col("skill"))).alias("mentions"),
        )
    else:
        keyed = rows.withColumn("__row", F.monotonically_increasing_id())
        pieces = keyed.select("__row", "day", F.explode(split_pieces(F.col("job_skills"))).alias("skill"))
        norm = normalizer.normalize(pieces, "skill").where(F.col("skill") != "")
        per_row = norm.groupBy("__row", "day", "skill").agg(F.count(F.lit(1)).alias("mentions"))
    return per_row.groupBy("skill").agg(
        F.sum("mentions").alias("mentions"),
        F.count(F.lit(1)).alias("postings"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def skill_count_distribution(cleaned_postings: DataFrame, normalizer: SkillNormalizer) -> DataFrame:
    """Rows per number of distinct non-empty normalised skills (0 for none or null)."""
    sets = normalizer.with_skill_set(cleaned_postings.select("job_skills"))
    counted = sets.select(F.coalesce(F.size("skill_set"), F.lit(0)).alias("skill_count"))
    return count_by(counted, ["skill_count"], "postings")


def title_skill_correlation(cleaned_postings: DataFrame, normalizer: SkillNormalizer) -> DataFrame:
    """Pearson correlation of skill-set size with title word count and title length.

    Null when either variable is constant or there are fewer than two rows.
    """
    rows = cleaned_postings.where(F.col("job_skills").isNotNull()).select(
        "job_skills", "title_word_count", "title_length"
    )
    sets = normalizer.with_skill_set(rows).select(
        F.size("skill_set").cast("double").alias("x"),
        F.col("title_word_count").cast("double").alias("w"),
        F.col("title_length").cast("double").alias("l"),
    )

    def pearson(y: str) -> Column:
        return F.try_divide(F.covar_pop("x", y), F.stddev_pop("x") * F.stddev_pop(y))

    return sets.agg(
        F.count(F.lit(1)).alias("rows"),
        pearson("w").alias("corr_word_count"),
        pearson("l").alias("corr_length"),
    )


def company_skill_concentration(cleaned_postings: DataFrame) -> DataFrame:
    """Each company's share of all rows and of all raw skill mentions."""
    per_company = cleaned_postings.groupBy("company").agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum(
            F.when(F.col("job_skills").isNotNull(), F.size(split_pieces(F.col("job_skills")))).otherwise(0)
        ).cast("bigint").alias("mentions"),
    )
    # One row; Spark counts the companies once and uses the counts for both sides.
    totals = per_company.agg(F.sum("postings").alias("rows"), F.sum("mentions").alias("pieces"))
    return per_company.join(F.broadcast(totals)).select(
        "company",
        "postings",
        F.try_divide("postings", "rows").cast("double").alias("share"),
        "mentions",
        F.try_divide("mentions", "pieces").cast("double").alias("mention_share"),
    )


def top_skills_per_country(cleaned_postings: DataFrame, normalizer: SkillNormalizer, k: int = 10) -> DataFrame:
    """Per search country, the ``k`` skills listed by most postings and their share.

    Over processed postings that list skills; ``country_postings`` counts the
    country's rows, ``share`` is postings / country_postings.
    """
    rows = cleaned_postings.where(F.col("job_skills").isNotNull()).select("search_country", "job_skills")
    countries = count_by(rows, ["search_country"], "country_postings")
    sets = normalizer.with_skill_set(rows)
    per_skill = count_by(
        sets.select("search_country", F.explode("skill_set").alias("skill")),
        ["search_country", "skill"],
        "postings",
    )
    ranked = top_k_per_group(per_skill, ["search_country"], "postings", ["skill"], k)
    return ranked.join(countries, "search_country").select(
        "search_country",
        "rank",
        "skill",
        "postings",
        "country_postings",
        (F.col("postings") / F.col("country_postings")).alias("share"),
    )
