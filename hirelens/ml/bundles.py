"""Skills that are asked for together: frequent groups of three or more."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hirelens.functions.skills import SkillNormalizer
from hirelens.plans.workspace import stored


def skill_bundles(cleaned: DataFrame, normalizer: SkillNormalizer, percent: int = 2, min_size: int = 3) -> DataFrame:
    """Every group of ``min_size`` or more skills that ``percent`` of the rows list in full.

    Counts rows of the job-skills table with a non-empty skill set. Each group has a
    row of its own, also if a larger one contains it: ``skills`` (in code-point order,
    joined by commas), ``size``, ``postings`` and ``share``.

    Groups grow by one skill at a time, in code-point order, and only from groups that
    are frequent themselves. Each step keeps, for every frequent group, the later skills
    of the rows that hold it, and counts rows with the same ones left together. So each
    step has fewer rows to look at, and no group is searched for that can't be frequent.
    """
    # The non-empty sets are counted while all are stored, which saves a scan.
    counted = Observation()
    sets = normalizer.with_skill_set(cleaned.select("job_skills")).select("skill_set")
    sets = stored(sets.observe(counted, F.count_if(F.size("skill_set") > 0).alias("rows")), "bundle-skill-sets")
    rows = counted.get["rows"]
    enough = -(-rows * percent // 100)

    holders = sets.select(
        F.array().cast("array<string>").alias("bundle"),
        F.col("skill_set").alias("later"),
        F.lit(1).cast("bigint").alias("postings"),
    )
    size, found = 1, []
    while True:
        frequent = stored(_frequent_next_skills(holders, enough), "bundles")
        if size >= min_size:
            found.append(frequent)
        if size >= min_size and frequent.isEmpty():
            break
        kept = stored(_with_frequent_skills(holders, frequent), "bundle-holders")
        holders = _one_skill_longer(kept, max(1, min_size - size))
        size += 1
    return reduce(DataFrame.unionByName, found).select(
        F.array_join(F.array_append("bundle", F.col("skill")), ",").alias("skills"),
        (F.size("bundle") + 1).alias("size"),
        "postings",
        (F.col("postings") / rows).alias("share"),
    )


def _frequent_next_skills(holders: DataFrame, enough: int) -> DataFrame:
    """Each ``bundle`` with every later ``skill`` that at least ``enough`` of its postings list."""
    following = holders.select("bundle", F.explode("later").alias("skill"), "postings")
    counts = following.groupBy("bundle", "skill").agg(F.sum("postings").alias("postings"))
    return counts.where(F.col("postings") >= enough)


def _with_frequent_skills(holders: DataFrame, frequent: DataFrame) -> DataFrame:
    """``holders`` without the later skills that aren't frequent in their bundle; equal rows are added up."""
    following = frequent.groupBy("bundle").agg(F.sort_array(F.collect_list("skill")).alias("frequent"))
    kept = holders.join(following, "bundle").select(
        "bundle", F.array_intersect("frequent", "later").alias("later"), "postings"
    )
    return kept.groupBy("bundle", "later").agg(F.sum("postings").alias("postings"))


def _one_skill_longer(holders: DataFrame, least: int) -> DataFrame:
    """Each bundle with each of its later skills added, where at least ``least`` more come after that one."""
    longer = holders.select("bundle", "later", "postings", F.posexplode("later").alias("place", "skill"))
    return longer.where(F.size("later") - F.col("place") > least).select(
        F.array_append("bundle", F.col("skill")).alias("bundle"),
        F.slice("later", F.col("place") + 2, F.size("later")).alias("later"),
        "postings",
    )
