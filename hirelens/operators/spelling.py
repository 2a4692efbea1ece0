"""Skills that are probably misspelled: one character apart from a more common skill."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.skills import SkillNormalizer
from hirelens.operators.ranking import count_by
from hirelens.operators.skills import normalized_mentions
from hirelens.plans.workspace import stored


def nearest_spellings(counts: DataFrame) -> DataFrame:
    """For each skill, the most mentioned skill one character apart, if mentioned more than itself.

    ``counts`` has ``skill`` (distinct, not null) and ``mentions``. One apart means that
    inserting, deleting or replacing one character turns one into the other. Returns
    ``skill, suggested, mentions, suggested_mentions``; ties go to the smaller text.

    Every skill is looked up by what is left of it when one character is deleted. Two
    skills that agree in that and in the deleted place differ by a replacement; a skill
    that equals what is left of another differs by an insertion. So no two skills are
    compared, and the work grows with the number of skills times their length.
    """

    def key(text):
        return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))

    text = F.col("skill")

    def without(place):
        rest = F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.length(text)))
        return F.struct(place.alias("place"), key(rest).alias("rest"))

    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text)))
    shortened = stored(
        counts.select("skill", "mentions", F.explode(F.transform(places, without)).alias("left")).select("skill", "mentions", "left.*"),
        "shortened-skills",
    )

    most_mentioned = Window.partitionBy("place", "rest").orderBy(F.desc("mentions"), "skill")
    replaced = shortened.select(
        "skill",
        "mentions",
        F.first("skill").over(most_mentioned).alias("suggested"),
        F.first("mentions").over(most_mentioned).alias("suggested_mentions"),
    )
    whole = counts.select(key(text).alias("rest"), F.col("skill").alias("shorter"), F.col("mentions").alias("shorter_mentions"))
    inserted = shortened.join(whole, "rest")
    to_shorter = inserted.select(
        "skill", "mentions", F.col("shorter").alias("suggested"), F.col("shorter_mentions").alias("suggested_mentions")
    )
    to_longer = inserted.select(
        F.col("shorter").alias("skill"), F.col("shorter_mentions").alias("mentions"), F.col("skill").alias("suggested"),
        F.col("mentions").alias("suggested_mentions"),
    )
    best = F.min(F.struct((-F.col("suggested_mentions")).alias("fewest"), "suggested"))
    return (
        replaced.union(to_shorter)
        .union(to_longer)
        .where(F.col("suggested_mentions") > F.col("mentions"))
        .groupBy("skill", "mentions")
        .agg(best.alias("best"))
        .select("skill", "best.suggested", "mentions", (-F.col("best.fewest")).alias("suggested_mentions"))
    )


def skill_alias_candidates(cleaned: DataFrame, normalizer: SkillNormalizer) -> DataFrame:
    """Candidates for the alias table: skills that are probably a slip of a more common one.

    Known aliases are replaced before counting, so only new spellings appear. People
    judge the result; short skills such as "c" and "r" are expected among it.
    """
    mentions = normalized_mentions(cleaned, normalizer).where(F.col("skill") != "")
    return nearest_spellings(stored(count_by(mentions, ["skill"], "mentions"), "skill-mentions"))
