"""Skills for job names that are too rare to count on, learnt from the words of other names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.skills import SkillNormalizer
from hirelens.functions.text import split_ws_runs
from hirelens.operators.ranking import count_by, top_k_per_group
from hirelens.plans.workspace import stored

# Mentions that the skills of all postings add to those of one word, so that a few postings can't say much.
PRIOR_MENTIONS = 50
# Skills kept per word. A suggestion needs ten, so those further down hardly matter.
SKILLS_PER_WORD = 100
# What the skills of all postings weigh beside those of a name's words.
OVERALL_WEIGHT = 1e-6


def _name_words(names: DataFrame) -> DataFrame:
    """``names`` with one row per distinct word of ``job_name``, and '' as a word of every name."""
    words = F.array_distinct(F.concat(F.array(F.lit("")), split_ws_runs(F.lower("job_name"))))
    return names.withColumn("word", F.explode(words))


def skills_by_word(training: DataFrame, normalizer: SkillNormalizer) -> DataFrame:
    """How much each skill speaks for a job name that has a word: ``word, skill, weight``.

    A word's skills are those that postings with this word in their job name mention.
    Their shares count by how far they depart, taken together, from the shares over
    all postings (the Kullback-Leibler divergence): "welding" says much about a job,
    "senior" hardly anything. The word '' stands for all postings.
    """
    sets = normalizer.with_skill_set(training.select("job_name", "job_skills"))
    by_name = count_by(sets.select("job_name", F.explode("skill_set").alias("skill")), ["job_name", "skill"], "mentions")
    # Counted per name first, so a common name's words are spread out once and not once per posting.
    by_word = stored(
        _name_words(by_name).groupBy("word", "skill").agg(F.sum("mentions").alias("mentions")), "skills-by-word"
    )
    totals = by_word.groupBy("word").agg(F.sum("mentions").alias("word_mentions"))
    all_mentions = by_word.where("word = ''").agg(F.sum("mentions")).first()[0] or 1
    overall = by_word.where("word = ''").select("skill", (F.col("mentions") / all_mentions).alias("usual"))
    shares = by_word.join(overall, "skill").join(totals, "word").select(
        "word",
        "skill",
        "usual",
        "word_mentions",
        ((F.col("mentions") + PRIOR_MENTIONS * F.col("usual")) / (F.col("word_mentions") + PRIOR_MENTIONS)).alias("share"),
    )
    # Skills that a word never comes with all have the same, lower share of their usual one.
    unseen = PRIOR_MENTIONS / (F.first("word_mentions") + PRIOR_MENTIONS)
    divergence = F.sum(F.col("share") * F.log(F.col("share") / F.col("usual")))
    divergence += F.greatest(1 - F.sum("usual"), F.lit(0.0)) * unseen * F.log(unseen)
    informative = shares.groupBy("word").agg(F.greatest(divergence, F.lit(OVERALL_WEIGHT)).alias("divergence"))
    kept = top_k_per_group(shares, ["word"], "share", ["skill"], SKILLS_PER_WORD)
    return kept.join(informative, "word").select("word", "skill", (F.col("share") * F.col("divergence")).alias("weight"))


def suggest_skills_for_rare_titles(
    training: DataFrame, normalizer: SkillNormalizer, most_postings: int = 4, k: int = 10
) -> DataFrame:
    """The ``k`` skills that postings under a rare job name most likely list, likeliest first.

    Rare are job names with at most ``most_postings`` rows in ``training``, which has
    ``job_name`` (not empty) and ``job_skills``. Each word of the name votes for the
    skills of all postings that share it, so a skill may be suggested that was never
    listed under the name. There are fewer than ``k`` only if ``training`` has fewer.
    """
    rare = count_by(training, ["job_name"], "postings").where(F.col("postings") <= most_postings).select("job_name")
    # Names made of the same words get the same skills, so each set of words is judged once.
    words = F.array_sort(F.array_distinct(split_ws_runs(F.lower("job_name"))))
    rare = stored(rare.withColumn("words", F.array_join(words, " ")), "rare-titles")
    spread = _name_words(rare.select(F.col("words").alias("job_name")).distinct())
    votes = spread.join(skills_by_word(training, normalizer), "word")
    # Rounded, so that the order in which votes are added can't decide between equal skills.
    votes = votes.groupBy("job_name", "skill").agg(F.round(F.sum("weight"), 12).alias("votes"))
    ranked = top_k_per_group(votes, ["job_name"], "votes", ["skill"], k)
    return rare.join(ranked.withColumnRenamed("job_name", "words"), "words").select("job_name", "rank", "skill")
