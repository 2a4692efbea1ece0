"""Career paths: how to get from any job to a common one in steps that each need few new skills."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.skills import SkillNormalizer
from hirelens.operators.careers import usual_skills
from hirelens.operators.titles import top_names
from hirelens.plans.workspace import stored

# Which targets can be reached is kept as bits of a number, in words of so many bits.
BITS = 62


def _bit(number: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), number)


def _targets_in(word: Column, bits: Column) -> Column:
    """The numbers of the targets that ``bits`` stands for."""
    places = F.filter(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda i: bits.bitwiseAND(_bit(i)) != 0)
    return F.transform(places, lambda i: word * BITS + i)


def possible_steps(skill_sets: DataFrame, most_missing: int) -> DataFrame:
    """Pairs of skill sets where the first lacks at most ``most_missing`` skills of the second.

    ``skill_sets`` has ``job`` and its distinct ``skills``. Returns ``job, next_job,
    missing``. Of any ``most_missing + 1`` skills of the second set, the first must have
    one, so only the rarest ones are looked up. Pairs that share no skill, which is
    possible only where the second set has no more than ``most_missing``, are left out.
    """
    listed = skill_sets.select("job", "skills", F.explode("skills").alias("skill"))
    frequency = listed.groupBy("skill").agg(F.count(F.lit(1)).alias("jobs"))
    rarest_first = F.array_sort(F.collect_list(F.struct("jobs", "skill")))["skill"]
    asked = listed.join(frequency, "skill").groupBy(F.col("job").alias("next_job")).agg(rarest_first.alias("next_skills"))
    rare = F.slice("next_skills", 1, most_missing + 1)
    asked = asked.withColumn("rare", rare).withColumn("skill", F.explode("rare"))
    return (
        listed.join(asked, "skill")
        .where(F.col("job") != F.col("next_job"))
        # Sets that share several of the rare skills meet more than once; the first time counts.
        .where(F.get(F.array_intersect("rare", "skills"), F.lit(0)) == F.col("skill"))
        .select("job", "next_job", F.size(F.array_except("next_skills", "skills")).alias("missing"))
        .where(F.col("missing") <= most_missing)
    )


def paths_to(usual: DataFrame, target_names: DataFrame, most_missing: int = 3) -> DataFrame:
    """The fewest steps from every job to every target, and the first job on the way.

    ``usual`` has ``job_name`` and its core ``skills``; ``target_names`` has a bounded
    number of ``job_name`` rows. A step to a job is possible if it asks for at most
    ``most_missing`` skills that aren't core skills of the job one leaves. Of several
    shortest ways, the first step with the fewest missing skills counts, then the
    smallest name. Returns ``job_name, target, steps, next_job``.

    The search starts at the targets and goes back one step in each pass, for all
    targets at once. Jobs with the same skills are one place in it, and a place notes
    the targets it reaches as bits, so a pass handles each possible step only once.
    """
    jobs = usual.select("job_name", F.array_sort("skills").alias("skills"))
    places = stored(jobs.groupBy("skills").agg(F.min("job_name").alias("job")), "path-places")
    steps = stored(possible_steps(places, most_missing), "path-steps")
    numbered = F.row_number().over(Window.orderBy("job_name")) - 1
    targets = stored(jobs.join(target_names, "job_name", "left_semi").withColumn("number", numbered), "path-targets")

    # One row with all targets, so that they are compared inside each place's row.
    all_targets = targets.agg(F.collect_list(F.struct("number", "skills")).alias("targets"))
    direct = F.filter("targets", lambda t: F.size(F.array_except(t["skills"], F.col("skills"))) <= most_missing)
    first = places.join(F.broadcast(all_targets)).select("job", F.explode(direct["number"]).alias("number"))
    word, bit = F.floor(F.col("number") / BITS), _bit((F.col("number") % BITS).cast("int"))
    latest = stored(first.groupBy("job", word.alias("word")).agg(F.bit_or(bit).alias("bits")), "path-reached")
    found = [first.join(targets, "number").select("job", "number", F.lit(1).alias("steps"), F.col("job_name").alias("next_job"))]
    reached, number_of_steps = latest, 1

    anyone = places.where(F.size("skills") <= most_missing).select(F.col("job").alias("next_job"), F.size("skills").alias("missing"))
    while True:
        number_of_steps += 1
        ahead = latest.withColumnRenamed("job", "next_job")
        one_step_back = steps.join(ahead, "next_job")
        # Jobs that ask for very few skills are open to everyone, also without a shared skill.
        open_to_all = anyone.join(ahead, "next_job")
        everywhere = open_to_all.groupBy("word").agg(F.bit_or("bits").alias("bits"))
        everyone = places.select("job").join(F.broadcast(everywhere)).select("job", "word", "bits")
        known = reached.select("job", "word", F.col("bits").alias("known"))
        new = (
            one_step_back.select("job", "word", "bits")
            .union(everyone)
            .groupBy("job", "word")
            .agg(F.bit_or("bits").alias("bits"))
            .join(known, ["job", "word"], "left")
            .select("job", "word", F.col("bits").bitwiseAND(F.bitwise_not(F.coalesce("known", F.lit(0).cast("bigint")))).alias("bits"))
            .where("bits != 0")
        )
        latest = stored(new, "path-reached")
        if latest.isEmpty():
            break
        ways = latest.withColumnRenamed("bits", "wanted").join(one_step_back, ["job", "word"])
        useful = F.col("wanted").bitwiseAND(F.col("bits"))
        ways = ways.select("job", F.explode(_targets_in(F.col("word"), useful)).alias("number"), "missing", "next_job")
        # For each target, the best of the jobs open to everyone: at most one row per target.
        best_open = (
            open_to_all.select(F.explode(_targets_in(F.col("word"), F.col("bits"))).alias("number"), "missing", "next_job")
            .groupBy("number")
            .agg(F.min(F.struct("missing", "next_job")).alias("open"))
        )
        wanted = latest.select("job", F.explode(_targets_in(F.col("word"), F.col("bits"))).alias("number"))
        by_open = wanted.join(F.broadcast(best_open), "number").select("job", "number", "open.*")
        best = ways.union(by_open).groupBy("job", "number").agg(F.min(F.struct("missing", "next_job")).alias("best"))
        found.append(stored(best.select("job", "number", F.lit(number_of_steps).alias("steps"), "best.next_job"), "path-found"))
        reached = stored(reached.union(latest).groupBy("job", "word").agg(F.bit_or("bits").alias("bits")), "path-known")

    ways = reduce(DataFrame.union, found)
    names = targets.select("number", F.col("job_name").alias("target"))
    return (
        jobs.join(places, "skills")
        .join(ways, "job")
        .join(F.broadcast(names), "number")
        .where(F.col("job_name") != F.col("target"))
        .select("job_name", "target", "steps", "next_job")
    )


def career_paths(cleaned: DataFrame, normalizer: SkillNormalizer, names: int = 100, most_missing: int = 3) -> DataFrame:
    """The shortest way from each job name to each of the ``names`` most frequent ones (see ``paths_to``).

    A job's core skills are its ten most listed ones.
    """
    usual = stored(usual_skills(cleaned, normalizer).select("job_name", "skills"), "usual-skills")
    return paths_to(usual, top_names(cleaned, names).select("job_name"), most_missing)
