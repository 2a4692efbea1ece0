"""Matching people and jobs by skills: postings for a seeker, next job names, suggested skills."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.skills import SkillNormalizer
from hirelens.operators.ranking import count_by, top_k, top_k_per_group
from hirelens.operators.sampling import train_test_split
from hirelens.operators.skills import skills_for_title
from hirelens.operators.titles import named_rows, top_names
from hirelens.plans.workspace import stored

# Up to this many different skills that seekers wish for are kept as bits of a posting.
MAX_SKILL_BITS = 1_000


def usual_skills(cleaned: DataFrame, normalizer: SkillNormalizer, k: int = 10) -> DataFrame:
    """Per job name, its ``k`` most listed skills as an array in rank order, and its rows."""
    return (
        skills_for_title(cleaned, normalizer, k)
        .groupBy("job_name")
        .agg(
            F.array_sort(F.collect_list(F.struct("rank", "skill")))["skill"].alias("skills"),
            F.first("title_postings").alias("title_postings"),
        )
    )


def match_seekers_to_postings(
    seekers: DataFrame, current: DataFrame, normalizer: SkillNormalizer, k: int = 10
) -> DataFrame:
    """For each seeker, the ``k`` current postings whose skill sets fit theirs best.

    ``seekers`` has ``seeker`` and ``skills`` (distinct normalised skills). ``fit``
    is the number of shared skills divided by that of all skills either side has;
    ties go to the smaller link, and postings that share nothing are left out.
    ``current`` has one row per link, as ``latest_per_link`` gives it.

    Most postings share some skill with most seekers. So the skills that seekers wish for
    become bits, and a posting is compared with a seeker by counting the bits both have. Fits are
    first only counted, which tells the least one among a seeker's ``k`` best, and only
    postings that reach it are sorted. With too many different wishes for that, postings
    and seekers are brought together by skill.
    """
    posting = ["job_link", "job_title", "company"]
    offered = stored(
        normalizer.with_skill_set(current.select(*posting, "job_skills")).select(
            *posting, "skill_set", F.size("skill_set").alias("offers")
        ),
        "offered-skills",
    )
    offers = offered.select("job_link", "offers", F.explode("skill_set").alias("skill"))
    wanted = stored(
        seekers.select("seeker", F.size("skills").alias("wishes"), F.explode("skills").alias("skill")), "seeker-wishes"
    )
    fit = F.col("shared") / (F.col("offers") + F.col("wishes") - F.col("shared"))
    skills = [row["skill"] for row in wanted.select("skill").distinct().limit(MAX_SKILL_BITS + 1).collect()]
    if 0 < len(skills) <= MAX_SKILL_BITS:
        bits = [(skill, i // 63, 1 << i % 63) for i, skill in enumerate(skills)]
        bits = F.broadcast(wanted.sparkSession.createDataFrame(bits, "skill string, word int, bit long"))
        words = range(-(-len(skills) // 63))

        def with_bits(rows: DataFrame, side: str, *key: str) -> DataFrame:
            own = [F.coalesce(F.bit_or(F.when(F.col("word") == w, F.col("bit"))), F.lit(0)).alias(f"{side}{w}") for w in words]
            return stored(rows.join(bits, "skill").groupBy(*key).agg(*own), f"{side}-bits")

        shared = sum((F.bit_count(F.col(f"offer{w}").bitwiseAND(F.col(f"wish{w}"))) for w in words), F.lit(0))
        pairs = (
            with_bits(offers, "offer", "job_link", "offers")
            .join(F.broadcast(with_bits(wanted, "wish", "seeker", "wishes")))
            .select("seeker", "wishes", "job_link", "offers", shared.alias("shared"))
            .where("shared > 0")
        )
        counts = pairs.groupBy("seeker", "wishes", "offers", "shared").agg(F.count("*").alias("postings"))
        least = stored(least_fits(counts.withColumn("fit", fit), k), "least-fits").withColumnRenamed("seeker", "of")
        fits = pairs.withColumn("fit", fit).join(
            F.broadcast(least), F.col("seeker").eqNullSafe(F.col("of")) & (F.col("fit") >= F.col("least_fit"))
        )
    else:
        fits = (
            offers.join(wanted, "skill")
            .groupBy("seeker", "wishes", "job_link", "offers")
            .agg(F.count("*").cast("int").alias("shared"))
            .withColumn("fit", fit)
        )
    best = top_k_per_group(fits.select("seeker", "job_link", "shared", "fit"), ["seeker"], "fit", ["job_link"], k)
    return best.join(offered.select(*posting), "job_link").select(
        "seeker", "rank", "job_link", "job_title", "company", "shared", "fit"
    )


def least_fits(counts: DataFrame, k: int) -> DataFrame:
    """Per seeker, the ``least_fit`` among the ``k`` best, from the number of ``postings`` with each ``fit``."""
    best_first = Window.partitionBy("seeker").orderBy(F.desc("fit")).rowsBetween(Window.unboundedPreceding, -1)
    better = F.coalesce(F.sum("postings").over(best_first), F.lit(0))
    return (
        counts.groupBy("seeker", "fit").agg(F.sum("postings").alias("postings"))
        .withColumn("better", better)
        .where(F.col("better") < k)
        .groupBy("seeker")
        .agg(F.min("fit").alias("least_fit"))
    )


def seekers_by_name(cleaned: DataFrame, normalizer: SkillNormalizer, names: int = 100) -> DataFrame:
    """One seeker for each of the most frequent job names, with the name's usual skills."""
    top = top_names(cleaned, names).select("job_name")
    # At most ``names`` rows.
    return usual_skills(cleaned, normalizer).join(F.broadcast(top), "job_name", "left_semi").select(
        F.col("job_name").alias("seeker"), "skills"
    )


def career_moves(cleaned: DataFrame, normalizer: SkillNormalizer, names: int = 100, k: int = 5) -> DataFrame:
    """For each job name, the ``k`` frequent job names that need the fewest further skills.

    Targets are the ``names`` most frequent job names; ties go to the more frequent
    one, then by name. ``missing_skills`` are the target's usual skills that aren't
    usual for the job name, most listed first.
    """
    usual = usual_skills(cleaned, normalizer)
    top = top_names(cleaned, names).select("job_name")
    # One row with at most ``names`` entries, so targets are ranked inside each name's row.
    targets = (
        usual.join(F.broadcast(top), "job_name", "left_semi")
        .agg(F.collect_list(F.struct("job_name", "skills", "title_postings")).alias("targets"))
    )

    def move(target):
        missing = F.array_except(target["skills"], F.col("skills"))
        return F.struct(
            F.size(missing).alias("missing"),
            (-target["title_postings"]).alias("fewest"),
            target["job_name"].alias("target"),
            missing.alias("missing_skills"),
        )

    others = F.filter("targets", lambda t: t["job_name"] != F.col("job_name"))
    best = F.slice(F.array_sort(F.transform(others, move)), 1, k)
    return (
        usual.join(F.broadcast(targets))
        .select("job_name", F.posexplode(best).alias("position", "move"))
        .select(
            "job_name",
            (F.col("position") + 1).alias("rank"),
            "move.target",
            "move.missing",
            "move.missing_skills",
            (-F.col("move.fewest")).alias("postings"),
        )
    )


def evaluate_skill_suggestions(cleaned: DataFrame, normalizer: SkillNormalizer, k: int = 10) -> DataFrame:
    """Precision and recall on held-out rows of suggesting a job name's usual skills.

    Compares the ``k`` usual skills of the row's job name (``by_title``) with the
    ``k`` most listed skills of all (``overall``), which also stand in for names
    that no training row has. ``cleaned`` carries ``job_link``, which splits it.
    """
    train, test = train_test_split(named_rows(cleaned))
    listed = normalizer.with_skill_set(train.select("job_skills")).select(F.explode("skill_set").alias("skill"))
    overall = top_k(count_by(listed, ["skill"], "postings"), "postings", ["skill"], k).agg(
        F.collect_list("skill").alias("overall")
    )
    by_title = usual_skills(train, normalizer, k).select("job_name", F.col("skills").alias("by_title"))
    judged = (
        normalizer.with_skill_set(test.select("job_name", "job_skills"))
        .where(F.size("skill_set") > 0)
        .join(by_title, "job_name", "left")
        .join(F.broadcast(overall))  # one row of at most ``k`` skills
        .withColumn("by_title", F.coalesce("by_title", "overall"))
    )
    total = lambda n, name: F.coalesce(F.sum(n), F.lit(0)).alias(name)
    methods = ["overall", "by_title"]
    sums = judged.agg(
        F.count(F.lit(1)).alias("test_postings"),
        total(F.size("skill_set"), "listed"),
        *[total(F.size(m), f"{m}_made") for m in methods],
        *[total(F.size(F.array_intersect(m, "skill_set")), f"{m}_hits") for m in methods],
    )
    per_method = F.array(
        *[F.struct(F.lit(m).alias("method"), F.col(f"{m}_hits").alias("hits"), F.col(f"{m}_made").alias("made")) for m in methods]
    )
    return sums.select("test_postings", "listed", F.inline(per_method)).select(
        "method",
        "test_postings",
        "hits",
        F.try_divide("hits", "made").alias("precision"),
        F.try_divide("hits", "listed").alias("recall"),
    )
