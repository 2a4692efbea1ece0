"""Postings with nearly identical skill sets: pairs of them, and groups of reposts.

An exact set-similarity self-join. Most groups are small, and there every two sets are
compared, first by sketches of 64 bits, which rule out nearly all dissimilar sets.

In larger groups that would grow with the square of their sets. The sizes of two sets say
how many skills they must share at least, and so how many skills of each the other may
lack. Most lists are short, so that is one or two skills; such sets are found by what they
have in common. Every set gives a key for each way to leave out so many of its first
skills, and similar sets have a key in common. Dissimilar sets hardly ever do, however many
postings a company has and however usual its skills are.

Long lists may differ in more skills than can be left out in turn. For them, each set's
skills are ordered from rarest to most common. Two sets with a Jaccard similarity of at
least t must share a skill among the first |s| - ceil(t * |s|) + 1 skills of each, and
only those are joined. Skills are ranked within a company, so a mass poster's staple
skills sit at the end of its sets.

All pairs found are checked against the exact similarity. Equal sets are compared once,
however many postings have them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.skills import SkillNormalizer
from hirelens.functions.text import collapse_ws
from hirelens.operators.components import connected_components
from hirelens.operators.ranking import count_by
from hirelens.plans.workspace import stored


# Groups of at most this many sets are compared set by set.
SMALL_GROUP = 1_000
# Sets that lack at most this many of each other's skills are found by leaving skills out.
FEW_MISSING = 2
# So many shared skills make a key: enough to tell sets apart, with few ways to leave some out.
KEY_SKILLS = 6


def _must_share(size_a: Column, size_b: Column, percent: int) -> Column:
    """How many skills two sets of these sizes share at least if they are similar."""
    return F.ceil((size_a + size_b) * percent / (100 + percent)).cast("int")


def similar_sets(
    sets: DataFrame, within: Sequence[str], percent: int = 80, small_group: int = SMALL_GROUP
) -> DataFrame:
    """Pairs of different sets of one group with a Jaccard similarity of ``percent`` or more.

    ``sets`` has ``set_id``, ``skill_set`` and the ``within`` columns, which name the
    group; no set occurs twice in a group, and no id twice at all. Returns ``set_a``,
    ``set_b`` and ``jaccard``, each pair once. Groups of more than ``small_group`` sets are
    searched by what similar sets have in common; the result is the same.
    """
    sets = sets.select(*within, "set_id", "skill_set", F.xxhash64(*within).alias("group"))
    large_groups = stored(
        sets.groupBy("group").agg(F.count(F.lit(1)).alias("sets")).where(F.col("sets") > small_group).select("group"),
        "large-groups",
    )
    pairs = _all_compared(sets.join(large_groups, "group", "left_anti"), within, percent)
    if large_groups.isEmpty():
        return pairs
    # Stored, as it is read many times and mostly a small part of all sets.
    large = stored(sets.join(large_groups, "group", "left_semi").drop("group"), "sets-of-large-groups")
    return pairs.union(_lacking_few(large, within, percent)).union(_lacking_many(large, within, percent))


def _all_compared(sets: DataFrame, within: Sequence[str], percent: int) -> DataFrame:
    """Similar sets, found by comparing every two sets of a group.

    A set's sketch has a bit for each of 64 classes of skills, which tells whether it has an
    odd number of them. Two sketches differ in no more bits than there are skills that only
    one of the sets has.
    """
    one = F.lit(1).cast("bigint")
    bit = lambda skill: F.call_function("shiftleft", one, F.hash(skill).bitwiseAND(63))
    sketch = F.aggregate("skill_set", F.lit(0).cast("bigint"), lambda bits, skill: bits.bitwiseXOR(bit(skill)))
    sketched = sets.select("*", F.size("skill_set").alias("size"), sketch.alias("sketch"))
    a, b = sketched.alias("a"), sketched.alias("b")
    same_group = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ["group", *within]]
    different = F.bit_count(F.col("a.sketch").bitwiseXOR(F.col("b.sketch")))
    close = (100 + percent) * different <= (100 - percent) * (F.col("a.size") + F.col("b.size"))
    pairs = a.join(b, [*same_group, F.col("a.set_id") < F.col("b.set_id")]).select(
        F.col("a.set_id").alias("set_a"),
        F.col("b.set_id").alias("set_b"),
        F.col("a.skill_set").alias("skills_a"),
        F.col("b.skill_set").alias("skills_b"),
        close.alias("close"),
    )
    # Not a condition of the join, as Spark may check the skills before it.
    return _similar(pairs, "skills_a", "skills_b", percent, F.col("close"))


def _similar(
    pairs: DataFrame, skills_a: str, skills_b: str, percent: int, close: Column | bool = True
) -> DataFrame:
    """The pairs whose skills are similar, with their exact similarity.

    Skills are only compared where ``close`` holds, which must be so for all similar sets.
    """
    return (
        pairs.withColumn("shared", F.when(F.lit(close), F.size(F.array_intersect(skills_a, skills_b))))
        .withColumn("either", F.size(skills_a) + F.size(skills_b) - F.col("shared"))
        .where(100 * F.col("shared") >= percent * F.col("either"))
        .select("set_a", "set_b", (F.col("shared") / F.col("either")).alias("jaccard"))
    )


def _keys(sets: DataFrame, within: Sequence[str], smaller: bool, percent: int) -> DataFrame:
    """The keys by which a set is found as the smaller, or the larger, of a pair.

    Of the skills that two sets share, the first ``KEY_SKILLS`` stand among the first
    skills of each, after at most as many others as the set may have for itself. Leaving
    out that many gives the same key on both sides. A key is made of the skills' hashes,
    combined by xor, so leaving one out is another xor.
    """
    size = F.col("size")
    bound = size * 100 / percent if smaller else size * percent / 100
    others = F.sequence("size", F.floor(bound).cast("int")) if smaller else F.sequence(F.ceil(bound).cast("int"), "size")
    small, large = (size, F.col("other")) if smaller else (F.col("other"), size)
    key_skills = F.least(F.lit(KEY_SKILLS), F.col("share"))
    without_two = F.flatten(
        F.transform("first", lambda x, i: F.transform(F.slice("first", i + 2, F.size("first")), lambda y: x.bitwiseXOR(y)))
    )
    left_out = (
        F.when(F.col("missing") == 0, F.array(F.lit(0).cast("bigint"))).when(F.col("missing") == 1, F.col("first")).otherwise(without_two)
    )
    whole = F.aggregate("first", F.lit(0).cast("bigint"), lambda x, y: x.bitwiseXOR(y))
    return (
        sets.select("set_id", F.xxhash64(*within).alias("group"), F.size("skill_set").alias("size"),
                    F.array_sort(F.transform("skill_set", lambda x: F.xxhash64(x))).alias("hashes"))
        .where("size > 0")
        .select("*", F.explode(others).alias("other"))
        .withColumn("share", _must_share(size, F.col("other"), percent))
        .where((F.col("share") <= small) & (large - F.col("share")).between(1, FEW_MISSING))
        .withColumn("missing", size - F.col("share"))
        .withColumn("first", F.slice("hashes", F.lit(1), key_skills + F.col("missing")))
        .select("set_id", "group", small.alias("small"), large.alias("large"), whole.alias("whole"), F.explode(left_out).alias("left_out"))
        .select("set_id", (F.col("small") == F.col("large")).alias("alike"),
                F.xxhash64("group", "small", "large", F.col("whole").bitwiseXOR(F.col("left_out"))).alias("key"))
    )


def _with_common_key(sets: DataFrame, within: Sequence[str], percent: int) -> DataFrame:
    """Pairs of sets that may be similar, once for every key they have in common."""
    a, b = _keys(sets, within, True, percent).alias("a"), _keys(sets, within, False, percent).alias("b")
    # A set has many keys, which Spark can't foresee, so they are never sent to every task.
    return (
        a.hint("merge")
        .join(b, F.col("a.key") == F.col("b.key"))
        .where(~F.col("a.alike") | (F.col("a.set_id") < F.col("b.set_id")))
        .select(F.col("a.set_id").alias("set_a"), F.col("b.set_id").alias("set_b"))
    )


def _lacking_few(sets: DataFrame, within: Sequence[str], percent: int) -> DataFrame:
    """Similar sets of which the larger has at most ``FEW_MISSING`` skills for itself."""
    found = _with_common_key(sets, within, percent).distinct()

    # Keys are hashes, so the groups are compared as well as the skills.
    def side(name: str) -> DataFrame:
        return sets.select(
            F.col("set_id").alias(f"set_{name}"), F.struct(*within).alias(f"group_{name}"), F.col("skill_set").alias(f"skills_{name}")
        )

    both = found.join(side("a"), "set_a").join(side("b"), "set_b").where("group_a = group_b")
    return _similar(both, "skills_a", "skills_b", percent)


def _lacking_many(sets: DataFrame, within: Sequence[str], percent: int) -> DataFrame:
    """Similar sets of which the larger has more than ``FEW_MISSING`` skills for itself."""
    size = F.size("skill_set")
    long = sets.where(F.floor(size * 100 / percent) - size > FEW_MISSING)
    tokens = long.select(*within, "set_id", F.explode("skill_set").alias("skill"))
    frequency = count_by(tokens, [*within, "skill"], "sets")
    size = F.size("ordered")
    prefix_length = size - F.ceil(size * percent / 100).cast("int") + 1
    prefixes = (
        tokens.join(frequency, [*within, "skill"])
        .groupBy(*within, "set_id")
        .agg(F.array_sort(F.collect_list(F.struct("sets", "skill")))["skill"].alias("ordered"))
        .select("*", F.slice("ordered", F.lit(1), prefix_length).alias("prefix"))
        .select("*", F.explode("prefix").alias("skill"))
    )
    a, b = prefixes.alias("a"), prefixes.alias("b")
    same_group = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in [*within, "skill"]]
    size_a, size_b = F.size("a.ordered"), F.size("b.ordered")
    larger = F.greatest(size_a, size_b)
    pairs = (
        a.join(b, [*same_group, F.col("a.set_id") < F.col("b.set_id")])
        .where(100 * F.least(size_a, size_b) >= percent * larger)
        .where(larger - _must_share(size_a, size_b, percent) > FEW_MISSING)
        # Of all prefix skills that two sets share, only the first gives a pair.
        .where(F.get(F.array_intersect("a.prefix", "b.prefix"), F.lit(0)) == F.col("a.skill"))
        .select(
            F.col("a.set_id").alias("set_a"),
            F.col("b.set_id").alias("set_b"),
            F.col("a.ordered").alias("skills_a"),
            F.col("b.ordered").alias("skills_b"),
        )
    )
    return _similar(pairs, "skills_a", "skills_b", percent)


def _numbered_sets(rows: DataFrame, group: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Distinct skill sets per group, numbered, and the links of ``rows``; both with the set's ``digest``.

    Equal sets are brought together, and links matched with their sets, by this digest of 128
    bits. It sorts faster than the group and all skills, which are shuffled only once.
    """
    key = F.struct(*group, "skill_set")
    links = rows.select("*", F.unhex(F.md5(F.to_json(key))).alias("digest"))
    sets = links.groupBy("digest").agg(
        F.any_value(key).alias("set"), F.min("job_link").alias("first_link"), F.count(F.lit(1)).alias("postings")
    )
    # The numbers stay as they are, since they are stored with the sets.
    sets = stored(
        sets.select("set.*", "first_link", "postings", "digest", F.monotonically_increasing_id().alias("set_id")), "skill-sets"
    )
    return sets, links.select("job_link", *group, "digest")


def near_duplicate_postings(
    current: DataFrame,
    normalizer: SkillNormalizer,
    percent: int = 80,
    min_skills: int = 5,
) -> DataFrame:
    """Pairs of links of one company whose skill sets have a Jaccard similarity of ``percent`` or more.

    ``current`` holds one row per link (the current-postings table). Returns
    company, link_a < link_b and their exact Jaccard similarity.
    """
    rows = current.where(F.col("company").isNotNull() & F.col("job_link").isNotNull())
    # Stored before they are filtered, as a filter would work out every set a second time.
    rows = stored(
        normalizer.with_skill_set(rows.select("job_link", "company", "job_skills")).drop("job_skills"),
        "posting-skill-sets",
    ).where(F.size("skill_set") >= min_skills)
    sets, links = _numbered_sets(rows, ["company"])
    members = links.join(sets.select("digest", "set_id"), "digest").select("job_link", "company", "set_id")
    members = stored(members, "skill-set-members")
    equal = sets.where("postings > 1").select(
        F.col("set_id").alias("set_a"), F.col("set_id").alias("set_b"), F.lit(1.0).alias("jaccard")
    )
    pairs = similar_sets(sets, ["company"], percent).union(equal)
    a = members.select(F.col("set_id").alias("set_a"), "company", F.col("job_link").alias("a"))
    b = members.select(F.col("set_id").alias("set_b"), F.col("job_link").alias("b"))
    return (
        pairs.join(a, "set_a")
        .join(b, "set_b")
        .where((F.col("set_a") != F.col("set_b")) | (F.col("a") < F.col("b")))
        .select("company", F.least("a", "b").alias("link_a"), F.greatest("a", "b").alias("link_b"), "jaccard")
    )


def group_reposts(
    current: DataFrame, normalizer: SkillNormalizer, percent: int = 80, min_skills: int = 5
) -> DataFrame:
    """The opening that every current posting belongs to.

    Two postings are of one opening if they have the same company, the same title
    apart from case and spacing, at least ``min_skills`` skills each and a Jaccard
    similarity of ``percent`` or more between these, or if a chain of such postings
    joins them. Returns ``job_link``, ``opening_link`` (the opening's smallest link)
    and ``opening_postings``, one row per row of ``current``, which has one row per
    link.
    """
    group = ["company", "title_key"]
    rows = stored(
        normalizer.with_skill_set(
            current.select("job_link", "company", collapse_ws("job_title").alias("title_key"), "job_skills")
        ).drop("job_skills"),
        "repost-candidates",
    )
    comparable = F.coalesce(
        F.col("company").isNotNull() & F.col("title_key").isNotNull() & (F.size("skill_set") >= min_skills),
        F.lit(False),
    )
    alone = rows.where(~comparable).select(
        "job_link", F.col("job_link").alias("opening_link"), F.lit(1).cast("bigint").alias("opening_postings")
    )
    sets, members = _numbered_sets(rows.where(comparable), group)
    links = similar_sets(sets, group, percent).select(F.col("set_a").alias("a"), F.col("set_b").alias("b"))
    roots = connected_components(links).withColumnRenamed("node", "set_id")
    # Most sets have one posting and no link. Their postings are openings of their own and need no match.
    rooted = (
        sets.select("set_id", "digest", "first_link", "postings")
        .join(roots, "set_id", "left")
        .where(F.col("root").isNotNull() | (F.col("postings") > 1))
        .select("digest", "first_link", "postings", F.coalesce("root", "set_id").alias("root"))
    )
    openings = rooted.groupBy("root").agg(
        F.min("first_link").alias("opening_link"), F.sum("postings").alias("opening_postings")
    )
    opening_of_set = rooted.join(openings, "root").select("digest", "opening_link", "opening_postings")
    return (
        members.join(opening_of_set, "digest", "left")
        .select(
            "job_link",
            F.coalesce("opening_link", "job_link").alias("opening_link"),
            F.coalesce("opening_postings", F.lit(1)).alias("opening_postings"),
        )
        .union(alone)
    )
