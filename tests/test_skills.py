from __future__ import annotations

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from hirelens.functions.skills import SkillNormalizer
from hirelens.operators import skills

ALIASES = [("problemsolving", "problem solving"), ("team-work", "teamwork"), ("ms excel", "microsoft excel")]

# Made-up skill lists with the dirt the extracts carry: outer spaces, tabs,
# no-break spaces, empty items, trailing commas, repeats, case and aliases.
LISTS = [
    ("l1", "SQL, Python, Problemsolving"),
    ("l2", "sql,\tCommunication , Problem Solving"),
    ("l3", "Communication, Patient Care,"),
    ("l4", None),
    ("l5", " Team-Work ,teamwork,,MS Excel"),
    ("l6", ""),
    ("l7", "a,b,a"),
]


def _frames(spark):
    aliases = spark.createDataFrame(ALIASES, "alias string, skill string")
    rows = spark.createDataFrame(LISTS, "job_link string, job_skills string")
    return aliases, rows


def _py_norm(piece: str) -> str:
    cleaned = piece.strip().lower()
    return dict(ALIASES).get(cleaned, cleaned)


def test_explode_keeps_every_piece(spark):
    _, rows = _frames(spark)
    got = skills.explode_skills(rows).collect()
    expected = [(link, i + 1, p) for link, s in LISTS if s is not None for i, p in enumerate(s.split(","))]
    assert sorted((r.job_link, r.position, r.skill) for r in got) == sorted(expected)


def test_normalisation_inline_and_joined_agree(spark):
    aliases, rows = _frames(spark)
    inline = SkillNormalizer(aliases)
    joined = SkillNormalizer(aliases, max_inline=1)
    assert inline.inline and not joined.inline
    a = sorted(tuple(r) for r in skills.normalize_skills(rows, inline).collect())
    b = sorted(tuple(r) for r in skills.normalize_skills(rows, joined).collect())
    expected = sorted(
        (link, i + 1, _py_norm(p)) for link, s in LISTS if s is not None for i, p in enumerate(s.split(","))
    )
    assert a == b == expected


def test_normalisation_is_idempotent_and_ignores_case_and_space(spark):
    aliases, _ = _frames(spark)
    norm = SkillNormalizer(aliases)
    df = spark.createDataFrame([(" Problemsolving ",), ("TEAM-WORK",), (" Sql\t",)], "s string")
    once = df.select(norm.column(F.col("s")).alias("s"))
    twice = once.select(norm.column(F.col("s")).alias("s"))
    assert [r.s for r in once.collect()] == [r.s for r in twice.collect()] == ["problem solving", "teamwork", "sql"]


def test_skill_sets_inline_and_joined_agree(spark):
    aliases, rows = _frames(spark)
    for norm in (SkillNormalizer(aliases), SkillNormalizer(aliases, max_inline=1)):
        got = {r.job_link: r.skill_set for r in norm.with_skill_set(rows).collect()}
        for link, s in LISTS:
            if s is None:
                assert got[link] is None
            else:
                assert got[link] == sorted({_py_norm(p) for p in s.split(",")} - {""})


def test_pair_counts_match_brute_force(spark):
    aliases, rows = _frames(spark)
    got = {(r.skill_a, r.skill_b): r.postings for r in skills.skill_pair_counts(rows, SkillNormalizer(aliases)).collect()}
    expected = Counter()
    for _, s in LISTS:
        if s is not None:
            expected.update(combinations(sorted({_py_norm(p) for p in s.split(",")} - {""}), 2))
    assert got == dict(expected)


def test_top_skills_counts_every_mention(spark):
    aliases, rows = _frames(spark)
    got = skills.top_skills(rows, SkillNormalizer(aliases), k=None).collect()
    counts = Counter(_py_norm(p) for _, s in LISTS if s is not None for p in s.split(","))
    assert sum(r.mentions for r in got) == sum(counts.values())
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    assert [(r.skill, r.mentions, r.rank) for r in got] == [(k, v, i + 1) for i, (k, v) in enumerate(ranked)]


def test_skill_vocabulary_joined_path(spark):
    aliases, rows = _frames(spark)
    processed = rows.withColumn("first_seen", F.lit(None).cast("timestamp"))
    a = sorted(tuple(r) for r in skills.skill_vocabulary(processed, SkillNormalizer(aliases)).collect())
    b = sorted(tuple(r) for r in skills.skill_vocabulary(processed, SkillNormalizer(aliases, max_inline=1)).collect())
    assert a == b
    assert dict((r[0], r[1]) for r in a)["a"] == 2
