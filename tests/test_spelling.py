"""Spelling candidates against the edit distance of all pairs."""

from __future__ import annotations

import random

from hirelens.functions.skills import SkillNormalizer
from hirelens.operators.spelling import nearest_spellings, skill_alias_candidates


def one_apart(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def test_matches_all_pairs(spark):
    drawn = random.Random(3)
    skills = {"".join(drawn.choices("ab é-", k=drawn.randint(1, 6))) for _ in range(400)} | {"", "x" * 3000, "x" * 3001, "😀a", "a😀"}
    mentions = {skill: drawn.randint(1, 9) for skill in sorted(skills)}
    expected = []
    for skill, own in mentions.items():
        near = [(-n, other) for other, n in mentions.items() if n > own and one_apart(skill, other)]
        if near:
            expected.append((skill, min(near)[1], own, -min(near)[0]))
    counts = spark.createDataFrame(list(mentions.items()), "skill string, mentions long")
    assert sorted(map(tuple, nearest_spellings(counts).collect())) == sorted(expected)


def test_known_aliases_are_no_candidates(spark):
    aliases = spark.createDataFrame([("pyton", "python")], "alias string, skill string")
    rows = spark.createDataFrame(
        [("n", "Python, pythn"), ("n", "python,pyton , PYTHON"), ("n", None), ("n", ",")], "job_name string, job_skills string"
    )
    found = skill_alias_candidates(rows, SkillNormalizer(aliases)).collect()
    assert [tuple(r) for r in found] == [("pythn", "python", 1, 4)]
