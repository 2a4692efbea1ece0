"""Skill bundles against a count of every group."""

from __future__ import annotations

import random
from itertools import combinations

from hirelens.functions.skills import SkillNormalizer
from hirelens.ml.bundles import skill_bundles


def test_matches_a_plain_count(spark):
    drawn = random.Random(5)
    lists = [drawn.sample("abcdefg", drawn.randint(1, 6)) for _ in range(150)]
    rows = [(",".join(drawn.sample(s, len(s)) + s[:1]).upper(),) for s in lists] + [(None,), ("",), (" , ",)]
    expected = []
    for size in range(3, 8):
        for group in combinations("abcdefg", size):
            postings = sum(set(group) <= set(s) for s in lists)
            if 100 * postings >= 6 * len(lists):  # nine rows, exactly: rounding must not lose those
                expected.append((",".join(group), size, postings, postings / len(lists)))
    cleaned = spark.createDataFrame(rows, "job_skills string")
    found = skill_bundles(cleaned, SkillNormalizer(None), percent=6)
    assert any(postings == 9 for _, _, postings, _ in expected)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    empty = skill_bundles(cleaned.limit(0), SkillNormalizer(None))
    assert empty.collect() == [] and empty.columns == found.columns


def test_using_the_bundles_again_searches_nothing_again(spark):
    cleaned = spark.createDataFrame([("a,b,c,d",)] * 3 + [("a,b",), (None,)], "job_skills string")
    found = skill_bundles(cleaned, SkillNormalizer(None), percent=50)
    files = found.inputFiles()
    assert files and all("/bundles/" in file for file in files)
    assert {(r.skills, r.postings) for r in found.collect()} == {
        ("a,b,c", 3), ("a,b,d", 3), ("a,c,d", 3), ("b,c,d", 3), ("a,b,c,d", 3)
    }
