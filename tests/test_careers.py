"""Matching seekers to postings, against a plain count in Python."""

from __future__ import annotations

import random

import pytest

from hirelens.functions.skills import SkillNormalizer
from hirelens.operators import careers
from hirelens.operators.careers import least_fits, match_seekers_to_postings


@pytest.mark.parametrize("bits", [1_000, 5])
def test_best_postings_equal_a_plain_count(spark, monkeypatch, bits):
    monkeypatch.setattr(careers, "MAX_SKILL_BITS", bits)
    random.seed(3)
    skills = [f"skill {i}" for i in range(12)]
    # Made-up postings and seekers; repeats, case and empty items don't count.
    postings = [
        (f"link-{i:03d}", None if i % 7 == 0 else f"title {i % 5}", "Acme", ", ".join(random.choices(skills, k=random.randint(1, 8))).upper() + ",")
        for i in range(120)
    ]
    postings += [("no-skills", "t", "c", None), ("empty-skills", "t", None, " , ")]
    seekers = [(f"seeker {i}", random.sample(skills, random.randint(1, 6))) for i in range(8)]
    seekers += [("wants nothing", []), ("wants the unknown", ["flying"])]

    expected = []
    for seeker, wishes in seekers:
        fits = []
        for link, title, company, text in postings:
            offers = {s.strip().lower() for s in (text or "").split(",")} - {""}
            shared = len(offers & set(wishes))
            if shared:
                fits.append((-shared / len(offers | set(wishes)), link, title, company, shared))
        expected += [
            (seeker, rank, link, title, company, shared, -fit)
            for rank, (fit, link, title, company, shared) in enumerate(sorted(fits, key=lambda f: f[:2])[:10], 1)
        ]

    found = match_seekers_to_postings(
        spark.createDataFrame(seekers, "seeker string, skills array<string>"),
        spark.createDataFrame(postings, "job_link string, job_title string, company string, job_skills string"),
        SkillNormalizer(None),
    )
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_only_fits_among_the_best_are_kept(spark):
    counts = spark.createDataFrame(
        [("a", 1.0, 2), ("a", 0.5, 3), ("a", 0.5, 4), ("a", 0.2, 9000), ("b", 0.1, 1), ("c", 0.9, 10), ("c", 0.8, 5)],
        "seeker string, fit double, postings long",
    )
    found = {row["seeker"]: row["least_fit"] for row in least_fits(counts, 9).collect()}
    assert found == {"a": 0.5, "b": 0.1, "c": 0.9}
