"""Career paths against a search that follows every step."""

from __future__ import annotations

from random import Random

from hirelens.operators.paths import career_paths, paths_to
from hirelens.functions.skills import SkillNormalizer
from hirelens.operators.titles import clean_job_skills, named_rows, top_names
from hirelens.operators.careers import usual_skills
from hirelens.sources.tables import read_posting_skills, read_skill_aliases


def plain_paths(jobs: dict[str, set[str]], targets: set[str], most_missing: int = 3) -> list[tuple]:
    missing = {a: {b: len(jobs[b] - jobs[a]) for b in jobs if b != a} for a in jobs}
    result = []
    for target in targets:
        steps = {target: 0}
        while True:
            last = max(steps.values())
            ahead = {b for b, n in steps.items() if n == last}
            new = {a for a in jobs if a not in steps and any(missing[a][b] <= most_missing for b in ahead)}
            if not new:
                break
            steps |= dict.fromkeys(new, last + 1)
        for job, n in steps.items():
            if n:
                ways = [(missing[job][b], b) for b in jobs if b != job and steps.get(b) == n - 1 and missing[job][b] <= most_missing]
                result.append((job, target, n, min(ways)[1]))
    return sorted(result)


def test_matches_plain_search(spark):
    drawn = Random(8)
    # Neighbouring jobs share most skills, so far ones take many steps. Some jobs ask for very few.
    jobs = {f"job {i:03d}": {f"s{j}" for j in drawn.sample(range(2 * i, 2 * i + 13), 10)} for i in range(80)}
    jobs |= {f"copy {i}": set(jobs[f"job {i:03d}"]) for i in (3, 40)} | {"island": set("abcdefgh")}
    targets = {f"job {i:03d}" for i in range(0, 80)} | {"copy 3"}
    for few in ({}, {"helper": {"s9", "s90"}, "aide": {"x"}, "temp": {"s20", "s21", "y"}}):
        everyone = jobs | few
        frame = spark.createDataFrame([(n, sorted(s)) for n, s in everyone.items()], "job_name string, skills array<string>")
        names = spark.createDataFrame([(t,) for t in [*targets, "unknown"]], "job_name string")
        expected = plain_paths(everyone, targets)
        assert max(steps for _, _, steps, _ in expected) > (2 if few else 5)
        assert sorted(map(tuple, paths_to(frame, names).collect())) == expected
    assert paths_to(frame.limit(0), names).collect() == []


def test_paths_over_the_skills_extract(spark, sf0001):
    cleaned = clean_job_skills(read_posting_skills(spark, sf0001))
    normalizer = SkillNormalizer(read_skill_aliases(spark, sf0001))
    jobs = {r.job_name: set(r.skills) for r in usual_skills(cleaned, normalizer).collect()}
    targets = {r.job_name for r in top_names(named_rows(cleaned), 100).collect()} & set(jobs)
    assert sorted(map(tuple, career_paths(cleaned, normalizer).collect())) == plain_paths(jobs, targets)
