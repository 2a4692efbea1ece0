from __future__ import annotations

from collections import defaultdict
from itertools import combinations
from random import Random

import pytest

from hirelens.functions.skills import SkillNormalizer
from hirelens.operators import history, similarity
from hirelens.sources.tables import read_postings, read_skill_aliases


def brute_force_pairs(rows, threshold=0.8):
    by_company = defaultdict(list)
    for link, company, skills in rows:
        if company is not None and skills is not None and len(skills) >= 5:
            by_company[company].append((link, set(skills)))
    pairs = {}
    for company, items in by_company.items():
        for (la, sa), (lb, sb) in combinations(sorted(items), 2):
            j = len(sa & sb) / len(sa | sb)
            if j >= threshold:
                pairs[(la, lb)] = (company, j)
    return pairs


def test_near_duplicates_match_all_pairs(spark, sf001):
    norm = SkillNormalizer(read_skill_aliases(spark, sf001))
    current = history.latest_per_link(read_postings(spark, sf001))
    sets = norm.with_skill_set(current).select("job_link", "company", "skill_set").collect()
    expected = brute_force_pairs([tuple(r) for r in sets])
    got = {(r.link_a, r.link_b): (r.company, r.jaccard) for r in similarity.near_duplicate_postings(current, norm).collect()}
    assert set(got) == set(expected)
    for k, (company, j) in got.items():
        assert company == expected[k][0] and abs(j - expected[k][1]) < 1e-12


def test_near_duplicates_on_planted_sets(spark):
    # Made-up postings: two near copies, one exact copy, one different company.
    rows = [
        ("a", "2024-01-01 00:00:00", "C", "s1,s2,s3,s4,s5"),
        ("b", "2024-01-01 00:00:00", "C", "s1,s2,s3,s4,s5,s6"),
        ("c", "2024-01-01 00:00:00", "C", "S1, s2 ,s3,s4,s5"),
        ("d", "2024-01-01 00:00:00", "D", "s1,s2,s3,s4,s5"),
        ("e", "2024-01-01 00:00:00", "C", "s1,s2,s3,s4"),
        ("f", "2024-01-01 00:00:00", "C", "x1,x2,x3,s4,s5"),
    ]
    df = spark.createDataFrame(rows, "job_link string, t string, company string, job_skills string")
    got = {(r.link_a, r.link_b): r.jaccard for r in similarity.near_duplicate_postings(df, SkillNormalizer(None)).collect()}
    assert got == {("a", "b"): 5 / 6, ("a", "c"): 1.0, ("b", "c"): 5 / 6}


@pytest.mark.parametrize("percent", [60, 80, 95])
def test_similar_sets_of_all_sizes(spark, percent):
    # Made-up sets of 1 to 45 skills, each with variants that lack, add or swap some.
    draw = Random(percent)
    sets = set()
    for size in [*range(1, 25), 30, 45] * 2:
        base = draw.sample(range(80), size)
        for changes in range(6):
            kept = base[min(changes, size - 1) * draw.randint(0, 1) :]
            sets.add((draw.choice("CD"), frozenset(kept + draw.sample(range(80, 99), changes * draw.randint(0, 1)))))
    rows = [(i, company, sorted(f"s{k}" for k in skills)) for i, (company, skills) in enumerate(sets)]
    expected = {
        (a[0], b[0]): len({*a[2]} & {*b[2]}) / len({*a[2]} | {*b[2]})
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and 100 * len({*a[2]} & {*b[2]}) >= percent * len({*a[2]} | {*b[2]})
    }
    table = spark.createDataFrame(rows, "set_id long, company string, skill_set array<string>")
    found = similarity.similar_sets(table, ["company"], percent).collect()
    assert len(found) == len(expected) > 5
    assert {(min(r.set_a, r.set_b), max(r.set_a, r.set_b)): r.jaccard for r in found} == pytest.approx(expected)


def test_small_and_large_groups_give_the_same_pairs(spark):
    # Made-up sets: company C has many, D few, and E only one.
    draw = Random(3)
    sets = {(company, frozenset(draw.sample(range(14), draw.randint(5, 12)))) for company in "CCCD" for _ in range(60)}
    rows = [(i, company, sorted(f"s{k}" for k in skills)) for i, (company, skills) in enumerate(sets)] + [(-1, "E", ["s1"])]
    table = spark.createDataFrame(rows, "set_id long, company string, skill_set array<string>")
    expected = {
        (a[0], b[0])
        for a, b in combinations(sorted(rows), 2)
        if a[1] == b[1] and 5 * len({*a[2]} & {*b[2]}) >= 4 * len({*a[2]} | {*b[2]})
    }
    assert len(expected) > 20
    for small_group in (0, 80, 1000):
        found = similarity.similar_sets(table, ["company"], small_group=small_group).collect()
        assert sorted((min(r.set_a, r.set_b), max(r.set_a, r.set_b)) for r in found) == sorted(expected)


def test_sets_of_small_groups_are_shuffled_once(spark):
    # Made-up sets. One row for each way to leave skills out would be many times their number.
    rows = [(i, f"C{i % 50}", [f"s{k}" for k in range(i % 7, i % 7 + 9)]) for i in range(350)]
    table = spark.createDataFrame(rows, "set_id long, company string, skill_set array<string>")
    plan = similarity.similar_sets(table, ["company"])._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan


def test_usual_skills_do_not_make_postings_meet(spark):
    # A made-up company whose 1,500 postings all draw 8 skills from the same 30.
    draw = Random(1)
    sets = {frozenset(draw.sample(range(30), 8)) for _ in range(1500)}
    rows = [(i, "C", sorted(f"s{k}" for k in s)) for i, s in enumerate(sets)]
    table = spark.createDataFrame(rows, "set_id long, company string, skill_set array<string>")
    assert similarity._with_common_key(table, ["company"], 80).count() < len(rows) / 10


def test_links_find_their_sets_without_the_skills(spark):
    # Made-up names that read alike when company and skills are put together carelessly.
    rows = [("a", "C", ["s,t", "u"]), ("b", "C", ["s", "t,u"]), ("c", 'C["s', ["t"]), ("d", "C", ["s,t", "u"])]
    table = spark.createDataFrame(rows, "job_link string, company string, skill_set array<string>")
    sets, links = similarity._numbered_sets(table, ["company"])
    assert links.columns == ["job_link", "company", "digest"]
    found = links.join(sets.select("digest", "first_link", "postings"), "digest").select("job_link", "first_link", "postings")
    assert sorted(map(tuple, found.collect())) == [("a", "a", 2), ("b", "b", 1), ("c", "c", 1), ("d", "a", 2)]
