"""Suggestions for rare job names: what they learn, and how well they fit held-out postings."""

from __future__ import annotations

from pyspark.sql import functions as F

from hirelens.functions.skills import SkillNormalizer
from hirelens.ml.suggest import skills_by_word, suggest_skills_for_rare_titles
from hirelens.operators.sampling import train_test_split
from hirelens.operators.skills import skills_for_title
from hirelens.operators.titles import clean_job_skills, named_rows
from hirelens.sources.tables import read_posting_skills, read_skill_aliases

WELDING = "welding,blueprint reading,grinding,teamwork"
NURSING = "patient care,triage,wound care,teamwork"


def test_words_of_other_names_decide(spark):
    rows = [("senior welder", WELDING)] * 9 + [("senior nurse", NURSING)] * 9
    rows += [("night welder", "teamwork"), ("Night  Nurse", None), ("nurse night", ",,"), ("astronaut", "")]
    training = spark.createDataFrame(rows, "job_name string, job_skills string").withColumn("word", F.lit("extra"))
    none = SkillNormalizer(None)
    found = {}
    for row in suggest_skills_for_rare_titles(training, none, k=4).orderBy("job_name", "rank").collect():
        found.setdefault(row["job_name"], []).append(row["skill"])
    assert set(found) == {"night welder", "Night  Nurse", "nurse night", "astronaut"}
    assert set(found["night welder"]) == set(WELDING.split(","))
    assert found["Night  Nurse"] == found["nurse night"] and set(found["nurse night"]) == set(NURSING.split(","))
    assert found["astronaut"][0] == "teamwork" and len(found["astronaut"]) == 4
    weights = {(r["word"], r["skill"]): r["weight"] for r in skills_by_word(training, none).collect()}
    assert weights["welder", "welding"] > 10 * weights["senior", "welding"]
    assert suggest_skills_for_rare_titles(training.limit(0), none).collect() == []


def test_beats_the_names_own_skills_on_held_out_postings(spark, sf001):
    normalizer = SkillNormalizer(read_skill_aliases(spark, sf001))
    cleaned = named_rows(clean_job_skills(read_posting_skills(spark, sf001), keep=("job_link",)))
    train, test = train_test_split(cleaned)
    suggested = suggest_skills_for_rare_titles(train, normalizer).cache()
    own = skills_for_title(train, normalizer).join(suggested.select("job_name").distinct(), "job_name")
    listed = normalizer.with_skill_set(test).select("job_name", F.explode("skill_set").alias("skill"))
    hits = [skills.join(listed, ["job_name", "skill"]).count() for skills in (suggested, own)]
    assert hits[0] > 1.3 * hits[1] > 0
    per_name = suggested.groupBy("job_name").agg(F.count_distinct("skill").alias("skills"), F.max("rank").alias("last"))
    assert per_name.where("skills != 10 or last != 10").isEmpty()
