from __future__ import annotations

from pyspark.sql import functions as F

from hirelens.functions.skills import SkillNormalizer
from hirelens.operators import sampling, skills
from hirelens.sources.tables import table_path


def _skills(spark, folder):
    return spark.read.parquet(table_path(folder, "posting_skills"))


def test_sample_and_split_ignore_partitioning(spark, sf001):
    rows = _skills(spark, sf001)
    for parts in (1, 3, 7):
        shuffled = rows.repartition(parts)
        sample = sorted(map(tuple, sampling.bernoulli_sample(shuffled, 0.1).collect()), key=repr)
        split = sorted(map(tuple, sampling.with_split(shuffled).collect()), key=repr)
        if parts == 1:
            first_sample, first_split = sample, split
        assert sample == first_sample and split == first_split


def test_split_is_disjoint_exhaustive_and_keyed(spark, sf001):
    rows = _skills(spark, sf001)
    train, test = sampling.train_test_split(rows, 0.8)
    keyed = rows.where(F.col("job_link").isNotNull())
    assert train.count() + test.count() == keyed.count()
    train_links = {r.job_link for r in train.select("job_link").collect()}
    test_links = {r.job_link for r in test.select("job_link").collect()}
    assert not train_links & test_links
    assert 0.15 < test.count() / keyed.count() < 0.25


def test_sample_keeps_or_drops_all_repeats_of_a_link(spark, odd):
    rows = _skills(spark, odd)
    kept = {r.job_link for r in sampling.bernoulli_sample(rows, 0.1).select("job_link").collect()}
    counts_all = {r.job_link: r.n for r in rows.groupBy("job_link").agg(F.count("*").alias("n")).collect()}
    counts_kept = {
        r.job_link: r.n
        for r in sampling.bernoulli_sample(rows, 0.1).groupBy("job_link").agg(F.count("*").alias("n")).collect()
    }
    assert all(counts_kept[k] == counts_all[k] for k in kept)


def test_skill_counts_ignore_partitioning(spark, sf001):
    norm = SkillNormalizer(spark.read.parquet(table_path(sf001, "skill_aliases")))
    rows = _skills(spark, sf001).where("job_skills IS NOT NULL")
    results = [
        sorted(map(tuple, skills.top_skills(rows.repartition(p), norm, 50).collect())) for p in (1, 5)
    ]
    assert results[0] == results[1]
