from __future__ import annotations

import pytest

from hirelens.ml.classify import predict_skills_from_title, predict_title_from_skills
from hirelens.plans import jobs, queries
from hirelens.plans.versions import announce, current_run, publish
from hirelens.plans.workspace import output_folder


def test_refresh_reports_each_table_with_its_job_row_count(spark, sf0001):
    report = {r.table_name: r.rows for r in queries.refresh_job_market_tables(spark, sf0001).collect()}
    assert list(report) == [
        "processed_postings",
        "cleaned_job_skills",
        "title_clusters",
        "skill_predictions",
        "title_predictions",
    ]
    assert report["processed_postings"] == queries.analyze_postings(spark, sf0001).count()
    assert report["cleaned_job_skills"] == queries.build_cleaned_job_skills(spark, sf0001).count()
    assert report["title_clusters"] == queries.cluster_job_titles(spark, sf0001).count()
    assert report["skill_predictions"] == queries.predict_skills_from_title(spark, sf0001).count()
    assert report["title_predictions"] == queries.predict_title_from_skills(spark, sf0001).count()


def test_later_jobs_do_not_parse_the_csv_again(spark, sf0001, monkeypatch):
    read = []

    def stop(named):
        read.extend(named.inputFiles())
        raise InterruptedError

    monkeypatch.setattr(jobs, "cluster_titles", stop)
    with pytest.raises(InterruptedError):
        queries.refresh_job_market_tables(spark, sf0001)
    assert read and all(file.endswith(".parquet") for file in read)


def test_models_choose_their_rows_once(spark):
    rows = [(f"https://jobs.example/view/{name}-{i}", f"{name},skill {i % 3}", name) for i in range(60) for name in ("nurse", "cook")]
    rows += [(None, "a", "nurse"), ("https://jobs.example/view/-1", "a", ""), rows[0]]
    cleaned = spark.createDataFrame(rows, "job_link string, job_skills string, job_name string")
    titles, skills = predict_title_from_skills(cleaned), predict_skills_from_title(cleaned, fraction=1.0)
    for run, folder in ((titles, "title-model-rows"), (skills, "skill-model-rows")):
        files = run.train.inputFiles()
        assert files and all(f"/{folder}/" in file for file in files)
        assert run.train.count() + run.test.count() == 121


def test_cleaned_csv_round_trip_keeps_values(spark, sf0001):
    written = {(r.job_name, r.job_skills) for r in queries.build_cleaned_job_skills(spark, sf0001).collect()}
    direct = {(r.job_name, r.job_skills) for r in queries._cleaned(spark, sf0001).collect()}
    assert written == direct
    inferred = queries.read_cleaned_csv_inferred(spark, sf0001).collect()
    assert sorted((r.job_name or "", r.job_skills) for r in inferred) == sorted(
        (r.job_name, r.job_skills) for r in queries._cleaned(spark, sf0001).collect()
    )
    assert all(r.job_name is None or r.job_name != "" for r in inferred)


def test_export_reads_back_what_was_written(spark, sf0001):
    exported = sorted(map(tuple, queries.export_predictions(spark, sf0001).collect()))
    predicted = sorted(
        (r.job_skills, r.job_name, r.predicted_job_name)
        for r in queries.predict_title_from_skills(spark, sf0001).collect()
    )
    assert exported == predicted


def test_readers_find_the_last_finished_run(spark, sf0001, scratch):
    cleaned = queries.analyze_postings(spark, sf0001)
    path = f"{scratch}/output"
    assert current_run(spark, path) is None
    for rows in (3, 5):
        publish(spark, path, lambda run: cleaned.limit(rows).write.parquet(f"{run}/table"))
        assert spark.read.parquet(f"{current_run(spark, path)}/table").count() == rows

    def fail(run):
        cleaned.limit(1).write.parquet(f"{run}/table")
        raise OSError("lost halfway")

    with pytest.raises(OSError):
        publish(spark, path, fail)
    assert spark.read.parquet(f"{current_run(spark, path)}/table").count() == 5


def test_runs_are_ordered_by_number_not_by_name_or_clock(spark, scratch):
    for name in ("run=b", "run=c", "run=a"):
        announce(spark, f"{scratch}/output/{name}")
        assert current_run(spark, f"{scratch}/output") == f"{scratch}/output/{name}"
    records = spark.read.parquet(f"{scratch}/output/announced")
    assert sorted(map(tuple, records.collect())) == [(1, "run=b"), (2, "run=c"), (3, "run=a")]


def test_a_job_run_again_replaces_its_output(spark, sf0001, odd):
    for tables in (sf0001, odd):
        result = queries.analyze_postings(spark, tables)
        current = current_run(spark, output_folder(spark, "analyze_postings"))
        assert spark.read.parquet(f"{current}/processed_postings").count() == result.count()


def test_reconciliation_counts_links_that_agree_too(spark, sf0001):
    found = queries.reconcile_skills_extract(spark, sf0001)
    run = current_run(spark, output_folder(spark, "reconcile_skills_extract"))
    counts = {r.status: r.links for r in spark.read.parquet(f"{run}/reports/links_per_status").collect()}
    agreeing = counts.pop("agrees")
    assert agreeing > 0 and counts == {r.status: r["count"] for r in found.groupBy("status").count().collect()}
    links = queries.latest_postings(spark, sf0001).select("job_link").union(
        queries.read_posting_skills(spark, sf0001).select("job_link")
    )
    assert agreeing + found.count() == links.distinct().where("job_link IS NOT NULL").count()
