"""End-to-end jobs: each reads its inputs, writes its tables and returns them.

Each job writes into the output folder it is given, which must be new.
``plans.versions.publish`` gives every run a folder of its own and lets readers
find the newest finished one; no earlier output is deleted.

The jobs run in the documented order: analyse postings, build the cleaned
job-skills table, cluster titles, predict skills from titles, predict titles
from skills. ``refresh_job_market_tables`` runs all five, each later job
reading what the earlier one wrote.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.skills import SkillNormalizer
from hirelens.ml.classify import (
    MAX_SKILL_ROWS,
    bounded_rows,
    classification_metrics,
    predict_skills_from_title,
    predict_title_from_skills,
)
from hirelens.ml.clustering import cluster_titles
from hirelens.operators.cleaning import clean_postings
from hirelens.operators.history import compare_skill_sources, latest_per_link, latest_postings_table
from hirelens.operators.ranking import count_by
from hirelens.operators.reports import (
    column_summary,
    duplicate_postings,
    top_companies,
    top_job_titles,
    top_locations,
)
from hirelens.operators.skills import top_skills, top_skills_raw
from hirelens.operators.titles import clean_job_skills, named_rows
from hirelens.plans.workspace import stored
from hirelens.sources.csv import read_csv, write_csv, write_parquet


def save_reports(reports: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each report as Parquet under ``folder`` and return them read back.

    Reports are small, so one write leaves most of the cluster idle; the
    writes are submitted together from driver threads and Spark runs the
    jobs side by side.
    """
    if not reports:
        return {}
    paths = {name: f"{folder}/{name}" for name in reports}
    with ThreadPoolExecutor(max_workers=len(reports)) as pool:
        done = [pool.submit(write_parquet, report, paths[name]) for name, report in reports.items()]
        for future in done:
            future.result()
    spark = next(iter(reports.values())).sparkSession
    return {name: spark.read.parquet(path) for name, path in paths.items()}


@dataclass
class JobResult:
    """A job's main table (read back from where it was written) and its reports."""

    table: DataFrame
    path: str
    reports: dict[str, DataFrame] = field(default_factory=dict)
    metrics: dict[str, float | None] = field(default_factory=dict)


def analyze_postings(postings: DataFrame, output: str, write_reports: bool = True) -> JobResult:
    """Clean raw postings, store them as Parquet and produce the five posting reports.

    The processed table is written once and the reports are computed from the
    written Parquet, so the raw input is scanned and cleaned a single time.
    """
    spark = postings.sparkSession
    path = write_parquet(clean_postings(postings), f"{output}/processed_postings")
    processed = spark.read.parquet(path)
    reports = {
        "top_job_titles": top_job_titles(processed, 10),
        "top_skills_raw": top_skills_raw(processed, 10),
        "duplicate_postings": duplicate_postings(processed),
        "top_companies": top_companies(processed, 5),
        "top_locations": top_locations(processed, 5),
    }
    if write_reports:
        reports = save_reports(reports, f"{output}/reports")
    return JobResult(processed, path, reports)


def build_cleaned_job_skills(
    skills: DataFrame,
    normalizer: SkillNormalizer,
    output: str,
    keep: tuple[str, ...] = (),
    write_reports: bool = True,
    read_back: bool = False,
) -> JobResult:
    """Recover job names, keep rows that list skills, store a header CSV, and report.

    Reports: the column summary of job_name and job_skills, and the top 20
    normalised skills. ``keep`` carries extra columns (the link) into the CSV.
    The reports and the returned table come from the cleaned rows themselves
    (the CSV round trip is lossless), so the CSV is parsed only when
    ``read_back`` asks for the stored table, as jobs reading it later do.
    """
    spark = skills.sparkSession
    cleaned = clean_job_skills(skills, keep)
    path = write_csv(cleaned, f"{output}/cleaned_job_skills", header=True)
    table = read_csv(spark, path, header=True, keep_empty_strings=True) if read_back else cleaned
    reports = {
        "column_summary": column_summary(cleaned, ["job_name", "job_skills"]),
        "top_skills": top_skills(cleaned, normalizer, 20),
    }
    if write_reports:
        reports = save_reports(reports, f"{output}/reports")
    return JobResult(table, path, reports)


def reconcile_skills_extract(postings: DataFrame, extract: DataFrame, normalizer: SkillNormalizer, output: str) -> JobResult:
    """Store the links whose current posting and skills extract disagree, and count links per status.

    The report also counts the links that agree, so it says how far the extract can be trusted
    before the two are joined.
    """
    spark = postings.sparkSession
    compared = compare_skill_sources(latest_per_link(postings), extract, normalizer)
    # One table, a folder per status: the disagreements are read without those that agree.
    path = f"{output}/compared_links"
    compared.write.partitionBy("status").parquet(path)
    table = spark.read.schema(compared.schema).parquet(path)
    reports = save_reports({"links_per_status": count_by(table, ["status"], "links")}, f"{output}/reports")
    disagreeing = table.where(F.col("status") != "agrees").select(*compared.columns)
    return JobResult(disagreeing, path, reports)


def refresh_job_market_tables(
    spark: SparkSession,
    postings: DataFrame,
    skills: DataFrame,
    normalizer: SkillNormalizer,
    output: str,
) -> DataFrame:
    """Run the five jobs in order and report every table written with its row count.

    A failing job raises before any later table is written.
    """
    written: list[tuple[str, int]] = []

    processed = analyze_postings(postings, f"{output}/analysis")
    written.append(("processed_postings", processed.table.count()))

    cleaned = build_cleaned_job_skills(
        skills, normalizer, f"{output}/skills", keep=("job_link",), read_back=True
    )
    # The later jobs read these rows many times, so the CSV is parsed once and kept as Parquet.
    rows = stored(cleaned.table, "cleaned-job-skills")
    written.append(("cleaned_job_skills", rows.count()))

    clusters = cluster_titles(named_rows(rows))
    clusters_path = write_parquet(clusters.assignments, f"{output}/title_clusters")
    written.append(("title_clusters", spark.read.parquet(clusters_path).count()))

    skill_run = predict_skills_from_title(rows)
    skill_path = write_parquet(skill_run.predictions, f"{output}/skill_predictions")
    skill_predictions = spark.read.parquet(skill_path)
    written.append(("skill_predictions", skill_predictions.count()))

    title_run = predict_title_from_skills(rows)
    title_path = write_parquet(title_run.predictions, f"{output}/title_predictions")
    title_predictions = spark.read.parquet(title_path)
    written.append(("title_predictions", title_predictions.count()))
    scores = {
        "skill_model": skill_model_accuracy(skill_predictions, bounded_rows(skill_run.train, MAX_SKILL_ROWS)),
        "title_model": title_model_report(title_predictions),
    }
    save_reports(scores, f"{output}/model_scores")

    return spark.createDataFrame(written, "table_name string, rows bigint")


def title_model_report(predictions: DataFrame) -> DataFrame:
    """Accuracy and weighted F1 of title predictions."""
    return classification_metrics(predictions, "job_name", "predicted_job_name")


def skill_model_accuracy(predictions: DataFrame, train: DataFrame) -> DataFrame:
    """Share of test rows whose whole skills string was predicted exactly.

    ``unseen_rows`` are test rows whose skills string is in no training row, so
    that no model of this kind could predict it.
    """
    known = train.select("job_skills").distinct().withColumn("known", F.lit(True))
    return predictions.join(known, "job_skills", "left").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("known").isNull()).alias("unseen_rows"),
        F.avg((F.col("predicted_skills") == F.col("job_skills")).cast("double")).alias("accuracy"),
    )


def upsert_batches(spark: SparkSession, batches: list[DataFrame], output: str) -> DataFrame:
    """Merge scrape batches in order into the current-postings table at ``output``.

    A merge adds to only the parts of the table that hold links of its batch, and a
    failed merge leaves the table as it was. Returns the table after the last merge.
    """
    if not batches:
        raise ValueError("no batches to merge")
    table = latest_postings_table(output)
    for batch in batches:
        table.merge(batch)
    return table.read(spark)
