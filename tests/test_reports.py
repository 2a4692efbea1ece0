from __future__ import annotations

import pytest

from hirelens.operators import cleaning, reports, skills
from hirelens.sources.tables import require_columns

X150 = "x" * 150
X151 = "x" * 151
# Made-up postings: nulls, an over-long title, a bad date, case variants.
ROWS = [
    ("l1", "Data Engineer", "Acme", "Austin", "2024-01-12", "SQL, Python"),
    ("l2", "Data Engineer", "Acme", "Boston", "2024-01-15", "Python, SQL"),
    ("l3", "data engineer", "Acme", "Austin", "unknown", None),
    ("l4", "Nurse  Manager", "Care", "Austin", "2024-01-13", "SQL"),
    ("l5", "Nurse", None, "Austin", "2024-01-13", "Triage"),
    ("l6", X150, "Care", "Boston", None, None),
    ("l7", X151, "Care", "Boston", "2024-01-14", "SQL"),
]
SCHEMA = "job_link string, job_title string, company string, job_location string, first_seen string, job_skills string"


@pytest.fixture
def processed(spark):
    raw = spark.createDataFrame(ROWS, SCHEMA).selectExpr("*", "TIMESTAMP'2024-02-01 00:00:00' AS last_processed_time")
    return cleaning.clean_postings(raw)


def test_cleaning_keeps_and_derives(processed):
    got = {r.job_link: r for r in processed.collect()}
    assert sorted(got) == ["l1", "l2", "l3", "l4", "l6"]
    assert [got[k].title_length for k in ["l1", "l2", "l3", "l4", "l6"]] == [13, 13, 13, 14, 150]
    assert [got[k].title_word_count for k in ["l1", "l2", "l3", "l4", "l6"]] == [2, 2, 2, 3, 1]
    assert got["l3"].first_seen is None and got["l6"].first_seen is None
    assert got["l4"].title_words == ["nurse", "", "manager"]


def test_cleaning_requires_columns(spark):
    with pytest.raises(ValueError, match="first_seen"):
        cleaning.clean_postings(spark.createDataFrame([("a", "b", "c", "d")], "job_link string, job_title string, company string, job_location string"))
    with pytest.raises(ValueError):
        require_columns(spark.range(1), ["job_link"])


def test_posting_reports(processed):
    assert [(r.company, r.postings) for r in reports.top_companies(processed).collect()] == [("Acme", 3), ("Care", 2)]
    assert [(r.job_location, r.postings) for r in reports.top_locations(processed).collect()] == [("Austin", 3), ("Boston", 2)]
    raw = [(r.skill, r.mentions) for r in skills.top_skills_raw(processed).collect()]
    assert raw == [("SQL", 2), (" Python", 1), (" SQL", 1), ("Python", 1)]
    dups = [(r.company, r.job_title, r.postings) for r in reports.duplicate_postings(processed).collect()]
    assert dups == [("Acme", "Data Engineer", 2)]


def test_quarantine_reasons(spark):
    raw = spark.createDataFrame(ROWS, SCHEMA).selectExpr("*", "TIMESTAMP'2024-02-01 00:00:00' AS last_processed_time")
    got = {r.job_link: r.reason for r in cleaning.quarantine_postings(raw).collect()}
    assert got == {"l3": "bad_first_seen", "l5": "missing_required", "l7": "title_too_long"}


def test_column_summary_ties_to_smallest(spark):
    df = spark.createDataFrame([("b", "x"), ("a", "x"), ("b", None), ("a", ""), ("", "")], "job_name string, job_skills string")
    got = {r.column_name: tuple(r)[1:] for r in reports.column_summary(df).collect()}
    assert got["job_name"] == (5, 3, "a", 2)
    assert got["job_skills"] == (4, 2, "", 2)


def test_null_counts(spark):
    df = spark.createDataFrame([("a", 1), (" \t", None), (None, 3), ("", 4)], "s string, n int")
    got = {r.column_name: (r.rows, r.nulls, r.blanks) for r in reports.null_counts(df).collect()}
    assert got == {"s": (4, 1, 2), "n": (4, 1, 0)}


def test_small_cleaning_steps(spark):
    df = spark.createDataFrame([("a", None, "T  x"), ("b", "", "y")], "job_link string, company string, job_title string")
    assert cleaning.project_columns(df, ["job_title", "job_link"]).columns == ["job_title", "job_link"]
    with pytest.raises(ValueError):
        cleaning.project_columns(df, ["nope"])
    assert [r.job_link for r in cleaning.drop_missing_any(df).collect()] == ["b"]
    words = {r.job_link: (r.title_words, r.title_word_count) for r in cleaning.with_title_words(df).collect()}
    assert words == {"a": (["t", "", "x"], 3), "b": (["y"], 1)}


def test_raw_skills_report_without_skills_column(processed):
    assert skills.top_skills_raw(processed.drop("job_skills")).count() == 0


def test_column_summary_keeps_all_null_columns(spark):
    df = spark.createDataFrame([("a", None), ("a", None)], "job_name string, job_skills string")
    got = {r.column_name: tuple(r)[1:] for r in reports.column_summary(df).collect()}
    assert got == {"job_name": (2, 1, "a", 2), "job_skills": (0, 0, None, None)}


def test_company_posting_velocity(spark):
    rows = [
        ("a", "Acme", "2024-01-15"), ("a", "Acme", "2024-01-17"), ("b", "Acme", "2024-01-21"),
        ("a", "Acme", "2024-01-22"), ("c", "acme", "2024-01-22"), ("d", "Acme", "2024-02-05"), ("e", "Acme", None),
    ]
    df = spark.createDataFrame(rows, "job_link string, company string, day string")
    found = reports.company_posting_velocity(df.selectExpr("job_link", "company", "to_timestamp(day) AS first_seen"))
    assert sorted((r.company, str(r.week_start), r.postings, r.previous_postings) for r in found.collect()) == [
        ("Acme", "2024-01-15", 2, 0), ("Acme", "2024-01-22", 1, 2), ("Acme", "2024-02-05", 1, 0), ("acme", "2024-01-22", 1, 0),
    ]
