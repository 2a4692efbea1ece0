from __future__ import annotations

from pyspark.sql import functions as F

from hirelens.operators import history
from hirelens.plans.jobs import upsert_batches

SCHEMA = "job_link string, last_processed_time timestamp, job_title string, job_skills string"


def _rows(spark, rows):
    return spark.createDataFrame(rows, "job_link string, t string, job_title string, job_skills string").select(
        "job_link", F.col("t").cast("timestamp").alias("last_processed_time"), "job_title", "job_skills"
    )


# Made-up scrapes: a re-scrape with a new title, a late older row, an exact repeat.
SCRAPES = [
    ("a", "2024-01-01 10:00:00", "Nurse", "x,y"),
    ("a", "2024-01-05 10:00:00", "Nurse - Updated", "x,y"),
    ("a", "2024-01-03 10:00:00", "Nurse", "x"),
    ("b", "2024-01-02 10:00:00", "Cook", None),
    ("b", "2024-01-02 10:00:00", "Cook", None),
    ("b", "2024-01-06 10:00:00", "Cook", "z"),
    (None, "2024-01-02 10:00:00", "Ghost", "q"),
]


def test_merge_is_order_free_and_idempotent(spark, scratch):
    rows = _rows(spark, SCRAPES)
    late_first = upsert_batches(spark, [rows.where("last_processed_time >= '2024-01-04'"),
                                        rows.where("last_processed_time < '2024-01-04'")], f"{scratch}/x")
    in_order = upsert_batches(spark, [rows.where("last_processed_time < '2024-01-04'"),
                                      rows.where("last_processed_time >= '2024-01-04'"), rows], f"{scratch}/y")
    expected = {("a", "Nurse - Updated"), ("b", "Cook")}
    for table in (late_first, in_order):
        assert {(r.job_link, r.job_title) for r in table.collect()} == expected
        assert table.count() == 2


def test_a_batch_rewrites_only_the_parts_of_its_links(spark, scratch):
    table = history.latest_postings_table(f"{scratch}/table", parts=4)
    links = [(f"link-{i}", "2024-01-01 10:00:00", "Nurse", "x") for i in range(40)]
    table.merge(_rows(spark, links))
    files = set(table.read(spark).inputFiles())
    table.merge(_rows(spark, [("link-3", "2024-01-02 10:00:00", "Cook", "x"), ("link-3", "2023-01-02 10:00:00", "Clerk", "x")]))
    kept = files & set(table.read(spark).inputFiles())
    assert len(files) >= 4 and len(kept) >= len(files) * 3 // 4
    titles = {r.job_link: r.job_title for r in table.read(spark).collect()}
    assert titles == {link: "Cook" if link == "link-3" else "Nurse" for link, *_ in links}


def test_an_empty_first_batch_gives_an_empty_table(spark, scratch):
    rows = _rows(spark, SCRAPES)
    empty = upsert_batches(spark, [rows.limit(0)], f"{scratch}/table")
    assert empty.columns == rows.columns and empty.count() == 0
    assert upsert_batches(spark, [rows], f"{scratch}/table").count() == 2


def test_posting_changes(spark):
    got = {(r.job_link, r.changed_time.day): (r.title_changed, r.skills_changed)
           for r in history.posting_changes(_rows(spark, SCRAPES)).collect()}
    assert got == {("a", 3): (False, True), ("a", 5): (True, True), ("b", 6): (False, True)}
