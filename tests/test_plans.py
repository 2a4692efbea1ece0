"""The physical plans have the shape the library relies on at scale."""

from __future__ import annotations

from hirelens.operators import cleaning, reports
from hirelens.plans import queries
from hirelens.sources.tables import read_postings, table_path


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def no_python(text: str) -> bool:
    return not any(n in text for n in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"))


def test_reports_stay_in_the_jvm(spark, sf001):
    for name in ["top_skills", "top_job_titles", "skill_cooccurrence", "top_skills_per_company",
                 "near_duplicate_postings", "title_from_link", "null_counts", "column_summary"]:
        assert no_python(plan(getattr(queries, name)(spark, sf001))), name


def test_cleaning_pushes_filters_and_prunes_columns(spark, sf001):
    postings = read_postings(spark, sf001)
    text = reports.top_companies(cleaning.clean_postings(postings))._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(job_link)" in text and "IsNotNull(company)" in text
    read_schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "job_skills" not in read_schema and "first_seen" not in read_schema


def test_tables_are_read_anew(spark, sf001, scratch):
    spark.read.parquet(table_path(sf001, "postings")).write.parquet(table_path(scratch, "postings"))
    rows = read_postings(spark, scratch).count()
    spark.read.parquet(table_path(sf001, "postings")).write.mode("append").parquet(table_path(scratch, "postings"))
    assert read_postings(spark, scratch).count() == 2 * rows


def test_skills_for_title_limits_before_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = queries.skills_for_title(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "WindowGroupLimit" in text and "Partial" in text


def test_top_k_takes_ordered_without_global_sort(spark, sf001):
    text = plan(queries.top_skills(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_per_group_top_k_limits_before_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(queries.top_skills_per_company(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text and "Partial" in text


def test_top_titles_are_broadcast(spark, sf001):
    text = plan(queries.keep_top_titles(spark, sf001))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")
