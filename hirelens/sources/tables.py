"""Reading the job-market tables and checking their columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# Columns every postings extract must carry; the rest pass through.
POSTINGS_REQUIRED = ("job_link", "job_title", "company", "job_location", "first_seen")
SKILLS_REQUIRED = ("job_link", "job_skills")
ALIASES_REQUIRED = ("alias", "skill")
BLOCKLIST_REQUIRED = ("job_name",)


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, columns: Iterable[str], table: str = "input") -> DataFrame:
    """Fail with a clear message when ``df`` lacks any of ``columns``."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{table} is missing required column(s): {', '.join(missing)}")
    return df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_postings(spark: SparkSession, root: str) -> DataFrame:
    return require_columns(read_table(spark, root, "postings"), POSTINGS_REQUIRED, "postings")


def read_posting_skills(spark: SparkSession, root: str) -> DataFrame:
    return require_columns(read_table(spark, root, "posting_skills"), SKILLS_REQUIRED, "posting_skills")


def read_skill_aliases(spark: SparkSession, root: str) -> DataFrame:
    return require_columns(read_table(spark, root, "skill_aliases"), ALIASES_REQUIRED, "skill_aliases")


def read_excluded_titles(spark: SparkSession, root: str) -> DataFrame:
    return require_columns(read_table(spark, root, "excluded_titles"), BLOCKLIST_REQUIRED, "excluded_titles")
