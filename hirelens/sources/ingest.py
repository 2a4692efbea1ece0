"""Ingesting delivered CSV extracts into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.sources.csv import read_csv, read_csv_by_header, write_parquet
from hirelens.sources.tables import POSTINGS_REQUIRED, SKILLS_REQUIRED, require_columns

# Declared types of the postings extract; columns are bound by header name.
POSTINGS_TYPES = {
    "job_link": "string",
    "last_processed_time": "timestamp",
    "job_title": "string",
    "company": "string",
    "job_location": "string",
    "first_seen": "string",
    "search_country": "string",
    "job_type": "string",
    "job_skills": "string",
}


def read_postings_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Postings from header CSV files: bound by name, required columns checked, typed.

    Quoted empty fields stay '' and unquoted empty fields are null, so both
    survive; extra columns pass through as text. A large single file is read by one
    task unless ``multiline`` is off, which needs fields without line breaks.
    """
    return read_csv_by_header(spark, path, POSTINGS_TYPES, POSTINGS_REQUIRED, "postings CSV", multiline)


def ingest_postings_csv(spark: SparkSession, path: str, output: str, multiline: bool = True) -> DataFrame:
    """Read the postings CSV and store it as a typed Parquet table; return the table."""
    return spark.read.parquet(write_parquet(read_postings_csv(spark, path, multiline), output))


# Texts that stand for a missing value in the skills extract, besides the empty text.
MISSING_MARKERS = (
    "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def read_skills_csv_quoted(spark: SparkSession, path: str) -> DataFrame:
    """The skills extract from a CSV with doubled quotes, quoted line breaks and missing markers.

    A field whose whole text is empty or a missing marker reads as null, quoted or not.
    As line breaks may stand inside quotes, no file can be split: each is read by one
    task, so large extracts are best delivered as many files.
    """
    df = require_columns(read_csv(spark, path, header=True), SKILLS_REQUIRED, "skills CSV")
    return df.select(
        *[F.when(~F.col(c).isin(*MISSING_MARKERS), F.col(c)).alias(c) for c in ("job_link", "job_skills")]
    )
