"""Cleaning raw postings into the processed table, and quarantining the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import first_seen_is_bad, parse_first_seen, tokenize
from hirelens.sources.tables import POSTINGS_REQUIRED, require_columns

# Columns a posting needs to be kept; a null in any of them drops the row.
REQUIRED_NON_NULL = ("job_link", "job_title", "company", "job_location")
# Longest title kept, in characters; longer titles are keyword-stuffed.
MAX_TITLE_LENGTH = 150


def project_columns(df: DataFrame, columns) -> DataFrame:
    """Keep and reorder ``columns``, failing clearly when one is missing."""
    require_columns(df, columns)
    return df.select(*columns)


def drop_missing_any(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column; empty strings stay."""
    return df.dropna(how="any")


def with_title_words(df: DataFrame) -> DataFrame:
    """Add ``title_words`` (tokens of the title) and ``title_word_count``."""
    return df.withColumn("title_words", tokenize(F.col("job_title"))).withColumn(
        "title_word_count", F.size("title_words")
    )


def drop_missing_required(df: DataFrame, columns=REQUIRED_NON_NULL) -> DataFrame:
    """Drop rows with a null in any listed column; empty strings stay.

    Written as a conjunction of ``IS NOT NULL`` tests (not ``dropna``) so that
    each test is pushed into the Parquet scan.
    """
    keep = F.lit(True)
    for c in columns:
        keep = keep & F.col(c).isNotNull()
    return df.where(keep)


def title_length_filter(df: DataFrame, max_length: int = MAX_TITLE_LENGTH) -> DataFrame:
    """Add ``title_length`` in characters and keep titles up to ``max_length``."""
    return df.withColumn("title_length", F.length("job_title")).where(
        F.col("title_length") <= max_length
    )


def clean_postings(postings: DataFrame, max_title_length: int = MAX_TITLE_LENGTH) -> DataFrame:
    """Raw postings to processed postings.

    Keeps rows with link, title, company and location present and a title of
    at most ``max_title_length`` characters; converts ``first_seen`` to a UTC
    timestamp in place (unparseable text becomes null, the row stays); adds
    ``title_length``, ``title_words`` and ``title_word_count``. Every other
    column passes through unchanged. One narrow stage: no shuffle.
    """
    require_columns(postings, POSTINGS_REQUIRED, "postings")
    kept = title_length_filter(drop_missing_required(postings), max_title_length)
    return (
        with_title_words(kept.withColumn("first_seen", parse_first_seen(F.col("first_seen"))))
        .select(
            *[c for c in postings.columns],
            "title_length",
            "title_words",
            "title_word_count",
        )
    )


def quarantine_postings(postings: DataFrame, max_title_length: int = MAX_TITLE_LENGTH) -> DataFrame:
    """Raw postings that cleaning drops or cannot fully parse, with the first reason.

    'missing_required', then 'title_too_long', then 'bad_first_seen' (non-null
    text that is neither a date nor a date and time).
    """
    require_columns(postings, POSTINGS_REQUIRED, "postings")
    missing = F.lit(False)
    for c in REQUIRED_NON_NULL:
        missing = missing | F.col(c).isNull()
    reason = (
        F.when(missing, F.lit("missing_required"))
        .when(F.length("job_title") > max_title_length, F.lit("title_too_long"))
        .when(first_seen_is_bad(F.col("first_seen")), F.lit("bad_first_seen"))
    )
    return (
        postings.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("job_link", "last_processed_time", "job_title", "first_seen", "reason")
    )
