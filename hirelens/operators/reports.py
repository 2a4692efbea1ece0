"""Frequency reports and audits over processed postings and cleaned job skills."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hirelens.functions.text import split_ws_runs, strip_ws, utc_date, week_start
from hirelens.operators.ranking import count_by, preview, top_k, top_k_per_group


def top_job_titles(cleaned_postings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` exact job titles with the most processed rows."""
    return top_k(count_by(cleaned_postings, ["job_title"], "postings"), "postings", ["job_title"], k)


def top_companies(cleaned_postings: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` companies with the most processed rows."""
    return top_k(count_by(cleaned_postings, ["company"], "postings"), "postings", ["company"], k)


def top_locations(cleaned_postings: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` job locations with the most processed rows."""
    return top_k(count_by(cleaned_postings, ["job_location"], "postings"), "postings", ["job_location"], k)


def top_job_names(cleaned: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` most frequent job names; '' counts as a name."""
    return top_k(count_by(cleaned, ["job_name"], "postings"), "postings", ["job_name"], k)


def top_title_words(named: DataFrame, k: int = 20, min_count: int = 2) -> DataFrame:
    """The ``k`` most frequent words of ``job_name`` among words seen ``min_count`` times or more."""
    words = named.select(F.explode(split_ws_runs(F.col("job_name"))).alias("word"))
    counts = count_by(words, ["word"], "occurrences").where(F.col("occurrences") >= min_count)
    return top_k(counts, "occurrences", ["word"], k)


def duplicate_postings(cleaned_postings: DataFrame, keys: Sequence[str] = ("company", "job_title")) -> DataFrame:
    """Groups of ``keys`` with more than one row, and their row counts."""
    return count_by(cleaned_postings, list(keys), "postings").where(F.col("postings") > 1)


def repost_patterns(cleaned_postings: DataFrame) -> DataFrame:
    """Per repeated (company, job_title): rows, distinct links and locations, first-seen span."""
    return (
        cleaned_postings.groupBy("company", "job_title")
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.count_distinct("job_link").alias("links"),
            F.count_distinct("job_location").alias("locations"),
            F.min("first_seen").alias("first_seen_min"),
            F.max("first_seen").alias("first_seen_max"),
        )
        .where(F.col("postings") > 1)
    )


def top_titles_per_location(cleaned_postings: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most posted exact titles in each location."""
    counts = count_by(cleaned_postings, ["job_location", "job_title"], "postings")
    ranked = top_k_per_group(counts, ["job_location"], "postings", ["job_title"], k)
    return ranked.select("job_location", "rank", "job_title", "postings")


def posting_trend(cleaned_postings: DataFrame) -> DataFrame:
    """Processed rows per UTC day of first sighting."""
    days = cleaned_postings.where(F.col("first_seen").isNotNull()).select(utc_date("first_seen").alias("day"))
    return count_by(days, ["day"], "postings")


def scrape_lag_by_day(cleaned_postings: DataFrame, late_hours: float = 14 * 24) -> DataFrame:
    """Per UTC day of first sighting: rows, mean and max processing lag, and late rows."""
    lag = (F.unix_micros("last_processed_time") - F.unix_micros("first_seen")) / F.lit(3.6e9)
    rows = cleaned_postings.where(F.col("first_seen").isNotNull()).select(
        utc_date("first_seen").alias("day"), lag.alias("lag_hours")
    )
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("postings"),
        F.avg("lag_hours").alias("avg_lag_hours"),
        F.max("lag_hours").alias("max_lag_hours"),
        F.count_if(F.col("lag_hours") > late_hours).alias("late_postings"),
    )


def preview_postings(cleaned_postings: DataFrame, n: int = 25) -> DataFrame:
    """The first ``n`` processed rows by processing time, then link."""
    order = [F.col("last_processed_time").asc(), F.col("job_link").asc()]
    rows = cleaned_postings.select(
        "job_link", "last_processed_time", "job_title", "company", "job_location", "title_word_count"
    )
    return preview(rows, order, n).select(
        "row_number",
        "job_link",
        "last_processed_time",
        "job_title",
        "company",
        "job_location",
        "title_word_count",
    )


def column_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, unique, top and freq of each string column, over every row.

    The columns are unpivoted to (column_name, value), counted per value (one
    shuffle, combined map-side), and folded per column; ``top`` is the most
    frequent value, ties to the smallest by code point.
    """
    columns = list(columns or [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)])
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        ).alias("kv")
    ).select("kv.column_name", "kv.value").where(F.col("value").isNotNull())
    per_value = count_by(stacked, ["column_name", "value"], "n")
    summary = per_value.groupBy("column_name").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min_by("value", F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("top"),
        F.max("n").alias("freq"),
    )
    # One row per requested column, also when a column holds only nulls; the
    # name list is bounded by the schema, so it is broadcast.
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (
        F.broadcast(names)
        .join(summary, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
            F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"),
            "top",
            "freq",
        )
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Rows, nulls and blank strings (empty or white space only) per column, in one scan."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for field in df.schema.fields:
        c = F.col(field.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n__{field.name}"))
        if isinstance(field.dataType, StringType):
            aggs.append(F.count_if(c.isNotNull() & (strip_ws(c) == "")).alias(f"b__{field.name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"b__{field.name}"))
    totals = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col("__rows").alias("rows"),
                F.col(f"n__{f.name}").alias("nulls"),
                F.col(f"b__{f.name}").alias("blanks"),
            )
            for f in df.schema.fields
        ]
    )
    return totals.select(F.explode(rows).alias("r")).select("r.*")


def work_type_mix_by_title(cleaned_postings: DataFrame) -> DataFrame:
    """Per exact job title: postings, Onsite / Hybrid / Remote counts and the remote share.

    ``remote_share`` is remote postings over postings with a known job type
    (null when none is known). One aggregation, combined map-side.
    """
    job_type = F.col("job_type")
    return cleaned_postings.groupBy("job_title").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(job_type == "Onsite").alias("onsite"),
        F.count_if(job_type == "Hybrid").alias("hybrid"),
        F.count_if(job_type == "Remote").alias("remote"),
        F.try_divide(F.count_if(job_type == "Remote"), F.count(job_type)).cast("double").alias("remote_share"),
    )


def company_posting_velocity(processed: DataFrame) -> DataFrame:
    """Distinct posting links per company and week, with the company's count of the week before.

    Links are made distinct per week first, so a company with very many postings
    is counted in parts.
    """
    weekly = (
        processed.where(F.col("first_seen").isNotNull())
        .select("company", week_start(utc_date("first_seen")).alias("week_start"), "job_link")
        .distinct()
        .groupBy("company", "week_start")
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    before = weekly.select(
        "company", F.date_add("week_start", 7).alias("week_start"), F.col("postings").alias("previous_postings")
    )
    return weekly.join(before, ["company", "week_start"], "left").select(
        "company", "week_start", "postings", F.coalesce("previous_postings", F.lit(0)).alias("previous_postings")
    )
