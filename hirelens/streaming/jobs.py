"""Structured Streaming versions of the cleaning, upsert and counting jobs.

Every job reads files as they arrive, keeps its progress in a checkpoint
folder, and can be stopped and restarted from it without loss or double
counting:

* cleaning appends to a Parquet file sink, which commits each batch exactly
  once through its own metadata log;
* all others merge each batch into a ``PartedTable``, which readers find complete
  at any moment. A batch adds its rows to their parts, and one that comes
  again after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelens.functions.skills import SkillNormalizer
from hirelens.functions.text import split_pieces
from hirelens.operators.cleaning import clean_postings
from hirelens.operators.hiring import daily_scrapes, daily_scrapes_table
from hirelens.operators.history import latest_postings_table
from hirelens.plans.parts import PartedTable, key_part

POSTINGS_SCHEMA = (
    "job_link string, last_processed_time timestamp, job_title string, company string, "
    "job_location string, first_seen string, search_country string, job_type string, "
    "job_skills string"
)
SKILLS_SCHEMA = "job_link string, job_skills string"


def read_file_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files arriving under ``path`` (a folder or glob), oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_clean_postings(
    stream: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Clean each arriving posting as the batch job does and append it to ``output``."""
    cleaned = clean_postings(stream)
    writer = cleaned.writeStream.format("parquet").outputMode("append").option("path", output)
    return _start(writer, checkpoint, available_now)


def _merge_updates(updates: DataFrame, table: PartedTable, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = updates.writeStream.outputMode("update").foreachBatch(lambda batch, epoch: table.merge(batch))
    return _start(writer, checkpoint, available_now)


def start_upsert_latest(
    stream: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Merge each batch of scrapes into the current-postings table at ``path``.

    A late row with an older ``last_processed_time`` never replaces a newer one,
    whatever the batch boundaries, and a replayed batch changes nothing.
    """
    return _merge_updates(stream, latest_postings_table(path), checkpoint, available_now)


def _largest(key: str, count: str):
    """Keeps the largest ``count`` of each ``key``: running totals only grow, so it is the newest."""
    return lambda rows: rows.groupBy(key).agg(F.max(count).alias(count))


def skill_counts_table(path: str, parts: int = 16) -> PartedTable:
    """``skill`` and its ``mentions`` so far."""
    return PartedTable(path, key_part(parts, "skill"), _largest("skill", "mentions"))


def start_skill_counts(
    stream: DataFrame, normalizer: SkillNormalizer, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running mentions of each normalised skill ('' included)."""
    mentions = stream.select(F.explode(split_pieces(F.col("job_skills"))).alias("skill"))
    counts = normalizer.normalize(mentions, "skill").groupBy("skill").agg(
        F.count(F.lit(1)).alias("mentions")
    )
    return _merge_updates(counts, skill_counts_table(path), checkpoint, available_now)


def scrapes_per_hour_table(path: str) -> PartedTable:
    """``hour_start`` and its ``rows`` so far; a year of hours is a part, as it is a small table."""
    return PartedTable(path, F.year("hour_start"), _largest("hour_start", "rows"))


def start_scrapes_per_hour(
    stream: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Rows per UTC hour of processing time; late rows still count in their hour.

    No watermark: the state is one row per hour, so it stays small however
    late rows arrive.
    """
    counts = stream.groupBy(F.window("last_processed_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("rows")
    ).select(F.col("window.start").alias("hour_start"), "rows")
    return _merge_updates(counts, scrapes_per_hour_table(path), checkpoint, available_now)


def _first_alerts(rows: DataFrame) -> DataFrame:
    """Totals only grow, and the first alert of a pair stays the only one."""
    return rows.groupBy("company", "job_title").agg(
        F.max("postings").alias("postings"), F.min("alert_epoch").alias("alert_epoch")
    )


def with_alerts(totals: DataFrame, epoch: int) -> DataFrame:
    """A batch's totals, with its number as ``alert_epoch`` where a pair was posted again."""
    return totals.withColumn("alert_epoch", F.when(F.col("postings") >= 2, F.lit(epoch)).cast("bigint"))


def duplicate_alerts_table(path: str, parts: int = 16) -> PartedTable:
    """Company and title pairs, their ``postings`` so far and the ``alert_epoch``.

    That is the number of the batch in which the pair was posted a second time; it
    is null before. A batch's new alerts are the rows with its number, so no pair
    alerts twice, also if a batch is replayed.
    """
    return PartedTable(path, key_part(parts, "company", "job_title"), _first_alerts)


def start_duplicate_alerts(
    stream: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Raise one alert per (company, job_title) pair that is posted again in the cleaned stream.

    The count is Spark's streaming aggregation, combined map-side before the
    state shuffle, so a pair that holds a large share of the rows costs one
    partial row per task.
    """
    cleaned = clean_postings(stream).select("company", "job_title")
    counts = cleaned.groupBy("company", "job_title").agg(F.count(F.lit(1)).alias("postings"))
    table = duplicate_alerts_table(path)
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda batch, epoch: table.merge(with_alerts(batch, epoch))
    )
    return _start(writer, checkpoint, available_now)


def start_repost_bursts(
    stream: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the scrapes by day from which ``hiring.repost_bursts`` finds posting bursts at any time.

    There is no watermark: a late row counts at its own time, however late it is, and
    may join two bursts into one. A batch that comes again changes nothing.
    """
    return _merge_updates(daily_scrapes(clean_postings(stream)), daily_scrapes_table(path), checkpoint, available_now)
