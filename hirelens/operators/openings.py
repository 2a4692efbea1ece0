"""How long postings stay open: job availability per day, and titles that are hard to fill."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.text import collapse_ws, parse_first_seen, utc_date
from hirelens.operators.ranking import with_position
from hirelens.plans.workspace import stored


def open_postings_by_day(cleaned_postings: DataFrame) -> DataFrame:
    """Links open on each day, with those that opened and ended that day.

    A link is open from the earliest day of its ``first_seen`` values to the last day it
    was processed, both included. Links without any ``first_seen`` are left out, and a
    link last processed before it was seen is open on its opening day. Days without an
    open link have no row.

    Links are reduced to counts of openings and endings per day. Only these daily counts
    are added up in order, so the one task that does it has a row per day, however many
    postings there are.
    """
    opening = F.min(utc_date("first_seen"))
    lives = (
        cleaned_postings.groupBy("job_link")
        .agg(opening.alias("opening"), F.max(utc_date("last_processed_time")).alias("processed"))
        .where(F.col("opening").isNotNull())
        .select("opening", F.greatest("opening", "processed").alias("last"))
    )
    changes = F.array(
        F.struct(F.col("opening").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("ended")),
        F.struct(F.col("last").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("ended")),
    )
    daily = lives.select(F.inline(changes)).groupBy("day").agg(F.sum("opened").alias("opened"), F.sum("ended").alias("ended"))
    in_order = Window.orderBy("day")
    swept = daily.select(
        "day",
        "opened",
        "ended",
        (F.sum("opened").over(in_order) - F.sum("ended").over(in_order)).alias("staying"),
        F.coalesce(F.lead("day").over(in_order), F.date_add("day", 1)).alias("next_day"),
    )
    # Until the next day on which something changes, the links that stay are the open ones.
    days = swept.withColumn("on", F.explode(F.sequence("day", F.date_sub("next_day", 1))))
    changed = F.col("on") == F.col("day")
    return days.select(
        F.col("on").alias("day"),
        (F.col("staying") + F.when(changed, F.col("ended")).otherwise(0)).alias("open_postings"),
        F.when(changed, F.col("opened")).otherwise(0).alias("opened"),
        F.when(changed, F.col("ended")).otherwise(0).alias("ended"),
    ).where(F.col("open_postings") > 0)


def hard_to_fill_titles(postings: DataFrame, current: DataFrame, openings: DataFrame) -> DataFrame:
    """Per title, how many openings there were, how many were reposted and how long they stayed open.

    ``openings`` says which opening each link of ``current`` belongs to (see
    ``similarity.group_reposts``); ``postings`` has all scrapes of these links. An opening
    lasts from its earliest readable ``first_seen`` to its latest scrape, in days with
    fractions. Titles are compared without case and spacing. Openings without a title or
    a readable ``first_seen`` are left out. The median is exact.
    """
    spans = postings.where(F.col("job_link").isNotNull()).groupBy("job_link").agg(
        F.min(parse_first_seen("first_seen")).alias("seen"), F.max("last_processed_time").alias("processed")
    )
    titled = current.where(F.col("job_title").isNotNull()).select("job_link", collapse_ws("job_title").alias("title_key"))
    lasted = F.unix_micros("processed") - F.unix_micros("seen")
    per_opening = (
        openings.join(titled, "job_link")
        .join(spans, "job_link")
        .groupBy("opening_link")
        .agg(
            F.first("title_key").alias("title_key"),
            F.min("seen").alias("seen"),
            F.max("processed").alias("processed"),
            F.count(F.lit(1)).alias("links"),
        )
        .where(F.col("seen").isNotNull())
        .select("title_key", "links", (lasted / 86_400_000_000).alias("days_open"))
    )
    # Sorted by title and length, a title's median stands in the middle of its rows. So a
    # title with very many openings is spread over tasks and never held in one.
    ordered = with_position(stored(per_opening, "opening-lengths"), [F.col("title_key").asc(), F.col("days_open").asc()])
    totals = ordered.groupBy("title_key").agg(
        F.count(F.lit(1)).alias("openings"),
        F.count_if(F.col("links") > 1).alias("reposted"),
        F.min("position").alias("first_position"),
    )
    middle = F.explode(
        F.array_distinct(F.array(F.floor((F.col("openings") - 1) / 2), F.floor(F.col("openings") / 2)))
    )
    wanted = totals.withColumn("place", middle).withColumn("position", F.col("first_position") + F.col("place"))
    return (
        wanted.join(ordered.select("position", "days_open"), "position")
        .groupBy("title_key", "openings", "reposted")
        .agg(F.avg("days_open").alias("median_days_open"))
    )
