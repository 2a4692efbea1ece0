from __future__ import annotations

from pyspark.sql import functions as F

from hirelens.functions.skills import SkillNormalizer
from hirelens.operators.cleaning import clean_postings
from hirelens.streaming import jobs as streams

# Made-up scrapes in arrival order; the third file carries a late, older row.
FILES = [
    [("l1", "2024-01-01 10:05:00", "Nurse", "Acme", "Austin", "2024-01-01", "a, b"),
     ("l2", "2024-01-01 11:30:00", "Nurse", "Acme", "Austin", "2024-01-01", "B")],
    [("l1", "2024-01-02 09:00:00", "Nurse - Updated", "Acme", "Austin", "2024-01-01", "a"),
     ("l3", "2024-01-02 09:10:00", "Cook", "Acme", "Boston", "bad", None)],
    [("l1", "2024-01-01 12:00:00", "Nurse", "Acme", "Austin", "2024-01-01", "a,,c"),
     ("l4", "2024-01-02 09:20:00", "Nurse", "Acme", None, "2024-01-02", "c")],
]


def _file(spark, rows):
    df = spark.createDataFrame(
        rows, "job_link string, t string, job_title string, company string, job_location string, "
              "first_seen string, job_skills string")
    return df.select(
        "job_link", F.col("t").cast("timestamp").alias("last_processed_time"), "job_title", "company",
        "job_location", "first_seen", F.lit("US").alias("search_country"), F.lit("Onsite").alias("job_type"),
        "job_skills")


def _run(spark, scratch, start):
    feed, checkpoint = f"{scratch}/feed", f"{scratch}/checkpoint"
    for phase in ([0, 1], [2]):
        for i in phase:
            _file(spark, FILES[i]).write.parquet(f"{feed}/chunk-{i}")
        stream = streams.read_file_stream(spark, f"{feed}/*", streams.POSTINGS_SCHEMA, max_files_per_trigger=1)
        query = start(stream, checkpoint)
        query.awaitTermination()
        assert query.exception() is None


def test_clean_stream_survives_restart(spark, scratch):
    out = f"{scratch}/processed"
    _run(spark, scratch, lambda s, ck: streams.start_clean_postings(s, out, ck))
    batch = clean_postings(_file(spark, [r for f in FILES for r in f]))
    assert sorted(map(repr, spark.read.parquet(out).collect())) == sorted(map(repr, batch.collect()))


def test_upsert_stream_keeps_latest(spark, scratch):
    path = f"{scratch}/table"
    _run(spark, scratch, lambda s, ck: streams.start_upsert_latest(s, path, ck))
    table = streams.latest_postings_table(path)
    expected = {"l1": ("Nurse - Updated", "a"), "l2": ("Nurse", "B"), "l3": ("Cook", None), "l4": ("Nurse", "c")}
    assert {r.job_link: (r.job_title, r.job_skills) for r in table.read(spark).collect()} == expected
    # A batch merged again, as after a failure before its progress was saved.
    table.merge(_file(spark, FILES[0]))
    assert {r.job_link: (r.job_title, r.job_skills) for r in table.read(spark).collect()} == expected


def test_counting_streams(spark, scratch):
    skills, hours = f"{scratch}/skills", f"{scratch}/hours"
    _run(spark, f"{scratch}/s", lambda s, ck: streams.start_skill_counts(s, SkillNormalizer(None), skills, ck))
    _run(spark, f"{scratch}/h", lambda s, ck: streams.start_scrapes_per_hour(s, hours, ck))
    counts = {r.skill: r.mentions for r in streams.skill_counts_table(skills).read(spark).collect()}
    assert counts == {"a": 3, "b": 2, "c": 2, "": 1}
    rows = streams.scrapes_per_hour_table(hours).read(spark).collect()
    assert {r.hour_start.hour + 100 * r.hour_start.day: r.rows for r in rows} == {110: 1, 111: 1, 112: 1, 209: 3}


def test_duplicate_stream_alerts_once(spark, scratch):
    path = f"{scratch}/alerts"
    _run(spark, scratch, lambda s, ck: streams.start_duplicate_alerts(s, path, ck))
    table = streams.duplicate_alerts_table(path)
    alerts = [tuple(r) for r in table.read(spark).where("alert_epoch IS NOT NULL").collect()]
    assert [alert[:3] for alert in alerts] == [("Acme", "Nurse", 3)]
    # The same total in a later batch raises no second alert.
    totals = spark.createDataFrame([("Acme", "Nurse", 3)], "company string, job_title string, postings bigint")
    table.merge(streams.with_alerts(totals, 99))
    assert [tuple(r) for r in table.read(spark).where("alert_epoch IS NOT NULL").collect()] == alerts
