"""Open postings and hard-to-fill titles on hand-made lives of links."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta
from random import Random
from statistics import median

from hirelens.operators.openings import hard_to_fill_titles, open_postings_by_day

START = datetime(2024, 1, 1)


def test_open_postings_match_a_count_of_every_day(spark):
    drawn = Random(2)
    rows = []
    for link in range(60):
        seen = START + timedelta(days=drawn.choice([0, 3, 40, 41, 90]), hours=drawn.randint(0, 23))
        for scrape in range(drawn.randint(1, 3)):
            first_seen = drawn.choice([seen, seen + timedelta(days=1), None])
            rows.append((f"link {link}", first_seen, seen + timedelta(days=drawn.randint(-2, 9))))
    rows += rows[:20]
    opened, ended, open_days = Counter(), Counter(), Counter()
    for link in {r[0] for r in rows}:
        seen = [r[1].date() for r in rows if r[0] == link and r[1]]
        if seen:
            last = max(min(seen), max(r[2].date() for r in rows if r[0] == link))
            opened[min(seen)] += 1
            ended[last] += 1
            open_days.update(min(seen) + timedelta(days=i) for i in range((last - min(seen)).days + 1))
    frame = spark.createDataFrame(rows, "job_link string, first_seen timestamp, last_processed_time timestamp")
    found = open_postings_by_day(frame)
    assert sorted(map(tuple, found.collect())) == sorted((d, n, opened[d], ended[d]) for d, n in open_days.items())
    assert open_postings_by_day(frame.limit(0)).collect() == []
    assert date(2024, 2, 5) not in open_days  # the gap between lives has no rows


def test_titles_get_exact_medians_over_openings(spark):
    # Link, title, opening, days from first sighting to last scrape.
    links = [("a", "Nurse", "a", 4), ("b", " nurse ", "a", 9), ("c", "NURSE", "c", 1), ("d", "Clerk", "d", 3)]
    links += [("e", "Clerk", "e", 8), ("f", "clerk", "f", 5), ("g", None, "g", 5), ("h", "Ghost", "h", None)]
    current = spark.createDataFrame([(a, t) for a, t, _, _ in links], "job_link string, job_title string")
    openings = spark.createDataFrame([(a, o) for a, _, o, _ in links], "job_link string, opening_link string")
    scrapes = []
    for link, _, _, days in links:
        seen = "unknown" if days is None else "2024-01-01"
        scrapes += [(link, seen, START + timedelta(days=days or 0)), (link, None, START)] * 2
    postings = spark.createDataFrame(scrapes, "job_link string, first_seen string, last_processed_time timestamp")
    found = sorted(map(tuple, hard_to_fill_titles(postings, current, openings).collect()))
    assert found == [("clerk", 3, 0, median([3, 8, 5])), ("nurse", 2, 1, median([9, 1]))]
