from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from hirelens.functions.text import (
    WHITESPACE,
    collapse_ws,
    job_name,
    job_name_raw,
    link_failure_reason,
    parse_first_seen,
    split_ws_runs,
    strip_ws,
    tokenize,
    unit_hash,
    week_start,
)

V = "https://x.example/view/"

# (link, name before stripping): traced by hand from the recovery rule.
LINK_CASES = [
    (V + "data-engineer-at-acme-123", "data engineer"),
    (V + "nurse-at-home-at-acme-9", "nurse"),
    (V + "level-2-tech-at-acme-9", "level  tech"),
    (V + "rn-%E2%80%93-icu-at-acme-9", "rn E icu"),
    (V + "cashier-0042-at-acme-9", "cashier "),
    (V + "at-home-tutor-9", "at home tutor"),
    (V + "1-at-acme-9", " at acme"),
    (V + "data-engineer", "data"),
    (V + "chef-at-9", "chef at"),
    (V + "chef-9?trk=a-b", "chef ?trk=a"),
    (V + "Sous-Chef-9/", "Sous Chef"),
    (V + "12345", ""),
    (None, ""),
    ("abc-def-1", ""),
    ("", ""),
    ("/ab-1", "ab"),
    (V + "café-à-la-carte-at-x-9", "café à la carte"),
]


def test_job_name_from_link(spark):
    df = spark.createDataFrame(LINK_CASES, "job_link string, expected string")
    rows = df.select(
        "expected",
        job_name_raw(F.col("job_link")).alias("raw"),
        job_name(F.col("job_link")).alias("name"),
    ).collect()
    for r in rows:
        assert r["raw"] == r["expected"]
        assert r["name"] == r["expected"].strip()


def test_link_failure_reasons(spark):
    cases = [(None, "null_link"), (V + "12345", "no_hyphen"), ("abc-def-1", "no_slash"),
             (V + "-9", "empty_name"), (V + "123-9", "empty_name"), (V + "data-engineer-1", None)]
    df = spark.createDataFrame(cases, "job_link string, expected string")
    got = df.select("expected", link_failure_reason(F.col("job_link")).alias("r")).collect()
    assert all(r["r"] == r["expected"] for r in got)


def test_whitespace_set_matches_python():
    assert sorted(WHITESPACE) == sorted(chr(i) for i in range(0x110000) if chr(i).isspace())


def test_strip_and_collapse(spark):
    # Made-up values mixing tabs, no-break spaces and other Unicode spaces.
    values = ["  Data\tEngineer 　", " x ", "plain", "", "   ", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(strip_ws("s").alias("a"), collapse_ws("s").alias("b"), split_ws_runs("s").alias("c")).collect()
    for v, r in zip(values, got):
        if v is None:
            assert r["a"] is None
            continue
        assert r["a"] == v.strip()
        assert r["b"] == " ".join(v.lower().split())
        assert r["c"] == v.split()


def test_tokenize(spark):
    cases = [("A  b", ["a", "", "b"]), (" a", ["", "a"]), ("a  ", ["a"]), ("", [""]), (" ", []),
             ("SQL, Python", ["sql,", "python"]), ("A\tB\n", ["a", "b"]), ("x\u00a0y", ["x\u00a0y"])]
    df = spark.createDataFrame(cases, "s string, expected array<string>")
    got = df.select("expected", tokenize("s").alias("t")).collect()
    assert all(r["t"] == r["expected"] for r in got)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-12", "2024-01-12 00:00:00"),
        ("2024-01-27 22:30:36", "2024-01-27 22:30:36"),
        ("2024-1-5", None),
        ("2024-02-30", None),
        ("01/18/2024", None),
        ("unknown", None),
        ("", None),
        ("2024-01-12T10:00:00", None),
        ("2024-01-12 25:00:00", None),
        (None, None),
    ],
)
def test_parse_first_seen(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(F.date_format(parse_first_seen("s"), "yyyy-MM-dd HH:mm:ss").alias("t")).first()["t"]
    assert got == expected


def test_parse_first_seen_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-01-12",)], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        micros = df.select(F.unix_micros(parse_first_seen("s")).alias("m")).first()["m"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert micros == 1705017600 * 1_000_000


def test_unit_hash_matches_hashlib(spark):
    keys = ["a", "https://x/view/data-engineer-1", "été", ""]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r["u"] for r in df.select(unit_hash("split", 42, F.col("k")).alias("u")).collect()]
    for k, u in zip(keys, got):
        digest = hashlib.md5(f"split:42:{k}".encode("utf-8")).hexdigest()
        assert u == (int(digest[:8], 16) % 10000) / 10000


def test_week_start_is_monday(spark):
    df = spark.sql("SELECT explode(sequence(DATE'2024-01-01', DATE'2024-01-21')) AS d")
    for r in df.select("d", week_start("d").alias("w")).collect():
        assert r["w"].weekday() == 0
        assert 0 <= (r["d"] - r["w"]).days < 7
