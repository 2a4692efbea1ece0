"""Generated strings: the Spark expressions agree with plain-Python statements of the rules."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hirelens.functions.skills import SkillNormalizer
from hirelens.functions.text import TOKEN_SEPARATORS, job_name_raw, strip_ws, tokenize

# Made-up link fragments that exercise every branch of the name recovery.
PIECES = ["-", "/", "at", " at ", "%", "1", "9", "a", "É", " ", "\t", " ", "?", "=", "https://x.example/view/"]


def py_job_name_raw(link):
    text = link or ""
    last_hyphen = text.rfind("-")
    if last_hyphen < 0:
        return ""
    slash = text.rfind("/", 0, last_hyphen)
    if slash < 0:
        return ""
    piece = text[slash + 1 : last_hyphen]
    piece = "".join(" " if c == "-" else c for c in piece if c != "%" and not ("0" <= c <= "9"))
    cut = piece.find(" at ", 1)
    return piece[:cut] if cut > 0 else piece


links = st.one_of(st.none(), st.lists(st.sampled_from(PIECES), max_size=12).map("".join))


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(links, min_size=200, max_size=200))
def test_job_name_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "l string")
    got = [r.n for r in df.select(job_name_raw(F.col("l")).alias("n")).collect()]
    assert got == [py_job_name_raw(v) for v in values]


# Made-up skill-list fragments with odd spacing, case and alias spellings.
SKILL_PIECES = [",", " ", "\t", "\n", " ", "SQL", "sql", "Team-Work", "problemsolving", "é", "x y"]
lists = st.one_of(st.none(), st.lists(st.sampled_from(SKILL_PIECES), max_size=10).map("".join))
ALIASES = {"team-work": "teamwork", "problemsolving": "problem solving"}


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(lists, min_size=200, max_size=200))
def test_skill_sets_match_rule(spark, values):
    aliases = spark.createDataFrame(list(ALIASES.items()), "alias string, skill string")
    df = spark.createDataFrame([(v,) for v in values], "job_skills string")
    norm = SkillNormalizer(aliases)
    got = [r.skill_set for r in norm.with_skill_set(df).collect()]
    pieces = [r.p for r in df.select(norm.normalized_pieces(F.col("job_skills")).alias("p")).collect()]
    for v, s, p in zip(values, got, pieces):
        if v is None:
            assert s is None and p is None
            continue
        expected = [ALIASES.get(x.strip().lower(), x.strip().lower()) for x in v.split(",")]
        assert p == expected
        assert s == sorted(set(expected) - {""})


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(st.sampled_from(["A", "b", " ", "\t", " ", "　"]), max_size=8).map("".join), min_size=100, max_size=100))
def test_tokens_and_strip_match_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(tokenize("s").alias("t"), strip_ws("s").alias("x")).collect()
    for v, r in zip(values, rows):
        trimmed = v.lower().rstrip(TOKEN_SEPARATORS)
        if v and not trimmed:
            expected = []
        else:
            expected = "".join("\0" if c in TOKEN_SEPARATORS else c for c in trimmed).split("\0")
        assert r.t == expected
        assert r.x == v.strip()
