"""Learned scores on held-out rows. All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from hirelens.llm.credentials import describe, find_candidates, fit_filter, scan_secrets, word_pieces
from hirelens.llm.quality import fit_quality, score_quality
from hirelens.llm.toxicity import fit_toxicity, score_toxicity

WORDS = [a + b + c for a in ("ba", "re", "mi", "to", "lu") for b in ("na", "ster", "ling", "vo") for c in ("", "s", "ful", "ted")]
ODD_TEXTS = [None, "", "?", "a" * 100_000]


def prose(n: int) -> str:
    return " ".join(random.choices(WORDS, k=n))


def test_quality(spark):
    random.seed(11)
    good = [prose(random.randrange(20, 300)) + "." for _ in range(400)]
    bad = ["!! ".join(prose(random.randrange(20, 300)).upper().split()) for _ in range(200)]
    rows = [(i, t, int(i < 400)) for i, t in enumerate(good + bad)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int").withColumn("score", F.lit("extra"))
    model = fit_quality(docs.where("doc_id % 3 != 0"))
    held_out = {r["doc_id"]: r["score"] for r in score_quality(docs.where("doc_id % 3 = 0"), model).collect()}
    assert sum((held_out[i] >= 0.5) == (i < 400) for i in held_out) > 0.95 * len(held_out)
    odd = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    assert all(0 <= r["score"] <= 1 for r in score_quality(odd, model).collect())
    # With a bound that bites, both labels are drawn alike, yet the mean score stays near the share of good texts.
    bounded = fit_quality(docs.where("doc_id % 3 != 0"), max_rows=100)
    scores = [r["score"] for r in score_quality(docs, bounded).collect()]
    assert abs(sum(scores) / len(scores) - 400 / 600) < 0.06
    untaught = fit_quality(docs.limit(0))
    assert {r["score"] for r in score_quality(odd, untaught).collect()} == {0.5}


def test_toxicity_from_positive_and_unlabelled_text(spark):
    random.seed(12)
    slurs = ["zogface", "zogbrain", "grumphead"]
    rows = []
    for i in range(1500):
        toxic = i % 8 == 0
        words = prose(random.randrange(5, 200)).split()
        words.insert(random.randrange(len(words)), random.choice(slurs) if toxic else "fine")
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    learn = docs.where("doc_id % 5 != 0")
    model = fit_toxicity(learn.where("toxic and doc_id % 2 = 0"), learn, prior=0.125)
    scored = docs.where("doc_id % 5 = 0").select("toxic", score_toxicity(F.col("text"), model).alias("score")).collect()
    assert sum((r["score"] >= 0.5) == r["toxic"] for r in scored) > 0.97 * len(scored)
    odd = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string")
    assert all(r[0] < 0.5 for r in odd.select(score_toxicity(F.col("text"), model)).collect())
    untaught = fit_toxicity(docs.limit(0), docs, prior=0.25)
    assert {round(r[0], 6) for r in odd.select(score_toxicity(F.col("text"), untaught)).collect()} == {0.25}


def test_secrets(spark):
    random.seed(13)
    digits = lambda n, of="0123456789abcdef": "".join(random.choices(of, k=n))
    rows = []
    for i in range(600):
        secret = i % 2 == 0
        found = f"api_key={digits(24)}" if secret else f"order {digits(18, '0123456789')}"
        rows.append((i, f"{prose(10)} {found} {prose(5)}", "config/prod" if secret else "docs/guide"))
    docs = spark.createDataFrame(rows + [(1000 + i, t, None) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, source string")
    described = describe(find_candidates(docs), word_pieces(docs))
    model = fit_filter(described.where("doc_id % 3 != 0").withColumn("label", (F.col("doc_id") % 2 == 0).cast("double")))
    scored = scan_secrets(described.where("doc_id % 3 = 0"), model).collect()
    assert {r["doc_id"] for r in scored} == set(range(0, 600, 3))
    assert sum(r["is_secret"] == (r["doc_id"] % 2 == 0) for r in scored) > 0.97 * len(scored)
    text = {i: t for i, t, _ in rows}
    assert all(r["value"] in text[r["doc_id"]].split()[r["word_no"]] for r in scored)
    assert scan_secrets(described.limit(0), model).collect() == []
    # Nothing to learn from: a corpus without known secrets, and an empty one.
    for findings in (described.withColumn("label", F.lit(0.0)), described.limit(0).withColumn("label", F.lit(1.0))):
        assert {(r["score"], r["is_secret"]) for r in scan_secrets(described, fit_filter(findings)).collect()} == {(0.0, False)}


def test_every_value_in_a_word_is_a_candidate(spark):
    # These credentials are made up for the test.
    one, two = "q7Zt0pLm3xVb9KdR5sWn", "0f1e2d3c4b5a69788796"
    texts = [
        f"set aws_secret_access_key={one} now",
        f"AWS_SECRET_ACCESS_KEY={one}",
        f'{{"password":"{one}","token":"{two}","again":"{two}"}}',
    ]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = [(r["doc_id"], r["word_no"], r["value"], r["prefix"]) for r in find_candidates(docs).collect()]
    assert sorted(found) == sorted(
        [
            (0, 1, one, "aws_secret_access_key="),
            (1, 0, "AWS_SECRET_ACCESS_KEY", ""),
            (1, 0, one, "aws_secret_access_key="),
            (2, 0, one, '{"password":"'),
            (2, 0, two, '","token":"'),
            (2, 0, two, '","again":"'),
        ]
    )
