"""Credentials left in text: find candidates, then remove false positives with a random forest."""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.common import broadcast_if_small, evaluated_once
from hirelens.plans.workspace import stored

# Every unbroken run of these characters in a word can be a candidate.
CANDIDATE = r"[A-Za-z0-9+/_\-]{16,}"
# Ordinary long words are no candidates: a secret has a digit or capitals in a row.
UNUSUAL = r"[0-9]|[A-Z]{2}"
DICTIONARY_PIECE = 3
NUMBERS = ["length", "digit_share", "transitions", "dictionary_coverage"]
WORDS = ["path", "prefix", "before", "before_that", "after"]


def find_candidates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", path_column: str = "source"
) -> DataFrame:
    """Every value that could be a credential, with where it stands.

    Returns ``doc_id``, ``word_no`` (from 0), ``value``, ``path`` and the
    neighbourhood: ``prefix`` (what stands before the value in its word),
    ``before``, ``before_that`` and ``after``. Missing neighbours, paths and
    texts count as empty. A word can hold several values, as in JSON without
    spaces; the prefix of a later one starts at the name it is given to.
    """
    words = F.split(F.col(text_column), r"\s+")

    def around(w: Column) -> Column:
        places = F.filter(
            F.sequence(F.lit(0), F.size(w) - 1),
            lambda i: (F.length(F.get(w, i)) >= 16) & F.get(w, i).rlike(CANDIDATE) & F.get(w, i).rlike(UNUSUAL),
        )
        near = lambda i: F.lower(F.coalesce(F.get(w, i), F.lit("")))
        return F.transform(
            places,
            lambda i: F.struct(
                i.alias("word_no"),
                F.get(w, i).alias("word"),
                near(i - 1).alias("before"),
                near(i - 2).alias("before_that"),
                near(i + 1).alias("after"),
            ),
        )

    def values(parts: Column) -> Column:
        def prefix(i: Column) -> Column:
            gap = F.get(parts["gaps"], i)
            # Without a letter in between, the run before is the value's name.
            name = F.when((i > 0) & ~gap.rlike(r"\p{L}"), F.get(parts["runs"], i - 1)).otherwise("")
            return F.lower(F.concat(name, gap))

        return F.transform(parts["runs"], lambda run, i: F.struct(run.alias("value"), prefix(i).alias("prefix")))

    runs = F.regexp_extract_all("word", F.lit(CANDIDATE), F.lit(0))
    parts = F.struct(runs.alias("runs"), F.split("word", CANDIDATE).alias("gaps"))
    return (
        docs.select(
            F.col(id_column).alias("doc_id"),
            F.coalesce(F.col(path_column).cast("string"), F.lit("")).alias("path"),
            F.inline(evaluated_once(words, around)),
        )
        .select("*", F.inline_outer(evaluated_once(parts, values)))
        .where(F.col("value").rlike(UNUSUAL))
        .select("doc_id", "word_no", "value", "path", "prefix", "before", "before_that", "after")
    )


def word_pieces(docs: DataFrame, text_column: str = "text", size: int = 2000) -> DataFrame:
    """The dictionary: the ``size`` most common runs of three letters in the texts' own words.

    Pieces are counted over distinct words, so that a word repeated very often
    counts once.
    """
    words = (
        docs.select(F.explode(F.array_distinct(F.split(F.lower(text_column), r"[^\p{L}]+"))).alias("word"))
        .where(F.length("word").between(DICTIONARY_PIECE, 15))
        .distinct()
    )
    return stored(
        words.select(F.explode(_pieces(F.col("word"))).alias("piece"))
        .groupBy("piece")
        .count()
        .orderBy(F.desc("count"), "piece")
        .limit(size)
        .select("piece"),
        "secret-dictionary",
    )


def _pieces(value: Column) -> Column:
    last = F.length(value) - DICTIONARY_PIECE + 1
    return F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(value, i, F.lit(DICTIONARY_PIECE)))


def describe(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``candidates`` with the numbers that the forest judges them by."""
    kinds = F.regexp_replace(
        F.regexp_replace(F.regexp_replace("value", "[a-z]", "a"), "[A-Z]", "b"), "[0-9]", "0"
    )
    runs = F.regexp_replace(kinds, r"(.)\1+", "$1")
    length = F.length("value")
    # Copies of a value are looked up once.
    coverage = stored(
        candidates.select("value")
        .distinct()
        .select("value", F.explode(_pieces(F.lower("value"))).alias("piece"))
        .join(broadcast_if_small(dictionary).withColumn("known", F.lit(1.0)), "piece", "left")
        .groupBy("value")
        .agg(F.avg(F.coalesce("known", F.lit(0.0))).alias("dictionary_coverage")),
        "secret-coverage",
    )
    return candidates.join(broadcast_if_small(coverage), "value").select(
        *[c for c in candidates.columns],
        length.cast("double").alias("length"),
        (F.length(F.regexp_replace("value", "[^0-9]", "")) / length).alias("digit_share"),
        ((F.length(runs) - 1) / (length - 1)).alias("transitions"),
        "dictionary_coverage",
    )


def fit_filter(findings: DataFrame, trees: int = 30, depth: int = 6, seed: int = 7) -> PipelineModel | None:
    """Train the forest on described candidates with a ``label`` (1.0 for a real secret).

    Without a single real secret there is nothing to learn, and no forest is returned.
    """
    if findings.where("label = 1").isEmpty():
        return None
    return Pipeline(
        stages=[
            FeatureHasher(inputCols=WORDS, outputCol="words", numFeatures=256),
            VectorAssembler(inputCols=[*NUMBERS, "words"], outputCol="features"),
            RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="0.3"),
        ]
    ).fit(findings)


def scan_secrets(described: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Every candidate with the forest's verdict.

    Returns ``doc_id``, ``word_no``, ``value``, ``score`` (the share of trees'
    votes for a secret) and ``is_secret``. Rows with false ``is_secret`` are the
    false positives that a pattern search alone would report. Without a ``model``
    every score is 0. Repeated rows are judged like any other, each on its own.
    """
    if model is None:
        return described.select(
            "doc_id", "word_no", "value", F.lit(0.0).alias("score"), F.lit(False).alias("is_secret")
        )
    score = vector_to_array("probability")[1]
    return model.transform(described).select(
        "doc_id", "word_no", "value", score.alias("score"), (score >= 0.5).alias("is_secret")
    )
