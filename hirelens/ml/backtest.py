"""Would the title model have named the jobs of each new week, learnt from the weeks before?"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.ml.features import CLASSIFIER_FEATURES, hashing, tokenizer
from hirelens.operators.ranking import count_by, top_k_per_group
from hirelens.plans.workspace import stored

RESULT = """week_start date, train_postings bigint, test_postings bigint, known_postings bigint,
accuracy double, baseline_accuracy double"""


@dataclass
class WeekModel:
    """Naive Bayes over term counts: class scores are ``counts @ weights + priors``."""

    names: list[str]
    weights: np.ndarray
    priors: np.ndarray

    def predict(self, term_counts: np.ndarray) -> list[str]:
        return [self.names[best] for best in (term_counts @ self.weights + self.priors).argmax(axis=1)]


def names_to_fit(counts: DataFrame, weeks: list[date], top_n: int) -> DataFrame:
    """For each week, the ``top_n`` most frequent job names of all earlier weeks, with their postings."""
    later = F.filter(F.array(*map(F.lit, weeks)), lambda week: week > F.col("week_start"))
    earlier = counts.select(F.explode(later).alias("week_start"), "job_name", "postings")
    totals = earlier.groupBy("week_start", "job_name").agg(F.sum("postings").alias("fitted"))
    return top_k_per_group(totals, ["week_start"], "fitted", ["job_name"], top_n)


def weekly_models(
    terms: DataFrame, fitted: DataFrame, weeks: list[date], num_features: int, smoothing: float
) -> dict[date, WeekModel]:
    """One model per week with earlier postings.

    What naive Bayes learns from postings are sums, so each week is summed up once and
    the sums are added up from week to week; no posting is read again for a later model.
    """
    classes: dict[date, list] = {}
    for row in fitted.orderBy("week_start", "rank").collect():
        classes.setdefault(row.week_start, []).append(row)
    summary = Summarizer.metrics("sum", "numNonZeros").summary(F.col("terms")).alias("summary")
    sums = stored(
        terms.join(F.broadcast(fitted.select("job_name").distinct()), "job_name", "left_semi")
        .groupBy("week_start", "job_name")
        .agg(summary)
        .select("week_start", "job_name", vector_to_array("summary.sum").alias("term_counts"),
                vector_to_array("summary.numNonZeros").alias("postings_with_term")),
        "backtest-sums",
    )
    so_far: dict[str, np.ndarray] = {}
    models = {}
    for week in weeks:
        if week in classes:
            names = [row.job_name for row in classes[week]]
            postings = np.array([row.fitted for row in classes[week]], float)
            term_counts, with_term = np.stack([so_far[name] for name in names], axis=1)
            rarity = np.log((postings.sum() + 1) / (with_term.sum(axis=0) + 1))
            weighted = term_counts * rarity
            likelihood = np.log(weighted + smoothing) - np.log(
                weighted.sum(axis=1, keepdims=True) + smoothing * num_features
            )
            models[week] = WeekModel(names, (likelihood * rarity).T, np.log(postings + smoothing))
        for row in sums.where(F.col("week_start") == week).collect():
            so_far[row.job_name] = so_far.get(row.job_name, 0) + np.array([row.term_counts, row.postings_with_term])
    return models


def backtest_title_model(
    postings: DataFrame, top_n: int = 100, num_features: int = CLASSIFIER_FEATURES, smoothing: float = 1.0
) -> DataFrame:
    """Per week with earlier postings, how well a title model learnt from these names the week's jobs.

    ``postings`` has ``week_start``, ``job_name`` and ``job_skills``, none of them null. The
    model is that of ``classify.predict_title_from_skills``, with the ``top_n`` most frequent
    job names before the week as classes. Postings of other names can't be predicted and only
    count as ``test_postings``. ``baseline_accuracy`` is what always naming the most frequent
    job would reach. Both accuracies are null in a week without known names.

    Postings are read twice, to learn and to predict, however many weeks there are. The
    models take 400 KB a week, on the driver and in every scoring task.
    """
    spark = postings.sparkSession
    rows = stored(postings.select("week_start", "job_name", "job_skills"), "backtest-postings")
    counts = stored(count_by(rows, ["week_start", "job_name"], "postings"), "backtest-counts")
    weeks = [row.week_start for row in counts.select("week_start").distinct().orderBy("week_start").collect()]
    if len(weeks) < 2:
        return spark.createDataFrame([], RESULT)
    fitted = stored(names_to_fit(counts, weeks, top_n), "backtest-names")
    terms = hashing("tokens", "terms", num_features).transform(tokenizer("job_skills", "tokens").transform(rows))
    models = spark.sparkContext.broadcast(weekly_models(terms, fitted, weeks, num_features, smoothing))

    @F.pandas_udf("string")
    def predicted(week: pd.Series, term_counts: pd.Series) -> pd.Series:
        found = pd.Series(index=week.index, dtype=object)
        for one_week, of_week in term_counts.groupby(week):
            found[of_week.index] = models.value[one_week].predict(np.stack(of_week.to_list()))
        return found

    known = terms.join(F.broadcast(fitted.select("week_start", "job_name")), ["week_start", "job_name"], "left_semi")
    right = (
        known.select("week_start", "job_name", predicted("week_start", vector_to_array("terms")).alias("predicted"))
        .groupBy("week_start")
        .agg(F.count_if(F.col("predicted") == F.col("job_name")).alias("right"))
    )
    trained = fitted.groupBy("week_start").agg(F.sum("fitted").alias("train_postings"))
    tested = (
        counts.join(F.broadcast(fitted.select("week_start", "job_name", "rank")), ["week_start", "job_name"], "left")
        .groupBy("week_start")
        .agg(
            F.sum("postings").alias("test_postings"),
            F.sum(F.when(F.col("rank").isNotNull(), F.col("postings")).otherwise(0)).alias("known_postings"),
            F.sum(F.when(F.col("rank") == 1, F.col("postings")).otherwise(0)).alias("most_frequent"),
        )
    )
    return (
        trained.join(tested, "week_start")
        .join(right, "week_start", "left")
        .select(
            "week_start",
            "train_postings",
            "test_postings",
            "known_postings",
            F.try_divide("right", "known_postings").alias("accuracy"),
            F.try_divide("most_frequent", "known_postings").alias("baseline_accuracy"),
        )
    )
