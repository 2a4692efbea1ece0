"""Multinomial naive Bayes models: job name from skills, and skills from job name.

Both are MLlib pipelines: tokenise, hash to 500 buckets, IDF fitted on the
training rows, index the class labels by training frequency (unseen labels
get one extra index), naive Bayes, and decode the predicted index with the
training labels. The fitted ``PipelineModel`` carries every stage, so it can
be saved and loaded to score new postings. Every distinct skills string is a
class of the skill model, so it learns from a bounded number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.ml.features import CLASSIFIER_FEATURES, hashing, tokenizer
from hirelens.operators.sampling import bernoulli_sample, train_test_split
from hirelens.operators.titles import keep_top_titles, named_rows
from hirelens.plans.workspace import stored


@dataclass
class FittedClassifier:
    model: PipelineModel
    labels: list[str]
    text_col: str
    label_col: str
    prediction_col: str

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the decoded prediction to every row (a narrow map)."""
        scored = self.model.transform(rows)
        return scored.select(*rows.columns, F.col(self.prediction_col))


def classifier_pipeline(
    text_col: str,
    label_col: str,
    num_features: int = CLASSIFIER_FEATURES,
    smoothing: float = 1.0,
) -> Pipeline:
    """Features from ``text_col`` and a naive Bayes model of ``label_col``."""
    return Pipeline(
        stages=[
            tokenizer(text_col, "__tokens"),
            hashing("__tokens", "__tf", num_features),
            IDF(inputCol="__tf", outputCol="__features"),
            StringIndexer(
                inputCol=label_col,
                outputCol="__label",
                stringOrderType="frequencyDesc",
                handleInvalid="keep",
            ),
            NaiveBayes(
                featuresCol="__features",
                labelCol="__label",
                predictionCol="__prediction",
                rawPredictionCol="__raw",
                probabilityCol="__probability",
                smoothing=smoothing,
                modelType="multinomial",
            ),
        ]
    )


def fit_classifier(
    train: DataFrame,
    text_col: str,
    label_col: str,
    prediction_col: str,
    num_features: int = CLASSIFIER_FEATURES,
    smoothing: float = 1.0,
    max_classes: int | None = None,
) -> FittedClassifier:
    """Fit the pipeline and append a decoder from class index to label text.

    MLlib keeps the label list and one row of ``num_features`` weights per
    class on the driver and in every scoring task. With ``max_classes`` the
    distinct labels are counted first (at most ``max_classes + 1`` of them)
    and the fit is refused beyond the bound, before anything is collected.
    """
    # The fit makes three passes (IDF, label index, class sums); keep the rows
    # between them instead of recomputing their lineage each time.
    rows = train.select(text_col, label_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if max_classes is not None:
            classes = rows.select(label_col).distinct().limit(max_classes + 1).count()
            if classes > max_classes:
                raise ValueError(f"more than max_classes={max_classes} distinct {label_col} values")
        fitted = classifier_pipeline(text_col, label_col, num_features, smoothing).fit(rows)
    finally:
        rows.unpersist()
    labels = list(fitted.stages[3].labels)
    decoder = IndexToString(inputCol="__prediction", outputCol=prediction_col, labels=labels)
    return FittedClassifier(
        PipelineModel(stages=[*fitted.stages, decoder]), labels, text_col, label_col, prediction_col
    )


def load_classifier(path: str, text_col: str, label_col: str, prediction_col: str) -> FittedClassifier:
    model = PipelineModel.load(path)
    return FittedClassifier(model, list(model.stages[-1].getLabels()), text_col, label_col, prediction_col)


# ---------------------------------------------------------------- title model


@dataclass
class TitleModelRun:
    classifier: FittedClassifier
    train: DataFrame
    test: DataFrame
    predictions: DataFrame  # job_link, job_skills, job_name, predicted_job_name


def predict_title_from_skills(
    cleaned: DataFrame,
    top_n: int = 100,
    num_features: int = CLASSIFIER_FEATURES,
    train_fraction: float = 0.8,
    seed: int = 42,
    smoothing: float = 1.0,
) -> TitleModelRun:
    """Predict one of the ``top_n`` most common job names from the skills text.

    ``cleaned`` is the cleaned job-skills table carrying ``job_link``. The
    class set is chosen before splitting; the split is keyed on the link.
    """
    rows = keep_top_titles(cleaned, top_n).select("job_link", "job_skills", "job_name")
    # Stored, as fitting and scoring would each find the common names and their rows again.
    train, test = train_test_split(stored(rows, "title-model-rows"), train_fraction, seed)
    classifier = fit_classifier(
        train, "job_skills", "job_name", "predicted_job_name", num_features, smoothing,
        max_classes=top_n,
    )
    predictions = classifier.score(test)
    return TitleModelRun(classifier, train, test, predictions)


def title_confusion(predictions: DataFrame) -> DataFrame:
    """Rows per (job_name, predicted_job_name) pair that occurs."""
    return predictions.groupBy("job_name", "predicted_job_name").agg(F.count(F.lit(1)).alias("postings"))


def classification_metrics(predictions: DataFrame, label: str, predicted: str) -> DataFrame:
    """test_rows, accuracy and support-weighted F1, from the confusion counts.

    Everything is computed from the (label, prediction) counts, which are at
    most classes x classes rows, so the test rows are scanned once.
    """
    pairs = predictions.groupBy(label, predicted).agg(F.count(F.lit(1)).alias("n"))
    support = pairs.groupBy(label).agg(F.sum("n").alias("support"))
    predicted_n = pairs.groupBy(F.col(predicted).alias(label)).agg(F.sum("n").alias("predicted_n"))
    tp = pairs.where(F.col(label) == F.col(predicted)).select(label, F.col("n").alias("tp"))
    per_class = support.join(predicted_n, label, "left").join(tp, label, "left").fillna(0, ["predicted_n", "tp"])
    # Every figure is a sum over the true classes, so one aggregation gives all three.
    summary = per_class.agg(
        F.sum("support").alias("test_rows"),
        F.sum("tp").alias("correct"),
        F.sum(
            F.col("support")
            * F.coalesce(F.try_divide(2.0 * F.col("tp"), F.col("support") + F.col("predicted_n")), F.lit(0.0))
        ).alias("weighted_support_f1"),
    )
    return summary.select(
        F.coalesce(F.col("test_rows"), F.lit(0)).cast("bigint").alias("test_rows"),
        F.try_divide(F.col("correct"), F.col("test_rows")).cast("double").alias("accuracy"),
        F.try_divide(F.col("weighted_support_f1"), F.col("test_rows")).cast("double").alias("weighted_f1"),
    )


def rank_titles(run: TitleModelRun, k: int = 3) -> DataFrame:
    """Per test row, the ``k`` most probable job names with their probabilities.

    Probabilities are MLlib's softmax of the class scores. The labels are at
    most ``top_n`` strings (a bounded literal), paired with the probability
    vector inside the row and sorted there; no row leaves its task.
    """
    scored = run.classifier.model.transform(run.test)
    labels = run.classifier.labels
    # The indexer reserves one extra class for unseen labels; it never occurs in
    # training, so renormalise over the real classes only.
    probs = F.slice(vector_to_array("__probability"), 1, len(labels))
    total = F.aggregate(probs, F.lit(0.0), lambda acc, x: acc + x)
    pairs = F.arrays_zip(
        F.transform(probs, lambda x: x / total).alias("probability"), F.lit(labels).alias("job_name")
    )
    ordered = F.array_sort(
        pairs,
        lambda x, y: F.when(x["probability"] > y["probability"], F.lit(-1))
        .when(x["probability"] < y["probability"], F.lit(1))
        .when(x["job_name"] < y["job_name"], F.lit(-1))
        .when(x["job_name"] > y["job_name"], F.lit(1))
        .otherwise(F.lit(0)),
    )
    top = scored.select("job_link", F.posexplode(F.slice(ordered, 1, k)).alias("pos", "c"))
    return top.select(
        "job_link",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("c.job_name").alias("job_name"),
        F.col("c.probability").alias("probability"),
    )


# ---------------------------------------------------------------- skill model

# Each distinct skills string is a class, so the class count grows with the training
# rows. The model holds 500 weights per class on the driver and in every scoring
# task: 80 MB if each of this many rows has skills of its own.
MAX_SKILL_ROWS = 20_000


def bounded_rows(train: DataFrame, max_rows: int) -> DataFrame:
    """All rows up to about ``max_rows``; of a larger table that many, drawn by a 63-bit hash of the link."""
    share = max_rows / max(1, train.count())
    if share >= 1:
        return train
    return train.where(F.xxhash64(F.lit("train"), "job_link").bitwiseAND(2**63 - 1) < int(share * 2**63))


def fit_skill_model(
    train: DataFrame,
    num_features: int = CLASSIFIER_FEATURES,
    smoothing: float = 1.0,
    max_rows: int = MAX_SKILL_ROWS,
) -> FittedClassifier:
    """Naive Bayes from job name to skills string, learnt from at most about ``max_rows`` rows."""
    rows = bounded_rows(train, max_rows)
    return fit_classifier(rows, "job_name", "job_skills", "predicted_skills", num_features, smoothing)


@dataclass
class SkillModelRun:
    classifier: FittedClassifier
    train: DataFrame
    test: DataFrame
    predictions: DataFrame  # job_link, job_name, job_skills, predicted_skills


def skill_model_rows(cleaned: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Named rows of the cleaned job-skills table in the keyed sample."""
    return bernoulli_sample(named_rows(cleaned), fraction, seed).select("job_link", "job_name", "job_skills")


def score_by_distinct_text(classifier: FittedClassifier, rows: DataFrame) -> DataFrame:
    """Score each distinct feature text once and join the predictions back.

    The features depend only on the text, and naive Bayes scores every class
    for every scored row, so deduplicating first divides the dominant cost by
    the number of repeats of each text.
    """
    texts = rows.select(classifier.text_col).distinct()
    predicted = classifier.model.transform(texts).select(classifier.text_col, classifier.prediction_col)
    return rows.join(predicted, classifier.text_col, "left")


def predict_skills_from_title(
    cleaned: DataFrame,
    fraction: float = 0.1,
    num_features: int = CLASSIFIER_FEATURES,
    train_fraction: float = 0.8,
    seed: int = 42,
    smoothing: float = 1.0,
    max_rows: int = MAX_SKILL_ROWS,
) -> SkillModelRun:
    """Predict the whole skills string of a posting from its job name."""
    # The sample is stored, as every later step would draw it again from the whole table.
    rows = stored(skill_model_rows(cleaned, fraction, seed), "skill-model-rows")
    train, test = train_test_split(rows, train_fraction, seed)
    model = fit_skill_model(train, num_features, smoothing, max_rows)
    predictions = score_by_distinct_text(model, test).select(
        "job_link", "job_name", "job_skills", "predicted_skills"
    )
    return SkillModelRun(model, train, test, predictions)


def tune_skill_smoothing(
    train: DataFrame,
    grid: Sequence[float] = (1.0,),
    fit_fraction: float = 0.8,
    seed: int = 42,
    num_features: int = CLASSIFIER_FEATURES,
    max_rows: int = MAX_SKILL_ROWS,
) -> tuple[DataFrame, FittedClassifier]:
    """Choose the smoothing by hold-out accuracy, then refit on all of ``train``.

    The hold-out split is keyed on the link with its own purpose, so it is
    independent of the train/test split. Returns the per-value report and the
    model refitted with the chosen value.
    """
    fit_rows, validation = train_test_split(train, fit_fraction, seed, purpose="tune")
    validation = validation.persist(StorageLevel.MEMORY_AND_DISK)
    results = []
    for value in grid:
        model = fit_skill_model(fit_rows, num_features, value, max_rows)
        scored = score_by_distinct_text(model, validation)
        stats = scored.agg(
            F.count(F.lit(1)).alias("n"),
            F.avg((F.col("predicted_skills") == F.col("job_skills")).cast("double")).alias("acc"),
        ).first()
        results.append((float(value), int(stats["n"]), stats["acc"]))
    validation.unpersist()
    best = min(results, key=lambda r: (-(r[2] if r[2] is not None else -1.0), r[0]))
    report = train.sparkSession.createDataFrame(
        [(s, n, a, s == best[0]) for s, n, a in results],
        "smoothing double, validation_rows bigint, validation_accuracy double, chosen boolean",
    )
    refit = fit_skill_model(train, num_features, best[0], max_rows)
    return report, refit
