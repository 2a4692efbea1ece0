"""Text features for the title and skill models: tokens, terms, hashed counts, TF-IDF.

The stages are standard MLlib transformers so a fitted pipeline saves and
loads as one ``PipelineModel``. ``functions.text.tokenize`` gives the same
tokens as the ``Tokenizer`` stage for report columns and join-based models.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, StopWordsRemover, Tokenizer
from pyspark.ml.linalg import Vectors
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Hash widths: title clustering uses 1000 buckets, the classifiers 500.
CLUSTER_FEATURES = 1000
CLASSIFIER_FEATURES = 500


def tokenizer(input_col: str, output_col: str) -> Tokenizer:
    """MLlib's tokenizer: lower-case, split at white space, trailing empties dropped."""
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def stop_words_remover(input_col: str, output_col: str) -> StopWordsRemover:
    """Remove MLlib's standard English stop words, compared case-insensitively."""
    return StopWordsRemover(
        inputCol=input_col,
        outputCol=output_col,
        stopWords=StopWordsRemover.loadDefaultStopWords("english"),
        caseSensitive=False,
    )


def hashing(input_col: str, output_col: str, num_features: int) -> HashingTF:
    """Term counts in ``num_features`` MurmurHash3 (seed 42) buckets."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features)


def title_feature_pipeline(num_features: int = CLUSTER_FEATURES) -> Pipeline:
    """job_name -> words -> terms -> tf -> features (TF-IDF), for clustering."""
    return Pipeline(
        stages=[
            tokenizer("job_name", "words"),
            stop_words_remover("words", "terms"),
            hashing("terms", "tf", num_features),
            IDF(inputCol="tf", outputCol="features"),
        ]
    )


def title_terms(names: DataFrame) -> DataFrame:
    """Words and stop-word-free terms of each row's ``job_name``."""
    words = tokenizer("job_name", "words").transform(names)
    return stop_words_remover("words", "terms").transform(words)


def sparse_entries(df: DataFrame, vector_col: str, keys: list[str], index: str, value: str) -> DataFrame:
    """One row per non-zero entry of a vector column: keys, index and value."""
    entries = df.select(*keys, F.posexplode(vector_to_array(vector_col)).alias(index, value))
    return entries.where(F.col(value) != 0.0)


def title_term_buckets(
    distinct_names: DataFrame, num_features: int = CLUSTER_FEATURES, keep: list[str] | None = None
) -> DataFrame:
    """Hashed term counts of each distinct name: (job_name, bucket, term_count).

    ``keep`` carries further columns of ``distinct_names`` along.
    """
    terms = title_terms(distinct_names)
    tf = hashing("terms", "tf", num_features).transform(terms)
    return sparse_entries(tf, "tf", ["job_name", *(keep or [])], "bucket", "term_count")


def fit_title_features(name_counts: DataFrame, num_features: int = CLUSTER_FEATURES) -> PipelineModel:
    """Feature model for clustering: words, terms, hashed counts and TF-IDF.

    ``name_counts`` has each distinct ``job_name`` with its number of ``rows``.
    Document frequencies count every row, but they follow from these counts, so
    each name is hashed once, instead of running an IDF fit over every row. The IDF vector (one weight per bucket, bounded by
    ``num_features``) becomes an ``ElementwiseProduct`` stage, so the result
    is an ordinary ``PipelineModel`` that scores rows in a narrow map.
    """
    term_stages = [
        tokenizer("job_name", "words"),
        stop_words_remover("words", "terms"),
        hashing("terms", "tf", num_features),
    ]
    tf = PipelineModel(stages=term_stages).transform(name_counts)
    entries = sparse_entries(tf, "tf", ["rows"], "bucket", "term_count")
    doc_freq = {r["bucket"]: r["df"] for r in entries.groupBy("bucket").agg(F.sum("rows").alias("df")).collect()}
    documents = name_counts.agg(F.sum("rows").alias("n")).first()["n"] or 0
    idf = [math.log((documents + 1.0) / (doc_freq.get(b, 0) + 1.0)) for b in range(num_features)]
    weighting = ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="tf", outputCol="features")
    return PipelineModel(stages=[*term_stages, weighting])


def title_tfidf_weights(
    named_rows: DataFrame, num_features: int = CLUSTER_FEATURES
) -> DataFrame:
    """TF-IDF weight of each distinct name's non-empty buckets.

    Every named row is a document (repeats count). Rows are first counted per
    name (one shuffle, combined map-side), so the hashing runs once per
    distinct name; a bucket's document frequency is the sum of the row counts
    of the names that use it. weight = term_count * ln((N + 1) / (df + 1)).
    The per-bucket table has at most ``num_features`` rows, so it is broadcast.
    """
    from hirelens.operators.ranking import count_by

    counts = count_by(named_rows.select("job_name"), ["job_name"], "rows")
    tf = title_term_buckets(counts, num_features, keep=["rows"])
    documents = counts.agg(F.sum("rows").alias("n")).first()["n"] or 0
    idf = tf.groupBy("bucket").agg(
        F.log((F.lit(documents) + 1.0) / (F.sum("rows") + 1.0)).alias("idf")
    )
    return tf.join(F.broadcast(idf), "bucket").select(
        "job_name", "bucket", (F.col("term_count") * F.col("idf")).alias("weight")
    )
