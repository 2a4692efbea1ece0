"""Reproducible sampling and splitting keyed on a row key.

Spark's ``sample`` and ``randomSplit`` pick different rows when the input is
partitioned differently. Here a row's fate depends only on a hash of its key
(see ``unit_hash``), so the same rows are chosen on any cluster, all repeats
of a key fall together, and different purposes draw independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import unit_hash


def bernoulli_sample(
    df: DataFrame, fraction: float, seed: int = 42, key: str = "job_link", purpose: str = "sample"
) -> DataFrame:
    """Rows with a non-null key whose hash value is below ``fraction``."""
    return df.where(F.col(key).isNotNull() & (unit_hash(purpose, seed, F.col(key)) < F.lit(fraction)))


def with_split(
    df: DataFrame,
    train: float = 0.8,
    seed: int = 42,
    key: str = "job_link",
    purpose: str = "split",
    column: str = "split",
) -> DataFrame:
    """Label rows with a non-null key 'train' or 'test' (hash value >= ``train``)."""
    u = unit_hash(purpose, seed, F.col(key))
    return df.where(F.col(key).isNotNull()).withColumn(
        column, F.when(u >= F.lit(train), F.lit("test")).otherwise(F.lit("train"))
    )


def train_test_split(
    df: DataFrame, train: float = 0.8, seed: int = 42, key: str = "job_link", purpose: str = "split"
) -> tuple[DataFrame, DataFrame]:
    """Disjoint, exhaustive training and test parts of the rows with a non-null key."""
    u = unit_hash(purpose, seed, F.col(key))
    keyed = df.where(F.col(key).isNotNull())
    return keyed.where(u < F.lit(train)), keyed.where(u >= F.lit(train))
