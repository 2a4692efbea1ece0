"""Job output that is replaced as a whole: one folder per run, and a record of the current one.

A run writes its tables to a new folder and is announced only once they are
complete. Readers follow the newest announcement. So they always find one run's
whole output, a failed run changes nothing, and no earlier output is deleted.
Announcements are numbered, so no clock decides which is the newest.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

Result = TypeVar("Result")


def new_run(path: str) -> str:
    """The folder for a new run's tables below ``path``."""
    return f"{path.rstrip('/')}/run={uuid.uuid4().hex}"


def announce(spark: SparkSession, run: str) -> None:
    """Make a finished run the current one of its path.

    The record is one small file, which appears in full or not at all. Its number is
    one above that of the run announced before; of two runs announced at the same
    moment, the one with the greater name is the current one.
    """
    path, name = run.rsplit("/", 1)
    number, _ = _newest(spark, path)
    record = spark.range(1).select(F.lit(number + 1).cast("long").alias("number"), F.lit(name).alias("run"))
    record.write.mode("append").parquet(f"{path}/announced")


def _newest(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """Number and name of the run announced last; 0 and None before the first."""
    try:
        records = spark.read.schema("number long, run string").parquet(f"{path}/announced")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return 0, None
        raise
    newest = records.agg(F.max(F.struct("number", "run"))).first()[0]
    return (newest["number"] or 0, newest["run"]) if newest else (0, None)


def current_run(spark: SparkSession, path: str) -> str | None:
    """The folder of the run announced last, or None before the first."""
    path = path.rstrip("/")
    _, name = _newest(spark, path)
    return name and f"{path}/{name}"


def publish(spark: SparkSession, path: str, job: Callable[[str], Result]) -> Result:
    """Run ``job`` on the folder of a new run and announce the run if it succeeds."""
    run = new_run(path)
    result = job(run)
    announce(spark, run)
    return result
