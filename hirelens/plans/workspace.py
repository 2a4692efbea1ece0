"""Where jobs write their tables when the caller gives no explicit path.

Outputs go under the shared folder the cluster names in
``spark.checkpoint.dir`` (the same folder ``DataFrame.checkpoint`` uses), in a
fresh sub-folder per run, so concurrent or repeated runs never overwrite or
delete each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder path for one run of ``job``."""
    return f"{shared_root(spark)}/hirelens/{job}/{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, job: str) -> str:
    """Where the runs of ``job`` are kept and its current one is found (see ``versions``)."""
    return f"{shared_root(spark)}/hirelens/output/{job}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This cuts the lineage: a lost executor costs a re-read, not a re-run of all
    earlier steps, and the table's size is known to later joins.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
