"""CSV and Parquet readers and writers with explicit, lossless options.

Spark's CSV defaults are not lossless: the writer trims values and escapes
quotes with a backslash, and the reader cannot parse doubled quotes or line
breaks inside quotes. These helpers pin RFC 4180 behaviour both ways.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelens.sources.tables import require_columns

# Written for a quoted empty string when reading back; mapped to '' afterwards,
# so that '' and null stay distinct through a CSV round trip.
_EMPTY_MARKER = "\u0000empty\u0000"

_RFC4180_WRITE = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_RFC4180_READ = {"quote": '"', "escape": '"', "lineSep": "\n"}


def write_csv(
    df: DataFrame, path: str, header: bool = True, single_file: bool = False, mode: str = "errorifexists"
) -> str:
    """Write ``df`` as an RFC 4180 CSV folder; nulls are empty, '' is written as "".

    The folder must not exist: output is never written over an existing path.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).options(**_RFC4180_WRITE).option("header", header).csv(path)
    return path


def read_csv(
    spark: SparkSession,
    path: str,
    header: bool = True,
    infer_schema: bool = False,
    schema: StructType | str | None = None,
    keep_empty_strings: bool = False,
    null_value: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read an RFC 4180 CSV folder or file.

    Quoted fields may hold line breaks, so each file is read by a single task. Where
    no field has one, turn ``multiline`` off and large files are split between tasks.

    By default an empty field, quoted or not, reads as null (Spark's usual
    behaviour). With ``keep_empty_strings`` a quoted "" reads as '' and only an
    unquoted empty field is null.
    """
    reader = spark.read.options(**_RFC4180_READ).option("header", header).option("multiLine", multiline)
    if infer_schema:
        reader = reader.option("inferSchema", True)
    if schema is not None:
        reader = reader.schema(schema)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if keep_empty_strings:
        reader = reader.option("emptyValue", _EMPTY_MARKER)
    df = reader.csv(path)
    if keep_empty_strings:
        df = df.select(
            *[
                F.when(F.col(f.name) == _EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
                if f.dataType.simpleString() == "string"
                else F.col(f.name)
                for f in df.schema.fields
            ]
        )
    return df


def read_csv_by_header(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    required: Sequence[str],
    table: str = "input",
    multiline: bool = True,
) -> DataFrame:
    """Read a header CSV binding columns by name, then apply declared types.

    Columns may come in any order; ``required`` must be present; declared
    columns are cast to their type; undeclared columns pass through as text. See
    ``read_csv`` for ``multiline``.
    """
    raw = read_csv(spark, path, header=True, keep_empty_strings=True, multiline=multiline)
    require_columns(raw, required, table)
    declared = [c for c in types if c in raw.columns]
    extra = [c for c in raw.columns if c not in types]
    return raw.select(
        *[F.col(c).cast(types[c]).alias(c) for c in declared], *[F.col(c) for c in extra]
    )


def write_parquet(
    df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()
) -> str:
    """Write a Parquet dataset, optionally partitioned for partition pruning.

    The folder must not exist: output is never written over an existing path.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
