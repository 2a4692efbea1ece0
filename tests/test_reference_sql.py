"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from hirelens.plans import queries
from hirelens.plans.reference_sql import REFERENCE_SQL
from tests.compare import diff, duck_rows, duckdb_connection, spark_rows


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, data_root, folder_name, name):
    folder = f"{data_root}/{folder_name}"
    result = getattr(queries, name)(spark, folder)
    got = spark_rows(result)
    columns, expected = duck_rows(duckdb_connection(folder), REFERENCE_SQL[name])
    assert result.columns == columns
    assert got == expected, diff(got, expected)
