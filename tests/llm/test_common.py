"""Samples keep their size however large the table is."""

from __future__ import annotations

from hirelens.llm.common import drawn


def test_less_than_a_millionth_can_be_drawn(spark):
    assert 5 <= drawn(spark.range(40_000_000), 20, "id").count() <= 45
    assert drawn(spark.range(10), 20, "id").count() == 10
