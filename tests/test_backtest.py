"""The weekly back-test against a model fitted anew for every week."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from hirelens.ml.backtest import backtest_title_model
from hirelens.ml.classify import fit_classifier

SKILLS = {
    "nurse": ["care, first aid", "care, night shifts", "first aid, driving"],
    "clerk": ["filing, excel", "excel, typing, care", "typing"],
    "driver": ["driving, maps", "maps, typing", "driving"],
    "baker": ["bread", "bread, night shifts", "cakes, care"],
}
WEEKS = [date(2024, 1, 1), date(2024, 1, 8), date(2024, 1, 29), date(2024, 2, 5)]


def postings(spark):
    """Made-up postings: bakers first appear in the third week, the last week has only unknown jobs."""
    rows = []
    for week, names in zip(WEEKS, ["nurse nurse clerk driver", "clerk driver driver nurse", "baker nurse clerk", "pilot"]):
        for i, name in enumerate(names.split() * 3):
            rows.append((week, name, SKILLS.get(name, [""])[i % len(SKILLS.get(name, [""]))]))
    return rows, spark.createDataFrame(rows, "week_start date, job_name string, job_skills string")


@pytest.mark.parametrize("top_n", [2, 100])
def test_weeks_match_a_model_fitted_to_all_earlier_rows(spark, top_n):
    rows, frame = postings(spark)
    found = {row.week_start: row for row in backtest_title_model(frame, top_n).collect()}
    assert sorted(found) == WEEKS[1:]
    for week in WEEKS[1:]:
        earlier = Counter(name for day, name, _ in rows if day < week)
        names = sorted(earlier, key=lambda name: (-earlier[name], name))[:top_n]
        tested = [name for day, name, _ in rows if day == week]
        known = [name for name in tested if name in names]
        got = found[week]
        assert got.train_postings == sum(earlier[name] for name in names)
        assert (got.test_postings, got.known_postings) == (len(tested), len(known))
        if not known:
            assert got.accuracy is None and got.baseline_accuracy is None
            continue
        of_names = frame.where(F.col("job_name").isin(names))
        model = fit_classifier(of_names.where(F.col("week_start") < week), "job_skills", "job_name", "predicted")
        scored = model.score(of_names.where(F.col("week_start") == week)).collect()
        assert got.accuracy == pytest.approx(sum(r.predicted == r.job_name for r in scored) / len(known))
        assert got.baseline_accuracy == pytest.approx(known.count(names[0]) / len(known))


def test_a_single_week_or_none_gives_no_rows(spark):
    _, frame = postings(spark)
    assert backtest_title_model(frame.where(F.col("week_start") == WEEKS[0])).collect() == []
    assert backtest_title_model(frame.limit(0)).collect() == []
