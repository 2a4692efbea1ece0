from __future__ import annotations

from hirelens.sources.ingest import read_skills_csv_quoted


def test_missing_markers_read_as_null_quoted_or_not(spark, scratch):
    # Made-up extract with markers, a marker with outer space, doubled quotes and a line break.
    lines = ['"job_link","job_skills"', '"a",NA', '"b","NA"', '"c"," NA"', '"d","-1.#IND"', '"e",""', '"f","x ""y""\nz"', 'NA,"na"']
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(f"{scratch}/csv")
    got = {(r.job_link, r.job_skills) for r in read_skills_csv_quoted(spark, f"{scratch}/csv").collect()}
    assert got == {("a", None), ("b", None), ("c", " NA"), ("d", None), ("e", None), ("f", 'x "y"\nz'), (None, "na")}
