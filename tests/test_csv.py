from __future__ import annotations

from hirelens.sources.csv import read_csv, write_csv
from hirelens.sources.ingest import read_postings_csv

# Made-up values: quotes, commas, line breaks, outer spaces, tabs, '' and null.
VALUES = [
    ("a", 'x "q", y'),
    ("", "multi\nline"),
    (None, "  pad\t"),
    ("b", ""),
    ("c", None),
    ("é ü", "NA"),
]


def test_round_trip_keeps_empty_and_null_apart(spark, scratch):
    df = spark.createDataFrame(VALUES, "job_name string, job_skills string")
    path = write_csv(df, f"{scratch}/out", header=True)
    back = read_csv(spark, path, header=True, keep_empty_strings=True)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(VALUES, key=repr)


def test_default_read_turns_empty_into_null(spark, scratch):
    df = spark.createDataFrame(VALUES, "job_name string, job_skills string")
    path = write_csv(df, f"{scratch}/out", header=True)
    back = read_csv(spark, path, header=True, infer_schema=True)
    assert back.schema.simpleString() == "struct<job_name:string,job_skills:string>"
    expected = [(a or None, b or None) for a, b in VALUES]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(expected, key=repr)


def test_postings_csv_binds_by_header(spark, scratch):
    path = f"{scratch}/p.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write('company,job_link,extra,job_title,first_seen,job_location,last_processed_time\n')
        f.write('"Acme, Inc",l1,e,"Data ""Lead""",,"",2024-01-12T10:00:00.5+00:00\n')
    row = read_postings_csv(spark, path).first().asDict()
    assert row["company"] == "Acme, Inc" and row["job_title"] == 'Data "Lead"'
    assert row["first_seen"] is None and row["job_location"] == "" and row["extra"] == "e"
    assert str(row["last_processed_time"]) == "2024-01-12 10:00:00.500000"


def test_postings_csv_requires_columns(spark, scratch):
    path = f"{scratch}/bad.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("job_link,job_title\nl1,t\n")
    try:
        read_postings_csv(spark, path)
    except ValueError as e:
        assert "company" in str(e)
    else:
        raise AssertionError("missing columns were accepted")


def test_carriage_returns_survive_in_the_first_row(spark, scratch):
    rows = [("a\r\nb", "c\r"), ("d", "e\nf"), ("\r", ""), ("g", "h")]
    path = write_csv(spark.createDataFrame(rows, "x string, y string").coalesce(1), f"{scratch}/out", header=False)
    back = read_csv(spark, path, header=False, schema="x string, y string", keep_empty_strings=True)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_one_large_file_is_read_by_several_tasks(spark, scratch):
    rows = [(f"link {i}", f'a, "b" {i}') for i in range(5000)]
    path = write_csv(spark.createDataFrame(rows, "job_link string, job_skills string"), f"{scratch}/out", single_file=True)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        split = read_csv(spark, path, multiline=False)
        assert split.rdd.getNumPartitions() > 3 and read_csv(spark, path).rdd.getNumPartitions() == 1
        assert sorted(map(tuple, split.collect())) == sorted(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
