from __future__ import annotations

from hirelens.__main__ import main, named_queries


def test_list_names_every_query(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out
    for name in named_queries():
        assert name in printed


def test_run_shows_and_writes(spark, sf0001, scratch, capsys):
    out = f"{scratch}/top"
    assert main(["run", "top_companies", sf0001, "--show", "3", "--out", out]) == 0
    assert "company" in capsys.readouterr().out
    assert spark.read.parquet(out).count() == 5
