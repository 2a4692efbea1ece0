"""Benchmark passages against a plain search for every window."""

from __future__ import annotations

import random
import re

import pytest

from hirelens.llm import common, decontaminate
from hirelens.llm.decontaminate import find_benchmark_passages

DOCS = "doc_id long, text string, items string, window string"


def words(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_search(text: str | None, items: list[tuple[int, str | None]]) -> tuple[int, int, list[str]]:
    own, hit, quoted = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        length = min(len(item), 10)
        for start in range(max(len(item) - 9, 1) if item else 0):
            for at in range(len(own) - length + 1):
                if own[at : at + length] == item[start : start + length]:
                    hit.update(range(at, at + length))
                    quoted.add(str(item_id))
    return len(own), len(hit), sorted(quoted)


@pytest.fixture(params=["broadcast", "shuffle"])
def join_kind(request, spark, monkeypatch):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    if request.param == "shuffle":
        monkeypatch.setattr(common, "MAX_BROADCAST_ROWS", -1)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield request.param
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_matches_plain_search(spark, join_kind, monkeypatch, capsys):
    exchanged = []

    def explained(df, name):
        if name == "benchmark-found":
            capsys.readouterr()
            df.explain("formatted")
            exchanged.extend(re.findall(r"\) Exchange\s+Input[^:]*: (.*)", capsys.readouterr().out))
        return stored(df, name)

    stored = decontaminate.stored
    monkeypatch.setattr(decontaminate, "stored", explained)
    random.seed(5)
    vocabulary = ["a", "b", "the", "Éa", "éa", "x1", "of"] + [f"w{i}" for i in range(30)]
    text = lambda n: " ".join(random.choices(vocabulary, k=n))
    items = [(i, text(random.choice([10, 11, 25]))) for i in range(12)]
    items += [(100, items[0][1]), (101, "W1, w2; W3"), (102, "w5 w6 w7 w8 w9 w10"), (103, None), (104, " !"), (105, "the the the")]
    docs = [None, "", "...", "the", "the the the the", "x" * 50_000, "w5 w6 w7 w8 w9"]
    for _ in range(60):
        passage = words(random.choice(items)[1])
        cut = random.randrange(max(1, len(passage) - 8))
        docs.append(f"{text(30)}-- {' '.join(passage[cut:]).upper()} {text(5)} {text(random.choice([0, 40]))}")
    docs.append(" ".join([items[1][1]] * 3))
    rows = [(i, d, "extra", "extra") for i, d in enumerate(docs)]
    found = find_benchmark_passages(
        spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found}
    assert len(found) == len(docs)
    assert got == {i: plain_search(d, items) for i, d in enumerate(docs)}
    assert sum(hit > 0 for _, hit, _ in got.values()) > 30
    # A shuffle carries the words around a position, never a document's whole word list.
    assert bool(exchanged) == (join_kind == "shuffle")
    assert not any("words#" in columns.replace("n_words#", "") for columns in exchanged)


def test_empty_tables_and_repeated_rows(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b", "", ""), (1, "a b", "", ""), (None, None, "", "")], DOCS)
    found = find_benchmark_passages(docs, items).collect()
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_hit"]) for r in found) == [("1", 2, 0), ("None", 0, 0)]
    assert find_benchmark_passages(docs.limit(0), items).collect() == []
