"""The stages over a small corpus. Its toxic words and benchmark items are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_classifiers import prose

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_drop_what_they_should(spark, scratch):
    random.seed(14)
    texts = [prose(random.randrange(30, 300)) for _ in range(400)]
    for i in range(0, 400, 8):
        texts[i] += " zogface"
    item = prose(15)
    texts += [texts[1]] * 3 + [f"{prose(40)} {item} {prose(30)}", None, ""]
    rows = [(i, t, "en", f"src{i % 5}", 0) for i, t in enumerate(texts)] + [(2, texts[2], "en", "src2", 0), (None, prose(50), None, None, None)]
    folder = f"{scratch}/tables"
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i % 8 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        if name != "best-fit packing":
            assert result.columns == docs.columns
        result.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = [r["doc_id"] for r in docs.collect()]
    clean = [i for i in range(1, 400) if i % 8]
    assert sorted(map(str, kept["toxicity"])) == sorted(map(str, clean + [2, 400, 401, 402, 403, 404, 405, None]))
    assert sorted(kept["line dedup"], key=str) == sorted(kept["toxicity"], key=str)
    assert sorted(kept["SimHash near-dedup"], key=str) == sorted(clean + [403, 404, None], key=str)
    assert sorted(kept["benchmark decontamination"], key=str) == sorted(clean + [404, None], key=str)
    assert set(kept["best-fit packing"]) == set(kept["benchmark decontamination"])


def test_quoting_documents_take_no_others_with_them(spark, scratch):
    random.seed(15)
    item, clean = prose(15), [prose(40) for _ in range(4)]
    quoting = f"{prose(20)} {item} {prose(20)}"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, quoting), (None, clean[0]), (None, clean[1]), (6, quoting), (6, clean[2]), (7, clean[3]), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.withColumns({"quoting_id": F.lit(1), "text_key": F.lit(2), "label": F.lit(3)})
    kept = corpus_pipeline.drop_contaminated(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {row for row in rows if row[1] != quoting}
