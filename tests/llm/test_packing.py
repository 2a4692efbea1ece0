"""Packed pieces cover every document once and keep conflicts apart."""

from __future__ import annotations

import random
from collections import defaultdict

from hirelens.llm.packing import best_fit, pack_documents

DOCS = "doc_id long, text string, source string, bin string, lot string"


def test_whole_documents_without_conflicts(spark):
    random.seed(9)
    texts = {i: random.choice("abc") * random.choice([1, 40, 90, 250]) for i in range(400)} | {400: None, 401: "", 402: "z" * 5000}
    source = {i: None if i % 50 == 0 else "hot" if i % 3 == 0 else f"s{i % 11}" for i in texts}
    rows = [(i, t, source[i], "", "") for i, t in texts.items()]
    pieces = pack_documents(spark.createDataFrame(rows, DOCS), capacity=100).collect()
    by_doc, by_bin = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append((p["start"], p["length"]))
        by_bin[p["lot"], p["bin"]].append(p)
    for i, text in texts.items():
        assert "".join((text or "")[s : s + n] for s, n in sorted(by_doc[i])) == (text or "")
        assert sum(n for _, n in by_doc[i]) == len(text or "") and by_doc[i]
    for held in by_bin.values():
        held.sort(key=lambda p: (p["offset"], p["length"]))
        upto = 0
        for p in held:
            assert p["offset"] == upto
            upto += p["length"]
        assert upto <= 100
        sources = [source[p["doc_id"]] for p in held]
        parts = [(texts[p["doc_id"]]) for p in held]
        assert len(set(sources)) == len(held) and len(set(parts)) == len(held)
    assert pack_documents(spark.createDataFrame([], DOCS)).collect() == []
    repeated = [(None, "a", "s", "", "")] * 3
    assert len(pack_documents(spark.createDataFrame(repeated, DOCS)).collect()) == 3


def test_takes_the_tightest_compatible_bin():
    random.seed(10)
    lengths = sorted((random.randrange(1, 60) for _ in range(300)), reverse=True)
    sources, clusters = [random.randrange(6) for _ in lengths], [random.choice([-1, -1, 0, 1]) for _ in lengths]
    bins = best_fit(lengths, sources, clusters, 100)
    held = defaultdict(list)
    for i, chosen in enumerate(bins):
        fits = {
            b: 100 - sum(lengths[j] for j in own)
            for b, own in held.items()
            if 100 - sum(lengths[j] for j in own) >= lengths[i]
            and all(sources[j] != sources[i] and (clusters[i] < 0 or clusters[j] != clusters[i]) for j in own)
        }
        assert fits[chosen] == min(fits.values()) if fits else chosen not in held
        held[chosen].append(i)
