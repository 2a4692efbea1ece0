"""Proofs against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from hirelens.llm import manifest
from hirelens.llm.manifest import folded_root, merkle_proofs, row_digest, siblings_digest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The root, and the siblings of each leaf from the bottom up."""
    nodes, below = leaves, [[i] for i in range(len(leaves))]
    siblings = [[] for _ in leaves]
    while len(nodes) > 1:
        parents, merged = [], []
        for start in range(0, len(nodes), fanout):
            run = nodes[start : start + fanout]
            for i in range(len(run)):
                for leaf in below[start + i]:
                    siblings[leaf] += run[:i] + run[i + 1 :]
            parents.append(sha("".join(run)))
            merged.append([leaf for group in below[start : start + fanout] for leaf in group])
        nodes, below = parents, merged
    return nodes[0], siblings


@pytest.mark.parametrize("fanout, in_block, in_swap", [(2, 4, 4), (3, 3, 9), (2, 1024, 16)])
def test_matches_plain_tree(spark, monkeypatch, fanout, in_block, in_swap):
    monkeypatch.setattr(manifest, "MOST_LEAVES_PER_BLOCK", in_block)
    monkeypatch.setattr(manifest, "MOST_BLOCKS_PER_SWAP", in_swap)
    sizes = {None: 1, "": 2, "de": 149, "en": 17, "ß": 8}
    rows = [(lang, i if i else None, f"text {i}") for lang, size in sizes.items() for i in range(size)]
    rows += [("en", 3, "text 3"), ("en", 3, None), ("en", 3, "")]  # repeated rows and keys
    docs = spark.createDataFrame(rows, "lang string, doc_id long, text string").withColumn("tree", F.lit("extra"))
    found = merkle_proofs(docs, F.col("lang"), F.col("doc_id"), row_digest(F.col("doc_id"), F.col("text")), F.col("text"), fanout)
    found = found.select("*", folded_root(F.col("leaf"), F.col("path")).alias("folded"), siblings_digest(F.col("path")).alias("proof"))

    def leaf(doc_id, text):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)))

    expected, subroots, proofs = [], [], []
    for lang in sizes:
        own = sorted((-1 if i is None else i, leaf(i, text)) for of, i, text in rows if of == lang)
        subroot, siblings = plain_tree([digest for _, digest in own], fanout)
        subroots.append(subroot)
        proofs.append((lang, own, siblings))
    root, above = plain_tree(subroots, fanout)
    for (lang, own, siblings), subroot, upper in zip(proofs, subroots, above):
        expected += [
            (lang or "", None if i < 0 else i, digest, subroot, root, sha("".join(lower + upper)))
            for (i, digest), lower in zip(own, siblings)
        ]
    result = [(r["group"] or "", r["key"], r["leaf"], r["subroot"], r["root"], r["proof"]) for r in found.collect()]
    assert sorted(result, key=str) == sorted(expected, key=str)
    assert found.where("folded != root or beside != beside").isEmpty()
    changed = found.where("`group` = 'de'").select(folded_root(F.lit(sha("another row")), F.col("path")).alias("folded"), "root")
    assert changed.where("folded = root").isEmpty()
    assert merkle_proofs(docs.limit(0), F.col("lang"), F.col("doc_id"), F.col("text")).collect() == []
