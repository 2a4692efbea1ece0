"""SimHash groups against a plain comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from hirelens.llm.simhash import near_duplicates, neighbour_steps, spanning_links

SCHEMA = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text: str | None, words: int = 3) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [tokens[i : i + words] for i in range(max(len(tokens) - words + 1, 1))] if tokens else []
    hashes = [xxhash.xxh64(" ".join(run).encode(), seed=42).intdigest() for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(count: int, links) -> list[int]:
    root = list(range(count))

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(x) for x in range(count)]


def test_groups_match_all_pairs(spark):
    random.seed(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "One", "one", "Ünë  ÉA b", "ÜNë éa b"]
    for _ in range(30):
        base = random.choices(vocabulary, k=random.choice([4, 400, 6000]))
        for _ in range(random.choice([1, 3, 6])):
            copy = list(base)
            copy[random.randrange(len(copy))] = random.choice(vocabulary)
            texts.append(" ".join(copy))
    texts.append(" ".join(["again"] * 3000))
    ids = random.sample(range(10_000), len(texts))
    docs = spark.createDataFrame([(i, t, "extra") for i, t in zip(ids, texts)], SCHEMA)
    prints = [plain_fingerprint(t) for t in texts]
    close = [
        (i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3
    ]
    groups = roots(len(texts), close)
    smallest = {}
    for group, doc_id in zip(groups, ids):
        smallest[group] = min(doc_id, smallest.get(group, doc_id))
    expected = {(i, p, smallest[g]) for i, p, g in zip(ids, prints, groups)}
    got = near_duplicates(docs).collect()
    assert len(got) == len(texts)
    assert {(r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in got} == expected
    assert len(set(groups)) < len(texts) - 10


def test_empty_table_and_repeated_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    docs = spark.createDataFrame([(4, "a b c", ""), (4, "a b c", ""), (None, "a b c", "")], SCHEMA)
    assert sorted(r["component_id"] for r in near_duplicates(docs).collect()) == [4, 4, 4]


def test_tiles_that_are_skipped_hold_no_close_pair():
    steps = set(neighbour_steps(3))
    rng = np.random.default_rng(1)

    def cell(x: int) -> int:
        return sum((x >> 16 * i & 0xFFFF).bit_count() * 32**i for i in range(4))

    for _ in range(2000):
        a = int(rng.integers(0, 2**64, dtype=np.uint64))
        b = a
        for bit in rng.integers(0, 64, 3):
            b ^= 1 << int(bit)
        assert abs(cell(a) - cell(b)) in steps


def test_spanning_links_join_the_same_values():
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 40, 60), rng.integers(0, 40, 60)
    kept = list(zip(*spanning_links(a, b)))
    assert len(kept) < 40
    assert roots(40, kept) == roots(40, zip(a, b))
