"""Boilerplate goes from unrelated documents; copies and clean text stay as they are."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from hirelens.llm.line_dedup import drop_recurring_lines, line_templates, tree_node

DOCS = "doc_id long, text string, dropped string, host string"


def made_up_documents():
    random.seed(8)
    vocabulary = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}extra" for i in range(600)]
    line = lambda n: " ".join(random.choices(vocabulary, k=n)).capitalize() + "."
    passage = " ".join(line(12) for _ in range(5))
    clean = ["\n".join(f"{line(9)} {line(20)}" for _ in range(4)) for _ in range(40)]
    pasted = [f"{line(9)} {passage} {line(10)}\nPosted on {random.randrange(10**6)} by the careers team.\n{line(15 + 9 * i)}" for i in range(12)]
    original = " ".join(line(12) for _ in range(15))
    copies = [original] * 9
    for _ in range(30):
        words = original.split(" ")
        words[random.randrange(len(words))] = random.choice(vocabulary)
        copies.append(" ".join(words))
    return passage, clean, pasted, copies


def test_only_recurring_lines_go(spark):
    passage, clean, pasted, copies = made_up_documents()
    texts = clean + pasted + copies + [None, "", "Yes. Yes. Yes.", "one " * 30_000]
    rows = [(i, t, "kept", "kept") for i, t in enumerate(texts)]
    result = drop_recurring_lines(spark.createDataFrame(rows, DOCS))
    assert result.columns == ["doc_id", "text", "dropped", "host"]
    after = {r["doc_id"]: r["text"] for r in result.collect()}
    assert len(after) == len(texts)
    for i, text in enumerate(texts):
        if text in pasted:
            assert not any(line in after[i] for line in passage.split(". ")) and "careers team" not in after[i]
            first, last = text.split(". ")[0], text.rsplit("\n", 1)[1]
            assert after[i].startswith(first) and after[i].endswith(last)
        else:
            assert after[i] == text


def test_passage_in_unrelated_documents_and_a_large_group_of_near_copies(spark):
    random.seed(9)
    vocabulary = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}extra" for i in range(600)]
    line = lambda n: " ".join(random.choices(vocabulary, k=n)) + "."
    passage, original = line(12), [line(12) for _ in range(12)]
    copies = []
    for _ in range(1000):
        words = "\n".join(original).split(" ")
        for _ in range(3):
            words[random.randrange(len(words))] = random.choice(vocabulary)
        copies.append(" ".join(words))
    others = ["\n".join(line(12) for _ in range(6)) for _ in range(6)]
    texts = copies + others
    rows = [(i, f"{passage}\n{t}", "", "") for i, t in enumerate(texts)]
    after = {r["doc_id"]: r["text"] for r in drop_recurring_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert after == dict(enumerate(texts))


def test_repeated_rows_null_ids_and_empty_table(spark):
    lines = [(None if i % 2 else 1, f"Here is a common closing line.\nOwnwords{chr(97 + i)} here", "", "") for i in range(8)]
    docs = spark.createDataFrame(lines + lines, DOCS)
    after = [r["text"] for r in drop_recurring_lines(docs).collect()]
    assert sorted(after) == sorted(2 * [t.split("\n")[1] for _, t, _, _ in lines])
    assert drop_recurring_lines(docs.limit(0)).collect() == []


def test_lines_with_a_varying_name_go(spark):
    # Made-up adverts; each has a name, a town and text of its own.
    random.seed(10)
    own = lambda: " ".join("".join(random.choices("abcdefghij", k=9)) for _ in range(14)).capitalize() + "."
    texts = [own() for _ in range(12)]
    adverts = [f"{text}\nThis advert was posted by {own()[:5]} for the careers team in {own()[:7]} today." for text in texts]
    # These share length and first words only.
    clean = [f"{own()}\nThis advert was {own()}" for _ in range(12)]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(adverts + clean)], DOCS)
    after = {r["doc_id"]: r["text"] for r in drop_recurring_lines(docs).collect()}
    assert after == dict(enumerate([f"{text}\n" for text in texts] + clean))


def test_templates_match_a_plain_version(spark):
    random.seed(11)
    lines = []
    for text in range(300):
        length = random.choice([5, 9, 12, 20])
        varying = random.sample(range(3, length), random.randint(0, length // 2))
        lines.append((text, [f"w{random.randint(0, 30)}" if i in varying else f"t{i}" for i in range(length)]))
    lines += lines[:50]
    texts_at = defaultdict(set)
    for text, tokens in lines:
        for place in enumerate(tokens):
            texts_at[len(tokens), *tokens[:3], *place].add(text)
    expected = defaultdict(set)
    for _, tokens in lines:
        kept = [t if len(texts_at[len(tokens), *tokens[:3], i, t]) >= 5 else None for i, t in enumerate(tokens)]
        if len(kept) - kept.count(None) >= max(len(kept) / 2, min(len(kept), 8)):
            expected[tuple(kept)].add(" ".join(tokens))
    frame = spark.createDataFrame(lines, "sketch long, tokens array<string>").withColumn("node", tree_node(F.col("tokens")))
    keyed = frame.withColumn("line_key", F.xxhash64("node", "tokens"))
    found = defaultdict(set)
    for row in keyed.join(line_templates(keyed, 5), "line_key").collect():
        found[row.template].add(" ".join(row.tokens))
    assert Counter(map(frozenset, found.values())) == Counter(map(frozenset, expected.values()))
    assert len(expected) > 5
