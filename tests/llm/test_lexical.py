"""Ranked search against scores of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from cabflow.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = "item_id bigint, text string, doc_id int, terms string"


def _terms(text: str | None) -> list[str]:
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def _expected(texts: list[tuple], items: list[tuple], wanted: int) -> list[tuple]:
    counts = [(i, Counter(_terms(t))) for i, t in texts if i is not None]
    number = sum(1 for _, c in counts if c)
    words = sum(c.total() for _, c in counts)
    frequency = Counter(term for _, c in counts for term in c)
    asked: dict = {}
    for item, text in items:
        asked.setdefault(item, set()).update(_terms(text))
    out = []
    for item, terms in asked.items():
        scores = []
        for doc, count in counts:
            m = 10 + 90 * count.total() * number // max(words, 1)
            score = sum(
                math.floor(1000 * math.log((2 * number + 2) / (2 * frequency[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * m))
                for t in terms if count[t]
            )
            if score:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:wanted], 1)]
    return sorted(out, key=str)


def _check(spark, docs, texts, items, wanted=10):
    queries = spark.createDataFrame([(i, t, 1, "x") for i, t in items], ITEMS)
    got = lexical.best_documents(docs, queries, wanted).collect()
    assert sorted(map(tuple, got), key=str) == _expected(texts, items, wanted)


def test_odd_documents_and_queries(spark, docs, texts):
    items = [(1, "Größe 東京 one TWO"), (2, None), (3, "... ---"), (4, texts[4]), (None, "three"), (5, "one"), (5, "one two"), (6, "absent"), (4, texts[4])]
    _check(spark, docs, list(texts.items()), items)


@pytest.mark.parametrize(("shard", "block"), [(100_000, 100_000), (150, 100_000), (700, 60)])
def test_best_of_many_documents(spark, monkeypatch, shard, block):
    """Common and rare terms, ties, repeated rows, one shard or many, one block of queries or several."""
    monkeypatch.setattr(lexical, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(lexical, "BLOCK_TERMS", block)
    monkeypatch.setattr(lexical, "STRETCH", 16)
    monkeypatch.setattr(lexical, "FIRST_STEP", 32)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    texts = [(rng.randrange(10**6), " ".join(rng.choices(words, weights, k=rng.choice([3, 20, 80])))) for _ in range(3000)]
    texts += texts[:50] + [(10**7 + i, texts[0][1]) for i in range(30)]
    items = [(i, " ".join(rng.choices(words, weights if i % 2 else None, k=12))) for i in range(25)] + [(99, texts[0][1])]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(3)
    _check(spark, docs, texts, items)


def test_nothing_to_search(spark, docs, no_docs):
    some, none = [(1, "one two")], spark.createDataFrame([], ITEMS)
    assert lexical.best_documents(no_docs, spark.createDataFrame([(*some[0], 1, "")], ITEMS)).count() == 0
    assert lexical.best_documents(docs, none).count() == 0
