"""Ranked search against scoring every document, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from autoledger.llm import lexical_search
from autoledger.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute(docs, items, k):
    vectors = [(i, Counter(_terms(t))) for i, t in docs]
    n_docs, total = sum(bool(v) for _, v in vectors), sum(v.total() for _, v in vectors)
    df = Counter(t for _, v in vectors for t in v)
    out = []
    for item, text in items:
        scored = []
        for i, v in vectors:
            m = 100 - 25 + (25 * v.total() * n_docs) // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((1000000000 * v[t]) // (1000 * v[t] + 12 * m))
                for t in _terms(text) if v[t]
            )
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        out += [(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("seed,leaf,block", [(1, 1, 250), (2, 4, 5), (3, 16, 250)])
def test_ranking_equals_brute_force(spark, monkeypatch, seed, leaf, block):
    monkeypatch.setattr(lexical_search, "LEAF", leaf)
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", block)  # small blocks take several passes
    rnd = random.Random(seed)

    def text(n):
        return rnd.choice([" ", "-", "\n"]).join(rnd.choice("abcdefghijklmnopqrstuvwxyzAÉé日") * min(3, 1 + int(rnd.expovariate(1))) for _ in range(n))

    docs = [(i, text(rnd.choice([0, 1, 5, 40, 300]))) for i in range(300)]
    docs += [(1000 + i, docs[7][1] + " a b c") for i in range(60)] + [(None, "a b c d"), (5, "repeated id a"), (7000, None), (7001, "?!"), (7002, "z" * 9000)]
    items = [(f"i{i}", text(rnd.choice([1, 4, 30]))) for i in range(20)] + [("none", None), ("twice", "a a a b"), ("unknown", "0123")]
    got = best_documents(spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(5), spark.createDataFrame(items, "item_id string, text string"), k=7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == _brute(docs, items, 7)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert best_documents(none, items).count() == 0
    assert best_documents(spark.createDataFrame([(1, "a")], "doc_id long, text string"), items.limit(0)).count() == 0
