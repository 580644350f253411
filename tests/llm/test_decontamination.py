"""Benchmark passages against a brute-force search, on texts made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from autoledger.llm import decontamination
from autoledger.llm.decontamination import longest_matches, test_overlap as overlap, without_test_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, found string, doc string"


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _corpus(seed):
    rnd = random.Random(seed)

    def text(n):
        return rnd.choice([" ", ", ", "\n"]).join(rnd.choice(["a", "b", "B", "é", "x9"]) for _ in range(n))

    items = [(i, text(rnd.choice([1, 3, 4, 5, 9, 30]))) for i in range(12)]
    docs = [(i, text(rnd.choice([0, 2, 5, 12, 60]))) for i in range(60)]
    for i in range(60, 90):  # documents that hold whole items, and copies of them
        docs.append((i, f"{text(7)} {rnd.choice(items)[1]} zz {text(3)}"))
        docs.append((i, docs[-1][1]))
    return docs + [(None, "a b a b a"), (200, None), (201, "..."), (202, "q" * 5000)], items + [(3, "x9 é x9 é"), (None, "a é b a"), (50, None), (51, "")]


def _brute(text, items, window):
    words, hit, names = _words(text), set(), set()
    for name, item in items:
        w = _words(item)
        n = min(window, len(w))
        for q in range(len(w) - n + 1 if w else 0):
            for p in range(len(words) - n + 1):
                if words[p : p + n] == w[q : q + n]:
                    hit.update(range(p, p + n))
                    names.add(name)
    return len(words), sorted(hit), sorted(str(n) for n in names if n is not None)


@pytest.mark.parametrize("seed,shard,block", [(1, 100, 10**6), (2, 10**6, 10**6), (3, 10**6, 100)])
def test_hits_equal_brute_force(spark, monkeypatch, seed, shard, block):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", shard)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)  # small blocks search in several passes
    docs, items = _corpus(seed)
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in docs], SCHEMA)
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = overlap(table, tests, window=4).select("doc.*", "found.n_words", "found.spans", "found.items").collect()
    assert len(got) == len(docs)
    for r in got:
        hit = [w for s in r.spans for w in range(s.start, s.end)]
        assert (r.n_words, hit, r["items"]) == _brute(r.text, items, 4)
    clean = without_test_text(table, tests, window=4)
    assert clean.columns == table.columns
    assert sorted(r.text or "" for r in clean.collect()) == sorted(t or "" for _, t in docs if not _brute(t, items, 4)[1])


def test_longest_matches_equal_brute_force(spark):
    docs, items = _corpus(4)
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in docs], SCHEMA)
    items = [(i, t) for i, t in dict(items).items()]
    got = {r.item_id: tuple(r)[1:] for r in longest_matches(table, spark.createDataFrame(items, "item_id long, text string")).collect()}
    want = {}
    for name, item in items:
        w = _words(item)
        found = [(0, 0, 0, 0)]
        for i, t in docs:
            d = _words(t)
            for q in range(len(w)):
                for p in range(len(d)):
                    n = 0
                    while q + n < len(w) and p + n < len(d) and w[q + n] == d[p + n]:
                        n += 1
                    if n and i is not None:
                        found.append((n, -q, -i, -p))
        n, q, i, p = max(found)
        if n and name is not None:
            want[str(name)] = (n, -q, -i, -p)
    assert got == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert overlap(none, items).count() == 0
    assert without_test_text(one, items).collect() == one.collect()
    assert longest_matches(one, items).count() == 0
