"""Exact and near duplicates and the source mix against brute force, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from autoledger.llm.common import connected_components, keep_rows, possible_members
from autoledger.llm.exact_dedup import exact_duplicates, fingerprints
from autoledger.llm.near_dedup import near_duplicates
from autoledger.llm.source_mix import expected_copies, mix_sources, mixed_documents, source_targets

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, None, s, None, "x") for i, t, s in rows], SCHEMA)


def _corpus(seed: int = 1, n: int = 120) -> list[tuple]:
    """Random word texts with exact copies and edited copies."""
    rnd = random.Random(seed)
    rows: list[tuple] = []
    for i in range(n):
        kind = rnd.random()
        if kind < 0.3 and rows:
            text = rnd.choice(rows)[1]
        elif kind < 0.7 and rows:
            words = (rnd.choice(rows)[1] or "").split(" ")
            for _ in range(rnd.randint(1, 4)):
                words[rnd.randrange(len(words))] = f"w{rnd.randrange(10**6)}"
            text = " ".join(words)
        else:
            text = " ".join(rnd.choice("abcdefgh") + str(rnd.randrange(400)) for _ in range(rnd.randint(1, 250)))
        rows.append((i, text, f"s{i % 3}"))
    return rows + [(900, None, None), (901, "", "s1"), (None, "no id", "s1"), (902, " \n\t", "s1"), (5, "repeated row", "s2"), (5, "repeated row", "s2"), (903, "ABC d", "s1"), (904, "abc D", "s1")]


@pytest.mark.parametrize("primes", [(2_147_483_647, 2_147_483_629), (3, 5)])
def test_exact_groups_equal_text_equality(spark, primes):
    # With the tiny primes many fingerprints collide, and the comparison of the texts must tell them apart.
    rows = _corpus()
    got = exact_duplicates(_docs(spark, rows), chunk_bytes=64, primes=primes).collect()
    assert len(got) == len(rows)
    groups: dict[str, list] = {}
    for i, text, _ in rows:
        groups.setdefault(hashlib.sha256((text or "").encode()).hexdigest(), []).append(i)
    for r in got:
        ids = groups[r.text_sha256]
        assert r.group_size == len(ids)
        assert r.keep_id == max((i for i in ids if i is not None), default=None)
    assert sum(r.kept for r in got) == len(groups)


def test_fingerprint_of_a_text_does_not_depend_on_its_chunks(spark):
    docs = _docs(spark, _corpus()[:40])
    whole = {(r.doc_id, r.h1, r.h2) for r in fingerprints(docs).collect()}
    assert whole == {(r.doc_id, r.h1, r.h2) for r in fingerprints(docs, chunk_bytes=7).collect()}


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_equal_brute_force(spark):
    rows = [r for r in _corpus(3, 200) if r[0] is not None and r[1] != "repeated row"]
    got = near_duplicates(_docs(spark, rows), percent=80).collect()
    sets = [(i, _shingles(t)) for i, t, _ in rows]
    component = {i: i for i, _ in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 80 * len(a | b) and component[i] > component[j]:
                    component[i], changed = component[j], True
    assert sorted((r.doc_id, r.component_id) for r in got) == sorted((i, component[i]) for i, _ in sets)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    sizes = {i: len(s) for i, s in sets}
    assert all(r.n_shingles == sizes[r.doc_id] for r in got)


def test_families_larger_than_a_block_lose_no_link(spark, monkeypatch):
    from autoledger.llm import near_dedup

    docs = _docs(spark, [r for r in _corpus(3, 120) if r[0] is not None])
    whole = sorted(near_duplicates(docs).collect())
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", 3)
    assert sorted(near_duplicates(docs).collect()) == whole


def test_empty_tables(spark):
    docs = _docs(spark, [])
    assert exact_duplicates(docs).count() == near_duplicates(docs).count() == mix_sources(docs).count() == 0


def test_components_and_membership(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (9, 8), (5, 5)], "a long, b long")
    assert sorted(map(tuple, connected_components(edges, "test").collect())) == [(1, 1), (2, 1), (3, 1), (4, 1), (8, 8), (9, 8)]
    numbers = spark.range(2000).select(F.xxhash64("id").alias("k"))
    some = numbers.limit(30)
    assert possible_members(numbers, F.col("k"), some).join(some, "k", "left_semi").count() == 30


def test_kept_rows_have_all_columns_once(spark):
    docs = _docs(spark, _corpus())
    chosen = exact_duplicates(docs).where("kept").select("doc_id", "text_hash")
    kept = keep_rows(docs, chosen)
    assert kept.columns == docs.columns
    assert kept.count() == len({t or "" for _, t, _ in _corpus()})


def test_targets_are_dealt_by_weight_up_to_twice_the_size():
    targets = source_targets({"a": 100, "b": 100, "c": 100, None: 0})
    assert targets == {"a": 200.0, "b": pytest.approx(250 / 3), "c": pytest.approx(500 / 3), None: 0.0}
    copies = expected_copies({1: 10, 5: 90}, 150.0)
    assert copies[1] < copies[5] <= 2 and 10 * copies[1] + 90 * copies[5] == pytest.approx(150)


def test_mix_reaches_its_targets_and_repeats(spark):
    docs = _docs(spark, _corpus(7, 300))
    got = mix_sources(docs).collect()
    assert sorted(got, key=str) == sorted(mix_sources(docs).collect(), key=str)
    assert all(r.copies <= 2 and r.taken == r.copies * r["size"] for r in got)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.02, abs=3)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)


def test_mix_passes_over_documents_that_do_not_fit(spark):
    rnd = random.Random(5)
    for seed in range(2):
        rows = [(i, "w " * rnd.randint(5, 60), f"s{i % 3}") for i in range(300)]
        rows += [(1000 + i, "w " * 1100, f"s{i}") for i in range(3)]  # a quarter of its source's words
        rows += [(2000 + i, "w " * 50, f"s{i % 3}") for i in range(9) for _ in range(2)]  # repeated rows
        docs = _docs(spark, rows)
        got = mix_sources(docs, seed=seed, share=1.1).collect()
        assert len(got) == len(rows)
        for source in ("s0", "s1", "s2"):
            own = [r for r in got if r.source == source]
            assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.005)
        copies = {r.doc_id: r.copies for r in got}
        mixed = [r.doc_id for r in mixed_documents(docs, seed=seed, share=1.1).select("doc_id").collect()]
        assert sorted(mixed) == sorted(i for i, _, _ in rows for _ in range(copies[i]))
