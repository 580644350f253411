"""The alignment of two tokenizers against a plain version that encodes whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from autoledger.llm import token_alignment
from autoledger.llm.token_alignment import PerfectHash, align_tokens, tokenizers

PIECES = [
    "the", "cat", " ", " ", "  ", "\n", " \n ", "\t", "é", "日本語", "’s", "'s", "123", "...", "x" * 40, " ", "　", "\x00",
    "\x1c", "́", "<s>", "<|endoftext|>", "<0x41>", "A", "-", "​", "\U0001f642", "\u0085",
]


def _files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _texts(seed, n=250):
    rnd = random.Random(seed)
    return ["".join(rnd.choice(PIECES) for _ in range(rnd.randint(1, 25))) for _ in range(n)]


def _plain(texts):
    """(A ids, B ids, groups, links) of each text, or None, encoding each text as a whole."""
    a_file, b_file = _files()
    own, whole_a, whole_b = tokenizers(a_file, b_file), Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
    whole_a.encode_special_tokens = True
    a_bytes = [own.a.decode_single_token_bytes(i) for i in range(own.a.max_token_value + 1)]
    for text in texts:
        if not text:
            yield None
            continue
        a = whole_a.encode(" " + text, add_special_tokens=False).ids
        b = whole_b.encode(text)
        ends = []
        for ids, table in ((a, a_bytes), (b, own.b_bytes)):
            at, spans = 0, []
            for i in ids:
                spans.append((at, at + len(table[i]), i))
                at += len(table[i])
            ends.append(spans)
        if any(b"".join(t[i] for i in ids) != (" " + text).encode() for ids, t in ((a, a_bytes), (b, own.b_bytes))):
            yield None
            continue
        links = [(x, y) for s, e, x in ends[0] for f, g, y in ends[1] if s < g and f < e]
        common = sorted({e for _, e, _ in ends[0]} & {e for _, e, _ in ends[1]})
        groups = []
        for low, high in zip([0, *common], common):
            groups.append("|".join(",".join(str(i) for s, e, i in side if low < e <= high) for side in ends))
        yield a, b, groups, links


def test_alignment_equals_whole_texts_and_brute_force_counts(spark, monkeypatch):
    texts = [*_texts(1, 1500), None, "", " ", "a▁b", "the cat", "the cat", "x " * 3000]
    plain = list(_plain(texts))
    counts = Counter(p for row in plain if row for p in set(row[3]))
    most = Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, groups string")
    for block, size in ((10**6, 5000), (100, 10**6)):  # small slices, then several passes over small blocks
        monkeypatch.setattr(token_alignment, "SLICE_BYTES", size)
        monkeypatch.setattr(token_alignment, "BLOCK_PAIRS", block)
        got = {r.doc_id: r for r in align_tokens(table).select("doc.doc_id", "found.*").collect()}
        assert len(got) == len(texts)
        for i, row in enumerate(plain):
            a, b, groups, links = row or ([], [], [], [])
            best = sum(counts[p] == most[p[0]] for p in links)
            want = (i, len(a), len(b), len(groups), len(links), best, sum(counts[p] for p in links), ";".join(groups))
            assert tuple(got[i]) == want, texts[i]


def test_perfect_hash_numbers_all_keys_without_gaps():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 40, 50_000))
    assert sorted(PerfectHash(keys).find(keys)) == list(range(len(keys)))
    assert PerfectHash(keys[:0]).find(keys[:3]).tolist() == [-1, -1, -1]


def test_empty_table(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0
