"""Alignment of two tokenizers over a corpus: which tokens of one cover the same text as those of the other.

Tokenizer A is a byte-level BPE, B a SentencePiece BPE with byte fallback. Both encode a space and the text.
Where tokens of both end at the same byte, a group of corresponding tokens ends; two tokens are linked if
their bytes overlap. A pair's count is the number of documents that hold it linked, over the whole corpus.

Every text is encoded once; its ids are written to the shared folder and aligned in each pass, for many
documents at once. The counts are kept by minimal perfect hashing: the distinct pairs get a hash function
that numbers them without gaps, every task counts its documents into one dense vector by these numbers,
and the vectors are summed as a tree. A second pass aligns the documents again and looks the counts up,
checking each pair against the stored one. Pairs are handled in blocks of at most about ``BLOCK_PAIRS``,
all of one A id together, so the tables in memory stay bounded; more blocks mean more passes.

Null and empty texts have no tokens, and neither do texts that the tokens of B do not give back byte by
byte (such as one with U+2581, which B reads as a space). Rows count one by one, also if they repeat an id
or a text. Very long texts are aligned on their own.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple, Tuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autoledger.llm.common import written
from autoledger.llm.words import mixed

#: Pairs whose counts are in memory at once, and counts in one stored row of a vector.
BLOCK_PAIRS = 4_000_000
SEGMENT = 4096
#: Bytes of token ids aligned together, words whose pieces a worker remembers, and rows that it encodes at a time.
SLICE_BYTES = 250_000
REMEMBERED = 250_000
ENCODED_ROWS = 500

SPACE = "▁"
#: How tokenizer A cuts a text before it merges.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class PerfectHash:
    """Numbers n distinct keys from 0 to n - 1 with about four bits a key.

    Keys that fall on a bit of their own take it; the others go on to the next, smaller level.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        n = 0
        while len(keys):
            size = 64 * (len(keys) // 32 + 1)
            at = self._places(keys, len(self.levels), size)
            counts = np.bincount(at, minlength=size)
            bits = np.packbits(counts == 1, bitorder="little").view(np.uint64)
            taken = np.bitwise_count(bits).astype(np.int64)
            self.levels.append((bits, n + np.cumsum(taken) - taken))
            n += int(taken.sum())
            keys = keys[counts[at] != 1]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        with np.errstate(over="ignore"):
            return (mixed(keys.astype(np.uint64) + np.uint64(level + 1) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; a key outside the set gets -1 or the number of another."""
        out, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (bits, before) in enumerate(self.levels):
            at = self._places(keys[left], level, 64 * len(bits))
            word, bit = bits[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[hit]] = (before[at >> 6] + below)[hit]
            left = left[~hit]
        return out


class Tokenizers:
    """Both tokenizers, with the number of bytes of their tokens."""

    def __init__(self, a_file: str, b_file: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(a_file, encoding="utf-8") as f:
            a = json.load(f)
        model, special = a["model"], {t["content"] for t in a["added_tokens"]}
        ids = {t: i for t, i in model["vocab"].items() if t not in special}
        merges = [ids["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
        if merges != list(range(256, len(ids))) or a["pre_tokenizer"]["type"] != "ByteLevel" or a["normalizer"]:
            raise ValueError("tokenizer A must be a plain byte-level BPE whose ids follow its merges")
        # Byte-level vocabularies write bytes that are no visible Latin-1 character as U+0100 and up, in order.
        visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = [b for b in range(256) if b not in visible]
        byte = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
        ranks = {bytes(byte[c] for c in token): i for token, i in ids.items()}
        self.a = Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=b_file)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("pieces that continue over a space are not supported")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.a_length = np.zeros(len(ids), np.int64)
        self.a_length[list(ranks.values())] = [len(t) for t in ranks]
        self.b_length = np.array([len(t) for t in self.b_bytes])
        #: Ids are stored in two bytes where they fit.
        self.type = np.dtype(np.uint16 if max(len(self.a_length), len(self.b_length)) <= 1 << 16 else np.uint32)
        self.words = Words(self)

    def pieces(self, text: str) -> bytes | None:
        """The ids of B, or None if they do not give back a space and the text."""
        ids = self.b.encode(text)
        same = b"".join([self.b_bytes[i] for i in ids]) == b" " + text.encode()
        return array(self.type.char, ids).tobytes() if same else None

    def encode(self, text: str) -> tuple[bytes, bytes] | None:
        """The ids of A and B, or None."""
        if "  " in text or text[:1] == " " or text[-1:] == " ":
            b = self.pieces(text)
        else:  # no piece of B goes on over a space, so words are encoded one by one
            found = list(map(self.words.__getitem__, text.split(" ")))
            b = None if None in found else b"".join(found)
        return None if b is None else (self.a.encode_to_numpy(" " + text).astype(self.type).tobytes(), b)


class Words(dict):
    """The ids of the words that a worker remembers."""

    def __init__(self, own: Tokenizers) -> None:
        super().__init__()
        self.own = own

    def __missing__(self, word: str) -> bytes | None:
        ids = self.own.pieces(word)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) <= 64:
            self[word] = ids
        return ids


@cache
def tokenizers(a_file: str, b_file: str) -> Tokenizers:
    return Tokenizers(a_file, b_file)


def _encoded(load: Callable[[], Tokenizers]):
    """A column function: text -> the ids of A and B."""

    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = load()
        for batch in batches:
            for start in range(0, len(batch), ENCODED_ROWS):
                texts = batch[start : start + ENCODED_ROWS].to_pylist()
                rows = [(own.encode(t) if t else None) or (b"", b"") for t in texts]
                yield pa.StructArray.from_arrays([pa.array([r[k] for r in rows], pa.binary()) for k in (0, 1)], ["a", "b"])
        own.words.clear()  # the worker may live on for other tasks

    return F.arrow_udf(ids, "a binary, b binary")


class Slice(NamedTuple):
    """Some aligned documents. Links are in the order of the text; each has an A id and a B id."""

    a: np.ndarray
    b: np.ndarray
    tokens: np.ndarray  # 2 rows: the number of tokens of A and B of each document
    a_group: np.ndarray  # the group of each token
    b_group: np.ndarray
    groups: np.ndarray  # groups of each document
    link_a: np.ndarray
    link_b: np.ndarray
    links: np.ndarray  # links of each document


def _ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)), offsets


def slices(own: Tokenizers, a_column: pa.Array, b_column: pa.Array) -> Iterator[Slice]:
    """The documents of two columns of token ids, aligned in slices of bounded size."""
    (a_data, a_at), (b_data, b_at) = _ids(a_column), _ids(b_column)
    start, n = 0, len(a_column)
    while start < n:
        stop = max(start + 1, int(np.searchsorted(a_at, a_at[start] + SLICE_BYTES, "right")) - 1)
        a, b = (d[at[start] : at[stop]].view(own.type).astype(np.int64) for d, at in ((a_data, a_at), (b_data, b_at)))
        tokens = np.stack([np.diff(at[start : stop + 1]) // own.type.itemsize for at in (a_at, b_at)])
        a_ends, b_ends = np.cumsum(own.a_length[a]), np.cumsum(own.b_length[b])
        ends_here = np.zeros(int(a_ends[-1]) + 1 if len(a) else 0, np.uint8)
        ends_here[a_ends] = 1
        ends_here[b_ends] += 2
        # Between two neighbouring token ends, one token of A overlaps one of B.
        ends = ends_here[np.flatnonzero(ends_here)]
        of_a, of_b, common = (ends & 1).astype(bool), ends > 1, ends == 3
        a_seen, b_seen, common_seen = np.cumsum(of_a), np.cumsum(of_b), np.cumsum(common)
        group = common_seen - common
        last = np.cumsum(tokens[0])  # documents end at an end of both
        link_stop = np.concatenate([[0], np.flatnonzero(of_a) + 1])[last]
        group_stop = np.concatenate([[0], common_seen])[link_stop]
        yield Slice(
            a, b, tokens, group[of_a], group[of_b], np.diff(group_stop, prepend=0),
            a[a_seen - of_a], b[b_seen - of_b], np.diff(link_stop, prepend=0),
        )
        start = stop


def group_texts(part: Slice, tokens: pa.Array, size: int) -> pa.Array:
    """The groups of each document as ``a1,a2|b1;a3|b2,b3``.

    ``tokens`` has the numbers below ``size`` as text four times: with a comma, a bar, a semicolon and bare.
    """
    n_groups = int(part.groups.sum())
    b_before = np.concatenate([[0], np.cumsum(np.bincount(part.b_group, minlength=n_groups))])
    a_until = np.cumsum(np.bincount(part.a_group, minlength=n_groups))
    ids, group, side = (np.empty(len(part.a) + len(part.b), np.int64) for _ in range(3))
    for at, i, g, s in (
        (np.arange(len(part.a)) + b_before[part.a_group], part.a, part.a_group, 0),
        (np.arange(len(part.b)) + a_until[part.b_group], part.b, part.b_group, 1),
    ):
        ids[at], group[at], side[at] = i, g, s
    mark = np.full(len(ids), 2)
    mark[:-1][group[1:] == group[:-1]] = 0
    mark[:-1][(group[1:] == group[:-1]) & (side[1:] != side[:-1])] = 1
    stops = np.concatenate([[0], np.cumsum(part.tokens.sum(axis=0))])
    mark[stops[1:][np.diff(stops) > 0] - 1] = 3
    text = tokens.take(pa.array(ids + mark * size))
    _, offsets, data = text.buffers()
    return pa.StringArray.from_buffers(len(stops) - 1, pa.py_buffer(np.frombuffer(offsets, np.int32)[stops].tobytes()), data)


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _distinct_pairs(load: Callable[[], Tokenizers]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = load(), np.empty(0, np.int64)
        for batch in batches:
            for part in slices(own, *batch.columns):
                new = _sorted_distinct(part.link_a * len(own.b_length) + part.link_b)
                seen = _sorted_distinct(np.concatenate([seen, new]))
                if len(seen) > BLOCK_PAIRS:
                    yield pa.RecordBatch.from_arrays([pa.array(seen)], ["pair"])
                    seen = seen[:0]
        yield pa.RecordBatch.from_arrays([pa.array(seen)], ["pair"])

    return rows


_VECTOR = pa.schema([("segment", pa.int64()), ("task", pa.int64()), ("counts", pa.list_(pa.int64()))])
_VECTOR_DDL = "segment long, task long, counts array<long>"


class Block(NamedTuple):
    """Some of the distinct pairs, in the order of their numbers."""

    function: PerfectHash
    keys: np.ndarray

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """The number of each pair, or -1 for pairs outside the block."""
        at = self.function.find(pairs)
        return np.where((at >= 0) & (self.keys[at] == pairs), at, -1) if len(self.keys) else at


def _count_vectors(load: Callable[[], Tokenizers], block: Block):
    """Each task's number of documents with each pair of the block, as one dense vector."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        own, vector = load(), np.zeros(len(block.keys), np.int64)
        for batch in batches:
            for part in slices(own, *batch.columns):
                n = len(part.links)
                doc = np.repeat(np.arange(n), part.links)
                pairs = _sorted_distinct((part.link_a * len(own.b_length) + part.link_b) * n + doc) // n
                first = np.flatnonzero(np.diff(pairs, prepend=-1))
                at = block.find(pairs[first])
                vector[at[at >= 0]] += np.diff(np.append(first, len(pairs)))[at >= 0]
        task = TaskContext.get().partitionId()
        for k in range(0, len(vector), SEGMENT):
            counts = vector[k : k + SEGMENT]
            if counts.any():
                yield pa.RecordBatch.from_pydict({"segment": [k // SEGMENT], "task": [task], "counts": [counts]}, _VECTOR)

    return rows


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of neighbouring rows of one segment and task."""
    now, total = None, None
    for batch in batches:
        for segment, task, counts in zip(*(batch.column(c) for c in range(3))):
            key, counts = (segment.as_py(), task.as_py()), counts.values.to_numpy()
            if key == now:
                total = total + counts
                continue
            if now:
                yield pa.RecordBatch.from_pydict({"segment": [now[0]], "task": [now[1]], "counts": [total]}, _VECTOR)
            now, total = key, counts
    if now:
        yield pa.RecordBatch.from_pydict({"segment": [now[0]], "task": [now[1]], "counts": [total]}, _VECTOR)


def tree_sum(vectors: DataFrame) -> DataFrame:
    """One row per segment; every 64th part of the tasks is summed first, then the 64 sums."""
    for tasks in (64, 1):
        vectors = vectors.withColumn("task", F.col("task") % tasks).repartition("segment", "task")
        vectors = vectors.sortWithinPartitions("segment", "task").mapInArrow(_summed, _VECTOR_DDL)
    return vectors


_COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def _aligned(load: Callable[[], Tokenizers], block: Block, counts: np.ndarray, best: np.ndarray):
    """A column function: (a, b, n_best, count_sum) -> the alignment, with the block's links added to both sums."""

    def found(batches: Iterator[Tuple[pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        own = load()
        size = max(len(own.a_length), len(own.b_length))
        tokens = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(size)])
        for a, b, *before in batches:
            before, start = np.array([x.to_numpy(zero_copy_only=False) for x in before]), 0
            for part in slices(own, a, b):
                at = block.find(part.link_a * len(own.b_length) + part.link_b)
                stops = np.concatenate([[0], np.cumsum(part.links)])
                sums = np.stack([
                    np.diff(np.concatenate([[0], np.cumsum(np.where(at >= 0, of[at], 0) if len(of) else at)])[stops]) for of in (best, counts)
                ]) + before[:, start : start + len(part.links)]
                start += len(part.links)
                columns = [*part.tokens, part.groups, part.links, *sums]
                yield pa.StructArray.from_arrays([*map(pa.array, columns), group_texts(part, tokens, size)], [*_COLUMNS, "groups"])

    return F.arrow_udf(found, ", ".join(f"{c} long" for c in _COLUMNS) + ", groups string")


def align_tokens(docs: DataFrame, a_file: str | None = None, b_file: str | None = None) -> DataFrame:
    """Every row of ``docs`` but its text as the struct ``doc``, with its alignment as the struct ``found``.

    ``found`` has n_a and n_b (tokens), n_groups, n_links, n_best (links whose count is the highest of
    their A id), count_sum (over links) and ``groups``, the ids of each group as ``a1,a2|b1;a3|b2,b3``.
    The files must be readable on every executor; they default to those in TOKENIZER_DIR.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    paths = a_file or os.path.join(folder, "byte_bpe_50k.json"), b_file or os.path.join(folder, "piece_bpe_32k.model")

    def load() -> Tokenizers:
        return tokenizers(*paths)

    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("doc")
    rows = written(docs.select(doc, _encoded(load)("text").alias("ids")), "token-ids")
    ids = rows.select("ids.a", "ids.b")
    pairs = written(ids.mapInArrow(_distinct_pairs(load), "pair long").distinct(), "token-pairs")
    n_blocks = max(1, -(-pairs.count() // BLOCK_PAIRS))
    b_size = len(load().b_length)
    rows = rows.withColumn("found", F.expr("named_struct('n_best', 0L, 'count_sum', 0L)"))
    for k in range(n_blocks):
        # one block of the pairs is in memory at a time, at most about BLOCK_PAIRS numbers
        own = pairs.where(F.floor(F.col("pair") / b_size) % n_blocks == k).toArrow().column("pair").to_numpy()
        block = Block(PerfectHash(own), np.empty(len(own), np.int64))
        block.keys[block.function.find(own)] = own
        counts = np.zeros(len(own), np.int64)
        for r in tree_sum(ids.mapInArrow(_count_vectors(load, block), _VECTOR_DDL)).toArrow().to_batches():
            for segment, part in zip(r.column("segment").to_pylist(), r.column("counts")):
                counts[segment * SEGMENT :][: len(part)] = part.values.to_numpy()
        a = block.keys // b_size
        highest = np.zeros(int(a.max(initial=0)) + 1, np.int64)
        np.maximum.at(highest, a, counts)
        if k:
            rows = written(rows, "token-alignment")
        aligned = _aligned(load, block, counts, (counts == highest[a]).astype(np.int64))
        rows = rows.select("doc", "ids", aligned("ids.a", "ids.b", "found.n_best", "found.count_sum").alias("found"))
    return rows.select("doc", "found")
