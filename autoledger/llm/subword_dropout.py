"""SentencePiece encoding with seeded merge-dropout, and decoding.

A word starts as single characters; of all adjacent pairs that form a piece of the vocabulary, the one
with the best score is merged first (the leftmost of equals), until none is left. Under dropout each
candidate merge is skipped with a given probability, drawn anew for each occurrence of a word by a keyed
hash of the document, the word's place and the candidate's place and piece: the same seed always gives
the same pieces, another seed gives others.
Characters outside the vocabulary become byte pieces, so every text decodes to itself.

Words are merged side by side in numpy, one merge of every word at a time. A worker remembers the pieces
of the words that it has seen and the candidates that led to them. They hold for every occurrence that
skips none of these candidates; the others are merged on their own.

A null text counts as empty and has no pieces. With a dropout of 0 the pieces are those of the
``sentencepiece`` library, except that a literal U+2581, which marks spaces, is written as bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = "▁"
#: Characters encoded together; a longer text comes alone.
SLICE_CHARS = 500_000
#: Words whose pieces a worker remembers, with eight merge candidates each on average.
REMEMBERED = 300_000
_NONE = np.int32(1 << 30)  # the rank of a pair that is no piece


def _hash(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _skipped(keys: np.ndarray, candidates: np.ndarray, limit: np.uint64) -> np.ndarray:
    """Whether dropout skips each candidate merge in the occurrence with the key beside it."""
    return _hash(keys ^ candidates) >> np.uint64(32) < limit


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count, one range after the other."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


class _Memory:
    """Pieces and merge candidates of words merged without dropout, by the words' 64-bit keys in order."""

    def __init__(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.starts, self.counts, self.tried_starts, self.tried_counts = np.empty((4, 0), np.int64)
        self.pieces, self.tried = np.empty(0, np.int32), np.empty(0, np.uint64)

    def find(self, words: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.keys, words), len(self.keys) - 1)
        return np.where(self.keys[at] == words, at, -1)

    def add(self, words: np.ndarray, pieces: np.ndarray, counts: np.ndarray, tried: np.ndarray, tried_counts: np.ndarray) -> None:
        keys = np.concatenate([self.keys, words])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.starts = np.concatenate([self.starts, len(self.pieces) + np.cumsum(counts) - counts])[order]
        self.counts = np.concatenate([self.counts, counts])[order]
        self.tried_starts = np.concatenate([self.tried_starts, len(self.tried) + np.cumsum(tried_counts) - tried_counts])[order]
        self.tried_counts = np.concatenate([self.tried_counts, tried_counts])[order]
        self.pieces = np.concatenate([self.pieces, pieces])
        self.tried = np.concatenate([self.tried, tried])


class Encoder:
    """The merge table of a SentencePiece BPE model."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.size = model.get_piece_size()
        plain = [i for i in range(self.size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        ids = {model.id_to_piece(i): i for i in plain}
        if any(SPACE in p.lstrip(SPACE) for p in ids):
            raise ValueError("pieces that continue over a space are not supported")
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.bytes = [b""] * self.size
        for p, i in ids.items():
            self.bytes[i] = p.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([b])
        # Characters of the vocabulary; others are self.size, which merges with nothing.
        self.char_ids = np.full(0x110001, self.size, np.int32)
        for p, i in ids.items():
            if len(p) == 1:
                self.char_ids[ord(p)] = i
        order = sorted(ids.values(), key=lambda i: (-model.get_score(i), i))
        self.rank = np.full(self.size + 1, _NONE, np.int32)
        self.rank[order] = np.arange(len(order))
        pairs = {(ids[p[:k]], ids[p[k:]]): i for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids}
        self._hash_pairs(pairs)
        self.remembered = _Memory()

    def _hash_pairs(self, pairs: dict[tuple[int, int], int]) -> None:
        """An open hash table of the pairs, as arrays, with the probes that the longest chain needs."""
        bits = max(4, (4 * len(pairs)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, np.int64)
        self.values = np.full(1 << bits, -1, np.int32)
        self.probes = 1
        keys = np.array([a * (self.size + 1) + b for a, b in pairs], np.int64)
        for key, slot, value in zip(keys.tolist(), self._slots(keys).tolist(), pairs.values()):
            steps = 1
            while self.keys[slot] >= 0:
                slot, steps = (slot + 1) & self.mask, steps + 1
            self.keys[slot], self.values[slot], self.probes = key, value, max(self.probes, steps)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair forms, or -1."""
        keys = left.astype(np.int64) * (self.size + 1) + right
        slots = self._slots(keys)
        out = np.where(self.keys[slots] == keys, self.values[slots], -1)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] >= 0))
        for _ in range(self.probes - 1):
            if not len(open_):
                break
            slots[open_] = (slots[open_] + 1) & self.mask
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (found >= 0)]
        return out

    def encode(self, texts: list[str], keys: np.ndarray, dropout: float, seed: int) -> list[np.ndarray]:
        """The piece ids of each text. ``keys`` are 64-bit numbers that tell the texts apart."""
        lengths = np.array([len(t) + 1 for t in texts])
        # A space before each text, as the model expects it.
        chars = np.frombuffer(("".join(" " + t for t in texts)).encode("utf-32-le", "surrogatepass"), np.uint32)
        begins = np.concatenate([[0], np.cumsum(lengths)])
        # A word is a run of spaces with what follows up to the next space.
        space = chars == 32
        first = space.copy()
        first[1:] &= ~space[:-1]
        first[begins[:-1]] = True
        starts = np.flatnonzero(first)
        sizes = np.diff(np.append(starts, len(chars)))
        powers = np.multiply.accumulate(np.full(int(sizes.max()), 0x9E3779B97F4A7C15, np.uint64))
        inner = np.arange(len(chars)) - np.repeat(starts, sizes)
        words = np.add.reduceat((chars.astype(np.uint64) + np.uint64(1)) * powers[inner], starts)
        text = np.searchsorted(begins, starts, "right") - 1
        words, sample, inverse = np.unique(words, return_index=True, return_inverse=True)

        if len(self.remembered.keys) > REMEMBERED or len(self.remembered.tried) > 8 * REMEMBERED:
            self.remembered = _Memory()
        known = self.remembered
        slots = known.find(words)
        new = np.flatnonzero(slots < 0)
        if len(new):
            at, size = starts[sample[new]], sizes[sample[new]]
            tried: list[tuple[np.ndarray, np.ndarray]] = []
            pieces, count = self._segment(chars[_ranges(at, size)], np.cumsum(size) - size, size, None, np.uint64(0), tried)
            word, candidate = (np.concatenate(x) for x in zip(*tried))
            known.add(words[new], pieces, count, candidate[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(new)))
            slots = known.find(words)
        slots = slots[inverse]
        begin, count, pieces = known.starts[slots], known.counts[slots], known.pieces
        if dropout:
            place = (starts - begins[text]).astype(np.uint64)
            draw = _hash(keys[text] ^ _hash(place + np.uint64(seed) * np.uint64(0xA24BAED4963EE407)))
            limit = np.uint64(min(dropout, 1.0) * 2.0**32)
            tries = known.tried_counts[slots]
            skipped = _skipped(np.repeat(draw, tries), known.tried[_ranges(known.tried_starts[slots], tries)], limit)
            own = np.unique(np.repeat(np.arange(len(slots)), tries)[skipped])
            if len(own):
                size = sizes[own]
                other, count[own] = self._segment(chars[_ranges(starts[own], size)], np.cumsum(size) - size, size, draw[own], limit)
                begin[own] = len(pieces) + np.cumsum(count[own]) - count[own]
                pieces = np.concatenate([pieces, other])
        flat = pieces[_ranges(begin, count)]
        ends = np.concatenate([[0], np.cumsum(count)])
        return np.split(flat, ends[np.searchsorted(starts, begins[1:-1])])

    def _segment(self, chars, starts, sizes, keys, limit, tried=None) -> tuple[np.ndarray, np.ndarray]:
        """(piece ids of all words one after the other, number of pieces of each word).

        ``tried`` is a list that receives the candidates: arrays of word numbers and of candidates.
        """
        if tried is not None:
            tried.append((np.empty(0, np.int64), np.empty(0, np.uint64)))
        symbols = self.char_ids[np.where(chars == 32, ord(SPACE), chars)]
        symbols[chars == ord(SPACE)] = self.size
        alive = np.ones(len(chars), bool)
        bound = 1
        for width in (3, 5, 8, 12, 16, 24, 32, 64, 128, 1 << 40):
            group = np.flatnonzero((sizes > bound) & (sizes <= width))
            bound = width
            step = max(1, 300_000 // int(sizes[group].max(initial=1)))
            for at in range(0, len(group), step):
                part = group[at : at + step]
                self._merge(symbols, alive, starts[part], sizes[part], keys[part] if limit else part, limit, tried)
        unknown = np.flatnonzero(alive & (symbols == self.size))
        ids, at = symbols[alive], np.flatnonzero(alive)
        if len(unknown):
            raw = [chr(c).encode("utf-8", "surrogatepass") for c in chars[unknown].tolist()]
            where = np.searchsorted(at, unknown)
            repeat = np.ones(len(ids), np.int64)
            repeat[where] = [len(b) for b in raw]
            to = np.cumsum(repeat) - repeat
            ids, at = np.repeat(ids, repeat), np.repeat(at, repeat)
            spots = np.concatenate([np.arange(to[w], to[w] + repeat[w]) for w in where])
            ids[spots] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        return ids, np.diff(np.append(np.searchsorted(at, starts), len(ids)))

    def _merge(self, symbols, alive, starts, sizes, keys, limit, tried) -> None:
        """Merge the words at ``starts`` in place: a merged symbol stands at its first character."""
        n, width = len(starts), int(sizes.max())
        columns = np.arange(width)
        inside = columns < sizes[:, None]
        sym = np.where(inside, symbols[np.minimum(starts[:, None] + columns, len(symbols) - 1)], self.size).ravel()
        after = np.tile(columns + 1, (n, 1)).ravel()
        before = np.tile(columns - 1, (n, 1)).ravel()
        row0 = np.arange(n) * width
        piece = np.full(n * width, -1, np.int32)
        rank = np.full(n * width, _NONE, np.int32)

        def consider(word: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
            """Put the pair of symbols at columns left and right of each word on the agenda."""
            at = row0[word] + left
            new = self.merged(sym[at], sym[row0[word] + right])
            if limit or tried is not None:
                real = np.flatnonzero(new >= 0)
                span = (left[real] * 1_000_003 + after[row0[word[real]] + right[real]]).astype(np.uint64) << np.uint64(20)
                candidate = _hash(span + new[real].astype(np.uint64))
                if limit:
                    new[real[_skipped(keys[word[real]], candidate, limit)]] = -1
                else:
                    tried.append((keys[word[real]], candidate))
            piece[at] = new
            rank[at] = np.where(new >= 0, self.rank[new], _NONE)

        word, left = np.nonzero(inside[:, 1:])
        consider(word, left, left + 1)
        active = np.arange(n)
        gone = np.zeros(n * width, bool)
        ranks = rank.reshape(n, width)
        while len(active):
            best = ranks[active].argmin(axis=1)
            at = row0[active] + best
            open_ = rank[at] < _NONE
            active, best, at = active[open_], best[open_], at[open_]
            if not len(active):
                break
            right = after[at]
            sym[at] = piece[at]
            rank[at] = _NONE
            rank[row0[active] + right] = _NONE
            gone[row0[active] + right] = True
            follow = after[row0[active] + right]
            after[at] = follow
            more = follow < sizes[active]
            before[row0[active[more]] + follow[more]] = best[more]
            consider(active[more], best[more], follow[more])
            more = best > 0
            consider(active[more], before[at[more]], best[more])
        word, column = np.nonzero(inside)
        symbols[starts[word] + column] = sym[row0[word] + column]
        alive[starts[word] + column] = ~gone[row0[word] + column]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))[1:].decode("utf-8", "surrogatepass")


@cache
def encoder(model_file: str) -> Encoder:
    return Encoder(model_file)


def copy_key() -> Column:
    """A key for ``encode_documents`` that also tells rows apart that repeat id and text."""
    number = F.row_number().over(Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id"))
    return F.xxhash64("doc_id", number)


def encode_documents(
    docs: DataFrame, model_file: str | None = None, dropout: float = 0.1, seed: int = 1, key: Column | None = None
) -> DataFrame:
    """Columns: doc_id, ids (piece ids), n_ids, lossless (the ids decode to the text).

    Rows with the same ``key`` (a long; by default a hash of doc_id) and text get the same pieces.
    ``model_file`` must be readable on every executor; it defaults to the BPE model in TOKENIZER_DIR.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            own = encoder(path)
            for batch in batches:
                texts = [t or "" for t in batch.column("text").to_pylist()]
                keys = batch.column("key").to_numpy().view(np.uint64)
                start = 0
                while start < len(texts):
                    stop, size = start + 1, len(texts[start])
                    while stop < len(texts) and size + len(texts[stop]) <= SLICE_CHARS:
                        size += len(texts[stop])
                        stop += 1
                    part = texts[start:stop]
                    ids = [x if t else x[:0] for x, t in zip(own.encode(part, keys[start:stop], dropout, seed), part)]
                    sizes = np.array([len(x) for x in ids])
                    lists = pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(np.concatenate(ids), pa.int32())
                    )
                    lossless = [own.decode(x) == t for x, t in zip(ids, part)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id")[start:stop], lists, pa.array(sizes, pa.int64()), pa.array(lossless)],
                        ["doc_id", "ids", "n_ids", "lossless"],
                    )
                    start = stop
            own.remembered = _Memory()  # the worker may live on for other tasks

    rows_in = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", (F.xxhash64("doc_id") if key is None else key).alias("key"))
    return rows_in.mapInArrow(rows, "doc_id long, ids array<int>, n_ids long, lossless boolean")
