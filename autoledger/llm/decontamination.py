"""Benchmark passages in training documents, found with suffix arrays over the documents.

Each task sorts the word suffixes of its documents into suffix arrays of bounded size, the shards. Every
suffix of the test items is looked up there by binary search: all places that share its first ``window``
words are hits, and going on for as long as any place agrees gives its longest verbatim match.

Words are runs of ASCII letters and digits and all characters beyond ASCII, with A-Z lower-cased. An item
of fewer words than a window is one window as a whole. Words that occur in no item are one letter of the
alphabet, which nothing matches, so that several words of a suffix fit into one number.

Null and empty texts have no words: such documents are clean, and such items match nothing. Items that
repeat an id count as one; an item without id marks words but is not listed. Very long documents are a
shard of their own. Test items are held in memory in blocks of ``BLOCK_BYTES``; more blocks mean more passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Tuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autoledger.llm.common import written
from autoledger.llm.words import PUNCTUATION, ranges, word_hashes

WINDOW = 10
#: Words of the documents in one suffix array, and bytes of test text searched in one pass.
SHARD_WORDS = 1_500_000
BLOCK_BYTES = 8_000_000

_SPAN = "array<struct<start:int,end:int>>"


def _packed(letters: np.ndarray, n: int, bits: int) -> np.ndarray:
    """The letters from each of the first n places on, as many as fit, in one number that sorts like them."""
    keys = letters[:n].astype(np.int64)
    for k in range(1, 63 // bits):
        keys = (keys << bits) | letters[k : k + n]
    return keys


@dataclass(frozen=True)
class TestItems:
    """The test items of one block: their words as letters of the alphabet that they form."""

    ids: list[str | None]
    alphabet: np.ndarray  # word hashes in order; letter 0 is any other word
    letters: np.ndarray
    item: np.ndarray  # of each suffix
    left: np.ndarray  # words from each suffix to the end of its item

    @classmethod
    def of(cls, rows: list[tuple[str | None, str | None]]) -> TestItems:
        hashes, offsets = word_hashes(pa.array([text for _, text in rows], pa.string()), PUNCTUATION)
        alphabet, letters = np.unique(hashes, return_inverse=True)
        item = np.repeat(np.arange(len(rows)), np.diff(offsets))
        return cls([i for i, _ in rows], alphabet, letters + 1, item, offsets[1:][item] - np.arange(len(item)))

    @property
    def bits(self) -> int:
        return max(1, len(self.alphabet).bit_length())

    def letters_of(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.alphabet):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.alphabet, hashes), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == hashes, at + 1, 0)


class SuffixArray:
    """The suffixes of a shard that begin with a known letter, in the order of their first ``depth`` letters."""

    def __init__(self, letters: np.ndarray, bits: int, depth: int) -> None:
        n = len(letters)
        self.bits, self.step = bits, 63 // bits
        padded = np.concatenate([letters, np.zeros(depth + 2 * self.step, letters.dtype)])
        self.keys = _packed(padded, n + depth + self.step, bits)
        starts = np.flatnonzero(letters)
        first = self.keys[starts]
        by_key = np.argsort(first)
        self.order, first = starts[by_key], first[by_key]
        # Suffixes that agree so far are sorted by the rank of what follows, twice as far each time.
        # Where an unknown word has come up, no test suffix gets any further and the order is free.
        unknown = np.where(letters == 0, np.arange(n), n)
        known = np.minimum.accumulate(unknown[::-1])[::-1] - np.arange(n)
        rank = np.zeros(len(padded), np.int64)
        new = np.ones(len(first), bool)
        new[1:] = first[1:] != first[:-1]
        rank[self.order] = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0)) + 1
        sorted_to = self.step
        open_ = np.flatnonzero(~new | ~np.append(new[1:], True))
        while sorted_to < depth:
            open_ = open_[known[self.order[open_]] >= sorted_to]
            if not len(open_):
                break
            places = self.order[open_]
            both = rank[places] * (n + 1) + rank[places + sorted_to]
            by_rank = np.argsort(both)
            places, both = places[by_rank], both[by_rank]
            self.order[open_] = places
            new = np.ones(len(both), bool)
            new[1:] = both[1:] != both[:-1]
            rank[places] = np.maximum.accumulate(np.where(new, open_, 0)) + 1
            open_ = open_[~new | ~np.append(new[1:], True)]
            sorted_to *= 2

    def _bisect(self, low: np.ndarray, high: np.ndarray, at: int, keys: np.ndarray) -> np.ndarray:
        """The first place of each range whose letters from ``at`` on are not before the key."""
        low, high = low.copy(), high.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            before = self.keys[self.order[middle] + at] < keys[open_]
            low[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
        return low

    def narrow(self, low: np.ndarray, high: np.ndarray, at: int, keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The part of each range that has the first ``n`` letters of the key from ``at`` on."""
        free = (np.int64(1) << (self.bits * (self.step - np.clip(n, 0, self.step)))) - 1
        low = self._bisect(low, high, at, keys & ~free)
        return low, self._bisect(low, high, at, (keys | free) + 1)


class Search:
    """Looks up the suffixes of test items in shards."""

    def __init__(self, items: TestItems, window: int) -> None:
        self.items, self.window = items, window
        self.longest = int(items.left.max(initial=0))
        step = 63 // items.bits
        self.keys = _packed(np.append(items.letters, np.zeros(self.longest + 2 * step, np.int64)), len(items.letters) + self.longest, items.bits)
        whole = items.left == np.bincount(items.item, minlength=len(items.ids))[items.item]
        self.windows = np.flatnonzero((items.left >= window) | whole)

    def shards(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, SuffixArray]]:
        """(first row, word offsets of the rows, suffix array) of consecutive rows."""
        hashes, offsets = word_hashes(column, PUNCTUATION)
        row = 0
        while row < len(column):
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SHARD_WORDS, "right")) - 1)
            at = offsets[row : stop + 1] - offsets[row]
            # one unknown letter after each row keeps matches inside it
            letters = np.insert(self.items.letters_of(hashes[offsets[row] : offsets[stop]]), at[1:], 0)
            yield row, at + np.arange(len(at)), SuffixArray(letters, self.items.bits, self.longest)
            row = stop

    def occurrences(self, array: SuffixArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Places and lengths of all windows in the shard, each place with the number of its window;
        then the first suffix of each test window in the numbering."""
        suffixes = self.windows
        n = np.minimum(self.items.left[suffixes], self.window)
        low, high = np.zeros(len(n), np.int64), np.full(len(n), len(array.order))
        for at in range(0, self.window, array.step):
            low, high = array.narrow(low, high, at, self.keys[suffixes + at], n - at)
        found = np.flatnonzero(high > low)
        _, first, number = np.unique(low[found] * (self.window + 1) + n[found], return_index=True, return_inverse=True)
        some = found[first]
        counts = high[some] - low[some]
        places = array.order[ranges(low[some], counts)]
        return places, np.repeat(n[some], counts), np.repeat(np.arange(len(some)), counts), np.stack([number, self.items.item[suffixes[found]]])

    def longest_matches(self, array: SuffixArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The length of the longest match of each test suffix, and the range of the places that have it."""
        n = len(self.items.letters)
        low, high, length = np.zeros(n, np.int64), np.full(n, len(array.order)), np.zeros(n, np.int64)
        alive, at = np.arange(n if len(array.order) else 0), 0
        while len(alive):
            going = []
            for words in range(array.step, 0, -1):  # as many words as any place agrees on
                want = np.minimum(words, self.items.left[alive] - at)
                a, b = array.narrow(low[alive], high[alive], at, self.keys[alive + at], want)
                hit = b > a
                some = alive[hit]
                low[some], high[some], length[some] = a[hit], b[hit], at + want[hit]
                if words == array.step:
                    going = some[self.items.left[some] > at + words]
                alive = alive[~hit]
            alive, at = going, at + array.step
        return length, low, high


def _overlap(search: Search):
    """A column function: (text, spans, items) -> what they were with the hits of these test items added."""

    def found(batches: Iterator[Tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans, items in batches:
            out = []
            for row, at, array in search.shards(texts):
                places, lengths, numbers, owners = search.occurrences(array)
                depth = np.zeros(at[-1] + 1, np.int32)
                np.add.at(depth, places, 1)
                np.add.at(depth, places + lengths, -1)
                docs = np.searchsorted(at, places, "right") - 1
                # the items of each document: its distinct windows, then the items that have them
                n = int(owners[0].max(initial=-1)) + 1
                pairs = np.unique(docs * n + numbers) if n else np.empty(0, np.int64)
                by_window = np.argsort(owners[0], kind="stable")
                counts = np.bincount(owners[0], minlength=n)
                held = pairs % n if n else pairs
                item = owners[1][by_window][ranges((np.cumsum(counts) - counts)[held], counts[held])]
                doc = np.repeat(pairs // max(n, 1), counts[held])
                order = np.argsort(doc, kind="stable")
                item, cut = item[order], np.searchsorted(doc[order], np.arange(len(at)))
                hit_docs = set(docs.tolist())
                for d in range(len(at) - 1):
                    before, listed = spans[row + d].as_py() or [], items[row + d].as_py() or []
                    n_words = int(at[d + 1] - at[d]) - 1
                    if d in hit_docs:
                        own = depth[at[d] : at[d + 1]].copy()
                        for s in before:
                            own[s["start"]] += 1
                            own[s["end"]] -= 1
                        edges = np.flatnonzero(np.diff(np.cumsum(own) > 0, prepend=False))
                        before = [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])]
                        names = {search.items.ids[i] for i in item[cut[d] : cut[d + 1]].tolist()} - {None}
                        listed = sorted(names.union(listed))
                    out.append({"n_words": n_words, "spans": before, "items": listed})
            yield pa.array(out, _FOUND)

    return F.arrow_udf(found, f"n_words long, spans {_SPAN}, items array<string>")


_FOUND = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ("items", pa.list_(pa.string())),
])


def _blocks(items: DataFrame) -> Iterator[TestItems]:
    """The items (item_id, text) in blocks that fit into memory; one empty block if there are none."""
    rows = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    n = max(1, -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES))
    for k in range(n):
        yield TestItems.of([tuple(r) for r in rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).collect()])


def test_overlap(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every row of ``docs`` as the struct ``doc``, with what it shares with the test ``items`` as ``found``.

    ``found`` has n_words, ``spans`` (the words inside any hit, as ranges) and ``items`` (ids in order).
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.expr(
        f"named_struct('n_words', 0L, 'spans', cast(array() as {_SPAN}), 'items', cast(array() as array<string>))").alias("found"))
    for k, block in enumerate(_blocks(items)):
        if k:
            rows = written(rows, "test-overlap")
        rows = rows.select("doc", _overlap(Search(block, window))("doc.text", "found.spans", "found.items").alias("found"))
    return rows


def hit_words(found: str = "found") -> Column:
    """How many words of a document are inside a hit."""
    return F.aggregate(f"{found}.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def without_test_text(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that share no window with any test item."""
    return test_overlap(docs, items, window).where(F.size("found.spans") == 0).select("doc.*")


def longest_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The longest verbatim match of each test item in any document.

    Columns: item_id, n_words, item_word (where it starts in the item), doc_id and doc_word (where it
    starts in the document). Of equally long ones, the first in the item, then in the smallest doc_id,
    stands. Items without a match have no row.
    """

    def best(block: TestItems):
        search = Search(block, WINDOW)
        first = np.flatnonzero(np.diff(block.item, prepend=-1))

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
                for row, at, array in search.shards(batch.column("text")):
                    length, low, high = search.longest_matches(array)
                    most = np.maximum.reduceat(length, first) if len(first) else first
                    out = []
                    for start, n in zip(first[most > 0].tolist(), most[most > 0].tolist()):
                        suffix = start + int(np.argmax(length[start : start + block.left[start]] == n))
                        places = array.order[low[suffix] : high[suffix]]
                        docs = np.searchsorted(at, places, "right") - 1
                        k = np.lexsort([places - at[docs], ids[row + docs]])[0]
                        out.append((block.ids[block.item[start]], n, suffix - start, int(ids[row + docs[k]]), int(places[k] - at[docs[k]])))
                    yield pa.RecordBatch.from_pylist([dict(zip(_MATCH.names, r)) for r in out], _MATCH)

        return rows

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for block in _blocks(items.where("item_id is not null")):
        part = texts.mapInArrow(best(block), "item_id string, n_words long, item_word long, doc_id long, doc_word long")
        found = part if found is None else found.unionByName(part)
    order = F.struct("n_words", -F.col("item_word"), -F.col("doc_id"), -F.col("doc_word"))
    return found.groupBy("item_id").agg(F.max_by(F.struct("n_words", "item_word", "doc_id", "doc_word"), order).alias("m")).select("item_id", "m.*")


_MATCH = pa.schema([("item_id", pa.string()), *[(c, pa.int64()) for c in ("n_words", "item_word", "doc_id", "doc_word")]])
