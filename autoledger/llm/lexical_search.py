"""The best documents for each query text by a BM25-like score, found in trees of documents.

Each document is restricted to the terms that occur in the query items, with the rarest term first. Within
a task, documents whose vectors begin alike share a path of a tree. Each subtree has the largest count of
every term below it and the smallest length factor; from these follows the most that any document below
can score for an item. The tree is searched depth first, the most promising branches first, and a branch is
left out for every item that already has ``k`` better documents. Nothing else is left out.

The score of a document is the sum over the item's terms, repeats included, of
``w * ((1000000000 * tf) div (1000 * tf + 12 * m))`` with ``w = floor(1000 * ln((2N + 2) / (2df + 1)))`` and
``m = 100 - 25 + (25 * n * N) div L``: N documents have terms, L terms in all, n in this one.

Terms are runs of ASCII letters and digits and all characters beyond ASCII, with A-Z lower-cased. Null and
empty texts have none and are never found; an item without terms finds nothing. Every row is a document or
an item of its own, also if ids repeat. Equal scores are ranked by doc_id, rows without one last. Items are
searched in blocks of bounded size, each in passes of its own over all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from autoledger.llm.common import written
from autoledger.llm.words import PUNCTUATION, text_buffers, word_hashes

#: Items, and bytes of their text, searched together.
BLOCK_ITEMS = 250
BLOCK_BYTES = 250_000
#: Documents of a branch that are scored without going deeper, and terms after which branches end.
LEAF = 16
DEPTH = 8
_NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Queries:
    """One block of items: how often each has each term."""

    terms: np.ndarray  # hashes in order
    counts: np.ndarray  # items by terms

    @classmethod
    def of(cls, texts: list[str | None]) -> Queries:
        hashes, offsets = word_hashes(pa.array(texts, pa.string()), PUNCTUATION)
        terms, at = np.unique(hashes, return_inverse=True)
        counts = np.zeros((len(texts), len(terms)))
        np.add.at(counts, (np.repeat(np.arange(len(texts)), np.diff(offsets)), at), 1)
        return cls(terms, counts)


def _vectors(terms: np.ndarray):
    """Each document's number of terms, and its query terms with their counts."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, offsets = word_hashes(batch.column("text"), PUNCTUATION)
            n, size = np.diff(offsets), max(1, len(terms))
            at = np.minimum(np.searchsorted(terms, hashes), size - 1)
            known = terms[at] == hashes if len(terms) else np.zeros(len(hashes), bool)
            both = np.sort((np.repeat(np.arange(len(n)), n) * size + at)[known])
            first = np.flatnonzero(np.diff(both, prepend=-1))
            pairs, tf = both[first], np.diff(np.append(first, len(both)))
            stops = np.searchsorted(pairs, np.arange(len(n) + 1) * size)
            own, tf = (pairs % size).astype(np.int32).tobytes(), tf.astype(np.int32).tobytes()
            cut = pa.py_buffer((4 * stops).astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), *[pa.Array.from_buffers(pa.binary(), len(n), [None, cut, pa.py_buffer(x)]) for x in (own, tf)]],
                ["doc_id", "n", "terms", "tf"],
            )

    return rows


def _document_counts(size: int):
    """In how many of a task's documents each query term occurs."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(size, np.int64)
        for batch in batches:
            df += np.bincount(_numbers(batch.column(0))[0], minlength=size)
        some = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(df[some])], ["term", "df"])

    return rows


def _numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_buffers(column)
    return data[offsets[0] : offsets[-1]].view(np.int32).astype(np.int64), (offsets - offsets[0]) // 4


class Best:
    """The k best documents of each item so far."""

    def __init__(self, n_items: int, k: int) -> None:
        self.score = np.zeros((n_items, k))
        self.doc = np.full((n_items, k), _NO_ID)

    def least(self) -> np.ndarray:
        return self.score[:, -1]

    def add(self, items: np.ndarray, docs: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row for each document and a column for each item."""
        good = (scores > 0) & (scores >= self.score[items, -1])
        for column in np.flatnonzero(good.any(axis=0)):
            item, rows = items[column], np.flatnonzero(good[:, column])
            score, doc = np.append(self.score[item], scores[rows, column]), np.append(self.doc[item], docs[rows])
            order = np.lexsort([doc, -score])[: self.score.shape[1]]
            self.score[item], self.doc[item] = score[order], doc[order]


class Tree:
    """The documents of one batch, in the order of their restricted term vectors."""

    def __init__(self, docs: np.ndarray, m: np.ndarray, terms: np.ndarray, tf: np.ndarray, offsets: np.ndarray, queries: Queries, weight: np.ndarray) -> None:
        """``terms`` are numbered from the rarest on, and ascend in each document; so do the columns of ``queries``."""
        n, counts = len(docs), np.diff(offsets)
        path = np.full((n, DEPTH), -1)
        owner = np.repeat(np.arange(n), counts)
        place = np.arange(len(terms)) - offsets[owner]
        path[owner[place < DEPTH], place[place < DEPTH]] = terms[place < DEPTH]
        order = np.lexsort(path.T[::-1])
        rank = np.empty(n, np.int64)
        rank[order] = np.arange(n)
        by_doc = np.argsort(rank[owner], kind="stable")
        self.docs, self.m, self.path = docs[order], m[order], path[order]
        self.terms, self.tf = terms[by_doc], tf[by_doc]
        self.offsets = np.concatenate([[0], np.cumsum(counts[order])])
        self.queries, self.weight = queries, weight

    def _scores(self, rows: np.ndarray, terms: np.ndarray, tf: np.ndarray, m: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Row by item: the sums over terms. All numbers are whole and below 2**53, so that doubles are exact."""
        used, column = np.unique(terms, return_inverse=True)
        values = np.zeros((len(m), len(used)))
        values[rows, column] = self.weight[terms] * ((1_000_000_000 * tf) // (1000 * tf + 12 * m[rows]))
        return values @ self.queries.counts[np.ix_(items, used)].T

    def search(self, best: Best, low: int, high: int, depth: int, items: np.ndarray) -> None:
        """Visit the documents from ``low`` to ``high``, which share ``depth`` terms, for the given items."""
        if high - low <= LEAF or depth == DEPTH:
            for a in range(low, high, 256):
                b = min(high, a + 256)
                part = slice(self.offsets[a], self.offsets[b])
                rows = np.repeat(np.arange(b - a), np.diff(self.offsets[a : b + 1]))
                best.add(items, self.docs[a:b], self._scores(rows, self.terms[part], self.tf[part], self.m[a:b], items))
            return
        starts = low + np.flatnonzero(np.diff(self.path[low:high, depth], prepend=-2))
        stops = np.append(starts[1:], high)
        bounds = np.concatenate([self._bounds(starts[a : a + 256], stops[a : a + 256], items) for a in range(0, len(starts), 256)])
        for child in np.argsort(-bounds.max(axis=1), kind="stable"):
            alive = (bounds[child] > 0) & (bounds[child] >= best.score[items, -1])
            if alive.any():
                self.search(best, starts[child], stops[child], depth + 1, items[alive])

    def _bounds(self, starts: np.ndarray, stops: np.ndarray, items: np.ndarray) -> np.ndarray:
        """The most that a document of each neighbouring branch can score for each item."""
        part = slice(self.offsets[starts[0]], self.offsets[stops[-1]])
        branch = np.repeat(np.arange(len(starts)), self.offsets[stops] - self.offsets[starts])
        both = branch * len(self.weight) + self.terms[part]
        order = np.argsort(both)
        first = np.flatnonzero(np.diff(both[order], prepend=-1))
        if not len(first):
            return np.zeros((len(starts), len(items)))
        most = np.maximum.reduceat(self.tf[part][order], first)
        at = both[order][first]
        least_m = np.minimum.reduceat(self.m[starts[0] : stops[-1]], starts - starts[0])
        return self._scores(at // len(self.weight), at % len(self.weight), most, least_m, items)


def _search(queries: Queries, df: np.ndarray, n_docs: int, n_terms: int, k: int):
    """Each task's k best documents of every item."""
    rarest = np.argsort(df, kind="stable")
    number = np.empty(len(df), np.int64)
    number[rarest] = np.arange(len(df))
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * x + 1))) for x in df[rarest].tolist()], np.int64)
    queries = Queries(queries.terms[rarest], queries.counts[:, rarest])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        best = Best(len(queries.counts), k)
        for batch in batches:
            docs = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
            n = batch.column("n").to_numpy()
            if 25 * int(n.max(initial=0)) * n_docs >= 1 << 63:
                n = n.astype(object)
            m = (75 + 25 * n * n_docs // max(1, n_terms)).astype(np.int64)
            (terms, offsets), (tf, _) = _numbers(batch.column("terms")), _numbers(batch.column("tf"))
            terms = number[terms]
            order = np.argsort(np.repeat(np.arange(len(n)), np.diff(offsets)) * len(df) + terms)
            tree = Tree(docs, m, terms[order], tf[order], offsets, queries, weight)
            tree.search(best, 0, len(docs), 0, np.arange(len(queries.counts)))
        item, place = np.nonzero(best.score)
        doc = best.doc[item, place]
        task = np.full(len(item), TaskContext.get().partitionId())
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array(task), pa.array(doc, mask=doc == _NO_ID), pa.array(best.score[item, place].astype(np.int64))],
            ["item", "task", "doc_id", "score"],
        )

    return rows


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-scoring rows of ``docs`` (doc_id, text) for every row of ``items`` (item_id, text).

    Columns: item_id, rank (from 1), doc_id, score. Documents with a score of 0 are left out.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = items.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n_blocks = max(1, -(-size[0] // BLOCK_ITEMS), -(-(size[1] or 0) // BLOCK_BYTES))
    found = []
    for block in range(n_blocks):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).select("item_id", "text").collect()
        queries = Queries.of([r.text for r in some])
        vectors = written(texts.mapInArrow(_vectors(queries.terms), "doc_id long, n long, terms binary, tf binary"), "term-vectors")
        n_docs, n_terms = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        df = np.zeros(len(queries.terms), np.int64)
        counts = vectors.select("terms").mapInArrow(_document_counts(len(df)), "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
        for r in counts.collect():
            df[r.term] = r.df
        ranked = vectors.mapInArrow(_search(queries, df, n_docs, n_terms, k), "item long, task long, doc_id long, score long")
        for groups in (64, 1):  # the best of each 64th part of the tasks first, then the best of all
            order = Window.partitionBy("item", F.col("task") % groups).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
            ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = docs.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(some)], StructType([StructField("item", LongType()), items.schema["item_id"]]))
        found.append(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))  # one row per item of the block
    return reduce(DataFrame.unionByName, found)
