"""Nearest vectors by learned partitions.

The neighbour graph of a bounded sample is cut into parts of equal size with few edges between them, and
a small classifier learns which part a vector belongs to. It puts every vector of the table into its most
probable part, and sends each query to the several parts it finds most probable; their vectors are then
ranked by the exact inner product. How many parts that takes is measured on vectors that the classifier
has not seen: few where the vectors form groups, most of them where they don't. A part with very many
vectors is searched in blocks.

Vectors that are null, zero, or hold null or non-finite components take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autoledger.llm.common import written

#: Vectors in the sample that the parts and the classifier are learned from.
SAMPLE_VECTORS = 16_000
NEIGHBOURS = 10
#: Parts, as a power of two. The number is the same for every table, so a query's partial results don't multiply.
LEVELS = 4
#: A query goes to so many parts that this share of the neighbours of unseen vectors lies in them.
LEAST_RECALL = 0.97
#: Vectors and queries that one task holds at a time.
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 4_000


def _units(x: np.ndarray) -> np.ndarray:
    return (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)


def neighbour_graph(x: np.ndarray, k: int = NEIGHBOURS) -> np.ndarray:
    """The k vectors with the largest inner product with each."""
    near = np.empty((len(x), min(k, len(x) - 1)), np.int64)
    for at in range(0, len(x), 1000):
        score = x[at : at + 1000] @ x.T
        score[np.arange(len(score)), np.arange(at, at + len(score))] = -np.inf
        near[at : at + 1000] = np.argpartition(-score, near.shape[1] - 1, axis=1)[:, : near.shape[1]]
    return near


def balanced_parts(near: np.ndarray, levels: int, seed: int = 3) -> np.ndarray:
    """2**levels parts of equal size: each level halves every part along its smoothest split of the graph.

    Values that start at random and are averaged over graph neighbours again and again become similar
    where there are many edges; the median then cuts few of them.
    """
    n = len(near)
    part = np.zeros(n, np.int64)
    source = np.repeat(np.arange(n), near.shape[1])
    a, b = np.concatenate([source, near.ravel()]), np.concatenate([near.ravel(), source])
    random = np.random.default_rng(seed)
    for _ in range(levels):
        inside = part[a] == part[b]
        s, t = a[inside], b[inside]
        degree = np.bincount(s, minlength=n) + 1.0
        size = np.bincount(part)
        value = random.standard_normal(n)
        for _ in range(60):
            value = (value + np.bincount(s, value[t], n)) / degree
            value -= (np.bincount(part, value) / size)[part]
            value /= np.sqrt(np.bincount(part, value**2) / size + 1e-12)[part]
        order = np.lexsort((value, part))
        place = np.empty(n, np.int64)
        place[order] = np.arange(n) - np.repeat(np.cumsum(size) - size, size)
        part = 2 * part + (place >= size[part] / 2)
    return part


def train_router(x: np.ndarray, part: np.ndarray, parts: int, steps: int = 600, hidden: int = 96) -> list[np.ndarray]:
    """A classifier with one hidden layer, by Adam on batches."""
    random = np.random.default_rng(5)
    net = [
        random.standard_normal((x.shape[1], hidden)).astype(np.float32) * np.float32(2 / np.sqrt(x.shape[1])) * 2,
        np.zeros(hidden, np.float32),
        random.standard_normal((hidden, parts)).astype(np.float32) * np.float32(1 / np.sqrt(hidden)),
        np.zeros(parts, np.float32),
    ]
    m, v = [np.zeros_like(w) for w in net], [np.zeros_like(w) for w in net]
    for step in range(1, steps + 1):
        rows = random.integers(0, len(x), 512)
        h = np.maximum(0, x[rows] @ net[0] + net[1])
        d = _softmax(h @ net[2] + net[3])
        d[np.arange(len(rows)), part[rows]] -= 1
        d /= len(rows)
        dh = (d @ net[2].T) * (h > 0)
        for i, grad in enumerate((x[rows].T @ dh, dh.sum(0), h.T @ d, d.sum(0))):
            m[i] = 0.9 * m[i] + 0.1 * grad
            v[i] = 0.99 * v[i] + 0.01 * grad**2
            net[i] -= 0.01 * (m[i] / (1 - 0.9**step)) / (np.sqrt(v[i] / (1 - 0.99**step)) + 1e-7)
    return net


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _ordered_parts(net: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    """The parts of each vector, the most probable first."""
    return np.argsort(-(np.maximum(0, x @ net[0] + net[1]) @ net[2] + net[3]), axis=1, kind="stable")


def learned_parts(x: np.ndarray, levels: int = LEVELS) -> tuple[list[np.ndarray], int]:
    """The classifier for the sample ``x``, and the number of parts that a query has to visit.

    A fifth of the sample is kept from the classifier to measure that number.
    """
    if len(x) < 10 * 2**levels:  # too few to learn from: one part
        return [np.zeros((x.shape[1], 1), np.float32), np.zeros(1, np.float32), np.zeros((1, 1), np.float32), np.zeros(1, np.float32)], 1
    near = neighbour_graph(x)
    unseen = np.arange(len(x)) % 5 == 0
    net = train_router(x[~unseen], balanced_parts(near, levels)[~unseen], 2**levels)
    order = _ordered_parts(net, x)
    place = np.argsort(order[unseen], axis=1)  # of each part in the vector's order
    visits = np.take_along_axis(place, order[near[unseen], 0], axis=1)
    return net, 1 + int(np.quantile(visits, LEAST_RECALL, method="higher"))


def _routed(net: list[np.ndarray], count: int):
    """Adds the ``count`` most probable parts of each vector."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(parts=_ordered_parts(net, _units(np.stack(batch.vector)))[:, :count].tolist())

    return rows


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector as doubles) of the rows that take part."""
    x = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return x.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda v: v != 0))


def _search(k: int):
    def nearest(key: tuple, queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(vectors):
            order = np.argsort(vectors.vec_id.to_numpy(), kind="stable")
            ids, x = vectors.vec_id.to_numpy()[order], np.stack(vectors.vector)[order]
            for at in range(0, len(queries), 256):
                block = queries.iloc[at : at + 256]
                scores = np.stack(block.vector) @ x.T
                for q, vector, score in zip(block.vec_id, block.vector, scores):
                    score[ids == q] = -np.inf
                    # Equal vectors can differ in the last bits here, so near ties are summed again alike.
                    least = np.partition(score, len(score) - k)[len(score) - k] if len(score) > k else -np.inf
                    near = np.flatnonzero((score >= least - 1e-9 * max(1.0, abs(least))) & (score > -np.inf)) if least > -np.inf else np.flatnonzero(score > -np.inf)
                    exact = (x[near] * vector).sum(axis=1)
                    best = np.argsort(-exact, kind="stable")[:k]
                    out += [(q, ids[near[i]], exact[i]) for i in best]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return nearest


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors found for each query, other than the query's own.

    Columns: query_id, rank (from 1), vec_id, score (inner product). Ties go to the smaller vec_id.
    """
    all_vectors = written(usable_vectors(vectors).distinct(), "vectors")
    total = all_vectors.count()
    share = min(1.0, SAMPLE_VECTORS / max(1, total))
    sample = all_vectors.where(F.pmod(F.xxhash64(F.lit(7), "vec_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    x = np.array([r.vector for r in sample.select("vector").toLocalIterator()], np.float64)
    net, visits = learned_parts(_units(x) if len(x) else np.zeros((1, 1), np.float32))

    schema = "vec_id long, vector array<double>, parts array<int>"
    indexed = written(all_vectors.mapInPandas(_routed(net, 1), schema).select("vec_id", "vector", F.col("parts")[0].alias("part")), "vector-parts")
    asked = usable_vectors(queries).distinct().mapInPandas(_routed(net, visits), schema)
    asked = written(asked.select("vec_id", "vector", F.explode("parts").alias("part")), "query-parts")
    blocks = indexed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    query_blocks = asked.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("query_blocks"))
    sizes = F.broadcast(blocks.join(query_blocks, "part"))  # a row per part
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    own_query = F.pmod(F.xxhash64("vec_id"), F.col("query_blocks")).cast("int")
    left = asked.join(sizes, "part").select(
        "vec_id", "vector", "part", own_query.alias("qb"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("vb")
    )
    right = indexed.join(sizes, "part").select(
        "vec_id", "vector", "part", own.alias("vb"), F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)).alias("qb")
    )
    found = left.groupBy("part", "vb", "qb").cogroup(right.groupBy("part", "vb", "qb")).applyInPandas(
        _search(k), "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
