"""Near duplicates by MinHash with tensored banding.

A document is its set of distinct five-word shingles. Two small collections of MinHash bands are
computed, and every pair of a band from the first and one from the second forms a table key: 20 bands
of 3 hashes give 100 tables of 6 hashes from 60 MinHashes instead of 600. Documents that share a key are
candidates. Candidates that hang together form a family, whose members are compared on their full sets
in blocks of bounded size; only the links of a spanning forest leave a block, never all pairs.

Documents with the same set are merged first, so copies cost nothing however many there are. Families
beyond the size of a block are compared block against block, so no link is lost to a cap.

Words are runs of characters other than space, tab and line breaks, with A-Z lower-cased. With fewer
than five words the whole sequence is the one shingle; without words the set is empty and linked with
nothing. A null text counts as empty. A row without doc_id is linked like others, but a component takes
its name from one only if it has no other rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autoledger.llm.common import connected_components, possible_members, row_key, written
from autoledger.llm.words import BASE, WHITE_SPACE, mixed, row_slices, word_hashes

SHINGLE_WORDS = 5
BANDS = 10  # in each of the two collections
BAND_HASHES = 3
#: A block holds about this many sets, and this many bytes of text.
BLOCK_SETS = 600
BLOCK_BYTES = 4_000_000

_RANDOM = np.random.default_rng(20240229)
_MULTIPLY = _RANDOM.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ADD = _RANDOM.integers(0, 1 << 63, 64, dtype=np.uint64)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of each text of an Arrow string column, in order."""
    for part in row_slices(column):
        words, at = word_hashes(part, WHITE_SPACE)
        runs = words[: max(0, len(words) - SHINGLE_WORDS + 1)].copy()
        for k in range(1, SHINGLE_WORDS):
            runs = runs * BASE + words[k : k + len(runs)]
        runs = mixed(runs)
        for a, b in zip(at[:-1], at[1:]):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(runs[a : b - SHINGLE_WORDS + 1])
            elif b > a:
                whole = np.array([b - a], np.uint64)
                for word in words[a:b]:
                    whole = mixed(whole * BASE + word)
                yield whole
            else:
                yield np.empty(0, np.uint64)


def _bands(shingles: np.ndarray) -> np.ndarray:
    """The 64-bit key of each band of MinHashes, those of the first collection first."""
    least = np.full(2 * BANDS * BAND_HASHES, np.iinfo(np.uint64).max)
    for part in np.array_split(shingles, 1 + len(shingles) // 20_000):
        n = len(least)
        least = np.minimum(least, (part * _MULTIPLY[:n, None] + _ADD[:n, None]).min(axis=1))
    bands = np.zeros(2 * BANDS, np.uint64)
    for k in range(BAND_HASHES):
        bands = mixed(bands * BASE + least[k::BAND_HASHES])
    return bands.view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    with np.errstate(over="ignore"):
        for batch in batches:
            sizes, ids, bands = [], [], []
            for shingles in shingle_sets(batch.column("text")):
                sizes.append(len(shingles))
                ids.append(blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                bands.append(_bands(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("text_hash"), batch.column("row_key"), batch.column("n_bytes"),
                    pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                ],
                ["doc_id", "text_hash", "row_key", "n_bytes", "n_shingles", "set_id", "bands"],
            )


def sketches(docs: DataFrame) -> DataFrame:
    """Each document's set size, set id (a 128-bit digest; null for an empty set) and band keys."""
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        row_key().alias("row_key"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "text",
    )
    schema = "doc_id long, text_hash long, row_key long, n_bytes long, n_shingles long, set_id binary, bands array<long>"
    return rows.mapInArrow(_sketches, schema)


def candidate_families(sets: DataFrame) -> DataFrame:
    """(set_no, family) of the sets that share a table key with another, directly or through others."""
    pairs = F.expr(f"""explode(transform(sequence(0, {BANDS * BANDS - 1}),
        i -> xxhash64(i, bands[i div {BANDS}], bands[{BANDS} + i % {BANDS}])))""")
    keys = sets.select("set_no", pairs.alias("key"))
    hubs = keys.groupBy("key").agg(F.min("set_no").alias("hub"), F.max("set_no").alias("other")).where("hub < other")
    hubs = written(hubs.select("key", "hub"), "table-hubs")
    shared = possible_members(keys, F.col("key"), hubs.select("key"))  # most keys belong to one set alone
    edges = shared.join(hubs, "key").where("set_no != hub").select(F.col("set_no").alias("a"), F.col("hub").alias("b"))
    return connected_components(edges, "families").select(F.col("node").alias("set_no"), F.col("component").alias("family"))


def _forest(ids: list[int], sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links (set, smallest linked set of its component) among the sets, by their exact intersections."""
    n = len(ids)
    tokens, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    column = np.cumsum(counts > 1) - 1  # a shingle of one set alone is in no intersection
    shared = counts[place] > 1
    owner, column = owner[shared], column[place[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        has = np.zeros((n, width), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        common += has @ has.T
    size = np.array([len(s) for s in sets], np.float32)
    linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
    np.fill_diagonal(linked, True)
    root = np.arange(n)
    while True:
        # each set takes the smallest label among its links, then that label's own label
        new = np.array([root[row].min() for row in linked])
        new = new[new]
        if (new == root).all():
            break
        root = new
    for i in np.flatnonzero(root != np.arange(n)):
        yield ids[i], ids[root[i]]


def _verified(percent: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, sets = None, [], []

        def result() -> pa.RecordBatch:
            found = list(_forest(ids, sets, percent)) if len(ids) > 1 else []
            return pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"]
            )

        with np.errstate(over="ignore"):
            for batch in batches:
                names = zip(batch.column("block").to_pylist(), batch.column("set_no").to_pylist())
                for (at, set_no), shingles in zip(names, shingle_sets(batch.column("text"))):
                    if at != block:
                        yield result()
                        block, ids, sets = at, [], []
                    ids.append(set_no)
                    sets.append(shingles)
            yield result()

    return links


def verified_links(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between set numbers that connect the sets of each family with a similarity of ``percent``.

    ``members`` has set_no, family, row_key (of one document with the set) and n_bytes. A family that
    exceeds a block is dealt over several, and a row goes to each pair of blocks that its own is in.
    """
    load = F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_bytes") / BLOCK_BYTES)
    families = members.groupBy("family").agg(F.ceil(load).cast("int").alias("blocks"))
    own = F.pmod(F.hash("set_no"), F.col("blocks"))
    placed = members.join(families, "family").select(
        "row_key", "set_no",
        F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64(
            "family", F.least(own, other), F.greatest(own, other)))).alias("block"),
    )
    texts = possible_members(docs.select(row_key().alias("row_key"), "text"), F.col("row_key"), members.select("row_key"))
    rows = texts.join(members.select("row_key"), "row_key", "left_semi").dropDuplicates(["row_key"]).join(placed, "row_key")
    rows = rows.select("block", "set_no", "text").repartition("block").sortWithinPartitions("block")
    return rows.mapInArrow(_verified(percent), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Every row of ``docs`` with its component of near duplicates.

    Two documents are linked when 100 * |intersection| >= ``percent`` * |union| of their shingle sets.
    Columns: doc_id, n_shingles, component_id (smallest doc_id reachable over links), kept (it is the
    row's own), stays (the same, for one text only should ids repeat), text_hash.
    """
    all_rows = written(sketches(docs), "sketches")
    sets = all_rows.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "row_key", "n_bytes")).alias("least"),
        F.any_value("bands").alias("bands"),
    )
    # Sets get their numbers as they are stored, so that all later steps see the same ones.
    numbered = sets.select(F.monotonically_increasing_id().alias("set_no"), "set_id", "least", "least.row_key", "least.n_bytes", "bands")
    sets = written(numbered, "shingle-sets")
    families = candidate_families(sets)
    members = written(sets.select("set_no", "row_key", "n_bytes").join(families, "set_no"), "family-members")
    links = written(verified_links(docs, members, percent), "links")
    linked = connected_components(links, "components").select(F.col("node").alias("set_no"), "component")
    reached = sets.select("set_no", "set_id", "least").join(linked, "set_no", "left").withColumn("component", F.coalesce("component", "set_no"))
    smallest = reached.groupBy("component").agg(F.min("least").alias("first"))
    by_set = reached.join(smallest, "component").select("set_id", "first.doc_id", "first.text_hash").toDF("set_id", "first_id", "first_hash")
    alone = F.col("set_id").isNull()  # the empty set is linked with nothing
    out = all_rows.join(by_set, "set_id", "left")
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("first_id"))
    return out.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
        (alone | F.col("doc_id").eqNullSafe(component) & (F.col("text_hash") == F.col("first_hash"))).alias("stays"),
        "text_hash",
    )
