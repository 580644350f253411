"""Exact duplicates by composable polynomial fingerprints.

A text's bytes are read as a polynomial in a fixed base, modulo two primes. The fingerprint of a
long text is the sum of its chunks' hashes, each shifted by the base to the power of the bytes after
it, so the chunks are hashed by different tasks in any order. Texts that share a fingerprint are then
compared chunk by chunk, byte for byte; texts that only collide are told apart by their SHA-256.

Null texts count as empty. Of equal texts the row with the largest doc_id stays (a null id is the
smallest). When a row occurs several times with the same id and text, one of them stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autoledger.llm.common import possible_members, written

#: Two primes below 2**31, so that products of residues fit into 64 bits.
PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_103_515_245, 1_664_525_013)
CHUNK_BYTES = 1 << 20


def _powers(n: int, base: int, prime: int) -> np.ndarray:
    """base**(n-1), ..., base, 1 modulo prime, by doubling."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out * np.uint64(pow(base, len(out), prime)) % np.uint64(prime), out])
    return out[len(out) - n :]


def _chunk_hashes(chunk_bytes: int, primes: tuple[int, int]):
    """A pandas UDF: (chunk, bytes after it in its text) -> its shifted hash modulo each prime."""

    def hashes(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        powers = [_powers(chunk_bytes, b % p, p) for b, p in zip(BASES, primes)]
        for chunks, after in batches:
            out = np.zeros((len(chunks), 2), np.int64)
            for i, (chunk, rest) in enumerate(zip(chunks, after)):
                # one is added to each byte, so that zero bytes count
                data = np.frombuffer(chunk, np.uint8).astype(np.uint64) + np.uint64(1)
                for k, (base, prime) in enumerate(zip(BASES, primes)):
                    own = int((data * powers[k][chunk_bytes - len(data) :]).sum()) % prime
                    out[i, k] = own * pow(base, int(rest), prime) % prime if rest else own
            yield pd.DataFrame(out, columns=["h1", "h2"])

    return F.pandas_udf(hashes, "h1 long, h2 long")


def _chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """One row per chunk of each text, with the number of bytes that follow it."""
    last = F.greatest(F.lit(0), F.floor((F.col("n_bytes") - 1) / chunk_bytes)).cast("int")
    return texts.withColumn("chunk_no", F.explode(F.sequence(F.lit(0), last))).select(
        *[c for c in texts.columns if c != "data"],
        "chunk_no",
        F.substring("data", F.col("chunk_no") * chunk_bytes + 1, F.lit(chunk_bytes)).alias("chunk"),
        F.greatest(F.lit(0), F.col("n_bytes") - (F.col("chunk_no") + 1) * chunk_bytes).cast("long").alias("after"),
    )


def fingerprints(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, primes: tuple[int, int] = PRIMES) -> DataFrame:
    """(doc_id, text_hash, text_sha256, n_bytes, h1, h2, copies): one row per distinct id and text."""
    hashes = _chunk_hashes(chunk_bytes, primes)
    texts = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"),
        F.octet_length(F.coalesce("text", F.lit(""))).alias("n_bytes"),
        F.coalesce("text", F.lit("")).cast("binary").alias("data"),
    )
    row = ["doc_id", "text_hash", "text_sha256", "n_bytes"]
    short = texts.where(F.octet_length(F.coalesce(docs["text"], F.lit(""))) <= chunk_bytes)
    short = short.withColumn("h", hashes("data", F.lit(0).cast("long"))).select(*row, "h.*", F.lit(0).alias("chunk_no"))
    # The chunks of a huge text go to different tasks; their shifted hashes add up in any order.
    long = _chunks(texts.where(F.octet_length(F.coalesce(docs["text"], F.lit(""))) > chunk_bytes), chunk_bytes)
    long = long.repartition("text_sha256", "chunk_no").withColumn("h", hashes("chunk", "after"))
    parts = short.unionByName(long.select(*row, "h.*", "chunk_no"))
    # Rows that repeat both id and text have added the same hashes several times.
    copies = "sum(cast(chunk_no = 0 as long))"
    return parts.groupBy(*row).agg(
        F.expr(f"sum(h1) div {copies} % {primes[0]}").alias("h1"),
        F.expr(f"sum(h2) div {copies} % {primes[1]}").alias("h2"),
        F.expr(copies).alias("copies"),
    )


def colliding(docs: DataFrame, prints: DataFrame, chunk_bytes: int, primes: tuple[int, int]) -> DataFrame:
    """The (h1, h2, n_bytes) that different texts share, found by comparing the texts chunk by chunk.

    Only texts whose fingerprint occurs more than once are read again. Equal chunks at one place are
    merged before the shuffle, so of a large group of copies each task sends one.
    """
    same = ["h1", "h2", "n_bytes"]
    shared = prints.groupBy(*same).agg(F.count("*").alias("rows")).where("rows > 1").drop("rows")
    hashes = prints.join(shared, same, "left_semi").select("text_hash").distinct()
    texts = possible_members(docs.select("text"), F.xxhash64("text"), hashes).select(
        F.octet_length(F.coalesce("text", F.lit(""))).alias("n_bytes"),
        F.xxhash64("text").alias("text_hash"),
        F.coalesce("text", F.lit("")).cast("binary").alias("data"),
    )
    chunks = _chunks(texts, chunk_bytes).groupBy("text_hash", "n_bytes", "chunk_no", "chunk").agg(F.lit(1).alias("one"))
    by_hash = prints.select("text_hash", *same).distinct()
    return (
        chunks.join(by_hash, ["text_hash", "n_bytes"])
        .groupBy(*same, "chunk_no", "chunk").agg(F.lit(1).alias("one"))
        .groupBy(*same, "chunk_no").agg(F.count("*").alias("texts"))
        .where("texts > 1").select(*same).distinct()
    )


def exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, primes: tuple[int, int] = PRIMES
) -> DataFrame:
    """Every row of ``docs`` with the group of equal texts it belongs to.

    Columns: doc_id, keep_id (doc_id of the row that stays), group_size, kept, text_sha256, text_hash.
    """
    prints = written(fingerprints(docs, chunk_bytes, primes), "fingerprints")
    same = ["h1", "h2", "n_bytes"]
    mixed = colliding(docs, prints, chunk_bytes, primes).withColumn("mixed", F.lit(True))
    # The class of a text is its fingerprint, and its SHA-256 too where different texts collide.
    classed = prints.join(mixed, same, "left").withColumn("told_by", F.when(F.col("mixed"), F.col("text_sha256")).otherwise(""))
    key = [*same, "told_by"]
    groups = classed.groupBy(*key).agg(F.max(F.struct("doc_id", "text_hash")).alias("keep"), F.sum("copies").alias("group_size"))
    return (
        classed.join(groups, key)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select(
            "doc_id",
            F.col("keep.doc_id").alias("keep_id"),
            "group_size",
            (F.struct("doc_id", "text_hash").eqNullSafe(F.col("keep")) & (F.col("copy") == 1)).alias("kept"),
            "text_sha256",
            "text_hash",
        )
    )
