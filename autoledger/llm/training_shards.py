"""Training-order shards: every sequence gets a place in one global random order, and shards follow it.

The texts of each input split follow one another and are cut into sequences of a fixed number of token
ids. A keyed Feistel network permutes the
sequence numbers: it is a permutation of a power of four, and walking on until a number below the count
comes out makes it one of exactly the sequences. So each place in the order can be worked out on its own,
in both directions, without sorting random numbers. Sequences are dealt to shards by ranges of places and
written one after the other with a fixed stride: place p is in shard p // per_shard at byte
(p % per_shard) * stride, so a reader can stream, skip or resume at any step.

Token ids are UTF-8 bytes, one byte each; 255 ends a text and 254 fills up the last sequence of a split.
Both never occur in UTF-8. A null text counts as empty.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autoledger.session import run_folder

END, FILL = 255, 254
SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 16_384
ROUNDS = 4


def _round(half: np.ndarray, key: int, bits: int) -> np.ndarray:
    x = (half + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x >> np.uint64(32)) & np.uint64((1 << bits) - 1)


def places(numbers: np.ndarray, count: int, key: int, inverse: bool = False) -> np.ndarray:
    """The place of each sequence number below ``count`` in the order that ``key`` gives, or back."""
    bits = max(1, (max(1, count - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << bits) - 1)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    with np.errstate(over="ignore"):
        while len(walking):
            left, right = out[walking] >> np.uint64(bits), out[walking] & low
            for r in range(ROUNDS):
                k = key * ROUNDS + (ROUNDS - 1 - r if inverse else r)
                if inverse:
                    left, right = right ^ _round(left, k, bits), left
                else:
                    left, right = right, left ^ _round(right, k, bits)
            out[walking] = left << np.uint64(bits) | right
            walking = walking[out[walking] >= count]
    return out.astype(np.int64)


def _sequences(starts: dict[int, int], count: int, key: int, tokens: int):
    """Cut the texts of a split and place their sequences; ``starts`` has its first sequence number."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rest, inside = None, b"", []  # the texts that the uncut rest belongs to

        def placed(data: bytes, docs: list[list[int | None]]) -> pa.RecordBatch:
            place = places(np.arange(number, number + len(docs)), count, key)
            cut = [data[i : i + tokens] for i in range(0, len(data), tokens)]
            return pa.RecordBatch.from_arrays(
                [pa.array(place), pa.array(docs, pa.list_(pa.int64())), pa.array(cut, pa.binary())], ["place", "doc_ids", "tokens"]
            )

        for batch in batches:
            for at in range(0, len(batch), 256):
                piece = batch.slice(at, 256)
                if number is None:
                    number = starts[piece.column("split")[0].as_py()]
                stream, size, docs = [rest], len(rest), [inside]
                for doc_id, text in zip(piece.column("doc_id").to_pylist(), piece.column("text").to_pylist()):
                    coded = (text or "").encode() + bytes([END])
                    if size == tokens * len(docs):
                        docs.append([])
                    docs[-1].append(doc_id)
                    size += len(coded)
                    docs += [[doc_id] for _ in range(-(-size // tokens) - len(docs))]
                    stream.append(coded)
                data, full = b"".join(stream), size // tokens
                if full:
                    yield placed(data[: full * tokens], docs[:full])
                    number += full
                rest, inside = data[full * tokens :], docs[full] if len(docs) > full else []
        if rest:
            yield placed(rest.ljust(tokens, bytes([FILL])), [inside])

    return rows


def _writer(folder: str, tokens: int, per_shard: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        shard, out, draft = None, None, ""

        def finish() -> None:
            # A shard appears under its name only when it is whole, whichever attempt of the task wrote it.
            if out is not None:
                out.close()
                store.move(draft, f"{root}/shard-{shard:06d}.bin")

        for batch in batches:
            place = batch.column("place").to_numpy()
            shards = place // per_shard
            bounds = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(place)]
            for a, b in zip(bounds, bounds[1:]):
                if a < b:
                    if shards[a] != shard:
                        finish()
                        shard, draft = int(shards[a]), f"{root}/.draft-{uuid.uuid4().hex}"
                        out = store.open_output_stream(draft)
                    out.write(b"".join(batch.column("tokens")[a:b].to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("place"), pa.array(shards.astype(np.int32)), pa.array(place % per_shard * tokens), batch.column("doc_ids")],
                ["place", "shard", "offset", "doc_ids"],
            )
        finish()

    return write


def write_training_shards(
    docs: DataFrame, folder: str | None = None, key: int = 1, tokens: int = SEQUENCE_TOKENS, per_shard: int = SHARD_SEQUENCES
) -> DataFrame:
    """Write the shards to ``folder`` (a new one in the shared folder by default) and return their index.

    Columns: place, shard, offset (bytes), doc_ids (the texts in the sequence, in order), folder. The
    shards are written when the index is computed. ``docs`` must come straight from stored files:
    sequences are numbered by the files' splits, which are read twice.
    """
    spark = docs.sparkSession
    folder = folder or run_folder(spark, "shards")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    store, root = pafs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.spark_partition_id().alias("split"))
    ids = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    counts = {r.split: r.n for r in rows.groupBy("split").agg(F.ceil(ids / tokens).alias("n")).collect()}
    order = sorted(counts)
    starts = dict(zip(order, np.cumsum([0] + [counts[s] for s in order]).tolist()))
    total = sum(counts.values())
    placed = rows.mapInArrow(_sequences(starts, total, key, tokens), "place long, doc_ids array<long>, tokens binary")
    shards = max(1, -(-total // per_shard))
    dealt = placed.repartition(shards, F.floor(F.col("place") / per_shard)).sortWithinPartitions("place")
    index = dealt.mapInArrow(_writer(folder, tokens, per_shard), "place long, shard int, offset long, doc_ids array<long>")
    return index.withColumn("folder", F.lit(folder))
