"""Shared pieces of the corpus operators: row keys, written intermediates, membership bitmaps, components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autoledger.session import run_folder

#: Bits of a membership bitmap: 2,048 rows of 4 KB, 8 MB in all, whatever the number of keys.
BITMAP_BITS = 1 << 26
_ROW_BITS = 1 << 15


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so later steps don't repeat its work.

    The copy lives in the cluster's shared store, so a lost executor costs one re-read.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A 64-bit key of a row's id and text; only hashes of different rows can collide by chance."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def keep_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose (doc_id, text hash) is in ``chosen``, one row of those that repeat both.

    ``chosen`` has the columns ``doc_id`` and ``text_hash``, each pair once; a null id matches a null id.
    All columns of ``docs`` come back under their own names, also those that this function uses itself.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.coalesce("doc_id", F.lit(0)).alias("a"),
        F.col("doc_id").isNull().alias("b"),
        F.xxhash64("text").alias("c"),
    )
    keys = chosen.select(
        F.coalesce("doc_id", F.lit(0)).alias("a"), F.col("doc_id").isNull().alias("b"), F.col("text_hash").alias("c")
    )
    return rows.join(keys, ["a", "b", "c"], "left_semi").dropDuplicates(["a", "b", "c"]).select("row.*")


def possible_members(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose 64-bit ``key`` may be in ``keys`` (one long column); misses none.

    A bitmap of the keys is broadcast: at most 8 MB however many keys there are. It only thins out
    the rows before a shuffle: the caller still joins on the exact keys.
    """
    name = keys.columns[0]
    place = F.pmod(F.col(name), F.lit(BITMAP_BITS)) + 1
    bitmaps = (
        keys.select(F.bitmap_bucket_number(place).alias("_bucket"), F.bitmap_bit_position(place).alias("_bit"))
        .groupBy("_bucket")
        .agg(F.bitmap_construct_agg("_bit").alias("_bitmap"))
    )
    at = F.pmod(key, F.lit(BITMAP_BITS)) + 1
    keyed = df.withColumns({"_bucket": F.bitmap_bucket_number(at), "_at": F.bitmap_bit_position(at)})
    byte = F.conv(F.hex(F.substring("_bitmap", (F.col("_at") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = byte.bitwiseAND(F.expr("shiftleft(1, cast(_at % 8 as int))")) != 0
    return keyed.join(F.broadcast(bitmaps), "_bucket").where(hit).drop("_bucket", "_at", "_bitmap")


def connected_components(edges: DataFrame, label: str) -> DataFrame:
    """(node, component) for every node of the undirected ``edges`` (a, b); component is its smallest node.

    Alternates two star steps, in which each node hands its neighbours to the smallest of them, until
    nothing changes. Minima are aggregated before the shuffle, so a node with a third of all edges
    adds a row per task. Every round is written to the shared folder; only two sums reach the driver.
    """

    def stars(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else pairs
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = both.join(least, "a")
        if larger:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        handed = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
        return handed.unionByName(least.select("a", F.col("m").alias("b"))).where("a > b").distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    pairs = written(pairs, label)
    before = state(pairs)
    while before[0]:
        pairs = written(stars(stars(pairs, larger=True), larger=False), label)
        after = state(pairs)
        if after == before:
            break
        before = after
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def text_slices(column: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, row offsets) of consecutive rows with at most ``most_bytes`` together.

    A longer text comes alone and whole. Null texts count as empty.
    """
    whole = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(whole, pa.ChunkedArray):
        whole = whole.combine_chunks()
    _, offsets, data = whole.buffers()
    offsets = np.frombuffer(offsets, np.int64)[whole.offset : whole.offset + len(whole) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(whole):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
        stop = min(stop, len(whole))
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop
