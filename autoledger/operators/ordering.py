"""Total-order positions and running sums computed in parallel.

A global ``row_number()`` or running ``sum()`` over an unpartitioned window
pulls every row into one task. Instead the rows are range-partitioned by the
order (a distributed sort), each partition numbers its own rows, and a tiny
table of per-partition counts and sums (one row per partition) supplies the
offsets. The sorted rows are checkpointed once so that the partition boundaries
cannot move between the two passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autoledger.session import shared_dir

# Up to this many rows, a top-n is taken with Spark's bounded per-task heap (TakeOrderedAndProject).
TAKE_ORDERED_MAX = 100_000


def ordered_positions(
    df: DataFrame,
    order: list[Column],
    position_col: str = "position",
    running: dict[str, str] | None = None,
    grand: dict[str, str] | None = None,
) -> DataFrame:
    """Add ``position`` (1..N in ``order``), running sums and grand totals.

    ``running`` maps an output name to a column whose running sum (this row and
    all before it) is wanted; ``grand`` maps an output name to a column whose
    sum over all rows is wanted on every row. ``order`` must be a total order
    (tie-broken down to identical rows).
    """
    running = running or {}
    grand = grand or {}
    shared_dir(df.sparkSession)
    part = "_order_part"
    ordered = df.orderBy(*order).withColumn(part, F.spark_partition_id()).checkpoint(eager=True)
    within = Window.partitionBy(part).orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ordered.withColumn("_local_pos", F.row_number().over(within))
    for out, col in running.items():
        local = local.withColumn(f"_local_{out}", F.sum(col).over(upto))
    aggs = (
        [F.count(F.lit(1)).alias("_n")]
        + [F.sum(col).alias(f"_s_{out}") for out, col in running.items()]
        + [F.sum(col).alias(f"_g_{out}") for out, col in grand.items()]
    )
    sizes = ordered.groupBy(part).agg(*aggs)
    # One row per partition: the offsets table is bounded by the partition count.
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        part,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.sum(f"_s_{out}").over(before).alias(f"_off_{out}") for out in running],
        *[F.sum(f"_g_{out}").over(Window.partitionBy()).alias(out) for out in grand],
    )
    result = local.join(F.broadcast(offsets), on=part, how="inner")
    result = result.withColumn(position_col, F.col("_off_n") + F.col("_local_pos"))
    for out in running:
        prior = F.col(f"_off_{out}")
        mine = F.col(f"_local_{out}")
        result = result.withColumn(out, F.when(prior.isNull(), mine).otherwise(prior + mine))
    return result.drop(part, "_local_pos", "_off_n", *[f"_local_{o}" for o in running], *[f"_off_{o}" for o in running])


def _cutoff_and_total(df: DataFrame, col: str, n: int):
    """``newest_cutoff`` and the total row count, from one aggregation over the single column."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n")).collect()
    total = sum(row["_n"] for row in counts)
    running = 0
    for row in sorted((r for r in counts if r[col] is not None), key=lambda r: r[col], reverse=True):
        running += row["_n"]
        if running >= n:
            return row[col], total
    return None, total


def newest_cutoff(df: DataFrame, col: str, n: int):
    """The value ``v`` of ``col`` such that the rows with ``col >= v`` are the fewest that hold
    the ``n`` largest values (NULL counted last); None when every row is needed.

    One aggregation over the single column; its result has one row per
    distinct value (days of sales, say), so it is small and bounded.
    """
    return _cutoff_and_total(df, col, n)[0]


def first_n_ordered(df: DataFrame, order: list[Column], n: int, leading: str | None = None) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` (all rows when fewer), sorted.

    Small ``n`` uses a bounded top-n heap per task; large ``n`` numbers the rows
    with ``ordered_positions`` so no task holds all ``n`` rows. When ``order``
    starts with ``leading`` descending (NULL last), the rows are first cut to
    ``leading >= newest_cutoff(...)``, a filter the Parquet scan receives, so
    only about ``n`` rows are sorted however large ``df`` is; when ``df`` has no
    more than ``n`` rows it is simply sorted.
    """
    if n <= TAKE_ORDERED_MAX:
        return df.orderBy(*order).limit(n)
    if leading is not None:
        cutoff, total = _cutoff_and_total(df, leading, n)
        if total <= n:
            return df.orderBy(*order)  # every row is wanted: a plain distributed sort
        if cutoff is not None:
            df = df.where(F.col(leading) >= F.lit(cutoff))
    positioned = ordered_positions(df, order, position_col="_pos")
    return positioned.where(F.col("_pos") <= n).drop("_pos").orderBy(*order)
