"""Join strategies with an explicit size check.

A dimension side is broadcast only after its row count is measured and found
under a bound; otherwise the join shuffles, and keys that hold a large share of
the probe side are salted so that no single task receives a hot key's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped whole to every executor.
BROADCAST_MAX_ROWS = 1_000_000
# Number of sub-keys a hot key is split into when the lookup side is too big to broadcast.
SALT_BUCKETS = 32


def row_count_at_most(df: DataFrame, bound: int) -> bool:
    """True when ``df`` has at most ``bound`` rows; reads at most ``bound + 1`` rows."""
    return df.limit(bound + 1).count() <= bound


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "left",
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    salt_buckets: int = SALT_BUCKETS,
    hot_share: float = 0.01,
) -> DataFrame:
    """Join a large ``left`` to a ``right`` side with at most one row per ``key``.

    Broadcast when ``right`` is proven small; else a shuffle join in which keys
    holding more than ``hot_share`` of ``left`` are spread over ``salt_buckets``
    sub-keys (the matching right rows are replicated only for those hot keys).
    """
    if row_count_at_most(right, broadcast_max_rows):
        return left.join(F.broadcast(right), on=key, how=how)
    total = left.count()
    counts = left.groupBy(key).count()
    hot = counts.where(F.col("count") > F.lit(max(1, int(total * hot_share)))).select(key)
    # Hot keys are bounded by 1 / hot_share, so this side is small by construction.
    hot = F.broadcast(hot.withColumn("_hot", F.lit(True)))
    salt_col = "_salt"
    probe = (
        left.join(hot, on=key, how="left")
        .withColumn(
            salt_col,
            F.when(F.col("_hot"), F.pmod(F.xxhash64(*left.columns), F.lit(salt_buckets))).otherwise(F.lit(0)),
        )
        .drop("_hot")
    )
    salts = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
    build = right.join(hot, on=key, how="left").withColumn(salt_col, F.explode(salts)).drop("_hot")
    return probe.join(build, on=[key, salt_col], how=how).drop(salt_col)
