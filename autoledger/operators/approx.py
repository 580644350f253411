"""Approximate aggregates over the wide reporting rows.

Distinct customers use mergeable HyperLogLog sketches (Apache DataSketches via
``hll_sketch_agg``): each task builds a sketch per month and only sketches are
shuffled, so a month with a third of all rows costs one sketch per task. Months
whose estimate is small are recounted exactly, which is cheap because they are
small. Quantiles use Spark's Greenwald-Khanna ``percentile_approx``, whose
answers are values of the group and whose rank error is bounded by
``1 / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from autoledger.operators.analytics import month_start
from autoledger.schemas import PRICE

# log2 of the HLL sketch's bucket count: relative standard error about 1.04 / sqrt(2**14), 0.8%.
HLL_LG_K = 14
# Estimates below this are replaced by exact distinct counts.
EXACT_BELOW = 1_000
# percentile_approx accuracy: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by_month(wide: DataFrame, col: str = "customer_name", lg_k: int = HLL_LG_K) -> DataFrame:
    """Per month: estimated distinct non-NULL values of ``col`` (exact for small months) and exact rows."""
    monthly = wide.select(month_start().alias("month"), F.col(col).alias("_v"))
    sketched = monthly.groupBy("month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("_v", lg_k)).alias("_estimate"),
        F.count(F.lit(1)).cast(LongType()).alias("rows"),
    )
    small = sketched.where(F.col("_estimate") < EXACT_BELOW).select("month")
    # Calendar months: at most one row per month, so this side is small by construction.
    exact = (
        monthly.join(F.broadcast(small), "month", "left_semi")
        .groupBy("month")
        .agg(F.countDistinct("_v").cast(LongType()).alias("_exact"))
    )
    return sketched.join(exact, "month", "left").select(
        "month", F.coalesce("_exact", "_estimate").cast(LongType()).alias("customers"), "rows"
    )


def monthly_customer_sketches(wide: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per month, the binary HLL sketch of customers, so later rollups merge sketches instead of rescanning rows."""
    return wide.groupBy(month_start().alias("month")).agg(F.hll_sketch_agg("customer_name", lg_k).alias("sketch"))


def price_quantiles(wide: DataFrame, group: str, quantiles: dict[str, float], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group with a priced row: approximate quantiles of ``sale_price`` and the exact priced-row count."""
    priced = wide.where(F.col("sale_price").isNotNull())
    probs = list(quantiles.values())
    grouped = priced.groupBy(group).agg(
        F.percentile_approx("sale_price", probs, accuracy).alias("_q"),
        F.count(F.lit(1)).cast(LongType()).alias("rows"),
    )
    return grouped.select(
        group,
        *[F.col("_q")[i].cast(PRICE).alias(name) for i, name in enumerate(quantiles)],
        "rows",
    )


def approx_price_quantiles_by_make(wide: DataFrame) -> DataFrame:
    return price_quantiles(wide, "car_make", {"p50": 0.5, "p90": 0.9})


def approx_median_price_by_seller(wide: DataFrame) -> DataFrame:
    return price_quantiles(wide, "sales_person_name", {"median": 0.5})
