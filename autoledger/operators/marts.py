"""Star-schema marts: the two dimensions and the wide reporting table.

Dimensions are distincts over all keyed history. Their cardinality is that of
distinct cars and sellers, so the partial (map-side) aggregate shrinks each
task's rows before the shuffle and a hot seller costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autoledger.operators.joins import lookup_join
from autoledger.schemas import CAR_DIM_COLUMNS, SELLER_DIM_COLUMNS, WIDE_COLUMNS


def build_car_dim(keyed: DataFrame) -> DataFrame:
    """One row per distinct (car_id, make, model, year); NULL attributes form their own car."""
    return keyed.select(*CAR_DIM_COLUMNS).distinct()


def build_seller_dim(keyed: DataFrame) -> DataFrame:
    """One row per distinct (sales_person_id, sales_person); namesakes are one seller."""
    return keyed.select(*SELLER_DIM_COLUMNS).distinct()


def wide_sales(fact: DataFrame, cars: DataFrame, sellers: DataFrame) -> DataFrame:
    """Fact rows with car attributes and seller name; unmatched keys keep their row with NULLs.

    Both joins are many-to-one lookups, so the row count equals the fact's. The
    dimensions are broadcast after a size check (see ``lookup_join``); the fact
    is never shuffled for them.
    """
    car_side = cars.select(*CAR_DIM_COLUMNS)
    seller_side = sellers.select("sales_person_id", F.col("sales_person").alias("sales_person_name"))
    joined = lookup_join(fact, car_side, "car_id")
    joined = lookup_join(joined, seller_side, "sales_person_id")
    return joined.select(*WIDE_COLUMNS)
