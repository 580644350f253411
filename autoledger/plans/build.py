"""Building the published layers in a warehouse.

Staging and keyed rows are lazy views over the raw table; the dimensions and
the wide table are replaced whole; the fact is upserted in place (or fully
refreshed on request or on first build).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from autoledger.operators.marts import build_car_dim, build_seller_dim, wide_sales
from autoledger.operators.staging import add_sales_keys, fact_rows, stage_sales
from autoledger.schemas import (
    CAR_DIM_SCHEMA,
    CAR_DIM_TABLE,
    FACT_TABLE,
    KEYED_VIEW,
    SELLER_DIM_SCHEMA,
    SELLER_DIM_TABLE,
    STAGED_VIEW,
    WIDE_TABLE,
)
from autoledger.sources.fact_store import FactStore
from autoledger.sources.tables import Warehouse


def fact_store(warehouse: Warehouse) -> FactStore:
    return FactStore(warehouse.spark, warehouse.path("marts", FACT_TABLE))


def publish_staging(warehouse: Warehouse, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Publish the staged and keyed views over ``raw``; returns both lazy frames."""
    staged = stage_sales(raw)
    keyed = add_sales_keys(staged)
    warehouse.publish_view(staged, "staging", STAGED_VIEW)
    warehouse.publish_view(keyed, "intermediate", KEYED_VIEW)
    return staged, keyed


def replace_dimensions(warehouse: Warehouse, keyed: DataFrame) -> dict[str, int]:
    """Rebuild both dimensions from all keyed history."""
    return {CAR_DIM_TABLE: replace_car_dim(warehouse, keyed), SELLER_DIM_TABLE: replace_seller_dim(warehouse, keyed)}


def replace_car_dim(warehouse: Warehouse, keyed: DataFrame) -> int:
    return warehouse.replace(build_car_dim(keyed), "marts", CAR_DIM_TABLE)


def replace_seller_dim(warehouse: Warehouse, keyed: DataFrame) -> int:
    return warehouse.replace(build_seller_dim(keyed), "marts", SELLER_DIM_TABLE)


def refresh_fact(warehouse: Warehouse, keyed: DataFrame, full_refresh: bool = False) -> int:
    """Build the fact from every keyed row on the first run or on request; otherwise upsert the delta."""
    store = fact_store(warehouse)
    if full_refresh or not store.exists():
        return store.replace(fact_rows(keyed))
    return store.load_incremental(keyed)


def read_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {
        FACT_TABLE: fact_store(warehouse).read(),
        CAR_DIM_TABLE: warehouse.read("marts", CAR_DIM_TABLE, CAR_DIM_SCHEMA),
        SELLER_DIM_TABLE: warehouse.read("marts", SELLER_DIM_TABLE, SELLER_DIM_SCHEMA),
    }


def publish_wide_table(warehouse: Warehouse, fact: DataFrame, cars: DataFrame, sellers: DataFrame) -> int:
    """Replace the wide reporting table with the fact joined to both dimensions."""
    return warehouse.replace(wide_sales(fact, cars, sellers), "marts", WIDE_TABLE)


def import_published_marts(warehouse: Warehouse, fact: DataFrame, cars: DataFrame, sellers: DataFrame) -> None:
    """Adopt already-published marts into this warehouse's layout (fact partitioned by sale month)."""
    fact_store(warehouse).replace(fact)
    warehouse.replace(cars.select(*CAR_DIM_SCHEMA.names), "marts", CAR_DIM_TABLE)
    warehouse.replace(sellers.select(*SELLER_DIM_SCHEMA.names), "marts", SELLER_DIM_TABLE)
