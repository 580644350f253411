"""Reading the input tables of a job from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from autoledger.operators.marts import wide_sales
from autoledger.operators.staging import key_sales, stage_sales
from autoledger.schemas import RAW_COLUMNS

RAW = "car_sales_raw"
FACT = "car_sales_fact"
CAR_DIM = "car_dim"
SELLER_DIM = "seller_dim"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, RAW).select(*RAW_COLUMNS)


def fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, FACT)


def car_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, CAR_DIM)


def seller_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, SELLER_DIM)


def staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_sales(raw(spark, tables_dir))


def keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_sales(raw(spark, tables_dir))


def wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide reporting rows over the published fact and dimensions, built lazily."""
    return wide_sales(fact(spark, tables_dir), car_dim(spark, tables_dir), seller_dim(spark, tables_dir))


# Reference SQL (DuckDB) for the wide reporting rows, used as the first CTE of the
# dashboard queries' reference SQL.
WIDE_SQL = """
WITH w AS (
    SELECT f.sale_id, f.sale_date, f.customer_name, f.comm_rate, f.comm_earned, f.sale_price,
           c.car_make, c.car_model, c.car_year, s.sales_person AS sales_person_name, f.loaded_at
    FROM car_sales_fact f
    LEFT JOIN car_dim c ON f.car_id = c.car_id
    LEFT JOIN seller_dim s ON f.sales_person_id = s.sales_person_id
)
"""
