"""Staging and keying of raw landing rows.

Both steps are single narrow projections (no shuffle), so they fuse into the
scan's whole-stage-codegen span and stream at scan speed. The undated filter
is pushed below the projection by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autoledger.functions.dates import parse_sale_date
from autoledger.functions.keys import surrogate_key
from autoledger.functions.nulls import null_if_token
from autoledger.functions.numbers import safe_decimal, safe_int, safe_timestamp
from autoledger.schemas import FACT_COLUMNS, KEYED_SCHEMA, STAGED_SCHEMA

#: The staged values that name a sale.
SALE_KEY = ("sale_date", "customer_name", "sale_price", "sales_person")


def _text(name: str):
    return F.trim(null_if_token(name))


def typed_sales(raw: DataFrame) -> DataFrame:
    """Rename and type the raw columns; keeps undated rows (their ``sale_date`` is NULL).

    Names lose outer U+0020 spaces only; tabs, inner spaces, case and Unicode stay,
    and an all-space name becomes empty rather than NULL.
    """
    return raw.select(
        parse_sale_date("date_text").alias("sale_date"),
        _text("salesperson").alias("sales_person"),
        _text("customer_name").alias("customer_name"),
        _text("car_make").alias("car_make"),
        _text("car_model").alias("car_model"),
        safe_int("car_year").alias("car_year"),
        safe_decimal("sale_price", 12, 2).alias("sale_price"),
        safe_decimal("commission_rate", 10, 5).alias("comm_rate"),
        safe_decimal("commission_earned", 10, 2).alias("comm_earned"),
        safe_timestamp("load_time").alias("loaded_at"),
        F.col("file_name").alias("source_file"),
    )


def drop_undated(df: DataFrame) -> DataFrame:
    """Drop rows whose sale date did not parse; every other NULL survives."""
    return df.where(F.col("sale_date").isNotNull())


def stage_sales(raw: DataFrame) -> DataFrame:
    """Typed, trimmed sale rows with a parseable date, in staged column order."""
    return drop_undated(typed_sales(raw)).select(*STAGED_SCHEMA.names)


def add_sales_keys(staged: DataFrame) -> DataFrame:
    """Append ``sale_id``, ``sales_person_id`` and ``car_id`` hashed from the staged values.

    The sale key omits the car, so two cars sold on one date to one customer at
    one price by one seller share a ``sale_id``; the quality checks report that.
    """
    return staged.withColumns(
        {
            "sale_id": surrogate_key(*SALE_KEY),
            "sales_person_id": surrogate_key("sales_person"),
            "car_id": surrogate_key("car_make", "car_model", "car_year"),
        }
    ).select(*KEYED_SCHEMA.names)


def key_sales(raw: DataFrame) -> DataFrame:
    """Staged rows of the raw table plus their three hash keys."""
    return add_sales_keys(stage_sales(raw))


def fact_rows(keyed: DataFrame) -> DataFrame:
    """The nine fact columns of keyed rows, unchanged: commission is passed through."""
    return keyed.select(*FACT_COLUMNS)


def undated_rows(raw: DataFrame) -> DataFrame:
    """Raw rows, unchanged, that staging drops because their date does not parse."""
    return raw.where(parse_sale_date("date_text").isNull())


def sample_for_ci(raw: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` raw rows in a total order (all columns ascending, NULL first).

    A fixed order makes the sample repeatable, so every mart of a run sees the same rows.
    """
    return raw.orderBy(*[F.col(c).asc_nulls_first() for c in raw.columns]).limit(n)
