"""Safe casts from landing text: a value that does not convert becomes NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from autoledger.functions.nulls import ident, null_if_token_sql


def _cast(name: str, sql_type: str) -> Column:
    return F.expr(f"try_cast({null_if_token_sql(ident(name))} AS {sql_type})")


def safe_int(name: str) -> Column:
    """Integer from numeric text (``2019``, ``2019.0``, ``2.019e3``), rounded half up; else NULL."""
    return F.expr(f"try_cast(try_cast({null_if_token_sql(ident(name))} AS DECIMAL(38, 0)) AS INT)")


def safe_decimal(name: str, precision: int, scale: int) -> Column:
    """Decimal(precision, scale) from plain or exponent text, rounded half up.

    Text that is not a number (``$23,450``) or that overflows the precision is NULL.
    """
    return _cast(name, f"DECIMAL({int(precision)}, {int(scale)})")


def safe_double(name: str) -> Column:
    """Double from numeric text at full precision; else NULL."""
    return _cast(name, "DOUBLE")


def safe_timestamp(name: str) -> Column:
    """Zone-less timestamp from ``yyyy-MM-dd HH:mm:ss`` text; else NULL."""
    return _cast(name, "TIMESTAMP_NTZ")
