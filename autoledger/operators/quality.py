"""Declared data-quality checks over staged, keyed and mart relations.

Each check is a query whose result rows are violations; the report counts them.
NULL checks of one relation share a single aggregate (one scan, ``count_if`` per
column); uniqueness, relationship and accepted-value checks are a grouped
aggregate, an anti-join and a grouped filter. All 27 checks are unioned into a
single plan, so one action evaluates the whole report.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from autoledger.operators.joins import BROADCAST_MAX_ROWS, row_count_at_most
from autoledger.schemas import ACCEPTED_MAKES, CAR_DIM_TABLE, FACT_TABLE, KEYED_VIEW, SELLER_DIM_TABLE, STAGED_VIEW


@dataclass(frozen=True)
class Check:
    relation: str
    column: str
    kind: str  # not_null | unique | relationships | accepted_values
    parent: str | None = None
    field: str | None = None
    values: tuple[str, ...] = ()
    severity: str = "error"


def _not_null(relation: str, *cols: str) -> list[Check]:
    return [Check(relation, c, "not_null") for c in cols]


# The declared checks, in report order.
DEFAULT_CHECKS: tuple[Check, ...] = tuple(
    _not_null(STAGED_VIEW, "sale_date", "sales_person", "customer_name", "car_make", "car_model", "car_year", "sale_price")
    + _not_null(KEYED_VIEW, "sale_id", "sales_person_id", "car_id", "sale_date", "sale_price")
    + [Check(KEYED_VIEW, "sale_id", "unique")]
    + _not_null(FACT_TABLE, "sale_id", "car_id", "sales_person_id", "sale_price")
    + [
        Check(FACT_TABLE, "sale_id", "unique"),
        Check(FACT_TABLE, "car_id", "relationships", parent=CAR_DIM_TABLE, field="car_id"),
        Check(FACT_TABLE, "sales_person_id", "relationships", parent=SELLER_DIM_TABLE, field="sales_person_id"),
    ]
    + _not_null(CAR_DIM_TABLE, "car_id", "car_make")
    + [
        Check(CAR_DIM_TABLE, "car_id", "unique"),
        Check(CAR_DIM_TABLE, "car_make", "accepted_values", values=ACCEPTED_MAKES, severity="warn"),
    ]
    + _not_null(SELLER_DIM_TABLE, "sales_person_id", "sales_person")
    + [Check(SELLER_DIM_TABLE, "sales_person_id", "unique")]
)

LAYER_OF_RELATION: dict[str, str] = {
    STAGED_VIEW: "staging",
    KEYED_VIEW: "intermediate",
    FACT_TABLE: "marts",
    CAR_DIM_TABLE: "marts",
    SELLER_DIM_TABLE: "marts",
}


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values occurring more than once, with ``n_records``."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def _parent_keys(parent: DataFrame, field: str, name: str) -> DataFrame:
    keys = parent.select(F.col(field).alias(name)).where(F.col(name).isNotNull()).distinct()
    # Dimension keys are broadcast only when their count is proven small.
    return F.broadcast(keys) if row_count_at_most(keys, BROADCAST_MAX_ROWS) else keys


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows with a non-NULL key that no parent row has."""
    keys = _parent_keys(parent, field, col)
    return child.where(F.col(col).isNotNull()).join(keys, on=col, how="left_anti")


def check_accepted_values(df: DataFrame, col: str, values: tuple[str, ...]) -> DataFrame:
    """Distinct non-NULL values outside ``values``, with ``n_records``."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def _status(check: Check) -> F.Column:
    return F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit(check.severity))


def _labelled(df: DataFrame, check: Check, failures: F.Column) -> DataFrame:
    return df.select(
        F.lit(check.relation).alias("relation"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.kind).alias("check"),
        failures.cast(LongType()).alias("failures"),
    ).withColumn("status", _status(check))


def _failure_count(check: Check, frames: dict[str, DataFrame]) -> DataFrame:
    df = frames[check.relation]
    if check.kind == "unique":
        return _labelled(check_unique(df, check.column).agg(F.count(F.lit(1)).alias("n")), check, F.col("n"))
    if check.kind == "relationships":
        orphans = check_relationship(df, check.column, frames[check.parent], check.field)
        return _labelled(orphans.agg(F.count(F.lit(1)).alias("n")), check, F.col("n"))
    if check.kind == "accepted_values":
        outside = check_accepted_values(df, check.column, check.values)
        return _labelled(outside.agg(F.count(F.lit(1)).alias("n")), check, F.col("n"))
    raise ValueError(f"unknown check kind {check.kind}")


def quality_report(frames: dict[str, DataFrame], checks: tuple[Check, ...] = DEFAULT_CHECKS) -> DataFrame:
    """One row per check: relation, column_name, check, failures and pass / warn / error."""
    parts: list[DataFrame] = []
    null_checks: dict[str, list[Check]] = {}
    for check in checks:
        if check.kind == "not_null":
            null_checks.setdefault(check.relation, []).append(check)
    for relation, group in null_checks.items():
        counts = frames[relation].agg(
            *[F.count_if(F.col(c.column).isNull()).cast(LongType()).alias(c.column) for c in group]
        )
        long = counts.unpivot([], [c.column for c in group], "column_name", "failures")
        parts.append(
            long.select(
                F.lit(relation).alias("relation"),
                "column_name",
                F.lit("not_null").alias("check"),
                "failures",
                F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("error")).alias("status"),
            )
        )
    parts.extend(_failure_count(c, frames) for c in checks if c.kind != "not_null")
    report = reduce(DataFrame.unionByName, parts)
    order = {(c.relation, c.column, c.kind): i for i, c in enumerate(checks)}
    index = F.create_map(
        *[x for (r, col, k), i in order.items() for x in (F.lit(f"{r}|{col}|{k}"), F.lit(i))]
    )
    key = F.concat_ws("|", "relation", "column_name", "check")
    return report.withColumn("_order", index[key]).orderBy("_order").drop("_order")


def check_failures(frames: dict[str, DataFrame], check: Check) -> DataFrame:
    """The failing values of one check: relation, column_name, check, value (as text), n_records."""
    df = frames[check.relation]
    if check.kind == "not_null":
        rows = df.agg(F.count_if(F.col(check.column).isNull()).alias("n_records")).where(F.col("n_records") > 0)
        value = F.lit(None).cast(StringType())
    elif check.kind == "unique":
        rows = check_unique(df, check.column)
        value = F.col(check.column).cast(StringType())
    elif check.kind == "relationships":
        orphans = check_relationship(df, check.column, frames[check.parent], check.field)
        rows = orphans.groupBy(check.column).agg(F.count(F.lit(1)).alias("n_records"))
        value = F.col(check.column).cast(StringType())
    elif check.kind == "accepted_values":
        rows = check_accepted_values(df, check.column, check.values)
        value = F.col(check.column).cast(StringType())
    else:
        raise ValueError(f"unknown check kind {check.kind}")
    return rows.select(
        F.lit(check.relation).alias("relation"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.kind).alias("check"),
        value.alias("value"),
        F.col("n_records").cast(LongType()).alias("n_records"),
    )


def all_check_failures(frames: dict[str, DataFrame], checks: tuple[Check, ...] = DEFAULT_CHECKS) -> DataFrame:
    """The failing values of every check in one relation, with ``check_table`` naming each check.

    The not-null checks of one relation share a single aggregate (one pass
    computes every column's NULL count), so a relation is scanned once for all
    of them rather than once per column.
    """
    parts: list[DataFrame] = []
    null_checks: dict[str, list[Check]] = {}
    for check in checks:
        if check.kind == "not_null":
            null_checks.setdefault(check.relation, []).append(check)
        else:
            parts.append(check_failures(frames, check))
    for relation, group in null_checks.items():
        counts = frames[relation].agg(
            *[F.count_if(F.col(c.column).isNull()).cast(LongType()).alias(c.column) for c in group]
        )
        long = counts.unpivot([], [c.column for c in group], "column_name", "n_records")
        parts.append(
            long.where(F.col("n_records") > 0).select(
                F.lit(relation).alias("relation"),
                "column_name",
                F.lit("not_null").alias("check"),
                F.lit(None).cast(StringType()).alias("value"),
                "n_records",
            )
        )
    failures = reduce(DataFrame.unionByName, parts)
    return failures.withColumn("check_table", F.concat_ws("__", "relation", "check", "column_name"))


def checks_of_layers(layers: set[str], checks: tuple[Check, ...] = DEFAULT_CHECKS) -> tuple[Check, ...]:
    return tuple(c for c in checks if LAYER_OF_RELATION.get(c.relation) in layers)
