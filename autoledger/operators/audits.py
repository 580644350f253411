"""Audits of keyed rows and the published marts: duplicates, orphans, drift, coverage.

Grouped counts are taken before any join (pre-aggregation), so a hot key
reaches the join as one row; dimension sides are broadcast only after a size
check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType

from autoledger.functions.text import fold_spelling
from autoledger.operators.analytics import money_sum, month_start
from autoledger.operators.joins import lookup_join
from autoledger.operators.marts import build_car_dim, build_seller_dim
from autoledger.schemas import ACCEPTED_MAKES, COMMISSION_SUM, FACT_COLUMNS


def duplicate_sale_ids(relations: dict[str, DataFrame]) -> DataFrame:
    """Per relation, non-NULL sale keys on two or more rows, with how many rows are exact copies.

    Exact copies are counted in two grouped passes: identical rows collapse
    first (NULL equal to NULL), then the key's row and distinct-row counts follow.
    """
    parts = []
    for name, df in relations.items():
        rows = df.where(F.col("sale_id").isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = rows.groupBy("sale_id").agg(
            F.sum("_n").cast(LongType()).alias("n_records"),
            F.count(F.lit(1)).cast(LongType()).alias("_distinct"),
        )
        parts.append(
            per_key.where(F.col("n_records") > 1).select(
                F.lit(name).alias("relation"),
                "sale_id",
                "n_records",
                (F.col("n_records") - F.col("_distinct")).alias("exact_copies"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _orphans(fact: DataFrame, column: str, dim: DataFrame) -> DataFrame:
    per_key = fact.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        money_sum("sale_price").alias("revenue"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )
    known = dim.select(column).where(F.col(column).isNotNull()).distinct().withColumn("_known", F.lit(True))
    joined = lookup_join(per_key, known, column)
    return joined.where(F.col("_known").isNull()).select(
        F.lit(column).alias("column_name"),
        F.col(column).alias("key"),
        "fact_rows",
        "revenue",
        "first_sale",
        "last_sale",
    )


def orphan_fact_keys(fact: DataFrame, cars: DataFrame, sellers: DataFrame) -> DataFrame:
    """Fact keys (car or seller) with no row in their dimension, with their rows, revenue and date span."""
    return _orphans(fact, "car_id", cars).unionByName(_orphans(fact, "sales_person_id", sellers))


def unknown_makes(cars: DataFrame, fact: DataFrame, accepted: tuple[str, ...] = ACCEPTED_MAKES) -> DataFrame:
    """Makes of the car dimension outside the accepted list, with their cars and fact rows."""
    outside = cars.where(F.col("car_make").isNotNull() & ~F.col("car_make").isin(*accepted)).select(
        "car_id", "car_make"
    )
    per_car = fact.groupBy("car_id").agg(F.count(F.lit(1)).alias("_rows"))
    with_rows = lookup_join(outside, per_car, "car_id")
    return with_rows.groupBy("car_make").agg(
        F.count(F.lit(1)).cast(LongType()).alias("cars"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast(LongType()).alias("fact_rows"),
    )


def exact_duplicates(fact: DataFrame) -> DataFrame:
    """Distinct full fact rows (NULL equal to NULL) occurring two or more times, with ``copies``."""
    return (
        fact.select(*FACT_COLUMNS)
        .groupBy(*FACT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def _label(*parts: Column) -> Column:
    return F.concat_ws(" ", *[F.coalesce(p.cast(StringType()), F.lit("NULL")) for p in parts])


def _changes(rebuilt: DataFrame, published: DataFrame, key: str, dimension: str, label) -> DataFrame:
    new = rebuilt.select(F.col(key).alias("key"), label(rebuilt).alias("_new_label"))
    old = published.select(F.col(key).alias("key"), label(published).alias("_old_label"))
    both = new.withColumn("_in_new", F.lit(True)).join(old.withColumn("_in_old", F.lit(True)), "key", "full_outer")
    return both.where(F.col("_in_new").isNull() | F.col("_in_old").isNull()).select(
        F.lit(dimension).alias("dimension"),
        "key",
        F.when(F.col("_in_new"), F.lit("added")).otherwise(F.lit("dropped")).alias("change"),
        F.coalesce("_new_label", "_old_label").alias("label"),
    )


def dimension_changes(keyed: DataFrame, cars: DataFrame, sellers: DataFrame) -> DataFrame:
    """Cars and sellers that a rebuild from the keyed rows would add to or drop from the published dimensions."""

    def car_label(df: DataFrame) -> Column:
        return _label(df["car_make"], df["car_model"], df["car_year"])

    def seller_label(df: DataFrame) -> Column:
        return _label(df["sales_person"])

    return _changes(build_car_dim(keyed), cars, "car_id", "car", car_label).unionByName(
        _changes(build_seller_dim(keyed), sellers, "sales_person_id", "seller", seller_label)
    )


def fact_raw_reconciliation(keyed: DataFrame, fact: DataFrame) -> DataFrame:
    """Per sale month: rows and revenue on the raw and fact sides, and keys missing on either side.

    A key counts as missing when the other side lacks it in any month. Each side
    is first collapsed to distinct (month, key) pairs, then anti-joined against
    the other side's distinct keys.
    """

    def side(df: DataFrame, prefix: str) -> tuple[DataFrame, DataFrame]:
        dated = df.withColumn("sale_month", month_start())
        totals = dated.groupBy("sale_month").agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"), money_sum("sale_price").alias(f"{prefix}_revenue")
        )
        keys = dated.where(F.col("sale_id").isNotNull()).select("sale_month", "sale_id").distinct()
        return totals, keys

    raw_totals, raw_keys = side(keyed, "raw")
    fact_totals, fact_keys = side(fact, "fact")

    def missing(keys: DataFrame, other: DataFrame, name: str) -> DataFrame:
        absent = keys.join(other.select("sale_id").distinct(), "sale_id", "left_anti")
        return absent.groupBy("sale_month").agg(F.count(F.lit(1)).cast(LongType()).alias(name))

    months = (
        raw_totals.join(fact_totals, "sale_month", "full_outer")
        .join(missing(raw_keys, fact_keys, "raw_keys_missing"), "sale_month", "left")
        .join(missing(fact_keys, raw_keys, "fact_keys_not_in_raw"), "sale_month", "left")
    )
    return months.select(
        F.col("sale_month").cast(DateType()).alias("sale_month"),
        F.coalesce("raw_rows", F.lit(0)).cast(LongType()).alias("raw_rows"),
        F.coalesce("fact_rows", F.lit(0)).cast(LongType()).alias("fact_rows"),
        F.coalesce("raw_revenue", F.lit(0)).cast("decimal(22,2)").alias("raw_revenue"),
        F.coalesce("fact_revenue", F.lit(0)).cast("decimal(22,2)").alias("fact_revenue"),
        F.coalesce("raw_keys_missing", F.lit(0)).cast(LongType()).alias("raw_keys_missing"),
        F.coalesce("fact_keys_not_in_raw", F.lit(0)).cast(LongType()).alias("fact_keys_not_in_raw"),
    )


def fact_load_coverage(fact: DataFrame) -> DataFrame:
    """Rows, revenue and commission per (load, sale month); ``late`` when the month precedes the load's prior month."""
    grouped = fact.groupBy("loaded_at", month_start().alias("sale_month")).agg(
        F.count(F.lit(1)).cast(LongType()).alias("rows"),
        money_sum("sale_price").alias("revenue"),
        money_sum("comm_earned", COMMISSION_SUM).alias("commission"),
    )
    prior_month = F.add_months(F.trunc(F.to_date("loaded_at"), "month"), -1)
    return grouped.withColumn("late", F.col("sale_month") < prior_month)


def sale_key_collisions(keyed: DataFrame) -> DataFrame:
    """Sale keys carried by rows of two or more different cars."""
    per_key_car = keyed.groupBy("sale_id", "car_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.collect_set("loaded_at").alias("_loads")
    )
    return (
        per_key_car.groupBy("sale_id")
        .agg(
            F.sum("_rows").cast(LongType()).alias("rows"),
            F.count(F.lit(1)).cast(LongType()).alias("cars"),
            F.size(F.array_distinct(F.flatten(F.collect_list("_loads")))).cast(LongType()).alias("loads"),
        )
        .where(F.col("cars") >= 2)
    )


def spelling_variants(staged: DataFrame, columns: tuple[str, ...] = ("sales_person", "car_make")) -> DataFrame:
    """Staged values of each column that fold to the same text (case, inner spacing), with their rows."""
    long = staged.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        ).alias("_v")
    ).select("_v.column_name", "_v.value")
    per_value = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    folded = per_value.withColumn("folded", fold_spelling("value"))
    return (
        folded.groupBy("column_name", "folded")
        .agg(
            F.sort_array(F.collect_list("value")).alias("variants"),
            F.sum("_rows").cast(LongType()).alias("rows"),
        )
        .where(F.size("variants") >= 2)
    )




def dimension_history(keyed: DataFrame) -> DataFrame:
    """Per car and seller key of the keyed rows: label, first and last load carrying it, loads and rows.

    Dates when a car or seller entered and last appeared, so a dimension row
    that a rebuild drops or renames can be traced to its loads. One grouped
    pass per dimension over the key, label and load columns; the output has one
    row per distinct car or seller.
    """

    def history(key: str, dimension: str, label: Column) -> DataFrame:
        return keyed.groupBy(F.col(key).alias("key")).agg(
            F.min(label).alias("label"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.countDistinct("loaded_at").cast(LongType()).alias("loads"),
            F.count(F.lit(1)).cast(LongType()).alias("rows"),
        ).select(F.lit(dimension).alias("dimension"), "key", "label", "first_loaded_at", "last_loaded_at", "loads", "rows")

    cars = history("car_id", "car", _label(F.col("car_make"), F.col("car_model"), F.col("car_year")))
    sellers = history("sales_person_id", "seller", _label(F.col("sales_person")))
    return cars.unionByName(sellers)
