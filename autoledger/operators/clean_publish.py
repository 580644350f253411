"""Publishing pending sales without those that would fail the checks.

Every pending row is judged: ``incomplete`` rows miss a value that the marts need, ``conflicting`` ones
disagree with another row of the same sale and load. Of the others the latest load of each sale wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autoledger.functions.keys import surrogate_key
from autoledger.operators.incremental import upsert_by_key
from autoledger.operators.staging import SALE_KEY, add_sales_keys
from autoledger.schemas import FACT_COLUMNS

NEEDED = ("sales_person", "customer_name", "car_make", "car_model", "car_year", "sale_price")


def judge_pending(delta: DataFrame) -> DataFrame:
    """Staged pending rows with their keys, ``reason`` and ``accepted``.

    ``reason`` is ``incomplete``, ``conflicting`` or NULL for rows that may be published. ``accepted`` marks
    one of those per sale, of its latest load.
    """
    incomplete = F.lit(False)
    for name in NEEDED:
        incomplete = incomplete | F.col(name).isNull()
    # Only complete rows are compared, so rows that lack the same values never gather under one key. They are
    # shuffled once, by sale, and get their long keys afterwards.
    complete = add_sales_keys(delta.where(~incomplete).repartition(surrogate_key(*SALE_KEY)))
    row = F.struct(*FACT_COLUMNS)
    same_sale = Window.partitionBy("sale_id")
    same_load = Window.partitionBy("sale_id", "loaded_at")
    agree = F.min(row).over(same_load).eqNullSafe(F.max(row).over(same_load))
    complete = complete.withColumn("reason", F.when(~agree, "conflicting"))
    latest = same_sale.orderBy(F.col("reason").asc_nulls_first(), F.col("loaded_at").desc_nulls_last(), F.desc("sales_person"))
    complete = complete.withColumn("accepted", F.col("reason").isNull() & (F.row_number().over(latest) == 1))
    set_aside = add_sales_keys(delta.where(incomplete)).withColumns({"reason": F.lit("incomplete"), "accepted": F.lit(False)})
    return complete.unionByName(set_aside)


def accepted_sales(judged: DataFrame) -> DataFrame:
    """One row per publishable ``sale_id``, of its latest load: the fact columns and the seller's name."""
    return judged.where("accepted").select(*FACT_COLUMNS, "sales_person")


def clean_fact(fact: DataFrame, accepted: DataFrame) -> DataFrame:
    """The accepted rows, and every fact row of a sale that has none."""
    return upsert_by_key(fact, accepted)


def covering_dimension(published: DataFrame, fresh: DataFrame, key: str) -> DataFrame:
    """The published dimension and the rows of ``fresh`` whose key it lacks."""
    columns = published.columns
    return published.unionByName(fresh.select(*columns).join(published.select(key), key, "left_anti").dropDuplicates([key]))


def commission_payout(fact: DataFrame, accepted: DataFrame) -> DataFrame:
    """What each seller is owed for the accepted sales, less what ``fact`` already holds for the same sales."""
    paid = fact.join(accepted.select("sale_id"), "sale_id", "left_semi").groupBy("sale_id").agg(
        F.sum(F.coalesce("comm_earned", F.lit(0))).alias("paid")
    )
    new, earned = F.col("paid").isNull(), F.coalesce("comm_earned", F.lit(0))

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(20,2)")

    return (
        accepted.join(paid, "sale_id", "left")
        .groupBy("sales_person_id")
        .agg(
            F.max("sales_person").alias("sales_person"),
            F.count_if(new).alias("new_sales"),
            total(F.when(new, earned)).alias("new_commission"),
            F.count_if(~new).alias("corrected_sales"),
            total(F.when(~new, earned - F.col("paid"))).alias("adjustment"),
        )
        .withColumn("payable", (F.col("new_commission") + F.col("adjustment")).cast("decimal(20,2)"))
    )
