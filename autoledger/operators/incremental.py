"""Incremental fact maintenance: high-water mark, pending delta, upsert by sale key.

The delta is every keyed row loaded strictly after the fact's largest
``loaded_at`` (an empty fact lets everything in), so late sales of old months
are picked up by load time. A delta that repeats a ``sale_id`` is rejected
whole. Because ``sale_date`` is part of ``sale_id``, a key never moves between
sale months: an upsert only needs the fact's partitions for the months present
in the delta.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autoledger.functions.numbers import safe_timestamp
from autoledger.schemas import FACT_COLUMNS


class DuplicateDeltaKeys(ValueError):
    """The pending delta holds a ``sale_id`` more than once; the load is refused."""


def high_water_mark(fact: DataFrame) -> dt.datetime | None:
    """The fact's largest ``loaded_at`` (one scalar), or None for an empty fact."""
    return fact.agg(F.max("loaded_at").alias("mark")).first()["mark"]


def after_mark(mark: dt.datetime | None, col: str = "loaded_at") -> Column:
    """Rows loaded strictly after ``mark``; every row when there is no mark."""
    if mark is None:
        return F.lit(True)
    return F.col(col) > F.lit(mark)


def pending_delta(keyed: DataFrame, mark: dt.datetime | None) -> DataFrame:
    return keyed.where(after_mark(mark))


def repeated_delta_keys(delta: DataFrame, fact: DataFrame | None = None) -> DataFrame:
    """Sale keys occurring in two or more delta rows, with their loads and files.

    ``in_fact`` tells whether the published fact already has the key.
    """
    repeated = delta.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("loaded_at").alias("loads"),
        F.sort_array(F.collect_set("source_file")).alias("source_files"),
    ).where(F.col("n_records") > 1)
    if fact is None:
        return repeated.withColumn("in_fact", F.lit(False))
    known = fact.select("sale_id").where(F.col("sale_id").isNotNull()).distinct().withColumn("in_fact", F.lit(True))
    return repeated.join(known, on="sale_id", how="left").select(
        "sale_id", "n_records", "loads", "source_files", F.coalesce("in_fact", F.lit(False)).alias("in_fact")
    )


def has_repeated_keys(delta: DataFrame) -> bool:
    """True when some ``sale_id`` occurs twice in the delta (stops at the first one found)."""
    return not delta.groupBy("sale_id").count().where(F.col("count") > 1).isEmpty()


def upsert_by_key(fact: DataFrame, delta: DataFrame, key: str = "sale_id") -> DataFrame:
    """Fact rows whose key is not in the delta, plus every delta row (nine fact columns)."""
    keys = delta.select(key).distinct()
    kept = fact.select(*FACT_COLUMNS).join(keys, on=key, how="left_anti")
    return kept.unionByName(delta.select(*FACT_COLUMNS))


def replay_plan(keyed: DataFrame, mark: dt.datetime | None, resumed: Collection[dt.datetime] = ()) -> DataFrame:
    """One row per distinct load time of the keyed rows, with what a replay does with it.

    Loads are taken in increasing load time. A load at or before the starting
    mark (or with no parseable load time) is ``skipped``; the first later load
    that repeats a ``sale_id`` is ``stopped`` and every load after it ``not_reached``;
    the rest are ``applied``. Each applied load raises the mark to its own time,
    so the starting mark decides every skip. Loads at the times ``resumed`` count as later than the
    mark: some of their rows were applied before, and more of them have come.
    """
    # One pass over the keys counts rows and repeats. The files are looked up by a text that also stands for a
    # missing load time, so Spark leaves that second pass out where nobody asks for them.
    load = F.coalesce(F.col("loaded_at").cast("string"), F.lit("")).alias("load")
    repeated = F.count_if(F.col("loaded_at").isNotNull() & (F.col("count") > 1))
    per_load = (
        keyed.groupBy("loaded_at", "sale_id").count()
        .groupBy("loaded_at").agg(F.sum("count").alias("rows"), repeated.alias("repeated_keys"))
    )
    files = keyed.groupBy(load).agg(F.sort_array(F.collect_set("source_file")).alias("source_files"))
    plan = per_load.withColumn("load", load).join(files, on="load", how="left").select("loaded_at", "rows", "source_files", "repeated_keys")
    later = after_mark(mark) | F.col("loaded_at").isin(sorted(resumed)) if resumed else after_mark(mark)
    eligible = F.col("loaded_at").isNotNull() & later
    # One row per load, so this ordered window stays small.
    by_time = Window.orderBy(F.col("loaded_at").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    blocked_before = F.max(F.when(eligible & (F.col("repeated_keys") > 0), 1).otherwise(0)).over(by_time)
    status = (
        F.when(~eligible | F.col("loaded_at").isNull(), F.lit("skipped"))
        .when(F.coalesce(blocked_before, F.lit(0)) > 0, F.lit("not_reached"))
        .when(F.col("repeated_keys") > 0, F.lit("stopped"))
        .otherwise(F.lit("applied"))
    )
    return plan.withColumn("status", status).orderBy(F.col("loaded_at").asc_nulls_first())


def applied_winners(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """For each key touched by an ``applied`` load of ``plan``, the row of the latest such load.

    Applying loads one after another leaves exactly these rows for their keys,
    since each applied load holds a key at most once.
    """
    applied_times = plan.where(F.col("status") == "applied").select("loaded_at")
    # One row per load: the plan is small by construction.
    applied = keyed.join(F.broadcast(applied_times), on="loaded_at", how="left_semi")
    latest = Window.partitionBy("sale_id").orderBy(F.col("loaded_at").desc())
    return applied.withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") == 1).drop("_rank")


def replay_loads(fact: DataFrame, keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """The fact after applying every ``applied`` load of ``plan`` in order, in one pass."""
    return upsert_by_key(fact, applied_winners(keyed, plan))


CORRECTED_COLUMNS: tuple[str, ...] = (
    "car_id",
    "sales_person_id",
    "sale_date",
    "customer_name",
    "sale_price",
    "comm_rate",
    "comm_earned",
)


def upsert_corrections(fact: DataFrame, delta: DataFrame) -> DataFrame:
    """Published rows that the delta would replace, paired with their replacements by ``sale_id``.

    ``changed`` names the columns that differ (NULL equal to NULL), in a fixed
    order; it is empty when only the load time differs. Only keys present on
    both sides meet in this equi-join.
    """
    old = fact.select("sale_id", *[F.col(c).alias(f"old_{c}") for c in CORRECTED_COLUMNS + ("loaded_at",)])
    new = delta.select("sale_id", *[F.col(c).alias(f"new_{c}") for c in CORRECTED_COLUMNS + ("loaded_at",)])
    pairs = old.where(F.col("sale_id").isNotNull()).join(new, on="sale_id", how="inner")
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")), F.lit(c)) for c in CORRECTED_COLUMNS])
    )
    return pairs.select(
        "sale_id",
        "old_car_id",
        "new_car_id",
        "old_comm_rate",
        "new_comm_rate",
        "old_comm_earned",
        "new_comm_earned",
        "old_loaded_at",
        "new_loaded_at",
        changed.alias("changed"),
    )


def stale_loads(raw: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Raw loads that the next incremental load skips: load time at or before the mark, or unparseable."""
    loads = raw.groupBy(F.col("file_name").alias("source_file"), "load_time").agg(
        F.count(F.lit(1)).cast("bigint").alias("raw_rows")
    )
    if mark is None:
        return loads.where(F.lit(False)).select(
            "source_file",
            safe_timestamp("load_time").alias("loaded_at"),
            "raw_rows",
            F.lit(False).alias("equal_to_mark"),
        )
    typed = loads.withColumn("loaded_at", safe_timestamp("load_time"))
    stale = typed.where(F.col("loaded_at").isNull() | (F.col("loaded_at") <= F.lit(mark)))
    return stale.select(
        "source_file",
        "loaded_at",
        "raw_rows",
        F.coalesce(F.col("loaded_at") == F.lit(mark), F.lit(False)).alias("equal_to_mark"),
    )
