"""Totals of the sales fact that follow each load without totalling the fact again.

The totals are sums by sale month, car and seller. A load adds one set of changes: the sums of its rows
less those of the fact rows that they replace. A reader adds the sets up. Names come from the dimensions
when the totals are read, so the sales of a car that enters its dimension later move to its make by themselves.

A set is named by the fact's mark before its load and counts once the mark has moved on. It is written
before the fact changes: a run that stops in between leaves a set that doesn't count, and the next run
writes it anew under the same name. So each load counts exactly once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autoledger.operators.analytics import month_start
from autoledger.operators.incremental import upsert_by_key
from autoledger.operators.joins import lookup_join
from autoledger.schemas import FACT_COLUMNS
from autoledger.sources.fact_store import FactStore
from autoledger.sources.files import path_exists
from autoledger.sources.tables import replace_path

_SCHEMA = "month date, car_id string, sales_person_id string, units long, revenue decimal(22,2), commission decimal(20,2), since string"
_KEYS = ("month", "car_id", "sales_person_id")
#: The name of the first set, before that of any mark.
_START = "0"


def _sums(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("units").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
        F.coalesce(F.sum("commission"), F.lit(0)).cast("decimal(20,2)").alias("commission"),
    )


def _signed(rows: DataFrame, sign: int) -> DataFrame:
    return rows.select(
        month_start().alias("month"), "car_id", "sales_person_id", F.lit(sign).cast("long").alias("units"),
        (F.col("sale_price") * sign).alias("revenue"), (F.col("comm_earned") * sign).alias("commission"),
    )


def _set_name(mark: dt.datetime) -> str:
    return f"{mark.year:04d}{mark:%m%dT%H%M%S%f}"


@dataclass
class SalesTotals:
    """The stored totals of ``store`` in the folder ``path``."""

    store: FactStore
    path: str

    def start(self, fact: DataFrame) -> None:
        """Total ``fact`` whole; earlier sets are replaced."""
        replace_path(_sums(_signed(fact, 1), _KEYS).withColumn("since", F.lit(_START)), self.path, ["since"])

    def publish(self, sales: DataFrame) -> bool:
        """Upsert ``sales`` (each sale once, loaded after the fact's mark) into the fact, and its change into the totals.

        A fact without a mark has no loads to keep apart, so its totals start anew. Returns whether the fact changed.
        """
        self.store.recover()  # an upsert that was stopped half-way moves the mark
        mark = self.store.mark()
        if not path_exists(self.store.spark, f"{self.path}/_SUCCESS"):
            self.start(self.store.read())
        # Both the changes and the upsert read the sales several times.
        sales = sales.select(*FACT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if mark is None:
                self.start(upsert_by_key(self.store.read(), sales))
            else:
                changes = _signed(sales, 1).unionByName(_signed(self.store.replaced_by(sales), -1))
                replace_path(_sums(changes, _KEYS), f"{self.path}/since={_set_name(mark)}")
            return self.store.upsert(sales)
        finally:
            sales.unpersist()

    def read(self, cars: DataFrame, sellers: DataFrame) -> DataFrame:
        """Units, revenue and commission by month, make and seller name, where any sale is left."""
        spark, mark = self.store.spark, self.store.mark()
        sets = spark.read.schema(_SCHEMA).parquet(self.path)
        sets = sets.where((F.col("since") == _START) if mark is None else (F.col("since") < _set_name(mark)))
        # The sets are added up by name at once: by id there would be almost as many sums as rows to shuffle.
        named = lookup_join(sets, cars.select("car_id", "car_make"), "car_id")
        named = lookup_join(named, sellers.select("sales_person_id", F.col("sales_person").alias("sales_person_name")), "sales_person_id")
        return _sums(named, ("month", "car_make", "sales_person_name")).where("units > 0")
