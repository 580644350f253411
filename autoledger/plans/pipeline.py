"""The monthly run: ingest one month's file, then build and check every layer.

Order: raw append (a file already in raw is skipped, so a restarted run never
appends twice) -> staging and keyed views with their checks -> both
dimensions and the fact upsert with their checks -> the wide table. An
error-level check failure stops every later layer and leaves its tables as they
were; warnings do not stop. The keyed history is not cached: each dimension and
check scans only its own columns, and the fact only the loads after its mark.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autoledger.operators import quality as Q
from autoledger.operators.incremental import DuplicateDeltaKeys
from autoledger.operators.staging import sample_for_ci
from autoledger.plans import build
from autoledger.schemas import (
    CAR_DIM_TABLE,
    FACT_TABLE,
    KEYED_VIEW,
    RAW_TABLE,
    SELLER_DIM_TABLE,
    STAGED_VIEW,
)
from autoledger.sources.landing import ingest_month, read_raw
from autoledger.sources.tables import Warehouse

REPORT_SCHEMA = "relation string, column_name string, check string, failures bigint, status string"


@dataclass
class RunResult:
    report: DataFrame
    layers_built: list[str] = field(default_factory=list)
    stopped_at: str | None = None
    rows_ingested: int = 0


def raw_path(warehouse: Warehouse) -> str:
    return warehouse.path(None, RAW_TABLE)


def _failed(report_rows: list) -> bool:
    return any(r["status"] == "error" for r in report_rows)


STEPS: tuple[str, ...] = ("ingest", "staging", "dimensions", "fact", "wide")


def monthly_run(
    spark: SparkSession,
    warehouse: Warehouse,
    landing_dir: str,
    run_date: str,
    loaded_at: str,
    until: str | None = None,
    full_refresh: bool = False,
    sample_rows: int | None = None,
) -> RunResult:
    """Run one month end to end (or up to and including step ``until``); returns the report of the checks that ran.

    ``full_refresh`` builds the fact anew from every keyed row. With ``sample_rows``, for
    continuous-integration runs, every layer is built from the same first raw rows.

    A fact write left unfinished by an earlier run (its new months staged but
    not swapped in) is completed first, from its staged copy.
    """
    if until is not None and until not in STEPS:
        raise ValueError(f"unknown step {until!r}; steps are {STEPS}")
    store = build.fact_store(warehouse)
    if store.swap_pending():
        store.recover()
    ingested = ingest_month(spark, landing_dir, run_date, loaded_at, raw_path(warehouse), skip_loaded=True)
    empty = spark.createDataFrame([], REPORT_SCHEMA)
    if until == "ingest":
        return RunResult(empty, ["ingest"], None, ingested)
    raw = read_raw(spark, raw_path(warehouse))
    if sample_rows is not None:
        raw = sample_for_ci(raw, sample_rows).persist(StorageLevel.MEMORY_AND_DISK)
    staged, keyed = build.publish_staging(warehouse, raw)
    try:
        frames: dict[str, DataFrame] = {STAGED_VIEW: staged, KEYED_VIEW: keyed}
        early_rows = Q.quality_report(frames, Q.checks_of_layers({"staging", "intermediate"})).collect()
        done = ["ingest", "staging"]
        if _failed(early_rows):
            return RunResult(spark.createDataFrame(early_rows, REPORT_SCHEMA), done, "staging", ingested)
        if until == "staging":
            return RunResult(spark.createDataFrame(early_rows, REPORT_SCHEMA), done, None, ingested)

        build.replace_dimensions(warehouse, keyed)
        done.append("dimensions")
        if until != "dimensions":
            try:
                build.refresh_fact(warehouse, keyed, full_refresh)
            except DuplicateDeltaKeys:
                pass  # the fact stays as it was; the keyed uniqueness check has already reported the keys
            done.append("fact")
        frames.update(build.read_marts(warehouse))
        report_rows = early_rows + Q.quality_report(frames, Q.checks_of_layers({"marts"})).collect()
        if _failed(report_rows):
            return RunResult(spark.createDataFrame(report_rows, REPORT_SCHEMA), done, "marts", ingested)
        if until in ("dimensions", "fact"):
            return RunResult(spark.createDataFrame(report_rows, REPORT_SCHEMA), done, None, ingested)

        marts = build.read_marts(warehouse)
        build.publish_wide_table(warehouse, marts[FACT_TABLE], marts[CAR_DIM_TABLE], marts[SELLER_DIM_TABLE])
        done.append("wide")
        return RunResult(spark.createDataFrame(report_rows, REPORT_SCHEMA), done, None, ingested)
    finally:
        if sample_rows is not None:
            raw.unpersist()


def order_report(report: DataFrame) -> DataFrame:
    """Report rows in the declared check order."""
    order = {(c.relation, c.column, c.kind): i for i, c in enumerate(Q.DEFAULT_CHECKS)}
    index = F.create_map(*[x for (r, col, k), i in order.items() for x in (F.lit(f"{r}|{col}|{k}"), F.lit(i))])
    key = F.concat_ws("|", "relation", "column_name", "check")
    return report.withColumn("_o", index[key]).orderBy("_o").drop("_o")
