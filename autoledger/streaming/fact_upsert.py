"""Apply raw loads to the fact as they arrive, one load at a time, upserting by ``sale_id``.

Each micro-batch's rows are keyed and grouped by load time; its loads are
applied in increasing load time with the incremental rules against the fact as
it then stands, computed in one pass per batch. A load at or before the current mark adds nothing, which also makes a
replayed batch harmless after a restart. A load that repeats a ``sale_id``
stops the query with an error before it is applied.

A load of many files can be listed while it is being committed and so reach
several micro-batches, also with newer loads between them. The stream notes the
loads that it has applied beside its checkpoint; later parts of them are added,
although they are not after the mark, but replace no sale of a newer load.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from autoledger.operators.incremental import DuplicateDeltaKeys, applied_winners, replay_plan
from autoledger.operators.staging import key_sales
from autoledger.session import shared_dir
from autoledger.sources.fact_store import FactStore
from autoledger.sources.files import read_text_file, write_text_file
from autoledger.streaming.raw_stream import read_raw_stream

APPLIED_LOADS = "applied_loads.json"


def _refuse_rows_in_fact(fact: DataFrame, rest: DataFrame) -> None:
    """Fail if the rest of a load repeats a key of the part that the fact already has."""
    repeated = fact.select("loaded_at", "sale_id").join(rest.select("loaded_at", "sale_id"), ["loaded_at", "sale_id"], "left_semi").first()
    if repeated:
        raise DuplicateDeltaKeys(f"load {repeated.loaded_at} repeats a sale_id; its later part was not applied")


def _without_outdated(fact: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` but those whose sale the fact has from a newer load; stored, since the fact is about to change."""
    shared_dir(fact.sparkSession)
    newer = fact.select(F.col("sale_id").alias("id"), F.col("loaded_at").alias("newer"))
    return rows.join(newer, (F.col("sale_id") == F.col("id")) & (F.col("newer") > F.col("loaded_at")), "left_anti").checkpoint()


def apply_loads(store: FactStore, batch: DataFrame, batch_id: int, checkpoint: str) -> list[tuple]:
    """Apply the loads of a micro-batch in load-time order, in one pass; returns the per-load plan.

    The plan (one row per load) marks loads at or before the current mark as
    skipped and the first load repeating a key as stopped; the loads before it
    are applied together (per key, the latest load's row wins), then the query
    fails on the stopped load.
    """
    if store.swap_pending():
        store.recover()
    keyed = key_sales(batch)
    note = f"{checkpoint.rstrip('/')}/{APPLIED_LOADS}"
    last = json.loads(read_text_file(store.spark, note) or "{}")
    replayed = last.get("batch") == batch_id
    # A replayed batch starts from the loads that were applied before it first ran.
    before = {dt.datetime.fromisoformat(t) for t in last.get("before", []) + ([] if replayed else last.get("applied", []))}
    mark = store.mark()
    plan = replay_plan(keyed, mark, before).select("loaded_at", "status").persist()
    try:
        outcome = [tuple(r) for r in plan.collect()]
        applied = {t for t, status in outcome if status == "applied"}
        if applied:
            winners, resumed = applied_winners(keyed, plan), sorted(applied & before)
            if resumed:
                if not replayed:
                    _refuse_rows_in_fact(store.read(), keyed.where(F.col("loaded_at").isin(resumed)))
                winners = _without_outdated(store.read(), winners)
            # Written before the upsert: a crash between the two repeats the batch from the same state.
            times = {"before": before, "applied": applied - before}
            write_text_file(store.spark, note, json.dumps({"batch": batch_id} | {k: sorted(t.isoformat() for t in v) for k, v in times.items()}))
            store.upsert(winners)
        stopped = [t for t, status in outcome if status == "stopped"]
        if stopped:
            raise DuplicateDeltaKeys(f"load {stopped[0]} repeats a sale_id; it and later loads were not applied")
        return outcome
    finally:
        plan.unpersist()


def start_fact_upsert(
    spark: SparkSession,
    raw_dir: str,
    fact_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    store = FactStore(spark, fact_path)
    writer = read_raw_stream(spark, raw_dir).writeStream.option(
        "checkpointLocation", checkpoint
    ).foreachBatch(lambda batch, batch_id: apply_loads(store, batch, batch_id, checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


__all__ = ["DuplicateDeltaKeys", "apply_loads", "start_fact_upsert"]
