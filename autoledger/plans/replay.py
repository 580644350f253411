"""Replaying the raw load history onto a fact.

Loads are applied in increasing load time as successive incremental loads. The
per-load decisions (applied, skipped, stopped, not reached) depend only on the
starting mark and on which loads repeat a key, so they are computed up front
in one grouped pass and recorded in a load log; the final fact is then produced
in one distributed pass instead of one job per load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from autoledger.operators.incremental import high_water_mark, replay_loads, replay_plan
from autoledger.schemas import FACT_TABLE
from autoledger.sources.fact_store import FactStore
from autoledger.sources.tables import Warehouse

LOAD_LOG = "fact_load_log"


def replay_load_history(warehouse: Warehouse, fact: DataFrame, keyed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write the replayed fact and the per-load log to ``warehouse``; return both read back."""
    plan = replay_plan(keyed, high_water_mark(fact))
    warehouse.replace(plan, "marts", LOAD_LOG)
    log = warehouse.read("marts", LOAD_LOG)
    store = FactStore(warehouse.spark, warehouse.path("marts", FACT_TABLE))
    store.replace(replay_loads(fact, keyed, log))
    return store.read(), log
