"""Incremental-load jobs: the pending delta, its blockers and corrections, and load replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from autoledger.jobs import inputs, marts
from autoledger.operators import incremental as I
from autoledger.plans.replay import replay_load_history as replay
from autoledger.session import run_folder
from autoledger.sources.tables import Warehouse


def duplicate_keys_in_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = inputs.fact(spark, tables_dir)
    delta = I.pending_delta(inputs.keyed(spark, tables_dir), I.high_water_mark(fact))
    return I.repeated_delta_keys(delta, fact)


def upsert_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = inputs.fact(spark, tables_dir)
    delta = I.pending_delta(inputs.keyed(spark, tables_dir), I.high_water_mark(fact))
    return I.upsert_corrections(fact, delta)


def stale_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = inputs.fact(spark, tables_dir)
    return I.stale_loads(inputs.raw(spark, tables_dir), I.high_water_mark(fact))


def replay_load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published fact after replaying every raw load in load-time order (see ``plans.replay``)."""
    warehouse = Warehouse(spark, run_folder(spark, "replay"))
    fact, _log = replay(warehouse, inputs.fact(spark, tables_dir), inputs.keyed(spark, tables_dir))
    return fact


# Reference SQL (DuckDB). The keyed rows come from the staging reference SQL.
_DELTA = marts.KEYED_SQL + """
, mark AS (SELECT max(loaded_at) AS m FROM car_sales_fact),
delta AS (SELECT keyed.* FROM keyed, mark WHERE mark.m IS NULL OR keyed.loaded_at > mark.m)
"""
DUPLICATE_KEYS_IN_DELTA_SQL = _DELTA + """
SELECT sale_id, count(*)::BIGINT AS n_records, count(DISTINCT loaded_at)::BIGINT AS loads,
       list_sort(list(DISTINCT source_file)) AS source_files,
       sale_id IN (SELECT sale_id FROM car_sales_fact WHERE sale_id IS NOT NULL) AS in_fact
FROM delta GROUP BY sale_id HAVING count(*) > 1
"""
UPSERT_CORRECTIONS_SQL = _DELTA + """
SELECT f.sale_id, f.car_id AS old_car_id, d.car_id AS new_car_id, f.comm_rate AS old_comm_rate, d.comm_rate AS new_comm_rate,
       f.comm_earned AS old_comm_earned, d.comm_earned AS new_comm_earned,
       f.loaded_at AS old_loaded_at, d.loaded_at AS new_loaded_at,
       list_filter([
         CASE WHEN f.car_id IS DISTINCT FROM d.car_id THEN 'car_id' END,
         CASE WHEN f.sales_person_id IS DISTINCT FROM d.sales_person_id THEN 'sales_person_id' END,
         CASE WHEN f.sale_date IS DISTINCT FROM d.sale_date THEN 'sale_date' END,
         CASE WHEN f.customer_name IS DISTINCT FROM d.customer_name THEN 'customer_name' END,
         CASE WHEN f.sale_price IS DISTINCT FROM d.sale_price THEN 'sale_price' END,
         CASE WHEN f.comm_rate IS DISTINCT FROM d.comm_rate THEN 'comm_rate' END,
         CASE WHEN f.comm_earned IS DISTINCT FROM d.comm_earned THEN 'comm_earned' END
       ], lambda x: x IS NOT NULL) AS changed
FROM car_sales_fact f JOIN delta d ON f.sale_id = d.sale_id
"""
STALE_LOADS_SQL = """
WITH mark AS (SELECT max(loaded_at) AS m FROM car_sales_fact),
loads AS (SELECT file_name, load_time, try_cast(load_time AS TIMESTAMP) AS loaded_at, count(*) AS n
          FROM car_sales_raw GROUP BY 1, 2)
SELECT file_name AS source_file, loaded_at, n::BIGINT AS raw_rows, coalesce(loaded_at = mark.m, false) AS equal_to_mark
FROM loads, mark
WHERE mark.m IS NOT NULL AND (loaded_at IS NULL OR loaded_at <= mark.m)
"""
REPLAY_LOAD_HISTORY_SQL = marts.KEYED_SQL + """
, mark AS (SELECT max(loaded_at) AS m FROM car_sales_fact),
eligible AS (SELECT keyed.* FROM keyed, mark WHERE keyed.loaded_at IS NOT NULL AND (mark.m IS NULL OR keyed.loaded_at > mark.m)),
stops AS (SELECT min(loaded_at) AS s FROM (SELECT loaded_at FROM eligible GROUP BY loaded_at, sale_id HAVING count(*) > 1)),
applied AS (SELECT eligible.* FROM eligible, stops WHERE stops.s IS NULL OR eligible.loaded_at < stops.s),
winners AS (SELECT * FROM applied QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1)
SELECT sale_id, sales_person_id, car_id, sale_date, customer_name, sale_price, comm_rate, comm_earned, loaded_at
FROM car_sales_fact f WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.sale_id = f.sale_id)
UNION ALL
SELECT sale_id, sales_person_id, car_id, sale_date, customer_name, sale_price, comm_rate, comm_earned, loaded_at FROM winners
"""
