"""Layer-building jobs: staged and keyed views, dimensions, the fact and the wide table.

Each job builds its layer in a fresh warehouse under the session's shared
folder and returns what was published (read back from storage for tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from autoledger.jobs import inputs
from autoledger.operators import marts
from autoledger.operators.clean_publish import accepted_sales, clean_fact, covering_dimension, judge_pending
from autoledger.operators.clean_publish import commission_payout as payout_by_seller
from autoledger.operators.incremental import DuplicateDeltaKeys, high_water_mark, pending_delta
from autoledger.operators.quality import quality_report
from autoledger.operators.staging import fact_rows
from autoledger.plans import build
from autoledger.schemas import (
    CAR_DIM_SCHEMA,
    CAR_DIM_TABLE,
    FACT_SCHEMA,
    FACT_TABLE,
    KEYED_VIEW,
    SELLER_DIM_SCHEMA,
    SELLER_DIM_TABLE,
    STAGED_VIEW,
    WIDE_SCHEMA,
    WIDE_TABLE,
)
from autoledger.session import run_folder
from autoledger.sources.sales_totals import SalesTotals
from autoledger.sources.tables import Warehouse


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, run_folder(spark, label))


def stage_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, trimmed, dated sale rows, published as the staging view."""
    warehouse = _warehouse(spark, "stage")
    build.publish_staging(warehouse, inputs.raw(spark, tables_dir))
    return spark.table(f"{warehouse.namespace('staging')}__stg_car_sales")


def key_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows plus sale, seller and car keys, published as the keyed view."""
    warehouse = _warehouse(spark, "keys")
    build.publish_staging(warehouse, inputs.raw(spark, tables_dir))
    return spark.table(f"{warehouse.namespace('intermediate')}__int_sales_prep")


def build_car_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = _warehouse(spark, "car-dim")
    build.replace_car_dim(warehouse, inputs.keyed(spark, tables_dir))
    return warehouse.read("marts", CAR_DIM_TABLE, CAR_DIM_SCHEMA)


def build_seller_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = _warehouse(spark, "seller-dim")
    build.replace_seller_dim(warehouse, inputs.keyed(spark, tables_dir))
    return warehouse.read("marts", SELLER_DIM_TABLE, SELLER_DIM_SCHEMA)


def full_refresh_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact rebuilt from every keyed raw row (all loads, no deduplication)."""
    warehouse = _warehouse(spark, "full-fact")
    build.fact_store(warehouse).replace(fact_rows(inputs.keyed(spark, tables_dir)))
    return build.fact_store(warehouse).read()


def incremental_fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published fact after upserting the raw rows loaded after its mark.

    A delta that repeats a ``sale_id`` is refused: the fact stays as it was and
    the job returns no rows.
    """
    warehouse = _warehouse(spark, "incremental-fact")
    store = build.fact_store(warehouse)
    store.replace(inputs.fact(spark, tables_dir))
    try:
        store.load_incremental(inputs.keyed(spark, tables_dir))
    except DuplicateDeltaKeys:
        return spark.createDataFrame([], FACT_SCHEMA)
    return store.read()


def build_wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = _warehouse(spark, "wide")
    build.publish_wide_table(
        warehouse, inputs.fact(spark, tables_dir), inputs.car_dim(spark, tables_dir), inputs.seller_dim(spark, tables_dir)
    )
    return warehouse.read("marts", WIDE_TABLE, WIDE_SCHEMA)


def full_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide table after rebuilding every layer from all raw rows, whatever was published before.

    Check results are stored beside the marts and don't stop the run.
    """
    warehouse = _warehouse(spark, "full-refresh")
    staged, keyed = build.publish_staging(warehouse, inputs.raw(spark, tables_dir))
    build.replace_dimensions(warehouse, keyed)
    build.refresh_fact(warehouse, keyed, full_refresh=True)
    built = build.read_marts(warehouse)
    build.publish_wide_table(warehouse, built[FACT_TABLE], built[CAR_DIM_TABLE], built[SELLER_DIM_TABLE])
    warehouse.replace(quality_report({STAGED_VIEW: staged, KEYED_VIEW: keyed, **built}), "marts", "quality_report")
    return warehouse.read("marts", WIDE_TABLE, WIDE_SCHEMA)


def _judged_sales(spark: SparkSession, tables_dir: str, warehouse: Warehouse) -> DataFrame:
    """The pending sales with the reason why a row is set aside, stored once for all later steps."""
    delta = pending_delta(inputs.staged(spark, tables_dir), high_water_mark(inputs.fact(spark, tables_dir)))
    warehouse.replace(judge_pending(delta), "intermediate", "pending_sales")
    return warehouse.read("intermediate", "pending_sales")


def _covering_dimensions(spark: SparkSession, tables_dir: str, judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both published dimensions with the cars and sellers of the accepted sales that they lack."""
    accepted = judged.where("accepted")
    cars = covering_dimension(inputs.car_dim(spark, tables_dir), marts.build_car_dim(accepted), "car_id")
    sellers = covering_dimension(inputs.seller_dim(spark, tables_dir), marts.build_seller_dim(accepted), "sales_person_id")
    return cars, sellers


def _publish_dimensions(spark: SparkSession, tables_dir: str, warehouse: Warehouse, judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The covering dimensions, stored once for all later steps."""
    cars, sellers = _covering_dimensions(spark, tables_dir, judged)
    warehouse.replace(cars.select(*CAR_DIM_SCHEMA.names), "marts", CAR_DIM_TABLE)
    warehouse.replace(sellers.select(*SELLER_DIM_SCHEMA.names), "marts", SELLER_DIM_TABLE)
    return warehouse.read("marts", CAR_DIM_TABLE, CAR_DIM_SCHEMA), warehouse.read("marts", SELLER_DIM_TABLE, SELLER_DIM_SCHEMA)


def publish_clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact brought up to date with every pending load, without the rows that would fail the checks.

    Rows set aside go to the ``quarantine`` table with their reason; both dimensions gain the cars and
    sellers of the accepted rows, and the wide table is replaced.
    """
    warehouse = _warehouse(spark, "clean-sales")
    judged = _judged_sales(spark, tables_dir, warehouse)
    warehouse.replace(judged.where("reason is not null").drop("accepted"), "marts", "quarantine")
    accepted = accepted_sales(judged)
    build.fact_store(warehouse).replace(clean_fact(inputs.fact(spark, tables_dir), accepted))
    _publish_dimensions(spark, tables_dir, warehouse, judged)
    published = build.read_marts(warehouse)
    build.publish_wide_table(warehouse, published[FACT_TABLE], published[CAR_DIM_TABLE], published[SELLER_DIM_TABLE])
    return published[FACT_TABLE]


def refresh_sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals by month, make and seller after the pending loads, kept current from the rows that change.

    The totals of the published fact are stored first. Publishing the pending sales then takes the replaced
    rows out of them and adds the accepted ones; the fact isn't totalled again.
    """
    warehouse = _warehouse(spark, "sales-totals")
    store = build.fact_store(warehouse)
    store.replace(inputs.fact(spark, tables_dir))
    totals = SalesTotals(store, warehouse.path("marts", "sales_totals"))
    totals.start(store.read())
    judged = _judged_sales(spark, tables_dir, warehouse)
    totals.publish(accepted_sales(judged))
    return totals.read(*_publish_dimensions(spark, tables_dir, warehouse, judged))


def commission_payout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each seller is owed once the pending loads are published: new sales and corrections."""
    judged = _judged_sales(spark, tables_dir, _warehouse(spark, "payout"))
    return payout_by_seller(inputs.fact(spark, tables_dir), accepted_sales(judged))


# Reference SQL (DuckDB) for staged and keyed rows: the layouts are matched by
# shape, rebuilt as ISO text and validated by a cast, in the same priority order.
_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')"
def keyed_sql(source: str = "car_sales_raw") -> str:
    """Reference SQL CTEs ``r``, ``p``, ``staged`` and ``keyed`` over a raw relation."""
    return f"""
WITH r AS (
    SELECT *, CASE WHEN date_text IS NULL OR date_text IN {_TOKENS} THEN NULL ELSE trim(date_text, ' ') END AS t
    FROM {source}
), p AS (
    SELECT *,
      CASE WHEN regexp_full_match(t, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_cast(
          split_part(t, '/', 3) || '-' || lpad(split_part(t, '/', 1), 2, '0') || '-' || lpad(split_part(t, '/', 2), 2, '0') AS DATE) END AS f1,
      CASE WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
            AND split_part(split_part(t, ' ', 2), ':', 1)::INT < 24
            AND split_part(split_part(t, ' ', 2), ':', 2)::INT < 60
            AND split_part(split_part(t, ' ', 2), ':', 3)::INT < 60 THEN try_cast(
          split_part(split_part(t, ' ', 1), '-', 1) || '-' || lpad(split_part(split_part(t, ' ', 1), '-', 2), 2, '0')
          || '-' || lpad(split_part(split_part(t, ' ', 1), '-', 3), 2, '0') AS DATE) END AS f2,
      CASE WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_cast(
          split_part(t, '-', 1) || '-' || lpad(split_part(t, '-', 2), 2, '0') || '-' || lpad(split_part(t, '-', 3), 2, '0') AS DATE) END AS f3,
      CASE WHEN regexp_full_match(t, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') THEN try_cast(
          split_part(t, '-', 3) || '-' || lpad(split_part(t, '-', 2), 2, '0') || '-' || lpad(split_part(t, '-', 1), 2, '0') AS DATE) END AS f4,
      CASE WHEN regexp_full_match(t, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_cast(
          split_part(t, '/', 3) || '-' || lpad(split_part(t, '/', 2), 2, '0') || '-' || lpad(split_part(t, '/', 1), 2, '0') AS DATE) END AS f5
    FROM r
), staged AS (
    SELECT
      coalesce(f1, f2, f3, f4, f5) AS sale_date,
      trim(CASE WHEN salesperson IN {_TOKENS} THEN NULL ELSE salesperson END, ' ') AS sales_person,
      trim(CASE WHEN customer_name IN {_TOKENS} THEN NULL ELSE customer_name END, ' ') AS customer_name,
      trim(CASE WHEN car_make IN {_TOKENS} THEN NULL ELSE car_make END, ' ') AS car_make,
      trim(CASE WHEN car_model IN {_TOKENS} THEN NULL ELSE car_model END, ' ') AS car_model,
      try_cast(try_cast(CASE WHEN car_year IN {_TOKENS} THEN NULL ELSE car_year END AS DECIMAL(38,0)) AS INTEGER) AS car_year,
      try_cast(CASE WHEN sale_price IN {_TOKENS} THEN NULL ELSE sale_price END AS DECIMAL(12,2)) AS sale_price,
      try_cast(CASE WHEN commission_rate IN {_TOKENS} THEN NULL ELSE commission_rate END AS DECIMAL(10,5)) AS comm_rate,
      try_cast(CASE WHEN commission_earned IN {_TOKENS} THEN NULL ELSE commission_earned END AS DECIMAL(10,2)) AS comm_earned,
      try_cast(CASE WHEN load_time IN {_TOKENS} THEN NULL ELSE load_time END AS TIMESTAMP) AS loaded_at,
      file_name AS source_file
    FROM p WHERE coalesce(f1, f2, f3, f4, f5) IS NOT NULL
), keyed AS (
    SELECT *,
      md5(concat_ws('-', coalesce(sale_date::VARCHAR, '_dbt_utils_surrogate_key_null_'),
                         coalesce(customer_name, '_dbt_utils_surrogate_key_null_'),
                         coalesce(sale_price::VARCHAR, '_dbt_utils_surrogate_key_null_'),
                         coalesce(sales_person, '_dbt_utils_surrogate_key_null_'))) AS sale_id,
      md5(coalesce(sales_person, '_dbt_utils_surrogate_key_null_')) AS sales_person_id,
      md5(concat_ws('-', coalesce(car_make, '_dbt_utils_surrogate_key_null_'),
                         coalesce(car_model, '_dbt_utils_surrogate_key_null_'),
                         coalesce(car_year::VARCHAR, '_dbt_utils_surrogate_key_null_'))) AS car_id
    FROM staged
)
"""


KEYED_SQL = keyed_sql()
STAGE_SALES_SQL = KEYED_SQL + "SELECT * FROM staged"
KEY_SALES_SQL = KEYED_SQL + "SELECT * FROM keyed"
BUILD_CAR_DIM_SQL = KEYED_SQL + "SELECT DISTINCT car_id, car_make, car_model, car_year FROM keyed"
BUILD_SELLER_DIM_SQL = KEYED_SQL + "SELECT DISTINCT sales_person_id, sales_person FROM keyed"
FULL_REFRESH_FACT_SQL = KEYED_SQL + """
SELECT sale_id, sales_person_id, car_id, sale_date, customer_name, sale_price, comm_rate, comm_earned, loaded_at
FROM keyed
"""
BUILD_WIDE_TABLE_SQL = """
SELECT f.sale_id, f.sale_date, f.customer_name, f.comm_rate, f.comm_earned, f.sale_price,
       c.car_make, c.car_model, c.car_year, s.sales_person AS sales_person_name, f.loaded_at
FROM car_sales_fact f
LEFT JOIN car_dim c ON f.car_id = c.car_id
LEFT JOIN seller_dim s ON f.sales_person_id = s.sales_person_id
"""
INCREMENTAL_FACT_LOAD_SQL = KEYED_SQL + """
, delta AS (
    SELECT * FROM keyed
    WHERE (SELECT max(loaded_at) FROM car_sales_fact) IS NULL OR loaded_at > (SELECT max(loaded_at) FROM car_sales_fact)
), blocked AS (
    SELECT count(*) > 0 AS b FROM (SELECT sale_id FROM delta GROUP BY sale_id HAVING count(*) > 1)
), merged AS (
    SELECT sale_id, sales_person_id, car_id, sale_date, customer_name, sale_price, comm_rate, comm_earned, loaded_at
    FROM car_sales_fact f WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE d.sale_id = f.sale_id)
    UNION ALL
    SELECT sale_id, sales_person_id, car_id, sale_date, customer_name, sale_price, comm_rate, comm_earned, loaded_at
    FROM delta
)
SELECT * FROM merged WHERE NOT (SELECT b FROM blocked)
"""
FULL_REFRESH_RUN_SQL = KEYED_SQL + """
SELECT sale_id, sale_date, customer_name, comm_rate, comm_earned, sale_price,
       car_make, car_model, car_year, sales_person AS sales_person_name, loaded_at
FROM keyed
"""
_ACCEPTED_SQL = KEYED_SQL + """
, pending AS (
    SELECT DISTINCT sale_id, sales_person_id, car_id, sale_date, customer_name, sale_price, comm_rate, comm_earned,
           loaded_at, sales_person
    FROM keyed
    WHERE ((SELECT max(loaded_at) FROM car_sales_fact) IS NULL OR loaded_at > (SELECT max(loaded_at) FROM car_sales_fact))
      AND sales_person IS NOT NULL AND customer_name IS NOT NULL AND car_make IS NOT NULL AND car_model IS NOT NULL
      AND car_year IS NOT NULL AND sale_price IS NOT NULL
), agreed AS (
    SELECT * FROM pending QUALIFY count(*) OVER (PARTITION BY sale_id, loaded_at) = 1
), accepted AS (
    SELECT * FROM agreed QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC NULLS LAST) = 1
)
"""
PUBLISH_CLEAN_SALES_SQL = _ACCEPTED_SQL + """
SELECT * EXCLUDE (sales_person) FROM accepted
UNION ALL
SELECT sale_id, sales_person_id, car_id, sale_date, customer_name, sale_price, comm_rate, comm_earned, loaded_at
FROM car_sales_fact WHERE sale_id IS NULL OR sale_id NOT IN (SELECT sale_id FROM accepted)
"""
REFRESH_SALES_TOTALS_SQL = _ACCEPTED_SQL + """
, fact AS (
    SELECT sale_date, car_id, sales_person_id, sale_price, comm_earned FROM accepted
    UNION ALL
    SELECT sale_date, car_id, sales_person_id, sale_price, comm_earned
    FROM car_sales_fact WHERE sale_id IS NULL OR sale_id NOT IN (SELECT sale_id FROM accepted)
), cars AS (
    SELECT car_id, car_make FROM car_dim
    UNION ALL
    SELECT car_id, min(car_make) FROM keyed
    WHERE car_id IN (SELECT car_id FROM accepted) AND car_id NOT IN (SELECT car_id FROM car_dim) GROUP BY car_id
), sellers AS (
    SELECT sales_person_id, sales_person FROM seller_dim
    UNION ALL
    SELECT sales_person_id, min(sales_person) FROM accepted
    WHERE sales_person_id NOT IN (SELECT sales_person_id FROM seller_dim) GROUP BY sales_person_id
)
SELECT date_trunc('month', sale_date)::DATE AS month, car_make, sales_person AS sales_person_name, count(*) AS units,
       coalesce(sum(sale_price), 0)::DECIMAL(22,2) AS revenue, coalesce(sum(comm_earned), 0)::DECIMAL(20,2) AS commission
FROM fact LEFT JOIN cars USING (car_id) LEFT JOIN sellers USING (sales_person_id)
GROUP BY 1, 2, 3
"""
COMMISSION_PAYOUT_SQL = _ACCEPTED_SQL + """
, old AS (
    SELECT sale_id, sum(coalesce(comm_earned, 0)) AS paid FROM car_sales_fact GROUP BY sale_id
), each_sale AS (
    SELECT a.sales_person_id, a.sales_person, coalesce(a.comm_earned, 0) AS earned, o.sale_id IS NULL AS is_new, o.paid
    FROM accepted a LEFT JOIN old o USING (sale_id)
)
SELECT sales_person_id, any_value(sales_person) AS sales_person,
       count(*) FILTER (is_new) AS new_sales,
       coalesce(sum(earned) FILTER (is_new), 0)::DECIMAL(20,2) AS new_commission,
       count(*) FILTER (NOT is_new) AS corrected_sales,
       coalesce(sum(earned - paid) FILTER (NOT is_new), 0)::DECIMAL(20,2) AS adjustment,
       sum(earned - coalesce(paid, 0))::DECIMAL(20,2) AS payable
FROM each_sale GROUP BY sales_person_id
"""
