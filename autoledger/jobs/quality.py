"""Quality jobs: the declared check report, stored failures and targeted audits of the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from autoledger.jobs import inputs, marts
from autoledger.operators import audits
from autoledger.operators import quality as Q
from autoledger.schemas import CAR_DIM_TABLE, FACT_TABLE, KEYED_VIEW, SELLER_DIM_TABLE, STAGED_VIEW
from autoledger.session import run_folder

FAILURES_SCHEMA = StructType(
    [
        StructField("relation", StringType()),
        StructField("column_name", StringType()),
        StructField("check", StringType()),
        StructField("value", StringType()),
        StructField("n_records", LongType()),
        StructField("check_table", StringType()),
    ]
)
from autoledger.sources.tables import Warehouse


def check_frames(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The relations the checks run on: staged and keyed raw rows, and the published marts."""
    staged = inputs.staged(spark, tables_dir)
    return {
        STAGED_VIEW: staged,
        KEYED_VIEW: inputs.keyed(spark, tables_dir),
        FACT_TABLE: inputs.fact(spark, tables_dir),
        CAR_DIM_TABLE: inputs.car_dim(spark, tables_dir),
        SELLER_DIM_TABLE: inputs.seller_dim(spark, tables_dir),
    }


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.quality_report(check_frames(spark, tables_dir))


def store_check_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each check's failing values to its own table and return them all.

    All checks are evaluated in one job and written as one folder per check
    (``audit/check_failures/check_table={relation}__{check}__{column}``), each
    readable as that check's table; a passing check writes no folder.
    """
    frames = check_frames(spark, tables_dir)
    warehouse = Warehouse(spark, run_folder(spark, "check-failures"))
    warehouse.replace(Q.all_check_failures(frames), "audit", "check_failures", partition_by=["check_table"])
    return warehouse.read("audit", "check_failures", FAILURES_SCHEMA).drop("check_table")


def duplicate_sale_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_sale_ids(
        {KEYED_VIEW: inputs.keyed(spark, tables_dir), FACT_TABLE: inputs.fact(spark, tables_dir)}
    )


def orphan_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.orphan_fact_keys(
        inputs.fact(spark, tables_dir), inputs.car_dim(spark, tables_dir), inputs.seller_dim(spark, tables_dir)
    )


def unknown_makes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.unknown_makes(inputs.car_dim(spark, tables_dir), inputs.fact(spark, tables_dir))


def fact_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.exact_duplicates(inputs.fact(spark, tables_dir))


def dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.dimension_history(inputs.keyed(spark, tables_dir))


def dimension_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.dimension_changes(
        inputs.keyed(spark, tables_dir), inputs.car_dim(spark, tables_dir), inputs.seller_dim(spark, tables_dir)
    )


def fact_raw_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.fact_raw_reconciliation(inputs.keyed(spark, tables_dir), inputs.fact(spark, tables_dir))


def fact_load_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.fact_load_coverage(inputs.fact(spark, tables_dir))


def sale_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.sale_key_collisions(inputs.keyed(spark, tables_dir))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.spelling_variants(inputs.staged(spark, tables_dir))


# Reference SQL (DuckDB). The keyed rows come from the staging reference SQL.
_NN = """SELECT '{rel}' AS relation, '{col}' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE {col} IS NULL) AS failures FROM {src}"""
_UQ = "SELECT '{rel}', '{col}', 'unique', (SELECT count(*) FROM (SELECT {col} FROM {src} WHERE {col} IS NOT NULL GROUP BY 1 HAVING count(*) > 1))"
_REL = "SELECT '{rel}', '{col}', 'relationships', (SELECT count(*) FROM {src} x WHERE x.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} y WHERE y.{col} = x.{col}))"
_ACC = ("SELECT 'dim_cars', 'car_make', 'accepted_values', (SELECT count(DISTINCT car_make) FROM car_dim WHERE car_make IS NOT NULL AND car_make NOT IN "
        "('Toyota', 'Honda', 'Ford', 'Chevrolet', 'Nissan', 'BMW', 'Mercedes-Benz', 'Audi', 'Volkswagen'))")
_CHECK_ROWS = " UNION ALL ".join(
    [_NN.format(rel="stg_car_sales", col=c, src="staged") for c in
     ("sale_date", "sales_person", "customer_name", "car_make", "car_model", "car_year", "sale_price")]
    + [_NN.format(rel="int_sales_prep", col=c, src="keyed") for c in ("sale_id", "sales_person_id", "car_id", "sale_date", "sale_price")]
    + [_UQ.format(rel="int_sales_prep", col="sale_id", src="keyed")]
    + [_NN.format(rel="fct_car_sales", col=c, src="car_sales_fact") for c in ("sale_id", "car_id", "sales_person_id", "sale_price")]
    + [_UQ.format(rel="fct_car_sales", col="sale_id", src="car_sales_fact"),
       _REL.format(rel="fct_car_sales", col="car_id", src="car_sales_fact", parent="car_dim"),
       _REL.format(rel="fct_car_sales", col="sales_person_id", src="car_sales_fact", parent="seller_dim")]
    + [_NN.format(rel="dim_cars", col=c, src="car_dim") for c in ("car_id", "car_make")]
    + [_UQ.format(rel="dim_cars", col="car_id", src="car_dim"), _ACC]
    + [_NN.format(rel="dim_salespeople", col=c, src="seller_dim") for c in ("sales_person_id", "sales_person")]
    + [_UQ.format(rel="dim_salespeople", col="sales_person_id", src="seller_dim")]
)
QUALITY_REPORT_SQL = marts.KEYED_SQL + f"""
, checks AS ({_CHECK_ROWS})
SELECT relation, column_name, "check", failures::BIGINT AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN "check" = 'accepted_values' THEN 'warn' ELSE 'error' END AS status
FROM checks
"""
DUPLICATE_SALE_IDS_SQL = marts.KEYED_SQL + """
, k AS (SELECT 'int_sales_prep' AS relation, sale_id, count(*) AS n, count(DISTINCT keyed) AS d FROM keyed
        WHERE sale_id IS NOT NULL GROUP BY sale_id),
f AS (SELECT 'fct_car_sales' AS relation, sale_id, count(*) AS n, count(DISTINCT f) AS d FROM car_sales_fact f
      WHERE sale_id IS NOT NULL GROUP BY sale_id)
SELECT relation, sale_id, n::BIGINT AS n_records, (n - d)::BIGINT AS exact_copies FROM k WHERE n > 1
UNION ALL
SELECT relation, sale_id, n::BIGINT, (n - d)::BIGINT FROM f WHERE n > 1
"""
ORPHAN_FACT_KEYS_SQL = """
SELECT 'car_id' AS column_name, car_id AS key, count(*)::BIGINT AS fact_rows,
       coalesce(sum(sale_price), 0)::DECIMAL(22,2) AS revenue, min(sale_date) AS first_sale, max(sale_date) AS last_sale
FROM car_sales_fact f WHERE car_id IS NOT NULL AND car_id NOT IN (SELECT car_id FROM car_dim WHERE car_id IS NOT NULL)
GROUP BY car_id
UNION ALL
SELECT 'sales_person_id', sales_person_id, count(*)::BIGINT, coalesce(sum(sale_price), 0)::DECIMAL(22,2),
       min(sale_date), max(sale_date)
FROM car_sales_fact f WHERE sales_person_id IS NOT NULL
  AND sales_person_id NOT IN (SELECT sales_person_id FROM seller_dim WHERE sales_person_id IS NOT NULL)
GROUP BY sales_person_id
"""
UNKNOWN_MAKES_SQL = """
SELECT c.car_make, count(DISTINCT c.car_id)::BIGINT AS cars,
       (SELECT count(*) FROM car_sales_fact f JOIN car_dim c2 ON f.car_id = c2.car_id WHERE c2.car_make = c.car_make)::BIGINT AS fact_rows
FROM car_dim c
WHERE c.car_make IS NOT NULL
  AND c.car_make NOT IN ('Toyota', 'Honda', 'Ford', 'Chevrolet', 'Nissan', 'BMW', 'Mercedes-Benz', 'Audi', 'Volkswagen')
GROUP BY c.car_make
"""
FACT_EXACT_DUPLICATES_SQL = """
SELECT sale_id, sales_person_id, car_id, sale_date, customer_name, sale_price, comm_rate, comm_earned, loaded_at,
       count(*)::BIGINT AS copies
FROM car_sales_fact GROUP BY ALL HAVING count(*) > 1
"""
DIMENSION_CHANGES_SQL = marts.KEYED_SQL + """
, new_cars AS (SELECT DISTINCT car_id, car_make, car_model, car_year FROM keyed),
new_sellers AS (SELECT DISTINCT sales_person_id, sales_person FROM keyed)
SELECT 'car' AS dimension, n.car_id AS key, 'added' AS change,
       concat_ws(' ', coalesce(n.car_make, 'NULL'), coalesce(n.car_model, 'NULL'), coalesce(n.car_year::VARCHAR, 'NULL')) AS label
FROM new_cars n WHERE n.car_id NOT IN (SELECT car_id FROM car_dim)
UNION ALL
SELECT 'car', o.car_id, 'dropped',
       concat_ws(' ', coalesce(o.car_make, 'NULL'), coalesce(o.car_model, 'NULL'), coalesce(o.car_year::VARCHAR, 'NULL'))
FROM car_dim o WHERE o.car_id NOT IN (SELECT car_id FROM new_cars)
UNION ALL
SELECT 'seller', n.sales_person_id, 'added', coalesce(n.sales_person, 'NULL')
FROM new_sellers n WHERE n.sales_person_id NOT IN (SELECT sales_person_id FROM seller_dim)
UNION ALL
SELECT 'seller', o.sales_person_id, 'dropped', coalesce(o.sales_person, 'NULL')
FROM seller_dim o WHERE o.sales_person_id NOT IN (SELECT sales_person_id FROM new_sellers)
"""
DIMENSION_HISTORY_SQL = marts.KEYED_SQL + """
SELECT 'car' AS dimension, car_id AS key,
       min(concat_ws(' ', coalesce(car_make, 'NULL'), coalesce(car_model, 'NULL'), coalesce(car_year::VARCHAR, 'NULL')))
         AS label,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(DISTINCT loaded_at)::BIGINT AS loads, count(*)::BIGINT AS rows
FROM keyed GROUP BY car_id
UNION ALL
SELECT 'seller', sales_person_id, min(coalesce(sales_person, 'NULL')), min(loaded_at), max(loaded_at),
       count(DISTINCT loaded_at)::BIGINT, count(*)::BIGINT
FROM keyed GROUP BY sales_person_id
"""
FACT_RAW_RECONCILIATION_SQL = marts.KEYED_SQL + """
, rk AS (SELECT date_trunc('month', sale_date)::DATE AS m, * FROM keyed),
fk AS (SELECT date_trunc('month', sale_date)::DATE AS m, * FROM car_sales_fact),
months AS (SELECT m FROM rk UNION SELECT m FROM fk)
SELECT months.m AS sale_month,
  (SELECT count(*) FROM rk WHERE rk.m = months.m)::BIGINT AS raw_rows,
  (SELECT count(*) FROM fk WHERE fk.m = months.m)::BIGINT AS fact_rows,
  (SELECT coalesce(sum(sale_price), 0) FROM rk WHERE rk.m = months.m)::DECIMAL(22,2) AS raw_revenue,
  (SELECT coalesce(sum(sale_price), 0) FROM fk WHERE fk.m = months.m)::DECIMAL(22,2) AS fact_revenue,
  (SELECT count(DISTINCT sale_id) FROM rk WHERE rk.m = months.m
      AND sale_id NOT IN (SELECT sale_id FROM car_sales_fact WHERE sale_id IS NOT NULL))::BIGINT AS raw_keys_missing,
  (SELECT count(DISTINCT sale_id) FROM fk WHERE fk.m = months.m
      AND sale_id NOT IN (SELECT sale_id FROM keyed WHERE sale_id IS NOT NULL))::BIGINT AS fact_keys_not_in_raw
FROM months
"""
FACT_LOAD_COVERAGE_SQL = """
SELECT loaded_at, date_trunc('month', sale_date)::DATE AS sale_month, count(*)::BIGINT AS rows,
       coalesce(sum(sale_price), 0)::DECIMAL(22,2) AS revenue, coalesce(sum(comm_earned), 0)::DECIMAL(20,2) AS commission,
       date_trunc('month', sale_date)::DATE < (date_trunc('month', loaded_at) - INTERVAL 1 MONTH)::DATE AS late
FROM car_sales_fact GROUP BY 1, 2
"""
SALE_KEY_COLLISIONS_SQL = marts.KEYED_SQL + """
SELECT sale_id, count(*)::BIGINT AS rows, count(DISTINCT car_id)::BIGINT AS cars, count(DISTINCT loaded_at)::BIGINT AS loads
FROM keyed GROUP BY sale_id HAVING count(DISTINCT car_id) >= 2
"""
SPELLING_VARIANTS_SQL = marts.KEYED_SQL + """
, v AS (SELECT 'sales_person' AS column_name, sales_person AS value FROM staged WHERE sales_person IS NOT NULL
        UNION ALL SELECT 'car_make', car_make FROM staged WHERE car_make IS NOT NULL),
c AS (SELECT column_name, value, count(*) AS n,
             trim(regexp_replace(lower(value), '\\s+', ' ', 'g'), ' ') AS folded FROM v GROUP BY 1, 2)
SELECT column_name, folded, list_sort(list(value)) AS variants, sum(n)::BIGINT AS rows
FROM c GROUP BY 1, 2 HAVING count(*) >= 2
"""
