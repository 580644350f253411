"""Jobs that audit the raw landing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from autoledger.jobs import inputs, marts
from autoledger.operators import raw_audits as R
from autoledger.operators.staging import sample_for_ci, stage_sales, undated_rows as dropped_rows
from autoledger.schemas import RAW_SCHEMA
from autoledger.session import run_folder
from autoledger.sources.tables import Warehouse

CI_SAMPLE_ROWS = 1000


def parse_sale_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.parse_sale_dates(inputs.raw(spark, tables_dir))


def date_format_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.date_format_mix(inputs.raw(spark, tables_dir))


def ambiguous_day_month_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.ambiguous_day_month_dates(inputs.raw(spark, tables_dir))


def numeric_cast_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.numeric_cast_failures(inputs.raw(spark, tables_dir))


def raw_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.raw_null_profile(inputs.raw(spark, tables_dir))


def untrimmed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.untrimmed_values(inputs.raw(spark, tables_dir))


def undated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that staging drops, written to a quarantine table and read back."""
    warehouse = Warehouse(spark, run_folder(spark, "quarantine"))
    warehouse.replace(dropped_rows(inputs.raw(spark, tables_dir)), "staging", "undated_car_sales")
    return warehouse.read("staging", "undated_car_sales", RAW_SCHEMA)


def ci_sample_build(spark: SparkSession, tables_dir: str, n: int = CI_SAMPLE_ROWS) -> DataFrame:
    return stage_sales(sample_for_ci(inputs.raw(spark, tables_dir), n))


def first_loads_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.first_loads_only(inputs.raw(spark, tables_dir))


def reloaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.reloaded_files(inputs.raw(spark, tables_dir))


def load_lineage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.load_lineage_summary(inputs.raw(spark, tables_dir))


def missing_month_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.missing_month_files(inputs.raw(spark, tables_dir))


def late_arriving_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.late_arriving_sales(stage_sales(inputs.raw(spark, tables_dir)))


# Reference SQL (DuckDB). ``p`` (raw rows with each layout's attempt f1..f5) and the
# staged rows come from the staging reference SQL.
_FORMAT = """CASE WHEN f1 IS NOT NULL THEN 'M/d/yyyy' WHEN f2 IS NOT NULL THEN 'yyyy-M-d H:m:s'
    WHEN f3 IS NOT NULL THEN 'yyyy-M-d' WHEN f4 IS NOT NULL THEN 'd-M-yyyy' WHEN f5 IS NOT NULL THEN 'd/M/yyyy' END"""
PARSE_SALE_DATES_SQL = marts.KEYED_SQL + f"""
SELECT date_text, any_value(coalesce(f1, f2, f3, f4, f5)) AS sale_date, any_value({_FORMAT}) AS matched_format,
       count(*)::BIGINT AS rows
FROM p GROUP BY date_text
"""
DATE_FORMAT_MIX_SQL = marts.KEYED_SQL + f"""
, c AS (SELECT file_name AS source_file, coalesce({_FORMAT}, 'unparsed') AS format, count(*) AS rows FROM p GROUP BY 1, 2)
SELECT source_file, format, rows::BIGINT AS rows, rows::DOUBLE / sum(rows) OVER (PARTITION BY source_file) AS share FROM c
"""
AMBIGUOUS_DAY_MONTH_DATES_SQL = """
WITH t AS (
    SELECT file_name, regexp_extract(trim(date_text, ' '), '^([0-9]{1,2})([/-])([0-9]{1,2})([/-])([0-9]{4})$',
                                     ['a', 's1', 'b', 's2', 'y']) AS m
    FROM car_sales_raw
), f AS (
    SELECT file_name,
           coalesce(m.s1 <> '' AND m.s1 = m.s2 AND try_cast(m.a AS INT) BETWEEN 1 AND 12
               AND try_cast(m.b AS INT) BETWEEN 1 AND 12 AND try_cast(m.a AS INT) <> try_cast(m.b AS INT), false) AS amb,
           m.s1 AS sep
    FROM t
)
SELECT file_name AS source_file, count(*) FILTER (WHERE amb AND sep = '/')::BIGINT AS slash_rows,
       count(*) FILTER (WHERE amb AND sep = '-')::BIGINT AS dash_rows, count(*)::BIGINT AS raw_rows
FROM f GROUP BY 1 HAVING count(*) FILTER (WHERE amb) > 0
"""
NUMERIC_CAST_FAILURES_SQL = marts.KEYED_SQL + f"""
, v AS (
    SELECT file_name, 'car_year' AS column_name, car_year AS value,
           try_cast(try_cast(car_year AS DECIMAL(38,0)) AS INTEGER) IS NULL AS bad FROM car_sales_raw
    UNION ALL SELECT file_name, 'sale_price', sale_price, try_cast(sale_price AS DECIMAL(12,2)) IS NULL FROM car_sales_raw
    UNION ALL SELECT file_name, 'commission_rate', commission_rate, try_cast(commission_rate AS DECIMAL(10,5)) IS NULL FROM car_sales_raw
    UNION ALL SELECT file_name, 'commission_earned', commission_earned, try_cast(commission_earned AS DECIMAL(10,2)) IS NULL FROM car_sales_raw
)
SELECT file_name AS source_file, column_name, count(*)::BIGINT AS failures, count(DISTINCT value)::BIGINT AS distinct_values,
       min(value) AS example
FROM v WHERE bad AND value IS NOT NULL AND value NOT IN {marts._TOKENS}
GROUP BY 1, 2
"""
RAW_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE {c} IS NULL OR {c} IN {marts._TOKENS})::BIGINT AS nulls,
       count(*) FILTER (WHERE regexp_full_match({c}, '[ \\t]+'))::BIGINT AS blanks,
       count(DISTINCT {c})::BIGINT AS distinct_values
FROM car_sales_raw"""
    for c in (
        "date_text", "salesperson", "customer_name", "car_make", "car_model", "car_year",
        "sale_price", "commission_rate", "commission_earned", "file_name", "load_time",
    )
)
UNTRIMMED_VALUES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       count(*) FILTER (WHERE present AND (starts_with({c}, ' ') OR ends_with({c}, ' ')))::BIGINT AS padded_rows,
       count(*) FILTER (WHERE present AND contains({c}, chr(9)))::BIGINT AS tab_rows,
       count(*) FILTER (WHERE present AND trim({c}, ' ') = '')::BIGINT AS blank_after_trim
FROM (SELECT *, {c} IS NOT NULL AND {c} NOT IN {marts._TOKENS} AS present FROM car_sales_raw)"""
    for c in ("salesperson", "customer_name", "car_make", "car_model")
)
UNDATED_ROWS_SQL = marts.KEYED_SQL + """
SELECT date_text, salesperson, customer_name, car_make, car_model, car_year, sale_price, commission_rate,
       commission_earned, file_name, load_time
FROM p WHERE coalesce(f1, f2, f3, f4, f5) IS NULL
"""
FIRST_LOADS_ONLY_SQL = """
SELECT r.* FROM car_sales_raw r
WHERE try_cast(r.load_time AS TIMESTAMP) = (
    SELECT min(try_cast(x.load_time AS TIMESTAMP)) FROM car_sales_raw x WHERE x.file_name = r.file_name)
"""
RELOADED_FILES_SQL = """
SELECT file_name AS source_file, count(DISTINCT load_time)::BIGINT AS loads,
       min(try_cast(load_time AS TIMESTAMP)) AS first_loaded_at, max(try_cast(load_time AS TIMESTAMP)) AS last_loaded_at,
       count(*)::BIGINT AS raw_rows
FROM car_sales_raw GROUP BY 1 HAVING count(DISTINCT load_time) >= 2
"""
LOAD_LINEAGE_SUMMARY_SQL = marts.KEYED_SQL + """
, s AS (SELECT source_file, loaded_at, count(*) AS staged_rows, min(sale_date) AS lo, max(sale_date) AS hi,
               coalesce(sum(sale_price), 0) AS revenue
        FROM staged GROUP BY 1, 2),
l AS (SELECT file_name, load_time, try_cast(load_time AS TIMESTAMP) AS loaded_at, count(*) AS raw_rows
      FROM car_sales_raw GROUP BY 1, 2)
SELECT l.file_name AS source_file, l.loaded_at, l.raw_rows::BIGINT AS raw_rows,
       coalesce(s.staged_rows, 0)::BIGINT AS staged_rows, (l.raw_rows - coalesce(s.staged_rows, 0))::BIGINT AS undated_rows,
       s.lo AS min_sale_date, s.hi AS max_sale_date, coalesce(s.revenue, 0)::DECIMAL(22,2) AS revenue
FROM l LEFT JOIN s ON s.source_file = l.file_name AND s.loaded_at IS NOT DISTINCT FROM l.loaded_at
"""
MISSING_MONTH_FILES_SQL = """
WITH named AS (
    SELECT DISTINCT make_date(regexp_extract(file_name, '^car_sales_data_([0-9]{4})_([0-9]{1,2})\\.csv$', 1)::INT,
                              regexp_extract(file_name, '^car_sales_data_([0-9]{4})_([0-9]{1,2})\\.csv$', 2)::INT, 1) AS month
    FROM car_sales_raw WHERE regexp_full_match(file_name, 'car_sales_data_[0-9]{4}_([1-9]|1[0-2])\\.csv')
), months AS (
    SELECT unnest(generate_series((SELECT min(month) FROM named), (SELECT max(month) FROM named), INTERVAL 1 MONTH))::DATE AS month
)
SELECT month, 'car_sales_data_' || year(month) || '_' || month(month) || '.csv' AS expected_file
FROM months WHERE month NOT IN (SELECT month FROM named) ORDER BY month
"""
LATE_ARRIVING_SALES_SQL = marts.KEYED_SQL + """
, d AS (
    SELECT *, date_trunc('month', sale_date)::DATE AS sale_month,
           make_date(regexp_extract(source_file, '^car_sales_data_([0-9]{4})_([0-9]{1,2})\\.csv$', 1)::INT,
                     regexp_extract(source_file, '^car_sales_data_([0-9]{4})_([0-9]{1,2})\\.csv$', 2)::INT, 1) AS file_month
    FROM staged WHERE regexp_full_match(source_file, 'car_sales_data_[0-9]{4}_([1-9]|1[0-2])\\.csv')
)
SELECT source_file, loaded_at, sale_month, date_diff('month', sale_month, file_month)::INTEGER AS months_late,
       count(*)::BIGINT AS rows, coalesce(sum(sale_price), 0)::DECIMAL(22,2) AS revenue
FROM d WHERE sale_month < file_month GROUP BY source_file, loaded_at, sale_month, file_month
"""
CI_SAMPLE_BUILD_SQL = marts.keyed_sql(
    """(SELECT * FROM car_sales_raw ORDER BY date_text NULLS FIRST, salesperson NULLS FIRST,
          customer_name NULLS FIRST, car_make NULLS FIRST, car_model NULLS FIRST, car_year NULLS FIRST,
          sale_price NULLS FIRST, commission_rate NULLS FIRST, commission_earned NULLS FIRST,
          file_name NULLS FIRST, load_time NULLS FIRST LIMIT 1000)"""
) + "SELECT * FROM staged"


def commission_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated raw sales whose commission is more than a dollar away from price times rate."""
    return R.commission_mismatches(inputs.raw(spark, tables_dir))


# The same sale rows as ``marts.keyed_sql`` builds, with the rate kept at full precision.
COMMISSION_MISMATCHES_SQL = marts.KEYED_SQL + f"""
, c AS (
    SELECT file_name AS source_file,
           try_cast(CASE WHEN load_time IN {marts._TOKENS} THEN NULL ELSE load_time END AS TIMESTAMP) AS loaded_at,
           coalesce(f1, f2, f3, f4, f5) AS sale_date,
           trim(CASE WHEN salesperson IN {marts._TOKENS} THEN NULL ELSE salesperson END, ' ') AS sales_person,
           trim(CASE WHEN customer_name IN {marts._TOKENS} THEN NULL ELSE customer_name END, ' ') AS customer_name,
           try_cast(CASE WHEN sale_price IN {marts._TOKENS} THEN NULL ELSE sale_price END AS DECIMAL(12,2)) AS sale_price,
           try_cast(CASE WHEN commission_rate IN {marts._TOKENS} THEN NULL ELSE commission_rate END AS DOUBLE)
             AS commission_rate,
           try_cast(CASE WHEN commission_earned IN {marts._TOKENS} THEN NULL ELSE commission_earned END AS DECIMAL(10,2))
             AS comm_earned
    FROM p WHERE coalesce(f1, f2, f3, f4, f5) IS NOT NULL
)
SELECT source_file, loaded_at, sale_date, sales_person, customer_name, sale_price, commission_rate, comm_earned,
       round(sale_price::DOUBLE * commission_rate, 2) AS expected_commission,
       round(comm_earned::DOUBLE - sale_price::DOUBLE * commission_rate, 2) AS difference
FROM c WHERE abs(comm_earned::DOUBLE - sale_price::DOUBLE * commission_rate) > 1.0
"""
