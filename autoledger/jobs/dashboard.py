"""Dashboard jobs over the wide reporting rows of the published marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autoledger.jobs import inputs
from autoledger.operators import analytics as A
from autoledger.operators import approx, modeling
from autoledger.operators.customer_match import matched_customers
from autoledger.plans.build import publish_wide_table
from autoledger.plans.dashboard import dashboard_view
from autoledger.session import run_folder
from autoledger.sources.tables import Warehouse, read_serving
from autoledger.schemas import WIDE_TABLE


def recent_sales(spark: SparkSession, tables_dir: str, n: int = A.RECENT_ROWS) -> DataFrame:
    """Publish the wide table to the marts namespace, read it back as the dashboard does, keep the newest n."""
    warehouse = Warehouse(spark, run_folder(spark, "recent-sales"))
    publish_wide_table(
        warehouse, inputs.fact(spark, tables_dir), inputs.car_dim(spark, tables_dir), inputs.seller_dim(spark, tables_dir)
    )
    return A.recent_sales(read_serving(warehouse, WIDE_TABLE), n)


def distinct_makes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.distinct_makes(inputs.wide(spark, tables_dir))


def sale_year_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.sale_year_bounds(inputs.wide(spark, tables_dir))


def sales_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.sales_kpis(inputs.wide(spark, tables_dir))


def filtered_sales_kpis(
    spark: SparkSession, tables_dir: str, lo: int | None = None, hi: int | None = None, make: str | None = None
) -> DataFrame:
    return A.filtered_sales_kpis(inputs.wide(spark, tables_dir), lo, hi, make)


def kpi_cards(
    spark: SparkSession, tables_dir: str, lo: int | None = None, hi: int | None = None, make: str | None = None
) -> DataFrame:
    return A.kpi_cards(A.filtered_sales_kpis(inputs.wide(spark, tables_dir), lo, hi, make))


def monthly_sales_trend(
    spark: SparkSession, tables_dir: str, lo: int | None = None, hi: int | None = None, make: str | None = None
) -> DataFrame:
    wide = inputs.wide(spark, tables_dir)
    return A.monthly_sales_trend(A.dashboard_filter(wide, lo, hi, make, apply=any(v is not None for v in (lo, hi, make))))


def scaled_monthly_trend(
    spark: SparkSession, tables_dir: str, lo: int | None = None, hi: int | None = None, make: str | None = None
) -> DataFrame:
    return A.scaled_monthly_trend(monthly_sales_trend(spark, tables_dir, lo, hi, make))


def seller_totals(
    spark: SparkSession, tables_dir: str, lo: int | None = None, hi: int | None = None, make: str | None = None
) -> DataFrame:
    wide = inputs.wide(spark, tables_dir)
    return A.seller_totals(A.dashboard_filter(wide, lo, hi, make, apply=any(v is not None for v in (lo, hi, make))))


def top_sellers(
    spark: SparkSession,
    tables_dir: str,
    k: int = A.TOP_SELLERS,
    lo: int | None = None,
    hi: int | None = None,
    make: str | None = None,
) -> DataFrame:
    return A.top_sellers(seller_totals(spark, tables_dir, lo, hi, make), k)


def scaled_top_sellers(
    spark: SparkSession,
    tables_dir: str,
    k: int = A.TOP_SELLERS,
    lo: int | None = None,
    hi: int | None = None,
    make: str | None = None,
) -> DataFrame:
    return A.scaled_top_sellers(top_sellers(spark, tables_dir, k, lo, hi, make))


def seller_total_labels(
    spark: SparkSession, tables_dir: str, lo: int | None = None, hi: int | None = None, make: str | None = None
) -> DataFrame:
    return A.seller_total_labels(seller_totals(spark, tables_dir, lo, hi, make))


def seller_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.seller_revenue_share(seller_totals(spark, tables_dir))


def kpis_by_year_and_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.kpis_by_year_and_make(inputs.wide(spark, tables_dir))


def revenue_by_make_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.revenue_by_make_month(inputs.wide(spark, tables_dir))


def revenue_by_car(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.revenue_by_car(inputs.wide(spark, tables_dir))


def commission_by_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.commission_by_seller(inputs.wide(spark, tables_dir))


def seller_monthly_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.seller_monthly_rank(inputs.wide(spark, tables_dir))


def seller_yearly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.seller_yearly_growth(inputs.wide(spark, tables_dir))


def make_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.make_share_by_month(inputs.wide(spark, tables_dir))


def repeat_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.repeat_customers(inputs.wide(spark, tables_dir))


def match_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings that belong to one customer, with purchases counted over the published sales.

    Names that only raw rows have so far take part with no purchases.
    """
    published = inputs.fact(spark, tables_dir).select("customer_name", F.lit(1).alias("purchases"))
    delivered = inputs.raw(spark, tables_dir).select("customer_name", F.lit(0).alias("purchases"))
    return matched_customers(published.unionByName(delivered))


# Reference SQL (DuckDB) stating what each dashboard job returns with default parameters.
KPI_SELECT = """
    coalesce(sum(sale_price), 0)::DECIMAL(22,2) AS total_sales,
    coalesce(sum(comm_earned), 0)::DECIMAL(20,2) AS total_commission,
    sum(sale_price)::DOUBLE / nullif(count(sale_price), 0) AS avg_price,
    count(*)::BIGINT AS units
"""
SALES_KPIS_SQL = inputs.WIDE_SQL + "SELECT" + KPI_SELECT + "FROM w"
FILTERED_SALES_KPIS_SQL = inputs.WIDE_SQL + "SELECT" + KPI_SELECT + "FROM w WHERE sale_date IS NOT NULL"
DISTINCT_MAKES_SQL = inputs.WIDE_SQL + "SELECT DISTINCT car_make FROM w ORDER BY car_make NULLS FIRST"
SALE_YEAR_BOUNDS_SQL = inputs.WIDE_SQL + """
SELECT year(min(sale_date))::INTEGER AS min_year, year(max(sale_date))::INTEGER AS max_year FROM w
"""
MONTHLY_SALES_TREND_SQL = inputs.WIDE_SQL + """
SELECT date_trunc('month', sale_date)::DATE AS month, coalesce(sum(sale_price), 0)::DECIMAL(22,2) AS total
FROM w GROUP BY 1 ORDER BY 1
"""
SELLER_TOTALS_SQL = inputs.WIDE_SQL + """
SELECT sales_person_name, coalesce(sum(sale_price), 0)::DECIMAL(22,2) AS total FROM w GROUP BY 1
"""
TOP_SELLERS_SQL = inputs.WIDE_SQL + """
, t AS (SELECT sales_person_name, coalesce(sum(sale_price), 0)::DECIMAL(22,2) AS total FROM w GROUP BY 1)
SELECT (row_number() OVER (ORDER BY total DESC, sales_person_name ASC NULLS FIRST))::INTEGER AS rank,
       sales_person_name, total
FROM t ORDER BY rank LIMIT 10
"""
SCALED_TOP_SELLERS_SQL = inputs.WIDE_SQL + """
, t AS (SELECT sales_person_name, coalesce(sum(sale_price), 0)::DECIMAL(22,2) AS total FROM w GROUP BY 1),
r AS (SELECT (row_number() OVER (ORDER BY total DESC, sales_person_name ASC NULLS FIRST))::INTEGER AS rank,
             sales_person_name, total FROM t)
SELECT rank, sales_person_name, total, total::DOUBLE / 1000000 AS total_millions,
       round_even(total / 1000000, 1)::DECIMAL(38,1)::VARCHAR AS label
FROM r WHERE rank <= 10 ORDER BY rank
"""
SCALED_MONTHLY_TREND_SQL = inputs.WIDE_SQL + """
, t AS (SELECT date_trunc('month', sale_date)::DATE AS month, coalesce(sum(sale_price), 0)::DECIMAL(22,2) AS total
        FROM w GROUP BY 1),
u AS (SELECT CASE WHEN max(total) > 1000000000 THEN 'B' ELSE 'M' END AS unit FROM t)
SELECT month, total,
       total::DOUBLE / CASE WHEN unit = 'B' THEN 1e9 ELSE 1e6 END AS total_scaled,
       unit, strftime(month, '%B %Y') AS label
FROM t, u ORDER BY month
"""
KPIS_BY_YEAR_AND_MAKE_SQL = inputs.WIDE_SQL + "SELECT year(sale_date)::INTEGER AS sale_year, car_make," + KPI_SELECT + """
FROM w GROUP BY 1, 2
"""
REVENUE_BY_MAKE_MONTH_SQL = inputs.WIDE_SQL + """
SELECT date_trunc('month', sale_date)::DATE AS month, car_make, count(*)::BIGINT AS units,
       coalesce(sum(sale_price), 0)::DECIMAL(22,2) AS revenue
FROM w GROUP BY 1, 2
"""
REVENUE_BY_CAR_SQL = inputs.WIDE_SQL + """
SELECT car_make, car_model, car_year, count(*)::BIGINT AS units,
       coalesce(sum(sale_price), 0)::DECIMAL(22,2) AS revenue,
       coalesce(sum(comm_earned), 0)::DECIMAL(20,2) AS commission,
       sum(sale_price)::DOUBLE / nullif(count(sale_price), 0) AS avg_price
FROM w GROUP BY 1, 2, 3
"""
COMMISSION_BY_SELLER_SQL = inputs.WIDE_SQL + """
SELECT sales_person_name, count(*)::BIGINT AS units,
       coalesce(sum(sale_price), 0)::DECIMAL(22,2) AS revenue,
       coalesce(sum(comm_earned), 0)::DECIMAL(20,2) AS commission,
       sum(comm_rate)::DOUBLE / nullif(count(comm_rate), 0) AS mean_rate,
       sum(comm_earned) FILTER (WHERE comm_earned IS NOT NULL AND sale_price IS NOT NULL)::DOUBLE
         / nullif(sum(sale_price) FILTER (WHERE comm_earned IS NOT NULL AND sale_price IS NOT NULL), 0)::DOUBLE
         AS effective_rate
FROM w GROUP BY 1
"""
SELLER_MONTHLY_RANK_SQL = inputs.WIDE_SQL + """
, t AS (SELECT date_trunc('month', sale_date)::DATE AS month, sales_person_name,
               coalesce(sum(sale_price), 0)::DECIMAL(22,2) AS total FROM w GROUP BY 1, 2)
SELECT month, sales_person_name, total,
       (rank() OVER (PARTITION BY month ORDER BY total DESC))::INTEGER AS rank,
       (count(*) OVER (PARTITION BY month))::BIGINT AS sellers
FROM t
"""
SELLER_REVENUE_SHARE_SQL = inputs.WIDE_SQL + """
, t AS (SELECT sales_person_name, coalesce(sum(sale_price), 0)::DECIMAL(22,2) AS total FROM w GROUP BY 1),
s AS (SELECT *, total::DOUBLE / nullif(sum(total) OVER (), 0)::DOUBLE AS share FROM t)
SELECT (row_number() OVER o)::BIGINT AS position, sales_person_name, total, share,
       sum(share) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM s WINDOW o AS (ORDER BY total DESC, sales_person_name ASC NULLS FIRST)
ORDER BY position
"""
SELLER_YEARLY_GROWTH_SQL = inputs.WIDE_SQL + """
, y AS (SELECT sales_person_name, year(sale_date)::INTEGER AS sale_year, count(*)::BIGINT AS units,
               coalesce(sum(sale_price), 0)::DECIMAL(22,2) AS revenue
        FROM w WHERE sale_date IS NOT NULL GROUP BY 1, 2)
SELECT sales_person_name, sale_year, units, revenue,
       lag(sale_year) OVER s AS previous_year, lag(revenue) OVER s AS previous_revenue,
       CASE WHEN lag(revenue) OVER s <> 0
            THEN (revenue - lag(revenue) OVER s)::DOUBLE / (lag(revenue) OVER s)::DOUBLE END AS growth
FROM y WINDOW s AS (PARTITION BY sales_person_name ORDER BY sale_year)
"""
MAKE_SHARE_BY_MONTH_SQL = inputs.WIDE_SQL + """
, m AS (SELECT date_trunc('month', sale_date)::DATE AS month, car_make, count(*)::BIGINT AS units,
               coalesce(sum(sale_price), 0)::DECIMAL(22,2) AS revenue
        FROM w WHERE sale_date IS NOT NULL GROUP BY 1, 2)
SELECT month, car_make, units, revenue,
       units::DOUBLE / (sum(units) OVER (PARTITION BY month))::DOUBLE AS unit_share,
       CASE WHEN sum(revenue) OVER (PARTITION BY month) <> 0
            THEN revenue::DOUBLE / (sum(revenue) OVER (PARTITION BY month))::DOUBLE END AS revenue_share
FROM m
"""
REPEAT_CUSTOMERS_SQL = inputs.WIDE_SQL + """
SELECT customer_name, count(*)::BIGINT AS purchases, coalesce(sum(sale_price), 0)::DECIMAL(22,2) AS revenue,
       min(sale_date) AS first_sale, max(sale_date) AS last_sale
FROM w WHERE customer_name IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""


def currency_sql(x: str) -> str:
    """Reference SQL for the short currency text of ``x``: unit chosen before half-even rounding."""
    exact = f"{x}::DECIMAL(38,10)"
    return f"""CASE WHEN {x} IS NULL OR {x} = 0 THEN '$0'
        WHEN {x} >= 1000000000 THEN '$' || (round_even({exact}, -7) / 1000000000)::DECIMAL(38,2)::VARCHAR || 'B'
        WHEN {x} >= 1000000 THEN '$' || (round_even({exact}, -4) / 1000000)::DECIMAL(38,2)::VARCHAR || 'M'
        WHEN {x} >= 1000 THEN '$' || (round_even({exact}, -3) / 1000)::DECIMAL(38,0)::VARCHAR || 'k'
        ELSE '$' || format('{{:,}}', round_even({exact}, 0)::HUGEINT) END"""


KPI_CARDS_SQL = inputs.WIDE_SQL + ", k AS (SELECT" + KPI_SELECT + f"""FROM w WHERE sale_date IS NOT NULL)
SELECT {currency_sql("total_sales")} AS revenue_label, {currency_sql("total_commission")} AS commission_label,
       {currency_sql("avg_price")} AS avg_price_label, format('{{:,}}', units) AS units_label
FROM k
"""
SELLER_TOTAL_LABELS_SQL = inputs.WIDE_SQL + f"""
, t AS (SELECT sales_person_name, coalesce(sum(sale_price), 0)::DECIMAL(22,2) AS total FROM w GROUP BY 1)
SELECT sales_person_name, total, {currency_sql("total")} AS short_label,
       '$' || format('{{:,}}', round_even(total::DECIMAL(38,10), 0)::HUGEINT) AS full_label
FROM t
"""
RECENT_SALES_SQL = inputs.WIDE_SQL + """
SELECT * FROM w
ORDER BY sale_date DESC, sale_id, customer_name NULLS FIRST, comm_rate NULLS FIRST, comm_earned NULLS FIRST,
         sale_price NULLS FIRST, car_make NULLS FIRST, car_model NULLS FIRST, car_year NULLS FIRST,
         sales_person_name NULLS FIRST, loaded_at NULLS FIRST
LIMIT 1000000
"""


def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_by_month(inputs.wide(spark, tables_dir))


def approx_price_quantiles_by_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_price_quantiles_by_make(inputs.wide(spark, tables_dir))


def approx_median_price_by_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_median_price_by_seller(inputs.wide(spark, tables_dir))


def dashboard_refresh(
    spark: SparkSession,
    tables_dir: str,
    lo: int | None = None,
    hi: int | None = None,
    make: str | None = None,
    recent_rows: int | None = None,
) -> DataFrame:
    """One dashboard view (options, cards, trend, top sellers, detail) as ``panel, position, payload`` rows."""
    return dashboard_view(inputs.wide(spark, tables_dir), lo, hi, make, recent_rows)


def sale_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted price of every priced sale from 2023 on, learned from the priced sales before it."""
    return modeling.sale_price_model(inputs.wide(spark, tables_dir))


def monthly_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next six months' revenue per car make, with a band, from each make's monthly history."""
    return modeling.monthly_revenue_forecast(inputs.wide(spark, tables_dir))
