"""Jobs that look at sales over time, each with its reference SQL (DuckDB)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from autoledger.jobs import inputs
from autoledger.jobs.marts import keyed_sql
from autoledger.operators import history
from autoledger.operators.incremental import high_water_mark, pending_delta


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals by sale year, make and seller with every subtotal, to drill down without counting again."""
    return history.sales_cube(inputs.wide(spark, tables_dir))


SALES_CUBE_SQL = inputs.WIDE_SQL + """
SELECT year(sale_date)::INT AS sale_year, car_make, sales_person_name,
       grouping(year(sale_date)::INT) = 1, grouping(car_make) = 1, grouping(sales_person_name) = 1,
       count(*), coalesce(sum(sale_price), 0)::DECIMAL(22,2), coalesce(sum(comm_earned), 0)::DECIMAL(20,2),
       count(DISTINCT customer_name)
FROM w GROUP BY CUBE (year(sale_date)::INT, car_make, sales_person_name) HAVING count(*) > 0
"""


def car_sale_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when to when each car was sold, and the gaps between, to see which cars come and go."""
    return history.car_sale_periods(inputs.fact(spark, tables_dir), inputs.car_dim(spark, tables_dir))


CAR_SALE_PERIODS_SQL = """
WITH months AS (SELECT DISTINCT car_id, year(sale_date) * 12 + month(sale_date) AS m FROM car_sales_fact),
runs AS (SELECT car_id, m, m - row_number() OVER (PARTITION BY car_id ORDER BY m) AS run FROM months),
periods AS (SELECT car_id, min(m) AS a, max(m) AS b FROM runs GROUP BY car_id, run),
gaps AS (SELECT *, a - lag(b) OVER (PARTITION BY car_id ORDER BY a) - 1 AS gap FROM periods)
SELECT g.car_id, any_value(c.car_make), any_value(c.car_model), any_value(c.car_year), min(f.sale_date), max(f.sale_date),
       count(*), coalesce(sum(f.sale_price), 0)::DECIMAL(22,2), any_value(g.gap)::INT
FROM gaps g JOIN car_sales_fact f ON f.car_id = g.car_id AND year(f.sale_date) * 12 + month(f.sale_date) BETWEEN g.a AND g.b
LEFT JOIN car_dim c ON c.car_id = g.car_id
GROUP BY g.car_id, g.a
"""


def customer_return_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of customers who buy again within so many months, fair to those who may still return."""
    return history.customer_return_curve(inputs.fact(spark, tables_dir))


CUSTOMER_RETURN_CURVE_SQL = """
WITH days AS (
    SELECT customer_name, sale_date, dense_rank() OVER (PARTITION BY customer_name ORDER BY sale_date) AS k
    FROM car_sales_fact WHERE customer_name IS NOT NULL
), c AS (
    SELECT min(sale_date) AS a, min(sale_date) FILTER (k = 2) AS b FROM days GROUP BY customer_name
), w AS (
    SELECT datediff('month', a, coalesce(b, (SELECT max(sale_date) FROM car_sales_fact))) AS months, b IS NOT NULL AS back FROM c
), m AS (
    SELECT unnest(range(0, max(months) + 1)) AS months FROM w
), t AS (
    SELECT m.months, count(*) AS at_risk, count(*) FILTER (w.back AND w.months = m.months) AS returned
    FROM m JOIN w ON w.months >= m.months GROUP BY m.months
)
SELECT months::INT, at_risk, returned, 1 - product(1 - returned / at_risk) OVER (ORDER BY months) FROM t
"""


def price_as_of_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pending sale beside the last published price of the same car, to catch odd prices before they are published."""
    fact = inputs.fact(spark, tables_dir)
    return history.price_as_of_sale(pending_delta(inputs.keyed(spark, tables_dir), high_water_mark(fact)), fact)


PRICE_AS_OF_SALE_SQL = keyed_sql() + """
, pending AS (
    SELECT *, row_number() OVER () AS n FROM keyed
    WHERE loaded_at > (SELECT max(loaded_at) FROM car_sales_fact) OR NOT EXISTS (SELECT 1 FROM car_sales_fact)
), matches AS (
    SELECT p.n, f.sale_date AS day, f.sale_price AS price,
           row_number() OVER (PARTITION BY p.n ORDER BY f.sale_date DESC, f.sale_price DESC) AS place
    FROM pending p JOIN car_sales_fact f ON f.car_id = p.car_id AND f.sale_id <> p.sale_id AND f.sale_date <= p.sale_date
    WHERE f.sale_price IS NOT NULL
)
SELECT p.sale_id, p.car_id, p.sale_date, p.sale_price, m.day, m.price,
       CASE WHEN m.price <> 0 THEN p.sale_price::DOUBLE / m.price::DOUBLE - 1 END
FROM pending p LEFT JOIN matches m ON m.n = p.n AND m.place = 1
"""
