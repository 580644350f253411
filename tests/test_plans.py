"""Physical-plan properties that matter at scale: pushed filters, pruned columns, no Python in the hot path."""

from __future__ import annotations

from autoledger.jobs import dashboard, inputs, marts
from autoledger.operators import analytics as A


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_range_reaches_the_parquet_scan(spark, small_dir):
    fact = spark.read.parquet(f"{small_dir}/car_sales_fact.parquet")
    plan = _plan(A.filter_year_range(fact, 2019, 2020).select("sale_id"))
    assert "PushedFilters: [IsNotNull(sale_date), GreaterThanOrEqual(sale_date,2019-01-01)" in plan
    assert "LessThan(sale_date,2021-01-01)" in plan


def test_kpis_read_only_the_columns_they_use(spark, small_dir):
    plan = _plan(dashboard.sales_kpis(spark, small_dir))
    fact_scan = [line for line in plan.splitlines() if "car_sales_fact" in line and "ReadSchema" in line]
    assert fact_scan
    for line in fact_scan:
        schema = line.split("ReadSchema: ", 1)[1]
        assert "customer_name" not in schema and "comm_rate" not in schema and "loaded_at" not in schema


def test_no_row_at_a_time_python_in_staging_or_dashboard_plans(spark, small_dir):
    for df in (
        marts.key_sales(spark, small_dir),
        dashboard.top_sellers(spark, small_dir),
        dashboard.kpis_by_year_and_make(spark, small_dir),
        A.monthly_sales_trend(inputs.wide(spark, small_dir)),
    ):
        df.collect()  # the adaptive plan shows its final codegen stages once it has run
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        # A plan without a shuffle is not adaptive.
        assert ("isFinalPlan=true" in plan or "AdaptiveSparkPlan" not in plan) and "*(" in plan


def test_dimension_lookups_are_broadcast_after_the_size_check(spark, small_dir):
    plan = _plan(inputs.wide(spark, small_dir))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
