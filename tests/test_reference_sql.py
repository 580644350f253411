"""Each job against its reference SQL in DuckDB, over the generated tables and the odd-rows tables."""

from __future__ import annotations

import pytest

from autoledger.jobs import dashboard, history, loads, marts, quality, raw
from tests.conftest import duck
from tests.helpers import as_bag

JOBS = [
    (dashboard.sales_kpis, dashboard.SALES_KPIS_SQL),
    (dashboard.filtered_sales_kpis, dashboard.FILTERED_SALES_KPIS_SQL),
    (dashboard.distinct_makes, dashboard.DISTINCT_MAKES_SQL),
    (dashboard.sale_year_bounds, dashboard.SALE_YEAR_BOUNDS_SQL),
    (dashboard.monthly_sales_trend, dashboard.MONTHLY_SALES_TREND_SQL),
    (dashboard.scaled_monthly_trend, dashboard.SCALED_MONTHLY_TREND_SQL),
    (dashboard.seller_totals, dashboard.SELLER_TOTALS_SQL),
    (dashboard.top_sellers, dashboard.TOP_SELLERS_SQL),
    (dashboard.scaled_top_sellers, dashboard.SCALED_TOP_SELLERS_SQL),
    (dashboard.kpis_by_year_and_make, dashboard.KPIS_BY_YEAR_AND_MAKE_SQL),
    (dashboard.revenue_by_make_month, dashboard.REVENUE_BY_MAKE_MONTH_SQL),
    (dashboard.revenue_by_car, dashboard.REVENUE_BY_CAR_SQL),
    (dashboard.commission_by_seller, dashboard.COMMISSION_BY_SELLER_SQL),
    (dashboard.seller_monthly_rank, dashboard.SELLER_MONTHLY_RANK_SQL),
    (dashboard.seller_revenue_share, dashboard.SELLER_REVENUE_SHARE_SQL),
    (dashboard.recent_sales, dashboard.RECENT_SALES_SQL),
    (dashboard.seller_yearly_growth, dashboard.SELLER_YEARLY_GROWTH_SQL),
    (dashboard.make_share_by_month, dashboard.MAKE_SHARE_BY_MONTH_SQL),
    (dashboard.kpi_cards, dashboard.KPI_CARDS_SQL),
    (dashboard.seller_total_labels, dashboard.SELLER_TOTAL_LABELS_SQL),
    (dashboard.repeat_customers, dashboard.REPEAT_CUSTOMERS_SQL),
    (raw.commission_mismatches, raw.COMMISSION_MISMATCHES_SQL),
    (marts.stage_sales, marts.STAGE_SALES_SQL),
    (marts.key_sales, marts.KEY_SALES_SQL),
    (marts.build_car_dim, marts.BUILD_CAR_DIM_SQL),
    (marts.build_seller_dim, marts.BUILD_SELLER_DIM_SQL),
    (marts.full_refresh_fact, marts.FULL_REFRESH_FACT_SQL),
    (marts.incremental_fact_load, marts.INCREMENTAL_FACT_LOAD_SQL),
    (marts.build_wide_table, marts.BUILD_WIDE_TABLE_SQL),
    (marts.full_refresh_run, marts.FULL_REFRESH_RUN_SQL),
    (marts.publish_clean_sales, marts.PUBLISH_CLEAN_SALES_SQL),
    (marts.commission_payout, marts.COMMISSION_PAYOUT_SQL),
    (marts.refresh_sales_totals, marts.REFRESH_SALES_TOTALS_SQL),
    (quality.quality_report, quality.QUALITY_REPORT_SQL),
    (quality.duplicate_sale_ids, quality.DUPLICATE_SALE_IDS_SQL),
    (quality.orphan_fact_keys, quality.ORPHAN_FACT_KEYS_SQL),
    (quality.unknown_makes, quality.UNKNOWN_MAKES_SQL),
    (quality.fact_exact_duplicates, quality.FACT_EXACT_DUPLICATES_SQL),
    (quality.dimension_changes, quality.DIMENSION_CHANGES_SQL),
    (quality.dimension_history, quality.DIMENSION_HISTORY_SQL),
    (quality.fact_raw_reconciliation, quality.FACT_RAW_RECONCILIATION_SQL),
    (quality.fact_load_coverage, quality.FACT_LOAD_COVERAGE_SQL),
    (quality.sale_key_collisions, quality.SALE_KEY_COLLISIONS_SQL),
    (quality.spelling_variants, quality.SPELLING_VARIANTS_SQL),
    (loads.duplicate_keys_in_delta, loads.DUPLICATE_KEYS_IN_DELTA_SQL),
    (loads.upsert_corrections, loads.UPSERT_CORRECTIONS_SQL),
    (loads.stale_loads, loads.STALE_LOADS_SQL),
    (loads.replay_load_history, loads.REPLAY_LOAD_HISTORY_SQL),
    (raw.parse_sale_dates, raw.PARSE_SALE_DATES_SQL),
    (raw.date_format_mix, raw.DATE_FORMAT_MIX_SQL),
    (raw.ambiguous_day_month_dates, raw.AMBIGUOUS_DAY_MONTH_DATES_SQL),
    (raw.numeric_cast_failures, raw.NUMERIC_CAST_FAILURES_SQL),
    (raw.raw_null_profile, raw.RAW_NULL_PROFILE_SQL),
    (raw.untrimmed_values, raw.UNTRIMMED_VALUES_SQL),
    (raw.undated_rows, raw.UNDATED_ROWS_SQL),
    (raw.ci_sample_build, raw.CI_SAMPLE_BUILD_SQL),
    (raw.first_loads_only, raw.FIRST_LOADS_ONLY_SQL),
    (raw.reloaded_files, raw.RELOADED_FILES_SQL),
    (raw.load_lineage_summary, raw.LOAD_LINEAGE_SUMMARY_SQL),
    (raw.missing_month_files, raw.MISSING_MONTH_FILES_SQL),
    (raw.late_arriving_sales, raw.LATE_ARRIVING_SALES_SQL),
    (history.sales_cube, history.SALES_CUBE_SQL),
    (history.car_sale_periods, history.CAR_SALE_PERIODS_SQL),
    (history.customer_return_curve, history.CUSTOMER_RETURN_CURVE_SQL),
    (history.price_as_of_sale, history.PRICE_AS_OF_SALE_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_reference_sql(spark, small_dir, job, sql):
    got = as_bag(job(spark, small_dir).collect())
    expected = as_bag(duck(small_dir).execute(sql).fetchall())
    assert got == expected


ODD_JOBS = JOBS


@pytest.mark.parametrize("job,sql", ODD_JOBS, ids=[j.__name__ for j, _ in ODD_JOBS])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    got = as_bag(job(spark, odd_dir).collect())
    expected = as_bag(duck(odd_dir).execute(sql).fetchall())
    assert got == expected
