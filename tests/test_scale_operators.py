"""Operators written for large inputs, checked against brute-force answers on small and odd rows.

The distributed ordering, the salted lookup join and the approximate aggregates
each have a simple single-machine equivalent; the tests compute that with
pandas and compare.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from autoledger.jobs import inputs
from autoledger.operators import analytics as A
from autoledger.operators import approx, ordering
from autoledger.operators.joins import lookup_join
from autoledger.plans.dashboard import dashboard_view
from tests.helpers import as_bag

# Made-up seller totals with ties, a NULL name, a zero and a negative total.
TOTALS = [
    ("Ann", Decimal("50.00")),
    ("Bob", Decimal("50.00")),
    (None, Decimal("50.00")),
    ("Cid", Decimal("0.00")),
    ("Dee", Decimal("-5.00")),
    ("Eve", Decimal("125.50")),
    ("Fay", Decimal("7.25")),
]


def test_ordered_positions_match_a_sorted_running_sum(spark):
    df = spark.createDataFrame(TOTALS, "sales_person_name string, total decimal(22,2)").repartition(3)
    got = ordering.ordered_positions(
        df, A.seller_order(), running={"running": "total"}, grand={"grand": "total"}
    ).orderBy("position").collect()
    expected = sorted(TOTALS, key=lambda r: (-r[1], r[0] is not None, r[0] or ""))
    assert [r.position for r in got] == list(range(1, len(TOTALS) + 1))
    assert [(r.sales_person_name, r.total) for r in got] == expected
    running = 0
    for row, (_, total) in zip(got, expected):
        running += total
        assert row.running == running
        assert row.grand == sum(t for _, t in TOTALS)


def test_seller_revenue_share_ends_at_one(spark):
    df = spark.createDataFrame(TOTALS, "sales_person_name string, total decimal(22,2)")
    rows = A.seller_revenue_share(df).collect()
    assert rows[0].sales_person_name == "Eve"
    assert rows[-1].cumulative_share == pytest.approx(1.0)
    assert sum(r.share for r in rows) == pytest.approx(1.0)


@pytest.mark.parametrize("leading", [None, "sale_date"])
@pytest.mark.parametrize("n", [500, 10_000_000])
def test_first_n_ordered_large_path_equals_the_small_path(spark, odd_dir, monkeypatch, leading, n):
    wide = inputs.wide(spark, odd_dir).select(*A.WIDE_COLUMNS)
    order = A.recent_order()
    expected = [tuple(r) for r in wide.orderBy(*order).limit(n).collect()]
    monkeypatch.setattr(ordering, "TAKE_ORDERED_MAX", 10)
    large = [tuple(r) for r in ordering.first_n_ordered(wide.repartition(5), order, n, leading).collect()]
    assert large == expected
    assert len(large) == min(n, wide.count())


def test_newest_cutoff_keeps_every_row_of_the_boundary_day(spark):
    # Made-up dates: three rows on the newest day, two on the next, one undated.
    rows = [(dt.date(2024, 5, 3),)] * 3 + [(dt.date(2024, 5, 2),)] * 2 + [(None,)]
    df = spark.createDataFrame(rows, "sale_date date")
    assert ordering.newest_cutoff(df, "sale_date", 3) == dt.date(2024, 5, 3)
    assert ordering.newest_cutoff(df, "sale_date", 4) == dt.date(2024, 5, 2)
    assert ordering.newest_cutoff(df, "sale_date", 6) is None


def test_salted_lookup_join_equals_the_plain_join(spark, odd_dir):
    fact = inputs.fact(spark, odd_dir)
    cars = inputs.car_dim(spark, odd_dir)
    plain = fact.join(cars, "car_id", "left")
    # A zero broadcast bound forces the shuffle path; a tiny hot share salts the common keys.
    salted = lookup_join(fact, cars, "car_id", broadcast_max_rows=0, salt_buckets=4, hot_share=0.001)
    cols = plain.columns
    assert as_bag(salted.select(*cols).collect()) == as_bag(plain.collect())
    assert salted.count() == fact.count()


def _exact_distinct_by_month(wide) -> dict:
    pdf = wide.select(A.month_start().alias("month"), "customer_name").toPandas()
    return pdf.dropna(subset=["customer_name"]).groupby("month")["customer_name"].nunique().to_dict()


def test_approx_distinct_customers_within_bounds(spark, data_root):
    wide = inputs.wide(spark, f"{data_root}/sf0.01")
    got = {r.month: (r.customers, r.rows) for r in approx.approx_distinct_by_month(wide).collect()}
    exact = _exact_distinct_by_month(wide)
    rows = wide.groupBy(A.month_start().alias("month")).count().collect()
    assert set(got) == {r.month for r in rows}
    for r in rows:
        estimate, n = got[r.month]
        assert n == r["count"]
        true = exact.get(r.month, 0)
        if true < 100:
            assert estimate == true
        else:
            assert abs(estimate - true) <= 0.05 * true


@pytest.mark.parametrize("group,quantiles", [("car_make", {"p50": 0.5, "p90": 0.9}), ("sales_person_name", {"median": 0.5})])
def test_approx_quantiles_rank_error(spark, data_root, group, quantiles):
    wide = inputs.wide(spark, f"{data_root}/sf0.01")
    got = approx.price_quantiles(wide, group, quantiles).collect()
    pdf = wide.where(F.col("sale_price").isNotNull()).select(group, "sale_price").toPandas()
    pdf[group] = pdf[group].fillna("\0null")
    groups = {k: sorted(v) for k, v in pdf.groupby(group)["sale_price"]}
    assert len(got) == len(groups)
    for row in got:
        prices = groups[row[group] if row[group] is not None else "\0null"]
        n = len(prices)
        assert row.rows == n
        for name, q in quantiles.items():
            value = row[name]
            assert value in prices
            below = sum(p < value for p in prices)
            at_or_below = sum(p <= value for p in prices)
            assert below <= q * n + 0.01 * n
            assert at_or_below >= q * n - 0.01 * n


def test_dashboard_view_panels_agree_with_the_single_queries(spark, small_dir):
    wide = inputs.wide(spark, small_dir)
    view = dashboard_view(wide, 2019, 2021, None).collect()
    panels = pd.DataFrame([r.asDict() for r in view])
    assert set(panels.panel) == {"make_options", "year_bounds", "cards", "trend", "top_sellers", "detail"}
    assert (panels.panel == "top_sellers").sum() == 10
    assert (panels.panel == "detail").sum() == 100
    trend_months = (panels.panel == "trend").sum()
    expected_months = A.monthly_sales_trend(A.dashboard_filter(wide, 2019, 2021)).count()
    assert trend_months == expected_months
    cards = panels[panels.panel == "cards"].payload.iloc[0]
    units = A.filtered_sales_kpis(wide, 2019, 2021).first().units
    assert f'"units":{units}' in cards
    # Detail rows are the newest sales inside the range.
    detail = panels[panels.panel == "detail"].sort_values("position")
    assert list(detail.position) == list(range(1, 101))
    detail_dates = [dt.date.fromisoformat(json.loads(p)["Date"]) for p in detail.payload]
    assert all(dt.date(2019, 1, 1) <= d <= dt.date(2021, 12, 31) for d in detail_dates)
    assert detail_dates == sorted(detail_dates, reverse=True)
