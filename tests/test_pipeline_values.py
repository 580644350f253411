"""A seven-row landing file with odd rows, taken through staging, marts and the dashboard figures."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from autoledger.operators import analytics as A
from autoledger.operators.marts import build_car_dim, build_seller_dim, wide_sales
from autoledger.operators.staging import add_sales_keys, fact_rows, stage_sales, undated_rows
from autoledger.schemas import RAW_SCHEMA

# Made-up landing rows: padded names, mixed date layouts, a quoted comma, NA tokens,
# an impossible date and an empty date.
EDGE_ROWS = [
    ("03/04/2018", "  Seller A ", "C01", "Ford", "F-150", "2018", "10000", "0.1", "1000"),
    ("2018-04-23 23:59:59", "Seller A", "C02", "Ford", "F-150", "2018.0", "20000.005", "0.123456", "2469.12"),
    ("2018-12-31", "Seller B", 'C03, "Jr"', "Honda", "Civic", "2017", "30000", "NA", None),
    ("03-04-2018", "Seller B", "C04", "Tesla", "S", "2018", "40000", "0.05", "2000"),
    ("13/01/2019", "Seller C", "C05", "Honda", "Civic", "2019", "70000", "0.05", "3500"),
    ("02/30/2018", "Seller C", "C06", "Ford", "F-150", "2018", "1", "0.1", "0.1"),
    (None, "Seller C", "C07", "Ford", "F-150", "2018", "1", "0.1", "0.1"),
]


def edge_raw(spark):
    rows = [r + ("car_sales_data_2019_1.csv", "2019-02-01 00:00:00") for r in EDGE_ROWS]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_staging_types_and_drops(spark):
    staged = stage_sales(edge_raw(spark)).collect()
    assert [r.sale_date for r in staged] == [
        dt.date(2018, 3, 4), dt.date(2018, 4, 23), dt.date(2018, 12, 31), dt.date(2018, 4, 3), dt.date(2019, 1, 13)
    ]
    assert staged[0].sales_person == "Seller A"
    assert (staged[1].car_year, staged[1].sale_price, staged[1].comm_rate) == (2018, Decimal("20000.01"), Decimal("0.12346"))
    assert (staged[2].customer_name, staged[2].comm_rate, staged[2].comm_earned) == ('C03, "Jr"', None, None)
    assert staged[0].loaded_at == dt.datetime(2019, 2, 1)
    assert undated_rows(edge_raw(spark)).count() == 2


def test_marts_and_dashboard_figures(spark):
    keyed = add_sales_keys(stage_sales(edge_raw(spark)))
    cars, sellers = build_car_dim(keyed), build_seller_dim(keyed)
    assert cars.count() == 4 and sellers.count() == 3
    wide = wide_sales(fact_rows(keyed), cars, sellers)
    assert wide.count() == 5
    kpis = A.sales_kpis(wide).first()
    assert kpis.total_sales == Decimal("170000.01")
    assert kpis.total_commission == Decimal("8969.12")
    assert abs(kpis.avg_price - 34000.002) < 1e-9
    assert kpis.units == 5
    trend = [(r.month, r.total) for r in A.monthly_sales_trend(wide).collect()]
    assert trend == [
        (dt.date(2018, 3, 1), Decimal("10000.00")),
        (dt.date(2018, 4, 1), Decimal("60000.01")),
        (dt.date(2018, 12, 1), Decimal("30000.00")),
        (dt.date(2019, 1, 1), Decimal("70000.00")),
    ]
    top = [(r.rank, r.sales_person_name, r.total) for r in A.top_sellers(A.seller_totals(wide)).collect()]
    assert top == [(1, "Seller B", Decimal("70000.00")), (2, "Seller C", Decimal("70000.00")), (3, "Seller A", Decimal("30000.01"))]
    empty = A.filtered_sales_kpis(wide, 1990, 1991).first()
    assert (empty.total_sales, empty.total_commission, empty.avg_price, empty.units) == (Decimal("0.00"), Decimal("0.00"), None, 0)
    only_honda = A.filtered_sales_kpis(wide, 2018, 2019, "Honda").first()
    assert only_honda.units == 2
    assert A.filtered_sales_kpis(wide, 2018, 2019, "honda").first().units == 0


def test_trend_scale_switches_to_billions(spark):
    trend = spark.createDataFrame(
        [(dt.date(2020, 1, 1), Decimal("1000000000.00")), (dt.date(2020, 2, 1), Decimal("1000000000.01"))],
        "month date, total decimal(22,2)",
    )
    rows = A.scaled_monthly_trend(trend).collect()
    assert [r.unit for r in rows] == ["B", "B"]
    assert rows[0].label == "January 2020"
    at_threshold = A.scaled_monthly_trend(trend.where("month = date'2020-01-01'")).first()
    assert at_threshold.unit == "M" and at_threshold.total_scaled == 1000.0
