"""Sales over time on small tables made up for the tests, with the expected rows written by hand."""

from __future__ import annotations

import datetime as dt

from autoledger.operators.history import car_sale_periods, customer_return_curve, price_as_of_sale, sales_cube

SALE = "sale_id string, car_id string, sale_date date, sale_price int, customer_name string"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_last_price_passes_over_the_sale_that_is_corrected(spark):
    fact = spark.createDataFrame(
        [
            ("a", "x", day("2024-01-01"), 100, None),
            ("b", "x", day("2024-01-05"), 200, None),
            ("b", "x", day("2024-01-07"), 210, None),  # one id on several days
            ("b", "x", day("2024-01-09"), 220, None),
            ("c", "x", day("2024-02-01"), 300, None),
            ("d", "x", day("2024-02-01"), 290, None),
            ("e", "x", day("2024-03-01"), None, None),
            ("f", "zero", day("2024-01-01"), 0, None),
        ],
        SALE,
    )
    asked = [("b", "x", "2024-01-09"), ("z", "x", "2024-01-09"), ("c", "x", "2024-02-01"), ("z", "x", "2024-02-20"), ("a", "x", "2024-01-01"),
             ("z", "x", "2023-12-31"), ("c", "x", "2024-04-01"), ("z", "zero", "2024-05-01"), ("z", "new", "2024-05-01")]
    pending = spark.createDataFrame([(s, c, day(d), 150, None) for s, c, d in asked], SALE)
    got = {(r.sale_id, r.car_id, str(r.sale_date)): (r.last_price and int(r.last_price), r.change) for r in price_as_of_sale(pending, fact).collect()}
    assert [got[a] for a in asked] == [
        (100, 0.5), (220, 150 / 220 - 1), (290, 150 / 290 - 1), (300, -0.5), (None, None), (None, None), (290, 150 / 290 - 1), (0, None), (None, None)
    ]


def test_periods_end_with_a_month_without_sales(spark):
    days = ["2023-11-30", "2023-12-01", "2024-01-15", "2024-01-15", "2024-04-01"]
    fact = spark.createDataFrame([("s", "x", day(d), 10, None) for d in days], SALE)
    cars = spark.createDataFrame([], "car_id string, car_make string, car_model string, car_year int")
    rows = car_sale_periods(fact, cars).orderBy("first_sale").select("first_sale", "last_sale", "units", "gap_months").collect()
    assert [tuple(r) for r in rows] == [(day("2023-11-30"), day("2024-01-15"), 4, None), (day("2024-04-01"), day("2024-04-01"), 1, 2)]


def test_customers_count_for_as_long_as_they_were_seen(spark):
    sales = [("A", "2024-01-01"), ("A", "2024-01-01"), ("A", "2024-02-01"), ("B", "2024-01-09"), ("C", "2024-04-01"), (None, "2024-04-30")]
    fact = spark.createDataFrame([("s", "x", day(d), 10, c) for c, d in sales], SALE)
    rows = [tuple(r) for r in customer_return_curve(fact).orderBy("months").collect()]
    assert rows == [(0, 3, 0, 0.0), (1, 2, 1, 0.5), (2, 1, 0, 0.5), (3, 1, 0, 0.5)]
    assert customer_return_curve(fact.limit(0)).count() == 0


def test_cube_tells_subtotals_from_missing_values(spark):
    wide = spark.createDataFrame(
        [(day("2024-01-01"), None, "Ann", 10, 1, "C"), (day("2024-01-02"), "Ford", "Ann", 20, None, "C")],
        "sale_date date, car_make string, sales_person_name string, sale_price int, comm_earned int, customer_name string",
    )
    rows = {(r.car_make, r.all_makes): (r.units, int(r.total_sales), r.customers) for r in sales_cube(wide).where("all_years and all_sellers").collect()}
    assert rows == {(None, True): (2, 30, 1), (None, False): (1, 10, 1), ("Ford", False): (1, 20, 1)}
    assert sales_cube(wide.limit(0)).count() == 0
