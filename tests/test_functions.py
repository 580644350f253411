"""Exact values of the column functions: dates, casts, keys and display text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from autoledger.functions import (
    currency_text,
    matched_date_format,
    month_label,
    one_decimal_text,
    parse_sale_date,
    safe_decimal,
    safe_int,
    surrogate_key,
    thousands_text,
    whole_dollar_text,
)


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


DATES = [
    ("3/4/2018", dt.date(2018, 3, 4), "M/d/yyyy"),
    ("03/04/2018", dt.date(2018, 3, 4), "M/d/yyyy"),
    ("13/04/2018", dt.date(2018, 4, 13), "d/M/yyyy"),
    ("2018-4-3", dt.date(2018, 4, 3), "yyyy-M-d"),
    ("02/29/2020", dt.date(2020, 2, 29), "M/d/yyyy"),
    ("03-04-2018", dt.date(2018, 4, 3), "d-M-yyyy"),
    ("2018-04-23 23:59:59", dt.date(2018, 4, 23), "yyyy-M-d H:m:s"),
    ("2018-04-23 1:2:3", dt.date(2018, 4, 23), "yyyy-M-d H:m:s"),
    ("  03/04/2018 ", dt.date(2018, 3, 4), "M/d/yyyy"),
    ("04-23-2018", None, None),
    ("2018/04/23", None, None),
    ("2018-04-23T10:00:00", None, None),
    ("2018-04-23 10:00:00.5", None, None),
    ("2018-04-23 24:00:00", None, None),
    ("3/4/18", None, None),
    ("02/30/2018", None, None),
    ("06.07.2023", None, None),
    ("\t03/04/2018", None, None),
    ("1/1/0000", None, None),
    ("junk", None, None),
    ("", None, None),
    ("NA", None, None),
    (None, None, None),
]


def test_parse_sale_date_layouts_and_rejections(spark):
    df = one_column(spark, [d[0] for d in DATES])
    got = df.select("v", parse_sale_date("v").alias("d"), matched_date_format("v").alias("f")).collect()
    assert [(r.d, r.f) for r in got] == [(d, f) for _, d, f in DATES]


def test_safe_casts_round_half_up_and_reject_junk(spark):
    df = one_column(spark, ["2018.0", "2018.5", "unknown", "", "NA", "2.3450e+04", "10.005", "$1,000", "10000000000", "1e3"])
    rows = df.select(safe_int("v").alias("i"), safe_decimal("v", 12, 2).alias("d")).collect()
    assert [r.i for r in rows] == [2018, 2019, None, None, None, 23450, 10, None, None, 1000]
    assert [r.d for r in rows] == [
        Decimal("2018.00"), Decimal("2018.50"), None, None, None, Decimal("23450.00"),
        Decimal("10.01"), None, None, Decimal("1000.00"),
    ]
    rate = one_column(spark, ["0.1468097182384521"]).select(safe_decimal("v", 10, 5).alias("r")).first().r
    assert rate == Decimal("0.14681")


def test_surrogate_keys_match_known_values(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 3, 15), "Odette Calaane", Decimal("23450.00"), "Rowan Ashdale-Quint")],
        "d date, c string, p decimal(12,2), s string",
    )
    assert df.select(surrogate_key("d", "c", "p", "s")).first()[0] == "638e370c7b3a32add1ca6621d4c617c9"
    nul = spark.createDataFrame([(None,)], "s string").select(surrogate_key("s")).first()[0]
    assert nul == "f14cc5cdce0420f4a5a6b6d9d7b85f39"
    row1 = spark.createDataFrame(
        [(dt.date(2018, 4, 23), "Pamela Sullivan", Decimal("48314.00"), "Linda White", "Ford", "Altima", 2018)],
        "d date, c string, p decimal(12,2), s string, mk string, md string, y int",
    ).select(surrogate_key("d", "c", "p", "s"), surrogate_key("s"), surrogate_key("mk", "md", "y")).first()
    assert tuple(row1) == (
        "0cbf229ae7aa5060adc47d2d33089ae8",
        "c9ea60f72c42d12ac718c16f94f73736",
        "54000d3edab36ff803c76439fab1a07d",
    )


@pytest.mark.parametrize(
    "value,text",
    [
        (None, "$0"), ("0", "$0"), ("0.4", "$0"), ("2.5", "$2"), ("999.5", "$1,000"), ("-1234567", "$-1,234,567"),
        ("1000", "$1k"), ("1500", "$2k"), ("2500", "$2k"), ("999999", "$1000k"), ("1125000", "$1.12M"),
        ("1500000", "$1.50M"), ("999999999", "$1000.00M"), ("1000000000", "$1.00B"),
    ],
)
def test_currency_text(spark, value, text):
    df = spark.createDataFrame([(value,)], "v string").select(F.col("v").cast("decimal(22,2)").alias("v"))
    assert df.select(currency_text("v")).first()[0] == text


def test_currency_text_of_a_double_mean(spark):
    df = spark.createDataFrame([(34000.002,), (1125000.0,)], "v double")
    assert [r[0] for r in df.select(currency_text("v")).collect()] == ["$34k", "$1.12M"]


def test_labels(spark):
    df = spark.createDataFrame(
        [(Decimal("1234567.50"), 12345, dt.date(2018, 4, 1), Decimal("12350000.00"))],
        "t decimal(22,2), n bigint, m date, x decimal(22,2)",
    )
    row = df.select(
        whole_dollar_text("t"), thousands_text("n"), month_label("m"), one_decimal_text(F.col("x") / 1000000)
    ).first()
    assert tuple(row) == ("$1,234,568", "12,345", "April 2018", "12.4")


def test_spellings_fold_whatever_the_place_of_a_sigma(spark):
    from autoledger.functions.text import fold_spelling

    names = [("ΝΙΚΟΣ",), ("νικοσ",), ("İpek  A",), ("ipek a",)]
    folded = [r[0] for r in spark.createDataFrame(names, "n string").select(fold_spelling("n")).collect()]
    assert folded == ["νικοσ", "νικοσ", "ipek a", "ipek a"]
