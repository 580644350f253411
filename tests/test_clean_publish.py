"""Judging pending sales, on rows made up for the tests."""

from __future__ import annotations

import re

from autoledger.jobs.marts import _covering_dimensions
from autoledger.operators.clean_publish import accepted_sales, judge_pending
from autoledger.operators.staging import stage_sales
from autoledger.schemas import RAW_SCHEMA

FIRST, SECOND = "2024-02-01 00:00:00", "2024-03-01 00:00:00"


def sale(customer, rate, load_time, seller="Ann Lee"):
    return ("2024-01-05", seller, customer, "Ford", "F-150", "2022", "30000", rate, "3000", "car_sales_data_2024_1.csv", load_time)


def judged(spark):
    rows = [
        sale("Reloaded", "0.1", FIRST), sale("Reloaded", "0.2", SECOND), sale("Reloaded", "0.2", SECOND),
        sale("Disputed", "0.1", FIRST), sale("Disputed", "0.2", SECOND), sale("Disputed", "0.3", SECOND),
        sale("Unsold", "0.1", FIRST, seller=None),
    ]
    return judge_pending(stage_sales(spark.createDataFrame(rows, RAW_SCHEMA)))


def test_the_latest_load_without_a_conflict_is_accepted(spark):
    rows = judged(spark)
    assert sorted((r.customer_name, str(r.comm_rate), r.loaded_at.month) for r in accepted_sales(rows).collect()) == [
        ("Disputed", "0.10000", 2), ("Reloaded", "0.20000", 3)
    ]
    aside = rows.where("reason is not null").groupBy("customer_name", "reason").count().collect()
    assert sorted(tuple(r) for r in aside) == [("Disputed", "conflicting", 2), ("Unsold", "incomplete", 1)]


def test_pending_sales_are_shuffled_once_and_without_their_keys(spark, capsys):
    accepted_sales(judged(spark)).explain("formatted")
    exchanges = [part for part in capsys.readouterr().out.split("\n\n") if re.match(r"\(\d+\) Exchange", part)]
    assert len(exchanges) == 1
    assert not re.search(r"sale_id|car_id|sales_person_id", exchanges[0].split("\n")[1])


def test_new_cars_are_found_in_one_pass_over_the_pending_sales(spark, small_dir, capsys):
    cars, _ = _covering_dimensions(spark, small_dir, judged(spark).localCheckpoint())
    assert [r.car_year for r in cars.where("car_make = 'Ford' and car_model = 'F-150' and car_year = 2022").collect()] == [2022]
    cars.explain()
    assert capsys.readouterr().out.count("Scan ExistingRDD") == 1
