"""Stored totals that follow the loads, also after a stop, on small loads made up for the tests."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from autoledger.operators.marts import build_car_dim, build_seller_dim
from autoledger.operators.staging import fact_rows
from autoledger.sources.fact_store import FactStore
from autoledger.sources.sales_totals import SalesTotals
from tests.test_fact_store import all_loads

JAN, FEB, MAR, NOV = (dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1), dt.date(2023, 11, 1))
FIRST = {(JAN, "Ford", "Ann Lee"): (1, 30000, 3000), (JAN, "Honda", "Bob Roe"): (1, 20000, 1000), (FEB, "Toyota", "Ann Lee"): (1, 25000, 2500)}
#: The second load corrects the commission of the Ford and adds an old sale.
SECOND = FIRST | {(JAN, "Ford", "Ann Lee"): (1, 30000, 3600), (NOV, "BMW", "Bob Roe"): (1, 55000, 3850)}
THIRD = SECOND | {(MAR, "Audi", "Cy Doe"): (1, 41000, 3280)}


@pytest.fixture()
def totals(spark, scratch) -> SalesTotals:
    folder = f"{scratch}/{uuid.uuid4().hex[:8]}"
    return SalesTotals(FactStore(spark, f"{folder}/fact"), f"{folder}/totals")


def read(totals: SalesTotals, loads) -> dict:
    known = loads[0].unionByName(loads[1]).unionByName(loads[2])
    rows = totals.read(build_car_dim(known), build_seller_dim(known)).collect()
    return {(r.month, r.car_make, r.sales_person_name): (r.units, int(r.revenue), int(r.commission)) for r in rows}


def test_each_load_changes_the_totals_once(spark, totals):
    loads = all_loads(spark)
    totals.store.replace(fact_rows(loads[0]))
    totals.publish(fact_rows(loads[1]))  # the totals start by themselves
    assert read(totals, loads) == SECOND
    totals.publish(fact_rows(loads[2]))
    totals.publish(fact_rows(loads[2]).limit(0))  # a run without new loads
    assert read(totals, loads) == THIRD


def test_a_stopped_run_neither_loses_nor_repeats_a_load(spark, totals, monkeypatch):
    loads = all_loads(spark)
    totals.store.replace(fact_rows(loads[0]))
    totals.start(totals.store.read())

    def stop(_delta):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:  # before the fact changes
        patched.setattr(totals.store, "upsert", stop)
        with pytest.raises(RuntimeError):
            totals.publish(fact_rows(loads[1]))
    assert read(totals, loads) == FIRST
    with monkeypatch.context() as patched:  # with the new months staged but not swapped in
        patched.setattr(totals.store, "upsert", totals.store.stage_upsert)
        totals.publish(fact_rows(loads[1]))
    assert read(totals, loads) == FIRST
    totals.publish(fact_rows(loads[2]))
    assert read(totals, loads) == THIRD


def test_totals_of_an_empty_fact_start_with_its_first_load(spark, totals):
    loads = all_loads(spark)
    totals.publish(fact_rows(loads[0]))
    assert read(totals, loads) == FIRST


def test_old_sales_move_to_the_make_once_the_car_is_known(spark, totals):
    loads = all_loads(spark)
    totals.store.replace(fact_rows(loads[0]))
    totals.start(totals.store.read())
    cars = build_car_dim(loads[0])
    makes = [
        sorted(str(r.car_make) for r in totals.read(known, build_seller_dim(loads[0])).collect())
        for known in (cars.where("car_make != 'Ford'"), cars)
    ]
    assert makes == [["Honda", "None", "Toyota"], ["Ford", "Honda", "Toyota"]]


def test_a_load_looks_up_its_months_once(spark, totals, monkeypatch):
    loads = all_loads(spark)
    totals.store.replace(fact_rows(loads[0]))
    looked_up, look_up = [], FactStore._touched_months
    monkeypatch.setattr(FactStore, "_touched_months", lambda store, delta: looked_up.append(1) or look_up(store, delta))
    totals.publish(fact_rows(loads[1]))
    totals.publish(fact_rows(loads[2]))
    assert len(looked_up) == 2
    assert read(totals, loads) == THIRD


def test_a_load_reads_its_sales_once(spark, totals):
    loads = all_loads(spark)
    totals.store.replace(fact_rows(loads[0]))
    totals.start(totals.store.read())
    read_rows = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read_rows.add(batch.num_rows)
            yield batch

    sales = fact_rows(loads[1])
    totals.publish(sales.mapInArrow(counted, sales.schema))
    assert read_rows.value == 2
    assert read(totals, loads) == SECOND
