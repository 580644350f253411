"""The month-partitioned fact store: upsert rules, crash recovery and load invariants, on small made-up loads."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from autoledger.operators.incremental import DuplicateDeltaKeys, high_water_mark
from autoledger.operators.staging import add_sales_keys, fact_rows, stage_sales
from autoledger.schemas import RAW_SCHEMA
from autoledger.sources.fact_store import FactStore, with_sale_month
from autoledger.sources.files import read_text_file, write_text_file
from tests.helpers import as_bag

# Made-up landing rows for three loads. The second load re-sends the first sale of the
# first load with a corrected commission and adds a late sale of an old month; the
# third adds a new month.
LOAD_1 = [
    ("01/15/2024", "Ann Lee", "Cust A", "Ford", "F-150", "2022", "30000", "0.1", "3000"),
    ("01/20/2024", "Bob Roe", "Cust B", "Honda", "Civic", "2021", "20000", "0.05", "1000"),
    ("02/02/2024", "Ann Lee", "Cust C", "Toyota", "Camry", "2023", "25000", "0.1", "2500"),
]
LOAD_2 = [
    ("01/15/2024", "Ann Lee", "Cust A", "Ford", "F-150", "2022", "30000", "0.12", "3600"),
    ("11/30/2023", "Bob Roe", "Cust D", "BMW", "X5", "2020", "55000", "0.07", "3850"),
]
LOAD_3 = [
    ("03/05/2024", "Cy Doe", "Cust E", "Audi", "A4", "2024", "41000", "0.08", "3280"),
]
TIMES = ["2024-02-01 04:00:00", "2024-03-01 04:00:00", "2024-04-01 04:00:00"]


def keyed_load(spark, rows, load_time, name="car_sales_data_2024_1.csv"):
    raw = spark.createDataFrame([r + (name, load_time) for r in rows], RAW_SCHEMA)
    return add_sales_keys(stage_sales(raw))


def all_loads(spark):
    return [keyed_load(spark, rows, t) for rows, t in zip((LOAD_1, LOAD_2, LOAD_3), TIMES)]


def store(spark, scratch) -> FactStore:
    return FactStore(spark, f"{scratch}/fact-{uuid.uuid4().hex[:8]}")


def test_upsert_replaces_matched_keys_and_keeps_the_rest(spark, scratch):
    fact = store(spark, scratch)
    first, second, _ = all_loads(spark)
    fact.replace(fact_rows(first))
    assert fact.upsert(fact_rows(second))
    rows = {r.customer_name: r for r in fact.read().collect()}
    assert set(rows) == {"Cust A", "Cust B", "Cust C", "Cust D"}
    assert rows["Cust A"].comm_rate == Decimal("0.12000")
    assert rows["Cust A"].loaded_at == dt.datetime(2024, 3, 1, 4, 0)
    assert rows["Cust B"].loaded_at == dt.datetime(2024, 2, 1, 4, 0)


def test_repeating_an_upsert_changes_nothing(spark, scratch):
    fact = store(spark, scratch)
    first, second, _ = all_loads(spark)
    fact.replace(fact_rows(first))
    fact.upsert(fact_rows(second))
    once = as_bag(fact.read().collect())
    fact.upsert(fact_rows(second))
    assert as_bag(fact.read().collect()) == once


def test_incremental_loads_equal_a_replay_from_scratch(spark, scratch):
    loads = all_loads(spark)
    incremental = store(spark, scratch)
    for keyed in loads:
        incremental.load_incremental(keyed)
    assert incremental.mark() == dt.datetime(2024, 4, 1, 4, 0)
    # Replaying the same loads again adds nothing: each is at or before the mark.
    for keyed in loads:
        assert not incremental.load_incremental(keyed)
    expected = {}
    for keyed in loads:
        for row in fact_rows(keyed).collect():
            expected[row.sale_id] = tuple(row)
    assert as_bag(incremental.read().collect()) == as_bag(expected.values())


def test_a_crash_between_staging_and_swap_is_finished_by_recover(spark, scratch):
    fact = store(spark, scratch)
    first, second, _ = all_loads(spark)
    fact.replace(fact_rows(first))
    before = as_bag(fact.read().collect())
    assert fact.stage_upsert(fact_rows(second)) is not None
    # The run stops here: the published months are untouched until the swap.
    assert fact.swap_pending()
    assert as_bag(fact.read().collect()) == before
    assert fact.recover()
    assert not fact.swap_pending()
    reference = store(spark, scratch)
    reference.replace(fact_rows(first))
    reference.upsert(fact_rows(second))
    assert as_bag(fact.read().collect()) == as_bag(reference.read().collect())


def test_a_delta_repeating_a_key_is_refused_whole(spark, scratch):
    fact = store(spark, scratch)
    first, second, _ = all_loads(spark)
    fact.replace(fact_rows(first))
    before = as_bag(fact.read().collect())
    repeated = fact_rows(second).unionByName(fact_rows(second))
    with pytest.raises(DuplicateDeltaKeys):
        fact.upsert(repeated)
    assert not fact.swap_pending()
    assert as_bag(fact.read().collect()) == before


def scanned_mark(fact: FactStore):
    return high_water_mark(fact.read())


def test_the_kept_mark_follows_replaced_rows_back_in_time(spark, scratch):
    fact = store(spark, scratch)
    _, _, third = all_loads(spark)
    fact.replace(fact_rows(third))
    assert fact.mark() == scanned_mark(fact) == dt.datetime(2024, 4, 1, 4, 0)
    # The same sale sent again with an older load time replaces the newest row,
    # so the mark moves back instead of keeping the larger of old mark and delta.
    assert fact.upsert(fact_rows(keyed_load(spark, LOAD_3, TIMES[0])))
    assert fact.mark() == scanned_mark(fact) == dt.datetime(2024, 2, 1, 4, 0)
    marks = json.loads(read_text_file(spark, f"{fact.path}/_month_marks.json"))["months"]
    assert marks == {"2024-03": "2024-02-01T04:00:00"}


def test_the_kept_mark_equals_a_scan_after_every_load(spark, scratch):
    fact = store(spark, scratch)
    assert fact.mark() is None
    for keyed in all_loads(spark):
        fact.load_incremental(keyed)
        assert fact.mark() == scanned_mark(fact)
    assert fact.mark() == dt.datetime(2024, 4, 1, 4, 0)


def test_a_fact_written_without_marks_gets_them_from_one_scan(spark, scratch):
    fact = store(spark, scratch)
    first, second, _ = all_loads(spark)
    with_sale_month(fact_rows(first)).write.partitionBy("sale_month").parquet(fact.path)
    assert read_text_file(spark, f"{fact.path}/_month_marks.json") is None
    assert fact.mark() == dt.datetime(2024, 2, 1, 4, 0)
    assert read_text_file(spark, f"{fact.path}/_month_marks.json") is not None
    fact.upsert(fact_rows(second))
    assert fact.mark() == scanned_mark(fact) == dt.datetime(2024, 3, 1, 4, 0)


def test_an_unfinished_swap_reads_the_mark_of_the_fact_as_it_stands(spark, scratch):
    fact = store(spark, scratch)
    first, _, third = all_loads(spark)
    fact.replace(fact_rows(first))
    fact.stage_upsert(fact_rows(third))
    assert fact.swap_pending()
    assert fact.mark() == dt.datetime(2024, 2, 1, 4, 0)
    assert fact.recover()
    assert fact.mark() == scanned_mark(fact) == dt.datetime(2024, 4, 1, 4, 0)


def test_a_month_left_empty_by_an_upsert_is_emptied(spark, scratch):
    fact = store(spark, scratch)
    first, _, _ = all_loads(spark)
    fact.replace(fact_rows(first))
    # The only February sale comes back under the same key dated in March, so the
    # upsert leaves February with no rows at all.
    moved = fact_rows(first).where("customer_name = 'Cust C'").withColumn("sale_date", F.lit(dt.date(2024, 3, 10)))
    assert fact.upsert(moved)
    rows = fact.read().collect()
    assert sorted(r.customer_name for r in rows) == ["Cust A", "Cust B", "Cust C"]
    assert [r.sale_date for r in rows if r.customer_name == "Cust C"] == [dt.date(2024, 3, 10)]
    assert fact.mark() == scanned_mark(fact)


def test_a_torn_marks_file_is_rebuilt_by_a_scan(spark, scratch):
    fact = store(spark, scratch)
    fact.replace(fact_rows(all_loads(spark)[0]))
    # As an interrupted write would leave it.
    write_text_file(spark, f"{fact.path}/_month_marks.json", '{"months": {"2024-0')
    assert fact.mark() == scanned_mark(fact)
    assert json.loads(read_text_file(spark, f"{fact.path}/_month_marks.json"))["months"]
