"""The fact stream when a load of several files reaches it in parts, and the plan of its loads, on made-up sales."""

from __future__ import annotations

import pytest
from pyspark.sql.utils import StreamingQueryException

from autoledger.operators.incremental import replay_plan
from autoledger.operators.staging import key_sales
from autoledger.schemas import FACT_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from autoledger.sources.fact_store import FactStore
from autoledger.streaming.fact_upsert import start_fact_upsert
from tests.landing_files import FEBRUARY, JANUARY, T1, T2


@pytest.fixture()
def stream(spark, scratch):
    store = FactStore(spark, f"{scratch}/fact")
    store.replace(spark.createDataFrame([], FACT_SCHEMA))

    def arrive(sales: list[tuple], load_time: str) -> list[str]:
        """Write one file of a load, run the stream over it, and return the customers in the fact."""
        rows = [(*sale, "car_sales_data_2024_1.csv", load_time) for sale in sales]
        spark.createDataFrame(rows, RAW_SCHEMA).select(*RAW_COLUMNS).coalesce(1).write.mode("append").parquet(f"{scratch}/raw")
        start_fact_upsert(spark, f"{scratch}/raw", store.path, f"{scratch}/checkpoint").awaitTermination()
        return sorted(r.customer_name for r in store.read().collect())

    return arrive


def test_a_load_in_two_parts_is_applied_in_full(stream):
    assert stream(JANUARY[:1], T1) == ["Cust A"]
    assert stream(JANUARY[2:3], T1) == ["Cust A", "Cust C"]
    assert stream(FEBRUARY[:1], T2) == ["Cust A", "Cust C", "Cust D"]
    # More of the January load comes although a newer one was applied.
    assert stream(JANUARY[1:2], T1) == ["Cust A", "Cust C", "Cust D", 'Smith, "Jr"']
    assert stream(FEBRUARY[1:], T2) == ["Cust A", "Cust C", "Cust D", "Cust E", "Cust F", 'Smith, "Jr"']


def test_a_late_part_replaces_no_newer_sale(spark, scratch, stream):
    corrected = (*JANUARY[0][:8], "77")  # the same sale with another commission
    stream(JANUARY[2:3], T1)
    assert stream([corrected], T2) == ["Cust A", "Cust C"]
    assert stream(JANUARY[:2], T1) == ["Cust A", "Cust C", 'Smith, "Jr"']
    fact = FactStore(spark, f"{scratch}/fact").read()
    assert [int(r.comm_earned) for r in fact.where("customer_name = 'Cust A'").collect()] == [77]
    # A load older than all that the stream has applied is not part of any of them.
    assert stream([FEBRUARY[0]], "2023-01-01 00:00:00") == ["Cust A", "Cust C", 'Smith, "Jr"']


def test_a_key_repeated_across_the_parts_of_a_load_stops_the_stream(stream):
    assert stream(JANUARY[:1], T1) == ["Cust A"]
    for _ in range(2):  # a restart does not let it pass either
        with pytest.raises(StreamingQueryException, match="repeats a sale_id"):
            stream(JANUARY[:1], T1)


def planned(spark):
    """A plan of loads of which one has no time and one repeats a sale."""
    sales = [(JANUARY[0], "b.csv", T1), (JANUARY[1], "a.csv", T1), (JANUARY[0], "c.csv", T2), (JANUARY[0], "c.csv", T2)]
    sales += [(JANUARY[2], "d.csv", None), (JANUARY[2], "d.csv", None)]
    rows = [(*sale, file, load_time) for sale, file, load_time in sales]
    return replay_plan(key_sales(spark.createDataFrame(rows, RAW_SCHEMA)), None)


def test_repeats_count_in_loads_that_have_a_time(spark):
    found = [(r.rows, r.source_files, r.repeated_keys, r.status) for r in planned(spark).collect()]
    assert found == [(2, ["d.csv"], 0, "skipped"), (2, ["a.csv", "b.csv"], 0, "applied"), (2, ["c.csv"], 1, "stopped")]


def test_the_status_of_loads_takes_one_pass_over_their_rows(spark, capsys):
    planned(spark).select("loaded_at", "status").explain()
    assert capsys.readouterr().out.count("Scan ExistingRDD") == 1
