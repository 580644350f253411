"""Landing files through the monthly run, end to end, on small made-up CSV files written for each test."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from autoledger.operators.incremental import pending_delta
from autoledger.operators.staging import key_sales
from autoledger.plans import build
from autoledger.plans.pipeline import STEPS, monthly_run, raw_path
from autoledger.schemas import CSV_COLUMNS, FACT_TABLE, WIDE_TABLE
from autoledger.sources import landing
from autoledger.sources.tables import Warehouse
from tests.helpers import as_bag
from tests.landing_files import FEBRUARY, JANUARY, T1, T2, T3, write_csv


def landing_folder(scratch: str) -> str:
    folder = os.path.join(scratch, f"landing-{uuid.uuid4().hex[:8]}")
    write_csv(folder, "car_sales_data_2024_1.csv", JANUARY)
    write_csv(folder, "car_sales_data_2024_2.csv", FEBRUARY)
    return folder


def test_two_clean_months_build_every_layer(spark, scratch):
    folder = landing_folder(scratch)
    warehouse = Warehouse(spark, os.path.join(scratch, "wh-" + uuid.uuid4().hex[:8]))

    first = monthly_run(spark, warehouse, folder, "2024-01-15", T1)
    assert first.layers_built == list(STEPS) and first.stopped_at is None
    assert first.rows_ingested == 4
    report = first.report.collect()
    assert len(report) == 27
    assert {r.status for r in report} <= {"pass", "warn"}

    second = monthly_run(spark, warehouse, folder, "2024-02-01T00:00:00", T2)
    assert second.layers_built == list(STEPS)
    fact = build.fact_store(warehouse).read()
    assert fact.count() == 6  # the undated January row is dropped
    wide = warehouse.read("marts", WIDE_TABLE)
    assert wide.count() == 6
    bob = wide.where(F.col("customer_name") == 'Smith, "Jr"').first()
    assert (bob.sales_person_name, bob.car_year, bob.comm_rate, bob.comm_earned) == ("Bob Roe", 2021, None, None)
    late = fact.where(F.col("customer_name") == "Cust F").first()
    assert str(late.sale_date) == "2023-12-30" and str(late.loaded_at) == "2024-03-01 04:00:00"

    # The same month again appends nothing and changes nothing; a month without a file still builds.
    raw_before = as_bag(landing.read_raw(spark, raw_path(warehouse)).collect())
    fact_before = as_bag(fact.collect())
    again = monthly_run(spark, warehouse, folder, "2024-02-01", T2)
    assert again.rows_ingested == 0
    march = monthly_run(spark, warehouse, folder, "2024-03-01", T3)
    assert march.rows_ingested == 0 and march.layers_built == list(STEPS)
    assert as_bag(landing.read_raw(spark, raw_path(warehouse)).collect()) == raw_before
    assert as_bag(build.fact_store(warehouse).read().collect()) == fact_before
    assert sorted(landing.loaded_file_names(spark, raw_path(warehouse))) == [
        "car_sales_data_2024_1.csv",
        "car_sales_data_2024_2.csv",
    ]


def test_a_run_stopped_inside_the_fact_write_resumes_to_the_same_state(spark, scratch):
    folder = landing_folder(scratch)
    whole = Warehouse(spark, os.path.join(scratch, "whole-" + uuid.uuid4().hex[:8]))
    monthly_run(spark, whole, folder, "2024-01-01", T1)
    monthly_run(spark, whole, folder, "2024-02-01", T2)

    broken = Warehouse(spark, os.path.join(scratch, "broken-" + uuid.uuid4().hex[:8]))
    monthly_run(spark, broken, folder, "2024-01-01", T1)
    partial = monthly_run(spark, broken, folder, "2024-02-01", T2, until="dimensions")
    assert partial.layers_built == ["ingest", "staging", "dimensions"]
    # Simulate a crash after the new months were staged but before they were swapped in.
    store = build.fact_store(broken)
    keyed = build.publish_staging(broken, landing.read_raw(spark, raw_path(broken)))[1]
    store.stage_upsert(keyed.where(F.col("loaded_at") > F.lit(store.mark())))
    assert store.swap_pending()

    resumed = monthly_run(spark, broken, folder, "2024-02-01", T2)
    assert resumed.rows_ingested == 0 and resumed.layers_built == list(STEPS)
    assert as_bag(build.fact_store(broken).read().collect()) == as_bag(build.fact_store(whole).read().collect())
    assert as_bag(landing.read_raw(spark, raw_path(broken)).collect()) == as_bag(
        landing.read_raw(spark, raw_path(whole)).collect()
    )
    assert as_bag(broken.read("marts", WIDE_TABLE).collect()) == as_bag(whole.read("marts", WIDE_TABLE).collect())


def test_an_error_check_stops_later_layers(spark, scratch):
    folder = os.path.join(scratch, f"landing-{uuid.uuid4().hex[:8]}")
    # Made-up file whose first record appears twice, so the keyed uniqueness check fails.
    write_csv(folder, "car_sales_data_2024_1.csv", JANUARY + JANUARY[:1])
    warehouse = Warehouse(spark, os.path.join(scratch, "wh-" + uuid.uuid4().hex[:8]))
    result = monthly_run(spark, warehouse, folder, "2024-01-01", T1)
    assert result.stopped_at == "staging"
    assert result.layers_built == ["ingest", "staging"]
    failed = [r for r in result.report.collect() if r.status == "error"]
    assert [(r.relation, r.column_name, r.check, r.failures) for r in failed] == [
        ("int_sales_prep", "sale_id", "unique", 1)
    ]
    assert not build.fact_store(warehouse).exists()
    assert not warehouse.exists("marts", FACT_TABLE) and not warehouse.exists("marts", WIDE_TABLE)


def test_landing_validation_and_backfill(spark, scratch):
    folder = landing_folder(scratch)
    # Made-up broken files: a reordered header and a record with an extra field.
    write_csv(folder, "car_sales_data_2023_11.csv", FEBRUARY, header=CSV_COLUMNS[1:] + CSV_COLUMNS[:1])
    write_csv(folder, "car_sales_data_2023_12.csv", [FEBRUARY[0] + ("extra",)])
    # A made-up file saved with a byte-order mark, as some spreadsheet exports do.
    with open(os.path.join(folder, "car_sales_data_2023_10.csv"), "w", encoding="utf-8-sig", newline="") as out:
        out.write(",".join(CSV_COLUMNS) + "\r\n" + ",".join(FEBRUARY[0]) + "\r\n")
    checks = {r.source_file: (r.records, r.status) for r in landing.validate_landing_files(spark, folder).collect()}
    assert checks["car_sales_data_2024_1.csv"] == (4, "ok")
    assert checks["car_sales_data_2023_10.csv"] == (1, "ok")
    assert checks["car_sales_data_2023_11.csv"][1] == "header"
    assert checks["car_sales_data_2023_12.csv"][1] == "malformed"

    raw = os.path.join(scratch, "raw-" + uuid.uuid4().hex[:8])
    assert landing.backfill_months(spark, folder, raw, T1, start=dt.date(2024, 1, 1)) == 7
    assert landing.backfill_months(spark, folder, raw, T2, start=dt.date(2024, 1, 1)) == 0
    rows = landing.read_raw(spark, raw)
    assert rows.where(F.col("commission_rate").isNull()).count() == 1  # "NA" is read as missing
    assert rows.where(F.col("commission_earned").isNull()).count() == 1  # so is the empty field
    assert rows.where(F.col("customer_name") == 'Smith, "Jr"').count() == 1
    assert landing.latest_load_time(spark, raw).isoformat(sep=" ") == T1


def test_a_half_written_load_is_redone(spark, scratch):
    raw, folder = f"{scratch}/raw", f"{scratch}/landing"
    write_csv(folder, "car_sales_data_2024_1.csv", JANUARY)
    landing.ingest_month(spark, folder, "2024-01-01", T1, raw)
    whole = as_bag(landing.read_raw(spark, raw).collect())
    assert len(whole) == len(JANUARY)
    # As a crash before the end leaves it: some of the rows, and no record of the load.
    stopped = f"{scratch}/stopped"
    landing.append_raw(landing.read_raw(spark, raw).limit(1), stopped)
    assert landing.loaded_file_names(spark, stopped) == set()
    assert landing.read_raw(spark, stopped).count() == 0
    assert landing.ingest_month(spark, folder, "2024-01-01", T1, stopped, skip_loaded=True) == len(JANUARY)
    assert as_bag(landing.read_raw(spark, stopped).collect()) == whole
    assert landing.ingest_month(spark, folder, "2024-01-01", T1, stopped, skip_loaded=True) == 0


def test_quoted_line_breaks_load_and_unclosed_quotes_are_refused(spark, scratch):
    folder, raw = f"{scratch}/landing", f"{scratch}/raw"
    # Made-up names: one with line breaks in its quotes, as a pasted address gives.
    broken_name = 'Cust "A"\nof Leeds\nand York'
    write_csv(folder, "car_sales_data_2024_1.csv", [JANUARY[0][:2] + (broken_name,) + JANUARY[0][3:], JANUARY[1]])
    write_csv(folder, "car_sales_data_2024_2.csv", FEBRUARY)
    for month, place in ((3, 0), (4, 4), (5, 8)):  # a quote that never closes in the first, a middle and the last field
        fields = list(FEBRUARY[0])
        fields[place] = '"' + fields[place]
        with open(f"{folder}/car_sales_data_2024_{month}.csv", "w", encoding="utf-8") as out:
            out.write(",".join(CSV_COLUMNS) + "\n" + ",".join(fields) + "\n")
    checks = {r.source_file: (r.records, r.status) for r in landing.validate_landing_files(spark, folder).collect()}
    assert checks["car_sales_data_2024_1.csv"] == (2, "ok")
    assert checks["car_sales_data_2024_2.csv"] == (3, "ok")
    assert [checks[f"car_sales_data_2024_{m}.csv"][1] for m in (3, 4, 5)] == ["malformed"] * 3
    assert landing.backfill_months(spark, folder, raw, T1, end=dt.date(2024, 2, 1)) == 5
    assert landing.read_raw(spark, raw).where(F.col("customer_name") == broken_name).count() == 1


def test_the_delta_reads_only_loads_after_the_mark(spark, scratch):
    folder, raw = landing_folder(scratch), f"{scratch}/raw"
    landing.ingest_month(spark, folder, "2024-01-01", T1, raw)
    landing.ingest_month(spark, folder, "2024-02-01", T2, raw)
    delta = pending_delta(key_sales(landing.read_raw(spark, raw)), dt.datetime.fromisoformat(T1))
    files = delta._jdf.queryExecution().executedPlan().toString()
    assert "load_time" in files.split("PartitionFilters: [")[1].split("]")[0]
    assert delta.count() == 3


def test_a_sample_run_builds_every_layer_from_the_same_rows(spark, scratch):
    folder = landing_folder(scratch)
    warehouse = Warehouse(spark, f"{scratch}/wh")
    result = monthly_run(spark, warehouse, folder, "2024-01-01", T1, sample_rows=2, full_refresh=True)
    assert result.layers_built == list(STEPS) and result.rows_ingested == 4
    # The first two raw rows by date text.
    names = sorted(r.customer_name for r in warehouse.read("marts", WIDE_TABLE).collect())
    assert names == ["Cust A", 'Smith, "Jr"']
