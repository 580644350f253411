"""The landing-folder stream: each file appended once across restarts, bad files set aside."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from autoledger.sources import landing
from autoledger.streaming.ingest import start_landing_ingest
from tests.landing_files import FEBRUARY, JANUARY, write_csv


def run_once(spark, base: str) -> None:
    query = start_landing_ingest(
        spark, f"{base}/landing", f"{base}/raw", f"{base}/rejects", f"{base}/checkpoint", available_now=True
    )
    query.awaitTermination()


def test_files_arriving_across_restarts_are_loaded_once(spark, scratch):
    base = os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")
    write_csv(f"{base}/landing", "car_sales_data_2024_1.csv", JANUARY)
    run_once(spark, base)
    raw = landing.read_raw(spark, f"{base}/raw")
    assert raw.count() == len(JANUARY)
    first_load = raw.select("load_time").distinct().collect()
    assert len(first_load) == 1

    # A restart with nothing new appends nothing.
    run_once(spark, base)
    assert landing.read_raw(spark, f"{base}/raw").count() == len(JANUARY)

    # The next month arrives with a made-up malformed file beside it.
    write_csv(f"{base}/landing", "car_sales_data_2024_2.csv", FEBRUARY)
    write_csv(f"{base}/landing", "car_sales_data_2024_3.csv", [FEBRUARY[0] + ("extra",)])
    run_once(spark, base)
    raw = landing.read_raw(spark, f"{base}/raw")
    per_file = {r.file_name: r["count"] for r in raw.groupBy("file_name").count().collect()}
    assert per_file == {"car_sales_data_2024_1.csv": len(JANUARY), "car_sales_data_2024_2.csv": len(FEBRUARY)}
    loads = sorted(r.load_time for r in raw.select("load_time").distinct().collect())
    assert len(loads) == 2 and loads[0] == first_load[0].load_time
    rejects = spark.read.parquet(f"{base}/rejects").collect()
    assert [(r.source_file, r.status) for r in rejects] == [("car_sales_data_2024_3.csv", "malformed")]
    assert raw.where(F.col("file_name") == "car_sales_data_2024_3.csv").count() == 0
