"""The stream that reports missing monthly files, load by load, over files made up for the test."""

from __future__ import annotations

import datetime as dt

from autoledger.schemas import RAW_SCHEMA
from autoledger.streaming.missing_files import start_missing_files


def test_a_file_is_reported_once_it_is_overdue_and_filled_in_when_it_comes(spark, scratch):
    def arrive(name: str, load_time: str) -> list[tuple]:
        spark.createDataFrame([(None,) * 9 + (name, load_time)] * 2, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/raw")
        start_missing_files(spark, f"{scratch}/raw", f"{scratch}/result", f"{scratch}/checkpoint").awaitTermination()
        rows = spark.read.parquet(f"{scratch}/result").orderBy("month").collect()
        return [(r.expected_file, str(r.due), r.first_loaded and str(r.first_loaded)) for r in rows]

    november = ("car_sales_data_2023_11.csv", "2023-12-02 00:00:00")
    december = ("car_sales_data_2023_12.csv", "2024-01-02 00:00:00")
    assert arrive("car_sales_data_2023_10.csv", "2023-11-01 04:00:00") == []
    assert arrive("notes.csv", "2023-12-01 23:59:59") == []  # another file only moves the clock
    assert arrive("notes.csv", "2023-12-02 00:00:00") == [(*november, None)]
    late = dt.datetime(2024, 1, 2)
    assert arrive("car_sales_data_2023_12.csv", str(late)) == [(*november, None), (*december, str(late))]
    assert arrive("car_sales_data_2023_11.csv", "2024-01-05 04:00:00") == [(*november, "2024-01-05 04:00:00"), (*december, str(late))]
    # A reload of a file that came in time is no fault; a month before the first named one is looked for once it is named.
    assert len(arrive("car_sales_data_2023_10.csv", "2024-01-06 04:00:00")) == 2
    assert len(arrive("car_sales_data_2023_8.csv", "2024-01-07 04:00:00")) == 4
