"""Quality counts of loads that reach the stream in parts, over sales made up for the test."""

from __future__ import annotations

from autoledger.schemas import RAW_SCHEMA
from autoledger.streaming.load_quality import read_load_quality, start_load_quality
from tests.landing_files import FEBRUARY, JANUARY, T1, T2


def test_a_late_part_of_a_load_is_counted(spark, scratch):
    def arrive(sales: list[tuple], load_time: str) -> list[tuple]:
        rows = [(*sale, "car_sales_data_2024_1.csv", load_time) for sale in sales]
        spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/raw")
        for _ in range(2):  # a restart changes nothing
            start_load_quality(spark, f"{scratch}/raw", f"{scratch}/result", f"{scratch}/checkpoint").awaitTermination()
        found = read_load_quality(spark, f"{scratch}/result").orderBy("loaded_at").collect()
        return [(r.raw_rows, r.undated_rows, r.null_price_rows, r.repeated_keys) for r in found]

    undated = ("someday", *JANUARY[0][1:])
    unpriced = (*JANUARY[0][:6], "NA", *JANUARY[0][7:])
    assert arrive(JANUARY[:1], T1) == [(1, 0, 0, 0)]
    assert arrive([FEBRUARY[0], undated, undated], T2) == [(1, 0, 0, 0), (3, 2, 0, 0)]
    # The rest of the first load comes after a newer one and repeats a sale of its first part.
    assert arrive([JANUARY[0], unpriced], T1) == [(3, 0, 1, 1), (3, 2, 0, 0)]
