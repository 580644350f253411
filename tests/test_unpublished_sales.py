"""The report of sales that were not published in time, with both tables arriving in parts made up for the test."""

from __future__ import annotations

from autoledger.operators.staging import fact_rows, key_sales
from autoledger.schemas import FACT_SCHEMA, RAW_SCHEMA
from autoledger.streaming.unpublished_sales import read_unpublished_sales, start_unpublished_sales
from tests.landing_files import FEBRUARY, JANUARY

T1, IN_TIME, T2, LATE = "2024-02-01 04:00:00", "2024-02-08 04:00:00", "2024-03-01 04:00:00", "2024-03-20 04:00:00"


def test_sales_are_reported_after_a_week_and_taken_back_when_their_publication_shows_up(spark, scratch):
    spark.createDataFrame([], FACT_SCHEMA).write.parquet(f"{scratch}/fact")

    def arrive(sales: list[tuple], load_time: str, published: bool = False) -> list[str]:
        rows = spark.createDataFrame([(*sale, "car_sales_data_2024_1.csv", load_time) for sale in sales], RAW_SCHEMA)
        rows = fact_rows(key_sales(rows)) if published else rows
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/{'fact' if published else 'raw'}")
        for _ in range(2):  # a restart changes nothing
            start_unpublished_sales(spark, f"{scratch}/raw", f"{scratch}/fact", f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
        try:
            return sorted(str(r.sale_price) for r in read_unpublished_sales(spark, f"{scratch}/out").collect())
        except Exception as missing:  # nothing was judged yet
            assert "PATH_NOT_FOUND" in str(missing)
            return []

    def prices(*sales: tuple) -> list[str]:
        return sorted(str(r.sale_price) for r in key_sales(spark.createDataFrame([(*s, "f", T1) for s in sales], RAW_SCHEMA)).collect())

    a, b = JANUARY[0], JANUARY[2]
    assert arrive([a, b, b], T1) == []  # still waiting
    assert arrive([FEBRUARY[0]], T2) == prices(a, b, b)
    assert arrive([a], IN_TIME, published=True) == prices(b, b)  # published just in time, seen late
    assert arrive([b], LATE, published=True) == prices(b, b, FEBRUARY[0])  # too late for b; the clock moves on
    assert arrive([b], IN_TIME, published=True) == prices(FEBRUARY[0])
