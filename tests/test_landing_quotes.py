"""Landing files with sound and broken quotes. All file contents are made up for the tests."""

from __future__ import annotations

import pytest

from autoledger.schemas import CSV_COLUMNS
from autoledger.sources.landing import LandingFileError, ingest_month, read_raw, validate_landing_files, whole_line_files
from autoledger.streaming.ingest import start_landing_ingest

HEADER = ",".join(CSV_COLUMNS)
SALE = "2024-01-05,Ann Lee,{},Ford,Focus,2020,100,0.05,5"
FILES = {
    1: ([SALE.format('"Lee, ""Bo"""'), SALE.format("plain")], "ok", 2),
    2: ([SALE.format('5" pipes'), SALE.format("x")], "ok", 2),  # one quote inside an unquoted value
    3: ([SALE.format('"two\nlines"')], "ok", 1),
    4: ([SALE.format('"open'), SALE.format("between"), SALE.format('"open too')], "malformed", 0),
    5: ([SALE.format("x"), SALE.format('"closed" and on')], "malformed", 1),
    6: ([SALE.format("x"), "1,2,3"], "malformed", 2),
    7: ([SALE.format('"never closed')], "malformed", 0),
}


@pytest.fixture()
def landing(tmp_path):
    for month, (lines, _, _) in FILES.items():
        (tmp_path / f"car_sales_data_2024_{month}.csv").write_text("\n".join([HEADER, *lines, ""]), encoding="utf-8")
    return str(tmp_path)


def test_every_broken_quote_is_found_and_refused(spark, landing, scratch):
    got = {r.source_file: (r.status, r.records) for r in validate_landing_files(spark, landing).collect()}
    assert got == {f"car_sales_data_2024_{m}.csv": (status, n) for m, (_, status, n) in FILES.items()}
    for month, (_, status, n) in FILES.items():
        args = (spark, landing, f"2024-{month:02}-01", "2024-09-01 04:00:00", f"{scratch}/raw")
        if status == "ok":
            assert ingest_month(*args) == n
        else:
            with pytest.raises(LandingFileError):
                ingest_month(*args)
    customers = {r.customer_name for r in read_raw(spark, f"{scratch}/raw").collect()}
    assert customers == {'Lee, "Bo"', "plain", '5" pipes', "x", "two\nlines"}


def test_stream_loads_sound_files_together_and_sets_the_others_aside(spark, landing, scratch):
    start_landing_ingest(spark, landing, f"{scratch}/raw", f"{scratch}/rejects", f"{scratch}/checkpoint", available_now=True).awaitTermination()
    raw = read_raw(spark, f"{scratch}/raw")
    sound = {f"car_sales_data_2024_{m}.csv": n for m, (_, status, n) in FILES.items() if status == "ok"}
    assert {r.file_name: r["count"] for r in raw.groupBy("file_name").count().collect()} == sound
    assert raw.select("load_time").distinct().count() == 1
    rejects = {r.source_file for r in spark.read.parquet(f"{scratch}/rejects").collect()}
    assert rejects == {f"car_sales_data_2024_{m}.csv" for m in FILES} - set(sound)


def test_files_of_whole_lines_are_known_without_reading_them_in_order(spark, landing):
    paths = [f"{landing}/car_sales_data_2024_{month}.csv" for month in FILES]
    assert whole_line_files(spark, paths) == {"car_sales_data_2024_1.csv": 3, "car_sales_data_2024_2.csv": 3}
