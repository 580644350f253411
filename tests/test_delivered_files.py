"""Delivered files: records, faults and loading. All file contents are made up for the tests."""

from autoledger.sources.delivered import DELIVERED_HEADER, delivered_records, file_faults, load_delivered
from autoledger.sources.landing import read_raw

HEADER = ",".join(DELIVERED_HEADER)
SALE = "2026-01-05,Ann Lee,{},Ford,Focus,2020,100,0.05,5"


def lines_of(spark, files):
    rows, n = [], 0
    for path, text in files.items():
        for line in text.split("\n"):
            rows.append((n, path, line))
            n += 1
    return spark.createDataFrame(rows, "line_id long, file_path string, line string").repartition(3)


def test_faults_name_the_line_where_a_record_starts(spark):
    lines = lines_of(spark, {
        "sound": f"\n{HEADER}\n \t\n{SALE.format('Bo')}",
        "only header": HEADER,
        "blank": "\n  ",
        "renamed": HEADER.replace("Date", "date") + "\n" + SALE.format("Bo") + "\n1,2",
        "widths": f'{HEADER}\n{SALE.format("\"x\n\ny\"")}\n1,2\n{SALE.format("a,b")}',
        "open": f'{HEADER}\n1,2\n{SALE.format("\"x")}\n{SALE.format("y")}',
        "after": f'{HEADER}\n{SALE.format("\"x\" y")}\n1,2',
    })
    found = {tuple(r) for r in file_faults(delivered_records(lines)).collect()}
    assert found == {
        ("blank", 1, "header", 0),
        ("renamed", 1, "header", 9), ("renamed", 3, "short", 2),
        ("widths", 5, "short", 2), ("widths", 6, "long", 10),
        ("open", 2, "short", 2), ("open", 3, "quote", None),
        ("after", 2, "quote", None),
    }


def test_sound_files_load_once_and_whole(spark, tmp_path):
    mixed = ",".join(reversed(DELIVERED_HEADER))
    lines = lines_of(spark, {
        "b_1/m.csv": f'{HEADER}\n{SALE.format("\"Bo \"\"B\"\"\n\nLtd, x\"")}\n{SALE.format("NA")}',
        "b_2/m.csv": f'{mixed}\n5,0.05,100,2020,Focus,Ford, 5" pipe ,"",2026-01-05',
        "b_3/m.csv": f"{HEADER}\n1,2",
        "b_4/m.csv": HEADER,
    })
    records = delivered_records(lines)
    raw = str(tmp_path / "raw")
    for _ in range(2):
        assert load_delivered(lines, records, "2026-02-01 04:00:00", raw) == ["b_3/m.csv"]
    rows = read_raw(spark, raw).select("file_name", "salesperson", "customer_name", "commission_earned", "load_time").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        ("b_1/m.csv", "Ann Lee", 'Bo "B"\n\nLtd, x', "5", "2026-02-01 04:00:00"),
        ("b_1/m.csv", "Ann Lee", None, "5", "2026-02-01 04:00:00"),
        ("b_2/m.csv", None, ' 5" pipe ', "5", "2026-02-01 04:00:00"),
    ], key=str)
