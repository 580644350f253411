"""Monthly files as the branches deliver them: original headers in any column order, line breaks inside quotes.

The input is a table of text lines (``file_path``, ``line_id``, ``line``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autoledger.functions.nulls import null_if_token
from autoledger.schemas import CSV_COLUMNS, RAW_COLUMNS
from autoledger.sources.csv_records import csv_records
from autoledger.sources.landing import FileCheck, append_raw, loaded_file_names, record_loads

#: Header of the delivered files, in the order of the raw table's data columns.
DELIVERED_HEADER = (
    "Date",
    "Salesperson",
    "Customer Name",
    "Car Make",
    "Car Model",
    "Car Year",
    "Sale Price",
    "Commission Rate",
    "Commission Earned",
)


def delivered_records(lines: DataFrame) -> DataFrame:
    """Records and faults of every file, as ``csv_records`` gives them; values in the raw table's order."""
    return csv_records(lines, DELIVERED_HEADER)


def file_faults(records: DataFrame) -> DataFrame:
    return records.where("fault is not null").select("file_path", "line_no", "fault", "fields")


def load_delivered(lines: DataFrame, records: DataFrame, loaded_at: str, raw_path: str) -> list[str]:
    """Append every sound file that the raw table does not hold yet; returns the names of refused files.

    ``records`` are the stored ``delivered_records`` of ``lines``. A file counts as loaded once its load
    record is written, after all of its rows. The driver sees one row per file.
    """
    spark = lines.sparkSession
    per_file = records.groupBy("file_path").agg(F.count("fault").alias("faults"), F.count("record").alias("rows"))
    found = {r.file_path: r for r in per_file.collect()}
    refused = sorted(path for path, r in found.items() if r.faults)
    # A file with a sound header and nothing else has no records.
    names = {r.file_path for r in lines.select("file_path").distinct().collect()}
    new = sorted(names - set(refused) - loaded_file_names(spark, raw_path))
    if new:
        chosen = spark.createDataFrame([(n,) for n in new], "file_path string")
        values = [F.get("record", F.lit(i)).alias(c) for i, c in enumerate(CSV_COLUMNS)]
        rows = records.join(F.broadcast(chosen), "file_path", "left_semi").select(*values, F.col("file_path").alias("file_name"))
        rows = rows.select(*[null_if_token(c).alias(c) for c in CSV_COLUMNS], "file_name", F.lit(loaded_at).alias("load_time"))
        append_raw(rows.select(*RAW_COLUMNS), raw_path)
        record_loads(spark, raw_path, loaded_at, [FileCheck(n, found[n].rows if n in found else 0, "ok") for n in new])
    return refused
