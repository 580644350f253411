"""Jobs over ``landing_lines``: the text lines of monthly files as the branches delivered them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from autoledger.jobs import inputs
from autoledger.session import run_folder
from autoledger.sources.delivered import delivered_records, file_faults, load_delivered
from autoledger.sources.landing import read_raw
from autoledger.sources.tables import replace_path

LINES = "landing_lines"


def delivered_file_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every faulty record with the line it starts on, so that the branch can mend its file."""
    return file_faults(delivered_records(inputs.table(spark, tables_dir, LINES)))


def ingest_delivered_files(spark: SparkSession, tables_dir: str, loaded_at: str = "2026-07-01 04:00:00") -> DataFrame:
    """The raw table after loading all files without faults; refused files are stored beside it with their faults."""
    folder = run_folder(spark, "delivered")
    lines = inputs.table(spark, tables_dir, LINES)
    replace_path(delivered_records(lines), f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    load_delivered(lines, records, loaded_at, f"{folder}/raw")
    replace_path(file_faults(records), f"{folder}/refused")
    return read_raw(spark, f"{folder}/raw")
