"""Landing CSV files: validation, reading as strings, lineage, and loading into the raw table.

Monthly files are named ``car_sales_data_{year}_{month}.csv`` (month not
zero-padded). Every column is read as a string with an explicit schema; an
empty field or a missing-value token becomes NULL. A file whose header is not
exactly the nine data column names, or that holds a record of another width or
broken quoting, is refused before anything is written. A quoted value may hold
line breaks.
"""

from __future__ import annotations

import csv
import datetime as dt
import json
import re
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from autoledger.functions.nulls import null_if_token
from autoledger.operators.raw_audits import MONTH_FILE_PATTERN, month_file_name
from autoledger.schemas import CSV_COLUMNS, CSV_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from autoledger.sources.csv_records import csv_records
from autoledger.sources.files import (
    list_file_names,
    list_partition_values,
    path_exists,
    read_first_line,
    write_text_file,
)
from autoledger.sources.tables import append_path, counted_write

CSV_OPTIONS: dict[str, str] = {"header": "true", "escape": '"', "quote": '"', "encoding": "UTF-8"}
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'
#: A line that holds one whole record of the right width.
WHOLE_RECORD = rf"^{_FIELD}(?:,{_FIELD}){{{len(CSV_COLUMNS) - 1}}}\z"
# The raw table is partitioned by load and file, so the loads it holds are known from
# the names of its folders and records alone (see ``raw_loads``).
RAW_PARTITIONS = ("load_time", "file_name")
LOAD_RECORDS = "_loads"


class LandingFileError(ValueError):
    """A landing file failed validation; nothing was appended."""


def month_of_run_date(run_date: str) -> tuple[int, int]:
    """Year and month of a ``yyyy-MM-dd`` run date, optionally followed by ``T`` and a time."""
    day = dt.date.fromisoformat(run_date.split("T", 1)[0].strip())
    return day.year, day.month


def month_file_path(landing_dir: str, run_date: str) -> str:
    year, month = month_of_run_date(run_date)
    return f"{landing_dir.rstrip('/')}/{month_file_name(year, month)}"


def read_csv_strings(spark: SparkSession, paths: list[str] | str, multi_line: bool = False) -> DataFrame:
    """Headered CSV, every column a string, with the source file's base name as ``file_name``.

    Malformed records fail the read (``FAILFAST``); quoted newlines need
    ``multi_line=True``, which makes each file a single split.
    """
    reader = spark.read.schema(CSV_SCHEMA).options(**CSV_OPTIONS).option("mode", "FAILFAST")
    reader = reader.option("multiLine", "true" if multi_line else "false")
    df = reader.csv(paths)
    return df.select(*[null_if_token(c).alias(c) for c in CSV_COLUMNS], F.col("_metadata.file_name").alias("file_name"))


def add_lineage(df: DataFrame, loaded_at: str) -> DataFrame:
    """Stamp every row with one load-time text (``yyyy-MM-dd HH:mm:ss``) for the whole load."""
    return df.withColumn("load_time", F.lit(loaded_at)).select(*RAW_COLUMNS)


def _header_of(spark: SparkSession, path: str) -> list[str] | None:
    first = read_first_line(spark, path)
    if first is None:
        return None
    return next(csv.reader([first.lstrip("﻿")]), [])


@dataclass(frozen=True)
class FileCheck:
    source_file: str
    records: int | None
    status: str  # ok | header | malformed
    multi_line: bool = False  # some quoted value holds a line break


VALIDATION_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("records", LongType()),
        StructField("status", StringType()),
    ]
)


def whole_line_files(spark: SparkSession, paths: list[str]) -> dict[str, int]:
    """Lines that aren't blank of each file in which all of those are whole records, by base name.

    A file starts outside quotes, so when every line read from there ends outside them, no record spans lines
    and the lines can be checked in any order, on all cores.
    """
    if not paths:
        return {}
    line = F.col("value")
    whole = line.rlike(WHOLE_RECORD) & ~line.startswith('\ufeff"')
    lines = spark.read.text(paths).select(F.col("_metadata.file_name").alias("name"), "value").where(~line.rlike(r"^[ \t]*\z"))
    counted = lines.groupBy("name").agg(F.count("*").alias("lines"), F.count_if(~whole).alias("others"))
    return {r["name"]: r["lines"] for r in counted.where("others = 0").collect()}


def validate_files(spark: SparkSession, folder: str, names: list[str]) -> list[FileCheck]:
    """Check each named file: header names and order, record width and quoting.

    Files whose lines are all whole records are checked line by line. The lines of each other file, with a fault
    or a line break inside quotes, pass one task in order. Only the header line of each file is read on its own.
    ``records`` leaves out what follows a broken quote.
    """
    if not names:
        return []
    paths = {n: f"{folder.rstrip('/')}/{n}" for n in names}
    headed = {n for n in names if _header_of(spark, paths[n]) == list(CSV_COLUMNS)}
    whole = whole_line_files(spark, [paths[n] for n in names if n in headed])
    found = _read_in_order(spark, [paths[n] for n in names if n not in whole])
    checks = []
    for name in names:
        if name in whole:
            checks.append(FileCheck(name, whole[name] - 1, "ok"))
            continue
        r = found.get(name)
        status = "header" if name not in headed else "malformed" if r and r.faults else "ok"
        checks.append(FileCheck(name, r.records if r else 0, status, bool(r and r.broken_lines)))
    return checks


def _read_in_order(spark: SparkSession, paths: list[str]) -> dict[str, Row]:
    """Records, faults and broken_lines of each file by base name; the lines of one file pass one task."""
    if not paths:
        return {}
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_name").alias("file_path"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("line_id"),
        F.col("value").alias("line"),
    )
    # One row per file reaches the driver.
    return {
        r.file_path: r
        for r in csv_records(lines, CSV_COLUMNS)
        .groupBy("file_path")
        .agg(
            F.count_if(F.expr("fault is null or fault in ('short', 'long')")).alias("records"),
            F.count_if(F.expr("fault != 'header'")).alias("faults"),
            F.count_if(F.exists("record", lambda v: v.contains("\n"))).alias("broken_lines"),
        )
        .collect()
    }


def validate_landing_files(spark: SparkSession, landing_dir: str, pattern: str = "*.csv") -> DataFrame:
    """One row per file in the folder: base name, data records read and ``ok``/``header``/``malformed``."""
    names = list_file_names(spark, landing_dir, pattern)
    rows = [(c.source_file, c.records, c.status) for c in validate_files(spark, landing_dir, names)]
    return spark.createDataFrame(rows, VALIDATION_SCHEMA)


def raw_loads(spark: SparkSession, raw_path: str) -> list[tuple[str, str]]:
    """``(load_time, file_name)`` of every finished file load in the raw table, from its records.

    A record is one small file, written after the load's rows. No rows are read, so checking what is
    loaded costs the same however large the raw table grows; a stream that asks before every file
    stays linear.
    """
    names = list_file_names(spark, f"{raw_path.rstrip('/')}/{LOAD_RECORDS}", "*.json")
    return sorted(tuple(unquote(part) for part in n.removesuffix(".json").split("&")) for n in names)


def unfinished_loads(spark: SparkSession, raw_path: str) -> list[tuple[str, str]]:
    """Loads with rows or folders in the raw table but no record: a run stopped while writing them."""
    return sorted(set(list_partition_values(spark, raw_path, list(RAW_PARTITIONS))) - set(raw_loads(spark, raw_path)))


def record_loads(spark: SparkSession, raw_path: str, loaded_at: str, checks: list[FileCheck]) -> None:
    for check in checks:
        name = f"{quote(loaded_at, safe='')}&{quote(check.source_file, safe='')}.json"
        write_text_file(spark, f"{raw_path.rstrip('/')}/{LOAD_RECORDS}/{name}", json.dumps({"rows": check.records}))


def loaded_file_names(spark: SparkSession, raw_path: str) -> set[str]:
    """File names already present in the raw table (one value per loaded file)."""
    return {name for _, name in raw_loads(spark, raw_path)}


def latest_load_time(spark: SparkSession, raw_path: str) -> dt.datetime | None:
    """The newest load time in the raw table, or None when it holds no load."""
    times = [dt.datetime.fromisoformat(t) for t, _ in raw_loads(spark, raw_path)]
    return max(times, default=None)


def append_raw(df: DataFrame, raw_path: str) -> int:
    """Append landing rows to the raw table (partitioned by load and file), creating it if absent; no deduplication."""
    return append_path(df.select(*RAW_COLUMNS), raw_path, partition_by=list(RAW_PARTITIONS))


def _redo_raw(df: DataFrame, raw_path: str) -> int:
    """Write landing rows in place of what a stopped run has left of the same loads."""

    def write(rows: DataFrame) -> None:
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*RAW_PARTITIONS).parquet(raw_path)

    return counted_write(df.select(*RAW_COLUMNS), write)


def read_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    if not path_exists(spark, raw_path):
        return spark.createDataFrame([], RAW_SCHEMA)
    rows = spark.read.schema(RAW_SCHEMA).parquet(raw_path).select(*RAW_COLUMNS)
    for load_time, name in unfinished_loads(spark, raw_path):
        rows = rows.where(~((F.col("load_time") == load_time) & (F.col("file_name") == name)))
    return rows


def load_files(
    spark: SparkSession,
    landing_dir: str,
    names: list[str],
    loaded_at: str,
    raw_path: str,
    checks: list[FileCheck] | None = None,
) -> int:
    """Validate, then read and append the named files in one job; refuses all if any is invalid.

    The load counts once its records are written. What a run that stopped before has left of it is
    replaced when it is loaded again at the same time, and never read.

    ``checks`` passes results of ``validate_files`` that the caller already has
    for exactly these files, so they are not validated twice.
    """
    if not names:
        return 0
    if checks is None or sorted(c.source_file for c in checks) != sorted(names):
        checks = validate_files(spark, landing_dir, names)
    bad = [c for c in checks if c.status != "ok"]
    if bad:
        raise LandingFileError(", ".join(f"{c.source_file}: {c.status}" for c in bad))
    parts = []
    for multi_line in (False, True):
        paths = [f"{landing_dir.rstrip('/')}/{c.source_file}" for c in checks if c.multi_line == multi_line]
        if paths:
            parts.append(read_csv_strings(spark, paths, multi_line))
    rows = add_lineage(reduce(DataFrame.unionByName, parts), loaded_at)
    left = {name for time, name in unfinished_loads(spark, raw_path) if time == loaded_at} & set(names)
    written = 0
    if left:
        written += _redo_raw(rows.where(F.col("file_name").isin(sorted(left))), raw_path)
        rows = rows.where(~F.col("file_name").isin(sorted(left)))
    if left != set(names):
        written += append_raw(rows, raw_path)
    record_loads(spark, raw_path, loaded_at, checks)
    return written


def ingest_month(
    spark: SparkSession,
    landing_dir: str,
    run_date: str,
    loaded_at: str,
    raw_path: str,
    skip_loaded: bool = False,
) -> int:
    """Append the run month's file to the raw table; returns rows written.

    A missing file means no sales that month: nothing is written and the load
    succeeds. With ``skip_loaded``, a file already in the raw table is not appended again.
    """
    path = month_file_path(landing_dir, run_date)
    name = path.rsplit("/", 1)[1]
    if not path_exists(spark, path):
        return 0
    if skip_loaded and name in loaded_file_names(spark, raw_path):
        return 0
    return load_files(spark, landing_dir, [name], loaded_at, raw_path)


def months_named(names: list[str]) -> dict[dt.date, str]:
    found = {}
    for n in names:
        m = re.match(MONTH_FILE_PATTERN, n)
        if m and 1 <= int(m.group(2)) <= 12:
            found[dt.date(int(m.group(1)), int(m.group(2)), 1)] = n
    return found


def backfill_months(
    spark: SparkSession,
    landing_dir: str,
    raw_path: str,
    loaded_at: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    force: bool = False,
) -> int:
    """Load every monthly file in ``[start, end]`` (default: all months named by a file) in one scan.

    Months without a file add nothing; files already in the raw table are
    skipped unless ``force``, so a repeated backfill changes nothing.
    """
    files = months_named(list_file_names(spark, landing_dir, "car_sales_data_*.csv"))
    if not files:
        return 0
    lo = (start or min(files)).replace(day=1)
    hi = (end or max(files)).replace(day=1)
    chosen = [files[m] for m in sorted(files) if lo <= m <= hi]
    if not force:
        done = loaded_file_names(spark, raw_path)
        chosen = [n for n in chosen if n not in done]
    return load_files(spark, landing_dir, chosen, loaded_at, raw_path)
