"""Watch a landing folder and append each new monthly CSV file to the raw table once.

The stream source lists new files only (the ``binaryFile`` source with the
content column pruned, so file bodies are not read twice). Each micro-batch
validates its files together and loads the good ones in one job, with one load
time. A file already present in the raw table is skipped, so a batch
replayed after a restart appends nothing twice; a malformed file is recorded in
a rejects table and does not stop later files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from autoledger.sources.landing import (
    latest_load_time,
    load_files,
    loaded_file_names,
    validate_files,
)
from autoledger.sources.tables import append_path

LOAD_TIME_FORMAT = "%Y-%m-%d %H:%M:%S"
# The binaryFile source's fixed schema; selecting without ``content`` keeps file bodies unread.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _next_load_time(spark: SparkSession, raw_path: str) -> dt.datetime:
    """Now, to the second, but never earlier than one second after the newest load already in raw."""
    now = dt.datetime.now().replace(microsecond=0)
    latest = latest_load_time(spark, raw_path)
    if latest is not None and now <= latest:
        return latest + dt.timedelta(seconds=1)
    return now


def ingest_new_files(spark: SparkSession, files: DataFrame, raw_path: str, rejects_path: str) -> None:
    """Load the files of one micro-batch together (the batch holds file metadata only)."""
    done = loaded_file_names(spark, raw_path)
    folders: dict[str, list[str]] = {}
    for r in files.select("path").distinct().orderBy("path").collect():
        folder, name = r.path.rsplit("/", 1)
        if name not in done:
            folders.setdefault(folder, []).append(name)
            done.add(name)
    for folder, names in folders.items():
        checks = validate_files(spark, folder, names)
        seen_at = dt.datetime.now().replace(microsecond=0)
        refused = [(c.source_file, c.records, c.status, seen_at) for c in checks if c.status != "ok"]
        if refused:
            schema = "source_file string, records bigint, status string, seen_at timestamp_ntz"
            append_path(spark.createDataFrame(refused, schema), rejects_path)
        good = [c for c in checks if c.status == "ok"]
        loaded_at = _next_load_time(spark, raw_path).strftime(LOAD_TIME_FORMAT)
        load_files(spark, folder, [c.source_file for c in good], loaded_at, raw_path, checks=good)


def start_landing_ingest(
    spark: SparkSession,
    landing_dir: str,
    raw_path: str,
    rejects_path: str,
    checkpoint: str,
    pattern: str = "car_sales_data_*.csv",
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", 100)
        .load(landing_dir)
        .select("path", "modificationTime", "length")
    )
    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _id: ingest_new_files(spark, batch, raw_path, rejects_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
