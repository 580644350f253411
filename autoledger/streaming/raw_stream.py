"""Reading the raw table as a stream of loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from autoledger.schemas import RAW_SCHEMA


def read_raw_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw rows as they are appended to a Parquet raw-table folder (explicit schema, no inference).

    There is no limit of files per batch: it would cut a load of several files in two.
    """
    return spark.readStream.schema(RAW_SCHEMA).parquet(raw_dir)
