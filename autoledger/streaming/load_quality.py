"""Quality counts for each raw load as it arrives: rows, undated rows, unpriced rows and repeated sale keys.

A load of many files can reach the stream in parts, also with newer loads between them. So a micro-batch only
tells which loads have new rows; those loads are counted whole from the raw table and replace their earlier
counts. A late part is never left out, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from autoledger.operators.staging import add_sales_keys, typed_sales
from autoledger.schemas import RAW_SCHEMA
from autoledger.streaming.raw_stream import read_raw_stream

#: The column that the stored counts are partitioned by: the load time as text.
_LOAD = "load"


def load_quality(raw: DataFrame) -> DataFrame:
    """One row per (file, load time): raw rows, undated rows, dated rows without a price, keys repeated among dated rows."""
    dated = F.col("sale_date").isNotNull()
    sales = add_sales_keys(typed_sales(raw)).groupBy("source_file", "loaded_at", F.when(dated, F.col("sale_id")).alias("sale")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(dated & F.col("sale_price").isNull()).alias("unpriced")
    )
    undated = F.col("sale").isNull()
    return sales.groupBy("source_file", "loaded_at").agg(
        F.sum("rows").alias("raw_rows"),
        F.sum(F.when(undated, F.col("rows")).otherwise(0)).alias("undated_rows"),
        F.sum("unpriced").alias("null_price_rows"),
        F.count_if(~undated & (F.col("rows") > 1)).alias("repeated_keys"),
    )


def _record(spark: SparkSession, batch: DataFrame, raw_dir: str, result_path: str) -> None:
    times = [r.load_time for r in batch.select("load_time").distinct().collect()]  # one per load
    loads = spark.read.schema(RAW_SCHEMA).parquet(raw_dir).where(F.col("load_time").isin(times))
    counts = load_quality(loads).withColumn(_LOAD, F.col("loaded_at").cast("string"))
    counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(_LOAD).parquet(result_path)


def read_load_quality(spark: SparkSession, result_path: str) -> DataFrame:
    """The stored counts, one row per file and load."""
    return spark.read.parquet(result_path).drop(_LOAD)


def start_load_quality(
    spark: SparkSession, raw_dir: str, result_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    writer = (
        read_raw_stream(spark, raw_dir)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _id: _record(spark, batch, raw_dir, result_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
