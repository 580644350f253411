"""Running monthly revenue and units as raw rows stream in, late sales included.

A stateful streaming aggregation keyed by sale month with no watermark:
nothing is dropped for lateness, and the state holds one row per calendar
month, so it stays small however many rows arrive. Each trigger rewrites the
small result table whole (complete mode).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from autoledger.operators.analytics import money_sum, month_start
from autoledger.operators.staging import stage_sales
from autoledger.sources.tables import replace_path
from autoledger.streaming.raw_stream import read_raw_stream


def monthly_revenue(staged: DataFrame) -> DataFrame:
    return staged.groupBy(month_start().alias("month")).agg(
        F.count(F.lit(1)).alias("units"), money_sum("sale_price").alias("revenue")
    )


def start_monthly_revenue(
    spark: SparkSession, raw_dir: str, result_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    totals = monthly_revenue(stage_sales(read_raw_stream(spark, raw_dir)))
    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _id: replace_path(batch, result_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
