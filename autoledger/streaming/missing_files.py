"""Monthly files that have not come in time, reported while the loads stream in.

The file of a month is due by the end of the first day of the next month. The clock is the latest load time
seen, so a file is reported as soon as any later load shows that its time is over; nothing waits for the file
itself. The stream's state is one row per month, and each trigger rewrites the small report whole: a restart
neither loses nor repeats a line, and a file that comes late gets its arrival filled in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from autoledger.functions.numbers import safe_timestamp
from autoledger.operators.raw_audits import file_month
from autoledger.sources.tables import replace_path
from autoledger.streaming.raw_stream import read_raw_stream


def file_arrivals(raw: DataFrame) -> DataFrame:
    """First and last load time per month that a file name names; other files count for the NULL month."""
    rows = raw.select(file_month("file_name").alias("month"), safe_timestamp("load_time").alias("loaded_at"))
    return rows.groupBy("month").agg(F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"))


def missing_files(arrivals: DataFrame) -> DataFrame:
    """The months, from the first named one on, whose file was not there when it was due."""
    seen = arrivals.agg(  # one entry per calendar month, so one row holds them all
        F.min("month").alias("first"),
        F.max("last_loaded").alias("clock"),
        F.map_from_entries(F.collect_list(F.when(F.col("month").isNotNull(), F.struct("month", "first_loaded")))).alias("loaded"),
    )
    months = F.expr("explode(sequence(first, cast(clock as date), interval 1 month))").alias("month")
    due = F.expr("cast(date_add(add_months(month, 1), 1) as timestamp_ntz)").alias("due")
    report = seen.where("first <= clock").select("clock", "loaded", months).select("*", due)
    name = F.format_string("car_sales_data_%d_%d.csv", F.year("month"), F.month("month"))
    return (
        report.select("month", name.alias("expected_file"), "due", F.try_element_at("loaded", "month").alias("first_loaded"), "clock")
        .where("due <= clock and (first_loaded is null or first_loaded >= due)")
        .drop("clock")
    )


def start_missing_files(
    spark: SparkSession, raw_dir: str, result_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the report of missing files at ``result_path`` current with the raw loads in ``raw_dir``."""
    writer = (
        file_arrivals(read_raw_stream(spark, raw_dir))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _id: replace_path(missing_files(batch), result_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
