"""Raw sales that were not published within a week of their load, reported while both tables stream in.

The clock is the latest load time seen in either table. A load is judged once the clock has passed its deadline,
and again when more of it, or published sales from before its deadline, come later. Judging reads only the loads
concerned and replaces their part of the report, so the order of arrival doesn't matter and a restart neither
loses nor repeats a line. The stream remembers the clock and one entry per load, no sales.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from autoledger.functions.numbers import safe_timestamp
from autoledger.operators.staging import key_sales
from autoledger.schemas import FACT_SCHEMA, RAW_SCHEMA
from autoledger.sources.files import read_text_file, write_text_file
from autoledger.streaming.raw_stream import read_raw_stream

WEEK = dt.timedelta(days=7)
SEEN_LOADS = "seen_loads.json"
_COLUMNS = ("sale_id", "sale_date", "sales_person", "sale_price", "source_file", "loaded_at", "deadline")


def unpublished_sales(keyed: DataFrame, fact: DataFrame) -> DataFrame:
    """The keyed sales that ``fact`` doesn't have from a load between their own and seven days later."""
    sales = keyed.withColumn("deadline", F.col("loaded_at") + F.expr("interval 7 days"))
    published = fact.select(F.col("sale_id").alias("id"), F.col("loaded_at").alias("published_at"))
    in_time = F.col("published_at").between(F.col("loaded_at"), F.col("deadline"))
    return sales.join(published, (F.col("sale_id") == F.col("id")) & in_time, "left_anti").select(*_COLUMNS)


def _judge(spark: SparkSession, batch: DataFrame, raw_dir: str, fact_dir: str, result_path: str, checkpoint: str) -> None:
    note = f"{checkpoint.rstrip('/')}/{SEEN_LOADS}"
    seen = json.loads(read_text_file(spark, note) or "{}")
    before = dt.datetime.fromisoformat(seen["clock"]) if seen else dt.datetime.min
    loads = {text: dt.datetime.fromisoformat(at) for text, at in seen.get("loads", {}).items()}
    times = [r for r in batch.distinct().collect() if r.at is not None]  # one per load and table
    arrived = {r.load_time: r.at for r in times if r.load_time is not None}
    published = [r.at for r in times if r.load_time is None]
    loads |= arrived
    clock = max([before, *[r.at for r in times]])
    due = {
        text: at for text, at in loads.items()
        if at + WEEK < clock and (text in arrived or at + WEEK >= before or any(at <= p <= at + WEEK for p in published))
    }
    if due:
        keyed = key_sales(spark.read.schema(RAW_SCHEMA).parquet(raw_dir).where(F.col("load_time").isin(sorted(due))))
        fact = spark.read.schema(FACT_SCHEMA).parquet(fact_dir)
        fact = fact.where(F.col("loaded_at").between(F.lit(min(due.values())), F.lit(max(due.values()) + WEEK)))
        found = unpublished_sales(keyed, fact).withColumn("unpublished", F.lit(True))
        # Every judged load leaves a line, so that one without unpublished sales replaces its earlier report too.
        judged = spark.createDataFrame([(at, False) for at in set(due.values())], "loaded_at timestamp_ntz, unpublished boolean")
        report = found.unionByName(judged, allowMissingColumns=True).withColumn("load", F.col("loaded_at").cast("string"))
        report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(result_path)
    if times:  # written last: a crash before it only judges the same loads again
        state = {"clock": clock.isoformat(), "loads": {text: at.isoformat() for text, at in loads.items()}}
        write_text_file(spark, note, json.dumps(state, sort_keys=True))


def read_unpublished_sales(spark: SparkSession, result_path: str) -> DataFrame:
    """The report: one row per raw sale that missed its deadline."""
    return spark.read.parquet(result_path).where("unpublished").select(*_COLUMNS)


def start_unpublished_sales(
    spark: SparkSession, raw_dir: str, fact_dir: str, result_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the report at ``result_path`` current with the raw loads in ``raw_dir`` and the fact in ``fact_dir``."""
    raw = read_raw_stream(spark, raw_dir).select("load_time", safe_timestamp("load_time").alias("at"))
    fact = spark.readStream.schema(FACT_SCHEMA).parquet(fact_dir)
    times = raw.unionByName(fact.select(F.lit(None).cast("string").alias("load_time"), F.col("loaded_at").alias("at")))
    writer = times.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _id: _judge(spark, batch, raw_dir, fact_dir, result_path, checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
