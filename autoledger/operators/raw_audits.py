"""Audits of the raw landing rows: date layouts, casts, blanks, loads and lineage.

All of them are scans with grouped aggregates; texts are parsed once per row
inside the scan's codegen span, and per-file results are keyed by file name
so their size follows the number of files, not rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType

from autoledger.functions.dates import matched_date_format, parse_sale_date
from autoledger.functions.nulls import is_missing, null_if_token
from autoledger.functions.numbers import safe_decimal, safe_double, safe_int, safe_timestamp
from autoledger.operators.analytics import money_sum, month_start
from autoledger.operators.joins import lookup_join
from autoledger.schemas import RAW_COLUMNS

# Monthly landing file names: car_sales_data_{year}_{month}.csv, month not zero-padded.
MONTH_FILE_PATTERN = r"^car_sales_data_([0-9]{4})_([1-9]|1[0-2])\.csv$"
UNPARSED = "unparsed"


def month_file_name(year: int, month: int) -> str:
    return f"car_sales_data_{year}_{month}.csv"


def file_month(col: str = "file_name") -> Column:
    """First day of the month named by a monthly file name; NULL for other names."""
    year = F.regexp_extract(F.col(col), MONTH_FILE_PATTERN, 1)
    month = F.regexp_extract(F.col(col), MONTH_FILE_PATTERN, 2)
    text = F.when(F.col(col).rlike(MONTH_FILE_PATTERN), F.concat_ws("-", year, month, F.lit("1")))
    return F.try_to_date(text, "yyyy-M-d")


def parse_sale_dates(raw: DataFrame) -> DataFrame:
    """Every distinct raw date text with the date staging reads from it and the layout used."""
    texts = raw.groupBy("date_text").agg(F.count(F.lit(1)).cast(LongType()).alias("rows"))
    return texts.select(
        "date_text",
        parse_sale_date("date_text").alias("sale_date"),
        matched_date_format("date_text").alias("matched_format"),
        "rows",
    )


def date_format_mix(raw: DataFrame) -> DataFrame:
    """Raw rows per (file, date layout), ``unparsed`` for texts no layout reads, with the file's share."""
    fmt = F.coalesce(matched_date_format("date_text"), F.lit(UNPARSED))
    counts = raw.groupBy(F.col("file_name").alias("source_file"), fmt.alias("format")).agg(
        F.count(F.lit(1)).cast(LongType()).alias("rows")
    )
    # One row per (file, layout): at most five or six rows per file reach this window.
    per_file = F.sum("rows").over(Window.partitionBy("source_file"))
    return counts.withColumn("share", F.col("rows").cast(DoubleType()) / per_file.cast(DoubleType()))


_AMBIGUOUS = r"^([0-9]{1,2})([/-])([0-9]{1,2})([/-])([0-9]{4})$"


def ambiguous_day_month_dates(raw: DataFrame) -> DataFrame:
    """Per file, slash and dash dates whose day and month could be swapped (both 1..12, different)."""
    text = F.trim(F.col("date_text"))
    shaped = text.rlike(_AMBIGUOUS)
    first = F.regexp_extract(text, _AMBIGUOUS, 1).try_cast(IntegerType())
    sep1 = F.regexp_extract(text, _AMBIGUOUS, 2)
    second = F.regexp_extract(text, _AMBIGUOUS, 3).try_cast(IntegerType())
    sep2 = F.regexp_extract(text, _AMBIGUOUS, 4)
    swappable = (
        shaped
        & (sep1 == sep2)
        & first.between(1, 12)
        & second.between(1, 12)
        & (first != second)
    )
    counts = raw.groupBy(F.col("file_name").alias("source_file")).agg(
        F.count_if(F.coalesce(swappable & (sep1 == "/"), F.lit(False))).cast(LongType()).alias("slash_rows"),
        F.count_if(F.coalesce(swappable & (sep1 == "-"), F.lit(False))).cast(LongType()).alias("dash_rows"),
        F.count(F.lit(1)).cast(LongType()).alias("raw_rows"),
    )
    return counts.where((F.col("slash_rows") + F.col("dash_rows")) > 0)


def numeric_columns() -> dict[str, Column]:
    """Raw numeric columns and their staged typing."""
    return {
        "car_year": safe_int("car_year"),
        "sale_price": safe_decimal("sale_price", 12, 2),
        "commission_rate": safe_decimal("commission_rate", 10, 5),
        "commission_earned": safe_decimal("commission_earned", 10, 2),
    }


def numeric_cast_failures(raw: DataFrame) -> DataFrame:
    """Per (file, numeric column): present values that type to NULL, their distinct texts and an example."""
    failures = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"), (~is_missing(name) & typed.isNull()).alias("failed"))
            for name, typed in numeric_columns().items()
        ]
    )
    long = raw.select(F.col("file_name").alias("source_file"), F.explode(failures).alias("_f")).select(
        "source_file", "_f.column_name", "_f.value", "_f.failed"
    )
    per_text = long.where(F.col("failed")).groupBy("source_file", "column_name", "value").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_text.groupBy("source_file", "column_name").agg(
        F.sum("_n").cast(LongType()).alias("failures"),
        F.count(F.lit(1)).cast(LongType()).alias("distinct_values"),
        F.min("value").alias("example"),
    )


def raw_null_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: rows, missing values (NULL, empty or a token), blank values and distinct texts.

    Values are first counted per (column, text), so the second pass sees one row
    per distinct text and the distinct count needs no separate aggregate.
    """
    long = raw.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in RAW_COLUMNS])).alias("_v")
    ).select("_v.column_name", "_v.value")
    per_text = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    blank = F.col("value").rlike(r"^[ \t]+$")
    profile = per_text.groupBy("column_name").agg(
        F.sum("_n").cast(LongType()).alias("rows"),
        F.coalesce(F.sum(F.when(is_missing("value"), F.col("_n"))), F.lit(0)).cast(LongType()).alias("nulls"),
        F.coalesce(F.sum(F.when(blank, F.col("_n"))), F.lit(0)).cast(LongType()).alias("blanks"),
        F.count("value").cast(LongType()).alias("distinct_values"),
    )
    order = F.create_map(*[x for i, c in enumerate(RAW_COLUMNS) for x in (F.lit(c), F.lit(i))])
    return profile.orderBy(order[F.col("column_name")])


NAME_COLUMNS: tuple[str, ...] = ("salesperson", "customer_name", "car_make", "car_model")


def untrimmed_values(raw: DataFrame) -> DataFrame:
    """Per name column: values with outer spaces, values holding tabs, values that trim to empty."""
    aggs = []
    for c in NAME_COLUMNS:
        present = ~is_missing(c)
        v = F.col(c)
        aggs += [
            F.count_if(present & (v.startswith(" ") | v.endswith(" "))).cast(LongType()).alias(f"{c}|padded_rows"),
            F.count_if(present & v.contains("\t")).cast(LongType()).alias(f"{c}|tab_rows"),
            F.count_if(present & (F.trim(v) == "")).cast(LongType()).alias(f"{c}|blank_after_trim"),
        ]
    wide = raw.agg(*aggs)
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"`{c}|padded_rows`").alias("padded_rows"),
                        F.col(f"`{c}|tab_rows`").alias("tab_rows"),
                        F.col(f"`{c}|blank_after_trim`").alias("blank_after_trim"),
                    )
                    for c in NAME_COLUMNS
                ]
            )
        ).alias("_r")
    ).select("_r.*")


def first_loads_only(raw: DataFrame) -> DataFrame:
    """Raw rows of each file's earliest load (load time compared as a timestamp)."""
    first = raw.groupBy("file_name").agg(F.min(safe_timestamp("load_time")).alias("_first"))
    joined = lookup_join(raw.withColumn("_ts", safe_timestamp("load_time")), first, "file_name")
    return joined.where(F.col("_ts") == F.col("_first")).select(*RAW_COLUMNS)


def reloaded_files(raw: DataFrame) -> DataFrame:
    """Files loaded more than once: number of loads, first and last load time, raw rows."""
    per_load = raw.groupBy("file_name", "load_time").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_load.groupBy(F.col("file_name").alias("source_file"))
        .agg(
            F.count(F.lit(1)).cast(LongType()).alias("loads"),
            F.min(safe_timestamp("load_time")).alias("first_loaded_at"),
            F.max(safe_timestamp("load_time")).alias("last_loaded_at"),
            F.sum("_n").cast(LongType()).alias("raw_rows"),
        )
        .where(F.col("loads") >= 2)
    )


def load_lineage_summary(raw: DataFrame) -> DataFrame:
    """Per load of each file: rows received, staged and dropped, sale-date span and staged revenue."""
    sale_date = parse_sale_date("date_text")
    price = F.when(sale_date.isNotNull(), safe_decimal("sale_price", 12, 2))
    grouped = raw.select(
        "file_name", "load_time", sale_date.alias("_date"), price.alias("_price")
    ).groupBy("file_name", "load_time").agg(
        F.count(F.lit(1)).cast(LongType()).alias("raw_rows"),
        F.count("_date").cast(LongType()).alias("staged_rows"),
        F.min("_date").alias("min_sale_date"),
        F.max("_date").alias("max_sale_date"),
        money_sum("_price").alias("revenue"),
    )
    return grouped.select(
        F.col("file_name").alias("source_file"),
        safe_timestamp("load_time").alias("loaded_at"),
        "raw_rows",
        "staged_rows",
        (F.col("raw_rows") - F.col("staged_rows")).alias("undated_rows"),
        "min_sale_date",
        "max_sale_date",
        "revenue",
    )


def missing_month_files(raw: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Months in ``[start, end]`` (default: the first and last month named by a file) with no file loaded."""
    named = raw.select(file_month("file_name").alias("month")).where(F.col("month").isNotNull()).distinct()
    bounds = named.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    lo = F.lit(start.replace(day=1)) if start else F.col("lo")
    hi = F.lit(end.replace(day=1)) if end else F.col("hi")
    months = bounds.select(
        F.explode(
            F.when(lo <= hi, F.sequence(lo, hi, F.expr("interval 1 month"))).otherwise(F.array().cast("array<date>"))
        ).alias("month")
    )
    absent = months.join(named, "month", "left_anti")
    name = F.concat(
        F.lit("car_sales_data_"), F.year("month").cast("string"), F.lit("_"), F.month("month").cast("string"), F.lit(".csv")
    )
    return absent.select(F.col("month").cast(DateType()), name.alias("expected_file")).orderBy("month")


def late_arriving_sales(staged: DataFrame) -> DataFrame:
    """Staged sales whose month precedes the month of the monthly file that delivered them."""
    delivered = staged.withColumn("_file_month", file_month("source_file")).where(F.col("_file_month").isNotNull())
    late = delivered.withColumn("sale_month", month_start()).where(F.col("sale_month") < F.col("_file_month"))
    grouped = late.groupBy("source_file", "loaded_at", "sale_month", "_file_month").agg(
        F.count(F.lit(1)).cast(LongType()).alias("rows"), money_sum("sale_price").alias("revenue")
    )
    months_late = F.months_between("_file_month", "sale_month").cast(IntegerType())
    return grouped.select("source_file", "loaded_at", "sale_month", months_late.alias("months_late"), "rows", "revenue")


# A delivered commission further than this (in dollars) from price times rate is reported.
COMMISSION_TOLERANCE = 1.0


def commission_mismatches(raw: DataFrame, tolerance: float = COMMISSION_TOLERANCE) -> DataFrame:
    """Dated sales whose delivered commission is more than ``tolerance`` dollars from price times rate.

    Commission is published as delivered and never recomputed; this audit only
    reports the gap. The expectation uses the rate as the file gives it (often
    16 or more decimals), not the staged rate rounded to five places, which
    alone could move a large sale's commission by tens of cents. Rows missing
    a price, rate or commission are skipped. One narrow pass, no shuffle.
    """
    rows = raw.select(
        parse_sale_date("date_text").alias("sale_date"),
        F.trim(null_if_token("salesperson")).alias("sales_person"),
        F.trim(null_if_token("customer_name")).alias("customer_name"),
        safe_decimal("sale_price", 12, 2).alias("sale_price"),
        safe_double("commission_rate").alias("commission_rate"),
        safe_decimal("commission_earned", 10, 2).alias("comm_earned"),
        safe_timestamp("load_time").alias("loaded_at"),
        F.col("file_name").alias("source_file"),
    ).where(F.col("sale_date").isNotNull())
    expected = F.col("sale_price").cast(DoubleType()) * F.col("commission_rate")
    gap = F.col("comm_earned").cast(DoubleType()) - expected
    return rows.where(F.abs(gap) > F.lit(tolerance)).select(
        "source_file",
        "loaded_at",
        "sale_date",
        "sales_person",
        "customer_name",
        "sale_price",
        "commission_rate",
        "comm_earned",
        F.round(expected, 2).alias("expected_commission"),
        F.round(gap, 2).alias("difference"),
    )
