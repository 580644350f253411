"""Dashboard analytics over the wide reporting table.

Every aggregate is a single-key (or two-key) ``groupBy`` whose partial
aggregation runs map-side, so a seller holding a large share of the rows only
adds one partial row per task to the shuffle. Year filters are written as date
ranges, which Parquet scans receive as pushed filters; ``year(col) BETWEEN`` is
not pushed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from autoledger.functions.formatting import (
    currency_text,
    month_label,
    one_decimal_text,
    thousands_text,
    whole_dollar_text,
)
from autoledger.operators.ordering import first_n_ordered, ordered_positions
from autoledger.schemas import COMMISSION_SUM, PRICE_SUM, WIDE_COLUMNS

# Newest rows the dashboard keeps by default.
RECENT_ROWS = 1_000_000
TOP_SELLERS = 10
DETAIL_ROWS = 100
# Monthly totals above this switch the trend chart from millions to billions.
BILLIONS_THRESHOLD = 1_000_000_000


def money_sum(col: str, dtype=PRICE_SUM) -> Column:
    """Sum ignoring NULLs, 0 when there is none."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(dtype)


def mean_double(col: str) -> Column:
    """Mean of the non-NULL values as a double (exact decimal sum / count); NULL when none."""
    return F.try_divide(F.sum(col).cast(DoubleType()), F.count(col).cast(DoubleType()))


def month_start(col: str = "sale_date") -> Column:
    return F.trunc(F.col(col), "month")


def kpi_columns() -> list[Column]:
    return [
        money_sum("sale_price").alias("total_sales"),
        money_sum("comm_earned", COMMISSION_SUM).alias("total_commission"),
        mean_double("sale_price").alias("avg_price"),
        F.count(F.lit(1)).alias("units"),
    ]


def recent_order() -> list[Column]:
    """Newest first, then ``sale_id``, then every other column ascending with NULL first."""
    rest = [c for c in WIDE_COLUMNS if c not in ("sale_date", "sale_id")]
    return [F.col("sale_date").desc_nulls_last(), F.col("sale_id").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in rest
    ]


def recent_sales(wide: DataFrame, n: int = RECENT_ROWS) -> DataFrame:
    """The newest ``n`` rows by sale date (all rows when fewer), in ``recent_order``.

    Only the sale days that hold the newest ``n`` rows are read and sorted.
    """
    return first_n_ordered(wide.select(*WIDE_COLUMNS), recent_order(), n, leading="sale_date")


def distinct_makes(wide: DataFrame) -> DataFrame:
    """The make filter's options: distinct makes, NULL included, ascending by code point, NULL first."""
    return wide.select("car_make").distinct().orderBy(F.col("car_make").asc_nulls_first())


def sale_year_bounds(wide: DataFrame) -> DataFrame:
    """One row with the first and last calendar year of ``sale_date``."""
    return wide.agg(
        F.min("sale_date").alias("_lo"),
        F.max("sale_date").alias("_hi"),
    ).select(
        F.year("_lo").cast(IntegerType()).alias("min_year"),
        F.year("_hi").cast(IntegerType()).alias("max_year"),
    )


def filter_year_range(df: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Rows whose sale year lies in ``[lo, hi]``; an open bound defaults to the data's own bound."""
    cond = F.col("sale_date").isNotNull()
    if lo is not None:
        cond = cond & (F.col("sale_date") >= F.lit(dt.date(lo, 1, 1)))
    if hi is not None:
        cond = cond & (F.col("sale_date") < F.lit(dt.date(hi + 1, 1, 1)))
    return df.where(cond)


def filter_make(df: DataFrame, make: str | None = None) -> DataFrame:
    """Rows of exactly this make (case-sensitive); ``None`` keeps every make."""
    if make is None:
        return df
    return df.where(F.col("car_make") == F.lit(make))


def dashboard_filter(
    df: DataFrame, lo: int | None = None, hi: int | None = None, make: str | None = None, apply: bool = True
) -> DataFrame:
    """The dashboard's year-range and make filters; ``apply=False`` leaves rows unfiltered."""
    if not apply:
        return df
    return filter_make(filter_year_range(df, lo, hi), make)


def sales_kpis(df: DataFrame) -> DataFrame:
    """One row: total revenue, total commission, mean price and units (0, 0, NULL, 0 when empty)."""
    return df.agg(*kpi_columns())


def filtered_sales_kpis(wide: DataFrame, lo: int | None = None, hi: int | None = None, make: str | None = None) -> DataFrame:
    return sales_kpis(dashboard_filter(wide, lo, hi, make))


def kpi_card_columns() -> list[Column]:
    """Display text of the headline figures, as columns over a ``sales_kpis`` row."""
    return [
        currency_text("total_sales").alias("revenue_label"),
        currency_text("total_commission").alias("commission_label"),
        currency_text("avg_price").alias("avg_price_label"),
        thousands_text("units").alias("units_label"),
    ]


def kpi_cards(kpis: DataFrame) -> DataFrame:
    """The headline figures as display text."""
    return kpis.select(*kpi_card_columns())


def monthly_sales_trend(df: DataFrame) -> DataFrame:
    """Sum of sale price per calendar month present, ascending."""
    return (
        df.groupBy(month_start().alias("month"))
        .agg(money_sum("sale_price").alias("total"))
        .orderBy("month")
    )


def scaled_monthly_trend(trend: DataFrame, threshold: int = BILLIONS_THRESHOLD) -> DataFrame:
    """Add the chart unit (B when the largest month exceeds ``threshold``, else M) and scaled totals."""
    # The trend has one row per calendar month, so a global window over it stays small.
    largest = F.max("total").over(Window.partitionBy())
    unit = F.when(largest > F.lit(threshold), F.lit("B")).otherwise(F.lit("M"))
    scaled = trend.withColumn("unit", unit)
    divisor = F.when(F.col("unit") == "B", F.lit(1e9)).otherwise(F.lit(1e6))
    return scaled.select(
        "month",
        "total",
        (F.col("total").cast(DoubleType()) / divisor).alias("total_scaled"),
        "unit",
        month_label("month").alias("label"),
    ).orderBy("month")


def seller_totals(df: DataFrame) -> DataFrame:
    """Sum of sale price per seller name; unknown sellers form one NULL-named group."""
    return df.groupBy("sales_person_name").agg(money_sum("sale_price").alias("total"))


def seller_order() -> list[Column]:
    return [F.col("total").desc(), F.col("sales_person_name").asc_nulls_first()]


def top_sellers(totals: DataFrame, k: int = TOP_SELLERS) -> DataFrame:
    """The ``k`` largest seller totals with their rank (ties by name, NULL first)."""
    top = totals.orderBy(*seller_order()).limit(k)
    # At most k rows reach this window.
    rank = F.row_number().over(Window.orderBy(*seller_order())).cast(IntegerType())
    return top.select(rank.alias("rank"), "sales_person_name", "total").orderBy("rank")


def scaled_top_sellers(top: DataFrame) -> DataFrame:
    """Top sellers with totals in millions and a one-decimal label."""
    return top.select(
        "rank",
        "sales_person_name",
        "total",
        (F.col("total").cast(DoubleType()) / F.lit(1e6)).alias("total_millions"),
        one_decimal_text(F.col("total") / F.lit(1_000_000)).alias("label"),
    ).orderBy("rank")


def seller_total_labels(totals: DataFrame) -> DataFrame:
    return totals.select(
        "sales_person_name",
        "total",
        currency_text("total").alias("short_label"),
        whole_dollar_text("total").alias("full_label"),
    )


def kpis_by_year_and_make(wide: DataFrame) -> DataFrame:
    """Headline figures per (sale year, make), so any filter choice sums from one small table."""
    return wide.groupBy(F.year("sale_date").cast(IntegerType()).alias("sale_year"), "car_make").agg(*kpi_columns())


def revenue_by_make_month(wide: DataFrame) -> DataFrame:
    return wide.groupBy(month_start().alias("month"), "car_make").agg(
        F.count(F.lit(1)).alias("units"), money_sum("sale_price").alias("revenue")
    )


def revenue_by_car(wide: DataFrame) -> DataFrame:
    return wide.groupBy("car_make", "car_model", "car_year").agg(
        F.count(F.lit(1)).alias("units"),
        money_sum("sale_price").alias("revenue"),
        money_sum("comm_earned", COMMISSION_SUM).alias("commission"),
        mean_double("sale_price").alias("avg_price"),
    )


def commission_by_seller(wide: DataFrame) -> DataFrame:
    """Units, revenue, commission, mean rate and effective rate (commission / price) per seller."""
    both = F.col("comm_earned").isNotNull() & F.col("sale_price").isNotNull()
    paid = F.sum(F.when(both, F.col("comm_earned")))
    priced = F.sum(F.when(both, F.col("sale_price")))
    effective = F.when(priced != 0, F.try_divide(paid.cast(DoubleType()), priced.cast(DoubleType())))
    return wide.groupBy("sales_person_name").agg(
        F.count(F.lit(1)).alias("units"),
        money_sum("sale_price").alias("revenue"),
        money_sum("comm_earned", COMMISSION_SUM).alias("commission"),
        mean_double("comm_rate").alias("mean_rate"),
        effective.alias("effective_rate"),
    )


def seller_monthly_rank(wide: DataFrame) -> DataFrame:
    """Sellers ranked by revenue within each month (ties share a rank; the next is skipped)."""
    monthly = wide.groupBy(month_start().alias("month"), "sales_person_name").agg(
        money_sum("sale_price").alias("total")
    )
    in_month = Window.partitionBy("month")
    return monthly.select(
        "month",
        "sales_person_name",
        "total",
        F.rank().over(in_month.orderBy(F.col("total").desc())).cast(IntegerType()).alias("rank"),
        F.count(F.lit(1)).over(in_month).alias("sellers"),
    )


def seller_yearly_growth(wide: DataFrame) -> DataFrame:
    """Revenue and units per seller and sale year, with the seller's previous sale year and the change.

    The window runs per seller over that seller's yearly totals only (one row
    per year after the partial aggregate), so even a seller with a third of
    all sales hands a handful of rows to one task. ``growth`` is the relative
    change from the previous year that has sales; NULL for a seller's first
    year or when that year's revenue is 0.
    """
    yearly = wide.where(F.col("sale_date").isNotNull()).groupBy(
        "sales_person_name", F.year("sale_date").cast(IntegerType()).alias("sale_year")
    ).agg(F.count(F.lit(1)).alias("units"), money_sum("sale_price").alias("revenue"))
    by_seller = Window.partitionBy("sales_person_name").orderBy("sale_year")
    previous = F.lag("revenue").over(by_seller)
    return yearly.select(
        "sales_person_name",
        "sale_year",
        "units",
        "revenue",
        F.lag("sale_year").over(by_seller).alias("previous_year"),
        previous.alias("previous_revenue"),
        F.when(previous != 0, (F.col("revenue") - previous).cast(DoubleType()) / previous.cast(DoubleType())).alias(
            "growth"
        ),
    )


def make_share_by_month(wide: DataFrame) -> DataFrame:
    """Each make's units and revenue per calendar month with its share of the month's units and revenue.

    The month totals come from a window over the per-(month, make) aggregate,
    i.e. over at most one row per make within a month.
    """
    per_make = wide.where(F.col("sale_date").isNotNull()).groupBy(month_start().alias("month"), "car_make").agg(
        F.count(F.lit(1)).alias("units"), money_sum("sale_price").alias("revenue")
    )
    in_month = Window.partitionBy("month")
    month_units = F.sum("units").over(in_month)
    month_revenue = F.sum("revenue").over(in_month)
    return per_make.select(
        "month",
        "car_make",
        "units",
        "revenue",
        (F.col("units").cast(DoubleType()) / month_units.cast(DoubleType())).alias("unit_share"),
        F.when(month_revenue != 0, F.col("revenue").cast(DoubleType()) / month_revenue.cast(DoubleType())).alias(
            "revenue_share"
        ),
    )


def repeat_customers(wide: DataFrame) -> DataFrame:
    """Customers (exact name after trimming) with two or more purchases: count, revenue, first and last sale."""
    return (
        wide.where(F.col("customer_name").isNotNull())
        .groupBy("customer_name")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            money_sum("sale_price").alias("revenue"),
            F.min("sale_date").alias("first_sale"),
            F.max("sale_date").alias("last_sale"),
        )
        .where(F.col("purchases") >= 2)
    )


def seller_revenue_share(totals: DataFrame) -> DataFrame:
    """Each seller's share of revenue and the running share from the largest seller down.

    Positions, the running revenue and the grand total come from one
    distributed ordering pass (``ordered_positions``); no step gathers all
    sellers into one task.
    """
    positioned = ordered_positions(
        totals, seller_order(), running={"_running": "total"}, grand={"_grand": "total"}
    )
    grand = F.col("_grand").cast(DoubleType())
    nonzero = F.col("_grand") != 0
    return positioned.select(
        "position",
        "sales_person_name",
        "total",
        F.when(nonzero, F.col("total").cast(DoubleType()) / grand).alias("share"),
        F.when(nonzero, F.col("_running").cast(DoubleType()) / grand).alias("cumulative_share"),
    ).orderBy("position")


DETAIL_LABELS: tuple[tuple[str, str], ...] = (
    ("sale_id", "Sale ID"),
    ("sale_date", "Date"),
    ("car_make", "Make"),
    ("car_model", "Model"),
    ("car_year", "Year"),
    ("sales_person_name", "Salesperson"),
    ("customer_name", "Customer"),
    ("sale_price", "Price"),
    ("comm_rate", "Commission Rate"),
    ("comm_earned", "Commission"),
)


def detail_columns(df: DataFrame, labels: tuple[tuple[str, str], ...] = DETAIL_LABELS) -> DataFrame:
    """Select whichever detail columns exist, in display order, renamed to display labels."""
    return df.select(*[F.col(c).alias(label) for c, label in labels if c in df.columns])


def sales_detail(df: DataFrame, n: int = DETAIL_ROWS) -> DataFrame:
    """The newest ``n`` filtered rows, projected to the detail table's labelled columns."""
    return detail_columns(first_n_ordered(df.select(*WIDE_COLUMNS), recent_order(), n, leading="sale_date"))
