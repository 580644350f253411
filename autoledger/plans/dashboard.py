"""One dashboard view: filter options, headline cards, trend, seller ranking and detail table.

The wide rows are read once and persisted for the view (all panels reuse
them). Options are computed before the filters; every other panel after them.
Panels are returned together as one long table (panel, position, payload as
JSON text), the shape a web page or cache takes in one fetch.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autoledger.operators import analytics as A

VIEW_SCHEMA = "panel string, position int, payload string"


def _panel(name: str, df: DataFrame, order: list) -> DataFrame:
    # Each panel is small (bounded by makes, years, months, k or the detail size).
    position = F.row_number().over(Window.orderBy(*order))
    return df.select(
        F.lit(name).alias("panel"), position.alias("position"), F.to_json(F.struct(*df.columns)).alias("payload")
    )


def dashboard_view(
    wide: DataFrame,
    lo: int | None = None,
    hi: int | None = None,
    make: str | None = None,
    recent_rows: int | None = None,
    top_k: int = A.TOP_SELLERS,
    detail_rows: int = A.DETAIL_ROWS,
) -> DataFrame:
    """All panels of one view for years ``[lo, hi]`` and one ``make`` (``None`` = no filter).

    By default every sale counts. ``recent_rows`` restricts the view to the
    newest rows first, as a dashboard with a fixed working set does; that
    bounded set is then persisted, since all six panels read it. Without the
    cap the panels scan the wide rows themselves: each keeps only its own
    columns and the date range reaches the Parquet scan as a pushed filter.
    """
    if recent_rows is None:
        rows = wide
    else:
        rows = A.recent_sales(wide, recent_rows).persist(StorageLevel.MEMORY_AND_DISK)
    filtered = A.dashboard_filter(rows, lo, hi, make)
    kpis = A.filtered_sales_kpis(rows, lo, hi, make)
    panels = [
        _panel("make_options", A.distinct_makes(rows), [F.col("car_make").asc_nulls_first()]),
        _panel("year_bounds", A.sale_year_bounds(rows), [F.lit(1)]),
        _panel("cards", kpis.select("*", *A.kpi_card_columns()), [F.lit(1)]),
        _panel("trend", A.scaled_monthly_trend(A.monthly_sales_trend(filtered)), [F.col("month")]),
        _panel("top_sellers", A.scaled_top_sellers(A.top_sellers(A.seller_totals(filtered), top_k)), [F.col("rank")]),
        _panel("detail", A.sales_detail(filtered, detail_rows), [F.col("Date").desc(), F.col("Sale ID")]),
    ]
    return reduce(DataFrame.unionByName, panels)
