"""The sale-price model against a per-car median baseline, and the forecast against a direct fit."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from autoledger.jobs import inputs
from autoledger.operators import modeling

CAR = ["car_make", "car_model", "car_year"]


def _baseline_mae(wide_pdf: pd.DataFrame, cutoff: dt.date) -> float:
    """Mean absolute error of predicting the median training price of the sale's car (else the overall median)."""
    priced = wide_pdf[wide_pdf.sale_price.notna()].copy()
    priced["sale_price"] = priced.sale_price.astype(float)
    train = priced[priced.sale_date < cutoff]
    test = priced[priced.sale_date >= cutoff]
    medians = train.groupby(CAR, dropna=False).sale_price.median().rename("group_median").reset_index()
    scored = test.merge(medians, on=CAR, how="left")
    predicted = scored.group_median.fillna(train.sale_price.median())
    return float((scored.sale_price - predicted).abs().mean())


def test_price_model_beats_the_car_median_baseline(spark, data_root):
    wide = inputs.wide(spark, f"{data_root}/sf0.01")
    cutoff = modeling.PRICE_MODEL_CUTOFF
    predictions = modeling.sale_price_model(wide)
    pdf = predictions.toPandas()
    expected_rows = wide.where(F.col("sale_price").isNotNull() & (F.col("sale_date") >= F.lit(cutoff))).count()
    assert len(pdf) == expected_rows
    assert pdf.predicted_price.notna().all()
    assert list(predictions.columns) == ["sale_id", "sale_date", "sale_price", "predicted_price"]
    model_mae = float((pdf.sale_price.astype(float) - pdf.predicted_price).abs().mean())
    baseline = _baseline_mae(wide.select("sale_date", "sale_price", *CAR).toPandas(), cutoff)
    assert model_mae <= 0.9 * baseline


def test_forecast_matches_a_direct_fit(spark, small_dir):
    wide = inputs.wide(spark, small_dir)
    forecast = modeling.monthly_revenue_forecast(wide).toPandas()
    makes = wide.where(F.col("car_make").isNotNull()).select("car_make").distinct().count()
    null_make = wide.where(F.col("car_make").isNull() & F.col("sale_date").isNotNull()).limit(1).count()
    assert forecast.car_make.nunique(dropna=False) == makes + null_make
    assert (forecast.groupby("car_make", dropna=False).size() == modeling.FORECAST_HORIZON).all()
    assert (forecast.lower <= forecast.revenue_forecast).all() and (forecast.revenue_forecast <= forecast.upper).all()

    make = "Toyota"
    history = (
        wide.where(F.col("car_make") == make)
        .groupBy(F.trunc("sale_date", "month").alias("month"))
        .agg(F.sum("sale_price").cast("double").alias("revenue"))
        .toPandas()
        .set_index("month")
        .revenue.sort_index()
    )
    months = pd.date_range(pd.Timestamp(history.index.min()), pd.Timestamp(history.index.max()), freq="MS")
    y = history.reindex(months.date, fill_value=0.0).to_numpy()
    n = len(y)
    assert n >= 24

    def design(start: int, dates) -> np.ndarray:
        t = np.arange(start, start + len(dates), dtype=float)
        season = np.array([[1.0 if d.month == m else 0.0 for m in range(1, 13)] for d in dates])
        return np.column_stack([np.ones_like(t), t / 12, season])

    # Ridge regression as least squares with one extra row per shrunk effect.
    extra = np.sqrt(modeling.SHRINKAGE) * np.eye(14)[1:]
    coef, *_ = np.linalg.lstsq(np.vstack([design(0, months), extra]), np.append(y, np.zeros(13)), rcond=None)
    future = pd.date_range(months[-1] + pd.offsets.MonthBegin(1), periods=modeling.FORECAST_HORIZON, freq="MS")
    expected = np.maximum(design(n, future) @ coef, 0.0)
    got = forecast[forecast.car_make == make].sort_values("month")
    assert [pd.Timestamp(m) for m in got.month] == list(future)
    assert got.revenue_forecast.to_numpy() == pytest.approx(expected, rel=1e-6, abs=1e-3)
    assert set(got.method) == {"trend+season"}


def test_one_month_forecasts_its_own_level():
    history = pd.DataFrame({"car_make": ["X"], "month": [dt.date(2024, 3, 1)], "revenue": [100.0]})
    forecast = modeling.series_forecaster(3)(history)
    assert forecast.revenue_forecast.tolist() == pytest.approx([100.0] * 3, rel=1e-6)
