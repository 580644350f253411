"""Sale-price model and revenue forecasts, trained and applied with Spark ML.

Price follows the car (make and model) and above all its age at sale (sale
year minus model year): a car loses value every year. The model fits log price
with a linear regression on one-hot make-model and age-bucket indicators plus a
calendar trend, so one effect per level is learned from all rows instead of a
separate median per (make, model, year) group. Training and scoring are
distributed (``pyspark.ml``); no rows pass through the driver.

The seller is not a feature: it did not lower the error on held-out sales, and
its level count grows with the data, while make-model levels are bounded by the
car catalog and age levels by ``MIN_AGE``..``MAX_AGE``. The feature vector, and
so the coefficients each iteration ships to the executors, stays small at any
row count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Sales before this date train the price model; sales from it on are scored.
PRICE_MODEL_CUTOFF = dt.date(2023, 1, 1)
UNKNOWN = "(unknown)"


def _text(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(UNKNOWN))


def price_features(wide: DataFrame) -> DataFrame:
    """Model inputs derived from make, model, model year and sale date only."""
    sale_year = F.year("sale_date")
    age = sale_year - F.col("car_year")
    months = F.months_between(F.col("sale_date"), F.lit(dt.date(2000, 1, 1))).cast(DoubleType())
    return wide.select(
        "*",
        F.concat_ws("|", _text("car_make"), _text("car_model")).alias("_make_model"),
        _text("car_make").alias("_make"),
        F.coalesce(age.cast("string"), F.lit(UNKNOWN)).alias("_age"),
        (months / F.lit(120.0)).alias("_trend"),
        F.coalesce(age.cast(DoubleType()), F.lit(1.0)).alias("_age_num"),
    )


def price_pipeline() -> Pipeline:
    cats = ["_make_model", "_make", "_age"]
    indexer = StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in cats] + ["_trend", "_age_num"], outputCol="_features")
    regression = LinearRegression(featuresCol="_features", labelCol="_label", predictionCol="_log_pred", regParam=1e-4)
    return Pipeline(stages=[indexer, encoder, assembler, regression])


def sale_price_model(wide: DataFrame, cutoff: dt.date = PRICE_MODEL_CUTOFF) -> DataFrame:
    """Fit on priced sales before ``cutoff``; predict every priced sale from ``cutoff`` on.

    The label is the inverse hyperbolic sine of the price: a logarithm for usual prices that also
    takes zero and negative ones (refunds).
    """
    priced = price_features(wide.where(F.col("sale_price").isNotNull()))
    train = priced.where(F.col("sale_date") < F.lit(cutoff)).withColumn("_label", F.asinh(F.col("sale_price").cast(DoubleType())))
    test = price_features(wide.where(F.col("sale_price").isNotNull() & (F.col("sale_date") >= F.lit(cutoff))))
    model = price_pipeline().fit(train)
    scored = model.transform(test)
    return scored.select(
        "sale_id", "sale_date", "sale_price", F.sinh(F.col("_log_pred")).alias("predicted_price")
    )


# Months ahead that the revenue forecast covers.
FORECAST_HORIZON = 6
# Ridge penalty on the yearly trend and the month-of-year effects, against one unit per month of history.
SHRINKAGE = 0.1
FORECAST_SCHEMA = (
    "car_make string, month date, revenue_forecast double, lower double, upper double, "
    "history_months int, method string"
)


def series_forecaster(horizon: int = FORECAST_HORIZON):
    """The per-make pandas function of ``monthly_revenue_forecast``, forecasting ``horizon`` months.

    It is built here rather than defined at module level so that it is shipped
    to the Python workers by value: the executors need numpy and pandas, not
    this package.
    """

    penalty = SHRINKAGE

    def forecast_series(pdf):
        """Forecast one make's monthly revenue: ridge regression on trend and month-of-year effects.

        The series is made dense (a month without sales has revenue 0). The same fit serves every
        length of history: effects that few months support are shrunk towards none, so one month
        alone forecasts its own level. The band is the fitted residual spread (1.96 standard deviations).
        """
        import numpy as np
        import pandas as pd

        make = pdf["car_make"].iloc[0]
        series = pdf.set_index("month")["revenue"].astype(float).sort_index()
        first, last = series.index.min(), series.index.max()
        months = pd.date_range(pd.Timestamp(first), pd.Timestamp(last), freq="MS")
        y = series.reindex(months.date, fill_value=0.0).to_numpy()
        n = len(y)
        t = np.arange(n, dtype=float)
        future = pd.date_range(months[-1] + pd.offsets.MonthBegin(1), periods=horizon, freq="MS")
        tf = np.arange(n, n + horizon, dtype=float)

        def design(tt, dates):
            season = np.array([[float(d.month == m) for m in range(1, 13)] for d in dates])
            return np.column_stack([np.ones_like(tt), tt / 12.0, season])

        x, xf = design(t, months), design(tf, future)
        shrink = np.diag([0.0] + [penalty] * 13)
        coef = np.linalg.solve(x.T @ x + shrink, x.T @ y)
        fitted = x @ coef
        spread = float(np.std(y - fitted))
        forecast = np.maximum(xf @ coef, 0.0)
        return pd.DataFrame(
            {
                "car_make": make,
                "month": [d.date() for d in future],
                "revenue_forecast": forecast,
                "lower": np.maximum(forecast - 1.96 * spread, 0.0),
                "upper": forecast + 1.96 * spread,
                "history_months": n,
                "method": "trend+season",
            }
        )

    return forecast_series


def monthly_revenue_forecast(wide: DataFrame, horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Next months' revenue per car make from its monthly history.

    Rows are first reduced to one revenue per (make, month) with a partial
    aggregate, so each make's series handed to pandas holds at most one row
    per calendar month, however many sales there are.
    """
    monthly = wide.groupBy("car_make", F.trunc("sale_date", "month").alias("month")).agg(
        F.coalesce(F.sum("sale_price"), F.lit(0)).cast(DoubleType()).alias("revenue")
    ).where(F.col("month").isNotNull())
    return monthly.groupBy("car_make").applyInPandas(series_forecaster(horizon), FORECAST_SCHEMA)
