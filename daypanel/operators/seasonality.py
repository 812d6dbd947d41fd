"""Annual seasonality and autocorrelation of each series of daily minimum temperatures."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    covar_pop,
    datediff,
    hypot,
    month,
    sin,
    sqrt,
    trunc,
    try_divide,
    when,
)

from daypanel.columns import SERIES_KEY, TARGET
from daypanel.functions import scores
from daypanel.functions.dates import month_number, year_start
from daypanel.operators.features import build_lag_pairs

DAYS_PER_YEAR = 365.25
PHASE_REFERENCE_YEAR = 2000
AUTOCORRELATION_LAGS = (1, 2, 3, 7, 14, 30, 365)


def decompose_seasonality(daily_minima: DataFrame) -> DataFrame:
    """Decompose monthly means into trend, seasonal and remainder components.

    The trend is a centred 2x12 moving average that looks six months ahead, so using the output
    for forecasting would leak future data.
    """
    monthly = daily_minima.groupBy(
        *SERIES_KEY, trunc("date", "month").alias("month_start")
    )
    monthly = monthly.agg(avg(TARGET).alias("month_mean"))
    month_window = Window.partitionBy(*SERIES_KEY).orderBy("month_number")
    window_13m = month_window.rangeBetween(-6, 6)
    window_11m = month_window.rangeBetween(-5, 5)
    moving_avg = (
        F.sum("month_mean").over(window_13m) + F.sum("month_mean").over(window_11m)
    ) / 24
    detrended = col("month_mean") - col("trend")
    seasonal_window = Window.partitionBy(*SERIES_KEY, month("month_start"))
    return (
        monthly.withColumn("month_number", month_number("month_start"))
        .withColumn("trend", when(count("*").over(window_13m) == 13, moving_avg))
        .withColumn("seasonal", avg(detrended).over(seasonal_window))
        .withColumn("remainder", detrended - col("seasonal"))
        .drop("month_number")
    )


def fit_annual_harmonic(daily_minima: DataFrame, min_days: int = 365) -> DataFrame:
    """Fit ``level + a*cos(t) + b*sin(t)`` per series by least squares, where ``t`` is the annual phase.

    The two normal equations are solved in closed form from covariances, in a single aggregation.
    """
    angle = datediff("date", year_start(PHASE_REFERENCE_YEAR)) * (
        2 * math.pi / DAYS_PER_YEAR
    )
    terms_df = daily_minima.select(
        *SERIES_KEY,
        cos(angle).alias("c"),
        sin(angle).alias("s"),
        col(TARGET).alias("y"),
    )
    covariance_pairs = ("cc", "cs", "ss", "cy", "sy", "yy")
    moments_df = terms_df.groupBy(*SERIES_KEY).agg(
        count("*").alias("n_days"),
        *(avg(term).alias(term) for term in "csy"),
        *(
            covar_pop(left, right).alias(left + right)
            for left, right in covariance_pairs
        ),
    )
    cc, cs, ss, cy, sy, yy = map(col, covariance_pairs)
    determinant = cc * ss - cs * cs
    cos_coef = try_divide(cy * ss - sy * cs, determinant)
    sin_coef = try_divide(sy * cc - cy * cs, determinant)
    return moments_df.filter(col("n_days") >= min_days).select(
        *SERIES_KEY,
        "n_days",
        (col("y") - cos_coef * col("c") - sin_coef * col("s")).alias("mean_level"),
        cos_coef.alias("cos_coef"),
        sin_coef.alias("sin_coef"),
        hypot(cos_coef, sin_coef).alias("amplitude"),
        sqrt(F.abs(yy - cos_coef * cy - sin_coef * sy)).alias("rmse"),
    )


def compute_autocorrelation(
    daily_minima: DataFrame,
    lags: Sequence[int] = AUTOCORRELATION_LAGS,
    min_pairs: int = 30,
) -> DataFrame:
    """Compute the autocorrelation of the daily minimum per series and lag, in calendar days."""
    correlation = scores.correlation(TARGET, "earlier")
    return (
        build_lag_pairs(daily_minima, lags)
        .groupBy(*SERIES_KEY, "lag_days")
        .agg(count("*").alias("n_pairs"), correlation.alias("correlation"))
        .filter(col("n_pairs") >= min_pairs)
    )
