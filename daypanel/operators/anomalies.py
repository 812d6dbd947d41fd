"""Detect anomalies that row-level checks miss by comparing each series with its own history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lag, lead, lit, percentile, when

from daypanel.columns import READING_KEY, SERIES_KEY, TARGET
from daypanel.functions.numbers import fahrenheit_to_celsius
from daypanel.functions.scores import TIE_TOLERANCE
from daypanel.operators.daily import MONTH_OF_YEAR
from daypanel.operators.features import series_window
from daypanel.operators.quality import COLDEST, HOTTEST

# Tukey's fences, as multiples of the interquartile range (IQR) beyond the quartiles.
INNER_FENCE, OUTER_FENCE = 1.5, 3.0

# Lower bound on the IQR, in degrees, so that the fences are not too tight in stable climates.
MIN_SPREAD = 2.0


def find_stuck_sensor_runs(minima: DataFrame, min_days: int = 7) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive identical daily minima, ignoring date gaps.

    A stuck sensor makes persistence look perfect, so every baseline's error is understated.
    """
    window = series_window()
    boundary_flags = {
        "is_first": ~lag(TARGET).over(window).eqNullSafe(col(TARGET)),
        "is_last": ~lead(TARGET).over(window).eqNullSafe(col(TARGET)),
    }
    flagged_df = minima.withColumns(boundary_flags)
    if min_days > 1:
        # Drop single-day runs early: they make up most rows and each would form its own group.
        flagged_df = flagged_df.filter("NOT (is_first AND is_last)")
    return (
        flagged_df.withColumn(
            "first_day", F.max(when(col("is_first"), col("date"))).over(window)
        )
        .groupBy(*SERIES_KEY, "first_day")
        .agg(
            F.max("date").alias("last_day"),
            count("*").alias("n_days"),
            F.min(TARGET).alias(TARGET),
        )
        .filter(col("n_days") >= min_days)
    )


def find_climate_outliers(minima: DataFrame, min_days: int = 20) -> DataFrame:
    """Find days that are extreme outliers for their series and calendar month, with a likely cause.

    The bounds are based on quartiles, so they are robust to the outliers themselves. Months with
    fewer than ``min_days`` minima across all years are skipped. ``cause`` is 'impossible' for a
    physically impossible temperature, 'fahrenheit' for one that is normal once converted to
    Celsius, and otherwise 'unexplained'. Input already sorted by month is not sorted again.
    """
    month = MONTH_OF_YEAR if MONTH_OF_YEAR in minima.columns else F.month("date")
    month_window = Window.partitionBy(*SERIES_KEY, month)
    monthly_stats = {
        "n_days": count("*").over(month_window),
        "quartiles": percentile(TARGET, [0.25, 0.5, 0.75]).over(month_window),
    }
    q1, median, q3 = (col("quartiles")[i] for i in range(3))

    def is_outside_fence(fence: float, value: Column) -> Column:
        margin = fence * greatest(q3 - q1, lit(MIN_SPREAD))
        return greatest(q1 - value, value - q3) > margin + TIE_TOLERANCE

    min_temp = col(TARGET)
    cause = (
        when(~min_temp.between(COLDEST, HOTTEST), "impossible")
        .when(
            ~is_outside_fence(INNER_FENCE, fahrenheit_to_celsius(min_temp)),
            "fahrenheit",
        )
        .otherwise("unexplained")
    )
    return (
        minima.withColumns(monthly_stats)
        .filter((col("n_days") >= min_days) & is_outside_fence(OUTER_FENCE, min_temp))
        .select(
            *READING_KEY, TARGET, median.alias("usual_min_temp"), cause.alias("cause")
        )
    )
