"""Forecast verification beyond mean error: significance, skill by lead time and frost warnings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    sqrt,
    try_divide,
    unix_date,
    zeroifnull,
)

from daypanel.columns import TARGET
from daypanel.functions import scores
from daypanel.functions.dates import SPLIT_YEAR, to_calendar_date, is_train
from daypanel.functions.nulls import all_not_null
from daypanel.functions.numbers import round_to_precision
from daypanel.operators.baselines import (
    NAIVE_FORECASTS,
    monthly_normal,
    stack_forecasts,
)
from daypanel.operators.features import build_lag_pairs

LEAD_DAYS = (1, 2, 3, 5, 7, 14)

# Two-sided critical value of the standard normal distribution at the 5% significance level.
Z_CRITICAL_VALUE = 1.96


def compute_frost_skill(
    df: DataFrame,
    group_cols: Sequence[str],
    forecasts: Mapping[str, str] = NAIVE_FORECASTS,
) -> DataFrame:
    """Score each forecast as a binary predictor of frost (a minimum below 0 degrees Celsius).

    ``threat_score`` is the fraction of hits among days where frost was observed or predicted.
    """
    frost_observed = col(TARGET) < 0
    frost_predicted = round_to_precision(col("prediction")) < 0
    counts = stack_forecasts(df, forecasts).groupBy("model", *group_cols)
    counts = counts.agg(
        count("*").alias("n_days"),
        count_if(frost_observed & frost_predicted).alias("n_hits"),
        count_if(frost_observed & ~frost_predicted).alias("n_misses"),
        count_if(~frost_observed & frost_predicted).alias("n_false_alarms"),
    )
    return counts.selectExpr(
        "*",
        "try_divide(n_hits, n_hits + n_misses) AS hit_rate",
        "try_divide(n_false_alarms, n_hits + n_false_alarms) AS false_alarm_ratio",
        "try_divide(n_hits, n_hits + n_misses + n_false_alarms) AS threat_score",
    )


def compute_errors_by_lead(
    minima_df: DataFrame,
    lead_days: Sequence[int] = LEAD_DAYS,
    split_year: int = SPLIT_YEAR,
) -> DataFrame:
    """Compute the MAE of persistence and monthly normals per lead time, on the same test days."""
    with_normals_df = minima_df.withColumn("normal", monthly_normal(split_year))
    pairs_df = build_lag_pairs(with_normals_df, lead_days).filter(
        ~is_train(split_year) & all_not_null("normal")
    )
    errors_df = pairs_df.groupBy(col("lag_days").alias("lead_days")).agg(
        count("*").alias("n_days"),
        scores.mae("earlier").alias("persistence_mae"),
        scores.mae("normal").alias("climatology_mae"),
    )
    return errors_df.withColumn(
        "skill", 1 - try_divide("persistence_mae", "climatology_mae")
    )


def diebold_mariano_test(
    df: DataFrame,
    prediction_col: str,
    baseline_cols: Mapping[str, str],
    max_lag_days: int = 7,
) -> DataFrame:
    """Test whether ``prediction_col`` significantly beats each baseline (Diebold-Mariano, 1995).

    Rows from the same day are correlated, so each day is aggregated to one observation: its mean
    reduction in absolute error. The standard error uses Newey-West (1987) weights to account for
    autocorrelation up to ``max_lag_days``. Each baseline's window partition holds at most one row
    per calendar day, which bounds its size.
    """
    gain_exprs = [
        (scores.mae(column) - scores.mae(prediction_col)).alias(name)
        for name, column in baseline_cols.items()
    ]
    daily_gains_df = df.groupBy(unix_date(to_calendar_date()).alias("day")).agg(
        *gain_exprs
    )
    daily_gains_df = daily_gains_df.unpivot("day", list(baseline_cols), "rival", "gain")
    baseline_window = Window.partitionBy("rival")
    weighted_lag_sum = sum(
        (1 - lag / (max_lag_days + 1))
        * zeroifnull(
            F.sum("departure").over(
                baseline_window.orderBy("day").rangeBetween(-lag, -lag)
            )
        )
        for lag in range(1, max_lag_days + 1)
    )
    stats_df = (
        daily_gains_df.withColumn(
            "departure", col("gain") - avg("gain").over(baseline_window)
        )
        .withColumn(
            "variance", col("departure") * (col("departure") + 2 * weighted_lag_sum)
        )
        .groupBy("rival")
        .agg(
            count("*").alias("n_days"),
            avg("gain").alias("mean_gain"),
            (sqrt(F.abs(F.sum("variance"))) / count("*")).alias("standard_error"),
        )
        .withColumn("z_score", try_divide("mean_gain", "standard_error"))
    )
    return stats_df.withColumn("is_significant", F.abs("z_score") > Z_CRITICAL_VALUE)
