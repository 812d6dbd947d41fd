"""Baseline forecasts and their error metrics, used to benchmark trained models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    avg,
    bit_count,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    equal_null,
    expr,
    first,
    grouping_id,
    inline,
    lag,
    least,
    lit,
    posexplode,
    regr_intercept,
    regr_slope,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    stack,
    struct,
    when,
    zeroifnull,
)

from daypanel.columns import (
    PREVIOUS_AVG,
    PREVIOUS_MIN,
    SERIES_KEY,
    SHORT_MEAN,
    TARGET,
    TRAIN,
)
from daypanel.functions import scores
from daypanel.functions.dates import SPLIT_YEAR, is_train, side
from daypanel.functions.nulls import all_not_null
from daypanel.operators.features import series_window, get_latest_days

# Maps each naive forecast's name in results documents to the feature used as its prediction.
NAIVE_FORECASTS = {
    "Persistence_min": PREVIOUS_MIN,
    "Persistence_avg": PREVIOUS_AVG,
    "Rolling_7d_mean": SHORT_MEAN,
}


def stack_forecasts(
    df: DataFrame, forecasts: Mapping[str, str] = NAIVE_FORECASTS
) -> DataFrame:
    """Return one row per input row and forecast, adding ``model`` and ``prediction`` columns."""
    stack_args = [
        arg for name, column in forecasts.items() for arg in (lit(name), col(column))
    ]
    return df.select(
        "*", stack(lit(len(forecasts)), *stack_args).alias("model", "prediction")
    )


def score_forecasts(
    df: DataFrame,
    group_cols: Sequence[str],
    forecasts: Mapping[str, str] = NAIVE_FORECASTS,
) -> DataFrame:
    """Compute MAE, RMSE and R-squared for each group and forecast in a single pass."""
    metric_structs = [
        struct(
            lit(name).alias("model"),
            count("*").alias("n_rows"),
            *scores.metrics(column),
        )
        for name, column in forecasts.items()
    ]
    return (
        df.groupBy(*group_cols)
        .agg(array(metric_structs).alias("scored"))
        .select(*group_cols, inline("scored"))
    )


def flag_best_forecasts(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``is_best`` to the result of :func:`score_forecasts`, flagging all ties on lowest MAE."""
    min_mae = F.min("mae").over(Window.partitionBy(*group_cols))
    return scores_df.withColumn("is_best", col("mae") - min_mae <= scores.TIE_TOLERANCE)


def rollup_errors(
    df: DataFrame, levels: Sequence[str], forecasts: Mapping[str, str] = NAIVE_FORECASTS
) -> DataFrame:
    """Compute error metrics overall (``depth`` 0) and for each prefix of ``levels``.

    Subtotals reuse the sums of the finest groups, so input rows are not duplicated for each depth.
    """
    error = scores.error("prediction")
    partial_sums = stack_forecasts(df, forecasts).groupBy("model", *levels)
    partial_sums = partial_sums.agg(
        count("*").alias("n_rows"),
        F.sum(error).alias("signed"),
        F.sum(F.abs(error)).alias("absolute"),
        F.sum(error * error).alias("squared"),
    )
    grouping_sets = [["model", *levels[:depth]] for depth in range(len(levels) + 1)]
    n_rows = F.sum("n_rows")
    totals = partial_sums.groupingSets(grouping_sets, "model", *levels).agg(
        (len(levels) - bit_count(grouping_id())).alias("depth"),
        n_rows.alias("n_rows"),
        (F.sum("signed") / n_rows).alias("bias"),
        (F.sum("absolute") / n_rows).alias("mae"),
        sqrt(F.sum("squared") / n_rows).alias("rmse"),
    )
    return totals.select("model", "depth", *levels, "n_rows", "bias", "mae", "rmse")


def sweep_window_sizes(
    minima: DataFrame, max_width: int = 30, split_year: int = SPLIT_YEAR
) -> DataFrame:
    """Score rolling means of every width up to ``max_width`` and flag the best by training MAE.

    Each rolling sum is the difference of two cumulative sums, so one window and one aggregation
    cover all widths without duplicating rows.
    """
    widths = range(1, max_width + 1)
    window = series_window()
    cumulative_sum = F.sum(TARGET).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_cols = {
        "so_far": zeroifnull(cumulative_sum),
        "n_before": row_number().over(window) - 1,
    }
    lagged_df = minima.withColumns(cumulative_cols).select(
        side(split_year).alias("side"),
        TARGET,
        *cumulative_cols,
        *(
            lag("so_far", width, 0.0).over(window).alias(f"until_{width}")
            for width in widths
        ),
    )
    errors_df = lagged_df.filter("n_before > 0").selectExpr(
        "side",
        *(
            f"(so_far - until_{w}) / least({w}, n_before) - {TARGET} AS miss_{w}"
            for w in widths
        ),
    )
    metrics_sql = ", ".join(
        f"struct({w} AS width, count(*) AS n_days, sum(abs(miss_{w})) / count(*) AS mae,"
        f" sqrt(sum(miss_{w} * miss_{w}) / count(*)) AS rmse)"
        for w in widths
    )
    scores_df = (
        errors_df.groupBy("side")
        .agg(expr(f"array({metrics_sql}) AS tried"))
        .select("side", inline("tried"))
        .select("width", "side", "n_days", "mae", "rmse")
    )

    summary_df = scores_df.agg(
        collect_list(struct(*scores_df.columns)).alias("lines"),
        F.min(when(col("side") == TRAIN, col("mae"))).alias("lowest"),
    )
    best_scores = F.filter(
        "lines",
        lambda s: (s.side == TRAIN) & (s.mae - col("lowest") <= scores.TIE_TOLERANCE),
    )
    exploded_df = summary_df.select(
        inline("lines"), array_min(best_scores["width"]).alias("chosen")
    )
    return exploded_df.select(
        *scores_df.columns, equal_null("width", "chosen").alias("is_chosen")
    )


def monthly_normal(split_year: int = SPLIT_YEAR) -> Column:
    """Return the mean daily minimum over the training period for each row's series and month.

    All twelve means use one window partitioned by series, which avoids sorting by month.
    """
    month = F.month("date")
    window = Window.partitionBy(*SERIES_KEY)
    monthly_targets = (
        when((month == n) & is_train(split_year), col(TARGET)) for n in range(1, 13)
    )
    return array([avg(value).over(window) for value in monthly_targets])[month - 1]


def score_climatology(minima: DataFrame, split_year: int = SPLIT_YEAR) -> DataFrame:
    """Compare the test error of training-period monthly normals with persistence, per series."""
    return (
        minima.withColumn("previous", lag(TARGET).over(series_window()))
        .withColumn("normal", monthly_normal(split_year))
        .filter(~is_train(split_year) & all_not_null("normal"))
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_days"),
            scores.mae("normal").alias("climatology_mae"),
            scores.bias("normal").alias("bias"),
            scores.mae("previous").alias("persistence_mae"),
        )
    )


def forecast_rolling_mean(
    minima: DataFrame, horizon: int = 7, width: int = 7
) -> DataFrame:
    """Forecast ``horizon`` days recursively, feeding each prediction back into the rolling mean."""

    def append_forecast(history: Column, _: Column) -> Column:
        n_values = least(size(history), lit(width))
        window_sum = aggregate(
            F.slice(history, -n_values, n_values), lit(0.0), lambda acc, x: acc + x
        )
        return array_append(history, window_sum / n_values)

    history_df = get_latest_days(minima, width).groupBy(*SERIES_KEY)
    history_df = history_df.agg(
        F.max("date").alias("last_day"),
        sort_array(collect_list(struct("date", TARGET)))[TARGET].alias("history"),
    )
    extended_history = aggregate(
        sequence(lit(1), lit(horizon)), col("history"), append_forecast
    )
    forecast_df = history_df.select(
        "*", posexplode(F.slice(extended_history, -horizon, horizon))
    )
    days_ahead = col("pos") + 1
    return forecast_df.select(
        *SERIES_KEY,
        days_ahead.alias("horizon"),
        date_add("last_day", days_ahead).alias("forecast_date"),
        col("col").alias("prediction"),
    )


def fit_linear_baselines(
    features_df: DataFrame,
    predictor: str = PREVIOUS_AVG,
    min_rows: int = 30,
    split_year: int = SPLIT_YEAR,
) -> DataFrame:
    """Fit a simple linear regression per series on the training split and score it on test."""
    is_train_row = is_train(split_year)
    x_train = when(is_train_row, col(predictor))
    window = Window.partitionBy(*SERIES_KEY)
    fitted_df = features_df.withColumns(
        {
            "intercept": regr_intercept(TARGET, x_train).over(window),
            "slope": regr_slope(TARGET, x_train).over(window),
        }
    )
    prediction = col("intercept") + col("slope") * col(predictor)
    scores_df = fitted_df.groupBy(*SERIES_KEY).agg(
        count_if(is_train_row).alias("n_train"),
        count_if(~is_train_row).alias("n_test"),
        first("intercept").alias("intercept"),
        first("slope").alias("slope"),
        scores.mae(when(~is_train_row, prediction)).alias("test_mae"),
        scores.mae(when(~is_train_row, col(PREVIOUS_MIN))).alias("persistence_mae"),
        scores.varies(x_train).alias("varies"),
    )
    return scores_df.filter((col("n_train") >= min_rows) & col("varies")).drop("varies")
