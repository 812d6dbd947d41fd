"""Baseline forecasts and their evaluation across the full station network."""

from pyspark.sql import DataFrame, SparkSession

from daypanel.columns import READING_KEY, SERIES_KEY, TARGET
from daypanel.functions import scores
from daypanel.functions.dates import is_train, side
from daypanel.operators import baselines, smoothing, verification
from daypanel.operators.daily import series_minima
from daypanel.plans.features import network_features
from daypanel.sources.tables import InputTables


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three naive forecasts and their errors for every series and day.

    The forecasts are the previous minimum, the previous mean and the mean of the last seven minima.
    All three cover the same days, and ``error`` is positive when the forecast is too warm.
    """
    return baselines.stack_forecasts(network_features(spark, data_dir)).select(
        *READING_KEY,
        "model",
        side().alias("side"),
        TARGET,
        "prediction",
        scores.error("prediction").alias("error"),
    )


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for the naive forecasts on the train and test splits.

    Reports MAE, RMSE and R-squared over all rows in the network. A model must beat these baselines
    to justify its cost.
    """
    features_df = network_features(spark, data_dir).withColumn("side", side())
    metrics_df = baselines.score_forecasts(features_df, ["side"])
    return metrics_df.select("model", "side", "n_rows", *scores.METRICS)


def baseline_metrics_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics for the naive forecasts per series and flag the best forecast.

    The best baseline differs between stable and variable climates. Returns one row per series and
    forecast; all forecasts tied for best are flagged.
    """
    test_df = network_features(spark, data_dir).filter(~is_train())
    return baselines.flag_best_forecasts(
        baselines.score_forecasts(test_df, SERIES_KEY), SERIES_KEY
    )


def baseline_error_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the naive forecasts' test errors by continent, region and season.

    ``depth`` ranges from 0 (the full network) to 3 (one season in one region), and grouping columns
    below that level are null. Subtotals weight all rows equally.
    """
    test_df = network_features(spark, data_dir).filter(~is_train())
    return baselines.rollup_errors(test_df, ["continent", "region", "season"])


def rolling_width_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate rolling-mean forecasts over 1 to 30 days to select a window size.

    Returns one row per window size and split, with all sizes scored on the same days. ``is_chosen``
    is based on the train split only.
    """
    return baselines.sweep_window_sizes(
        series_minima(InputTables(spark, data_dir).weather)
    )


def climatology_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' monthly normals with persistence as a forecast.

    Normals are computed from the train split only. Returns one row per series, scored on the test
    days whose month has a normal.
    """
    return baselines.score_climatology(
        series_minima(InputTables(spark, data_dir).weather)
    )


def lead_time_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare persistence with monthly normals at increasing lead times.

    Returns one row per lead time, with both errors computed on the same test days. A negative
    ``skill`` means the monthly normal outperforms persistence at that lead time.
    """
    return verification.compute_errors_by_lead(
        series_minima(InputTables(spark, data_dir).weather)
    )


def frost_warning_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frost hits, misses and false alarms for the naive forecasts by continent.

    Many users only need to know whether it will freeze, which mean error does not measure. Returns
    one row per forecast and continent, computed on the test split.
    """
    test_df = network_features(spark, data_dir).filter(~is_train())
    return verification.compute_frost_skill(test_df, ["continent"])


def recursive_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series seven days ahead with a recursive rolling mean.

    Returns seven rows per series, starting the day after its latest reading. Each prediction is fed
    back as input to the next step.
    """
    last_week_df = series_minima(InputTables(spark, data_dir).weather, n_latest=7)
    return baselines.forecast_rolling_mean(last_week_df, horizon=7, width=7)


def smoothing_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune exponential smoothing per series as a stronger baseline than persistence.

    Returns one row per series with at least two training days: the selected smoothing factor
    ``alpha``, its train and test errors, and the next-day forecast.
    """
    return smoothing.tune_smoothing(series_minima(InputTables(spark, data_dir).weather))


def per_station_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-series linear regression on yesterday's mean temperature and score it on test days.

    The tree model relies mostly on this feature, so this shows how much of its gain a slope and an
    intercept per station can achieve. Series with fewer than 30 training days or a constant
    predictor are excluded.
    """
    return baselines.fit_linear_baselines(network_features(spark, data_dir))
