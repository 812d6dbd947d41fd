"""Data profiling jobs for feature selection and monitoring."""

from pyspark.sql import DataFrame, SparkSession

from daypanel.columns import HISTORY_FEATURES, NUMERIC_FEATURES, TARGET
from daypanel.operators import distributions, seasonality
from daypanel.operators.daily import series_minima
from daypanel.operators.split import sample_days_per_series
from daypanel.plans.features import network_features, train_features
from daypanel.sources.tables import InputTables


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series' monthly minima into trend, seasonal and residual components.

    Returns one row per series and month. The trend uses a centered window of six months on either
    side, so the output is descriptive only and would leak future data if used as a feature.
    """
    return seasonality.decompose_seasonality(
        series_minima(InputTables(spark, data_dir).weather)
    )


def annual_harmonics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an annual temperature harmonic to each series with at least a year of readings.

    Three coefficients summarize each series' climate: the intercept and two Fourier terms. ``rmse``
    measures the residual variation left for a forecast to explain.
    """
    return seasonality.fit_annual_harmonic(
        series_minima(InputTables(spark, data_dir).weather)
    )


def lag_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each series' daily minimum to guide lag selection.

    Returns one row per series and lag. Lags range from one day to one year, are measured in
    calendar days, and are reported only when at least 30 pairs are available.
    """
    return seasonality.compute_autocorrelation(
        series_minima(InputTables(spark, data_dir).weather)
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric features and the target on the training set.

    Returns one row per column pair, showing which features are redundant and which track the
    target. The correlation is null if either column is constant.
    """
    train_df = train_features(spark, data_dir)
    return distributions.compute_pairwise_correlations(
        train_df, [*NUMERIC_FEATURES, TARGET]
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure temperature drift between the training set and each test year, by continent.

    Tree models cannot extrapolate, so drift signals a need to retrain. Returns one row per
    continent, year and feature, with the mean shift and the Kolmogorov-Smirnov distance.
    """
    return distributions.compute_yearly_drift(
        network_features(spark, data_dir), [*HISTORY_FEATURES, TARGET]
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the boundaries of 32 quantile bins per numeric feature on the training set.

    This matches the resolution at which the trees bin a feature and provides a baseline for later
    data. The rank error of each boundary is at most 0.05% of the row count.
    """
    return distributions.compute_quantile_boundaries(
        train_features(spark, data_dir), NUMERIC_FEATURES
    )


def approx_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate persistence forecast prediction intervals and their coverage by region and month.

    Intervals span the 5th to 95th percentile of the training residuals, so ``coverage`` on the test
    set should be close to 0.9. Percentiles are approximate; counts are exact.
    """
    return distributions.compute_residual_bands(
        network_features(spark, data_dir), ["region", "month"]
    )


def approx_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations and station-days that report a minimum, by month, by year and overall.

    Shows whether the network is growing or shrinking. Distinct counts are approximate, with a
    standard error below 1%; ``n_rows`` is exact.
    """
    return distributions.estimate_reporting_stations(
        InputTables(spark, data_dir).weather
    )


def tuning_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of 100 training days per series to reduce tuning cost.

    Stratifying by series keeps long series from dominating the hyperparameter search. ``weight`` is
    the number of days each sampled day represents.
    """
    return sample_days_per_series(train_features(spark, data_dir))
