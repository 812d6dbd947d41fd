"""Feature tables covering every station in the weather data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import year

from daypanel.columns import (
    CALENDAR_FEATURES,
    HISTORY_FEATURES,
    LAG_FEATURES,
    READING_KEY,
    ROLLING_FEATURES,
    SERIES_KEY,
    TARGET,
    TREND_FEATURE,
)
from daypanel.functions.dates import calendar_parts, is_train
from daypanel.functions.nulls import all_not_null, count_nulls
from daypanel.operators import features
from daypanel.operators.daily import deduplicate_days, build_daily_series, series_minima
from daypanel.operators.geography import add_geography, build_geography_lookup
from daypanel.operators.quality import drop_missing_target
from daypanel.operators.revisions import known_and_final_minima
from daypanel.settings import HistorySettings
from daypanel.sources.csv_files import round_trip_csv
from daypanel.sources.storage import new_scratch_path, save_table, write_json
from daypanel.sources.tables import InputTables

log = logging.getLogger(__name__)


def enriched_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all cleaned readings, enriched with geography, to ``readings`` partitioned by year.

    ``dropped.json`` records the number of dropped readings by reason.
    """
    output = output or new_scratch_path(spark, "enriched")
    tables = InputTables(spark, data_dir)
    cleaning_metrics = Observation()
    join_metrics = Observation()
    cleaned_df = drop_missing_target(
        tables.weather.observe(cleaning_metrics, count_nulls(TARGET))
    )
    enriched_df = add_geography(
        cleaned_df, build_geography_lookup(tables.cities, tables.countries), "left"
    )
    matched_df = enriched_df.observe(join_metrics, count_nulls("iso3")).filter(
        all_not_null("iso3")
    )
    saved_df = save_table(
        matched_df.withColumn("year", year("date")), f"{output}/readings", "year"
    )
    dropped_counts = {
        "no_target": cleaning_metrics.get[TARGET],
        "no_register_entry": join_metrics.get["iso3"],
    }
    write_json(spark, f"{output}/dropped.json", dropped_counts)
    log.info("readings dropped: %s", dropped_counts)
    return saved_df


def station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings to one per series and day, so earlier rows are always earlier days.

    The coldest reading of each day is kept. ``n_readings`` and ``conflicting`` identify days that
    had duplicates.
    """
    return deduplicate_days(InputTables(spark, data_dir).weather)


def network_features(
    spark: SparkSession, data_dir: str, settings: HistorySettings = HistorySettings()
) -> DataFrame:
    """Build the network feature table: geography, calendar and history features by series and day.

    Returns one row per day for each series in the lookup tables, with no nulls. No feature uses a
    temperature from the same day or later. This table is the input to all network models.
    """
    tables = InputTables(spark, data_dir)
    geography_df = build_geography_lookup(tables.cities, tables.countries)
    return features.build_daily_features(tables.weather, geography_df, settings)


def full_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the network feature table, excluding early days with incomplete rolling windows.

    Use this when a partial mean, such as one over two days, must not be treated as a 30-day mean.
    """
    return network_features(
        spark, data_dir, HistorySettings(min_periods=HistorySettings().reach)
    )


def train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the train split's features. They only look back, so later readings are skipped."""
    tables = InputTables(spark, data_dir)
    geography_df = build_geography_lookup(tables.cities, tables.countries)
    return features.build_daily_features(
        tables.weather.filter(is_train()), geography_df
    )


def feature_csv_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Export the network feature table to ``features_csv`` and return the reloaded data.

    Intended for tools that cannot read Parquet. Strings, dates and numbers round-trip unchanged, a
    rerun overwrites the previous export, and the job fails if the written and reloaded row counts
    differ. Uncompressed CSV is over ten times larger than Parquet, so the files are ``.csv.gz``
    unless ``compression`` is 'none'.
    """
    output = output or new_scratch_path(spark, "export")
    return round_trip_csv(
        network_features(spark, data_dir), f"{output}/features_csv", compression
    )


def lag_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calendar, lag and trend features to every cleaned reading.

    No cleaned reading is deduplicated or dropped: null dates sort first within their series, and
    the first rows of a series have nulls where there is not enough history.
    """
    readings_df = drop_missing_target(InputTables(spark, data_dir).weather).drop(
        "season"
    )
    features_df = features.add_reading_history_features(readings_df)
    return features_df.select(
        *READING_KEY, TARGET, *CALENDAR_FEATURES, *LAG_FEATURES, TREND_FEATURE
    )


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 7- and 30-row trailing means to every cleaned reading and flag partial windows.

    The windows exclude the current row. Early in a series they contain fewer rows, as indicated by
    ``full_7`` and ``full_30``.
    """
    readings_df = drop_missing_target(InputTables(spark, data_dir).weather).select(
        *READING_KEY, TARGET
    )
    features_df = features.add_reading_history_features(readings_df)
    return features_df.select(
        *readings_df.columns, *ROLLING_FEATURES, "full_7", "full_30"
    )


def calendar_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag, rolling mean and trend features over calendar days, without bridging gaps.

    Returns one row per series and day. A lag is null if that exact day is missing, and ``n_days_7``
    and ``n_days_30`` count the days included in each mean.
    """
    return features.build_calendar_history(
        series_minima(InputTables(spark, data_dir).weather)
    )


def next_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features for forecasting the day after each series' latest reading.

    Returns one row per series, computed the same way as the feature table. Check ``forecast_date``:
    stations that stopped reporting long ago are still included.
    """
    daily_df = build_daily_series(
        InputTables(spark, data_dir).weather, n_latest=HistorySettings().reach
    )
    features_df = features.build_next_day_features(daily_df).withColumns(
        calendar_parts("forecast_date")
    )
    return features_df.select(
        *SERIES_KEY, "forecast_date", "season", *CALENDAR_FEATURES, *HISTORY_FEATURES
    )


def point_in_time_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yesterday's minimum as of noon with its final value to detect look-ahead bias.

    A model trained on corrected values sees better inputs than it will get in production. Returns
    one row per series and reported day; ``hindsight`` flags rows where the two values differ.
    """
    return known_and_final_minima(InputTables(spark, data_dir).feed)


def city_season_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expanding mean minimum per city and season over strictly earlier days.

    All stations in a city are pooled. Returns one row per city, season and day; ``prior_mean`` is
    safe to use as an interaction feature, but ``day_mean`` leaks the target.
    """
    return features.compute_expanding_mean(
        InputTables(spark, data_dir).weather, ["city_name", "season"]
    )
