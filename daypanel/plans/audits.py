"""Data quality audits for the raw tables, cohort selection and time series continuity."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from daypanel.columns import SERIES_KEY
from daypanel.concurrency import run_concurrently
from daypanel.functions.dates import SPLIT_YEAR
from daypanel.operators import anomalies, cohort, continuity, quality, split
from daypanel.operators.daily import series_minima
from daypanel.operators.features import build_daily_features
from daypanel.operators.geography import build_geography_lookup
from daypanel.sources.schemas import build_schema_report
from daypanel.sources.storage import new_scratch_path, save_table
from daypanel.sources.tables import InputTables

log = logging.getLogger(__name__)


def raw_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weather table and both lookup tables with their expected schemas.

    Run this on new data before any expensive job. Returns one row per required or present column,
    with status 'ok', 'missing', 'mistyped' or 'extra'. Schema mismatches do not raise.
    """
    tables = InputTables(spark, data_dir)
    return build_schema_report(
        {n: tables.unchecked(n) for n in ("daily_weather", "cities", "countries")}
    )


def reading_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate readings, write the ``clean`` and ``quarantine`` tables, and return the latter.

    Each reading is written to exactly one table. ``reasons`` lists every failed rule: a missing
    name, date or target, out-of-range or inconsistently ordered temperatures, or an unknown season.
    """
    output = output or new_scratch_path(spark, "validation")
    validated_df = quality.add_rejection_reasons(InputTables(spark, data_dir).weather)
    is_valid = col("reasons") == ""
    _, quarantined_df = run_concurrently(
        spark,
        lambda: save_table(
            validated_df.filter(is_valid).drop("reasons"), f"{output}/clean"
        ),
        lambda: save_table(validated_df.filter(~is_valid), f"{output}/quarantine"),
    )
    return quarantined_df


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per weather column after loading, after the geography join and after cleaning.

    Rows with a null in any model input are dropped downstream, so this shows where training rows
    will be lost. Returns one row per stage and column, even for empty tables.
    """
    tables = InputTables(spark, data_dir)
    return quality.count_nulls_by_stage(
        tables.weather, build_geography_lookup(tables.cities, tables.countries)
    )


def row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track row counts from the raw weather table to the cohort's train and test splits.

    Returns ten rows, one per step of the ingest and features stages, with the remaining row and
    series counts. An increase indicates duplicate keys in a lookup table.
    """
    tables = InputTables(spark, data_dir)
    return quality.build_cohort_funnel(tables.weather, tables.cities, tables.countries)


def register_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the lookup tables, which cause fan-out in the geography join.

    ``n_versions`` is 1 when the duplicates agree on the joined attributes and greater when they
    conflict. The result is empty if all keys are unique.
    """
    tables = InputTables(spark, data_dir)
    city_duplicates_df = quality.find_duplicate_keys(
        tables.cities, SERIES_KEY, ["latitude", "longitude", "iso3"]
    )
    country_duplicates_df = quality.find_duplicate_keys(
        tables.countries, ["iso3"], ["region", "continent"]
    )
    count_cols = ("n_rows", "n_versions")
    return (
        city_duplicates_df.select(lit("cities"), *SERIES_KEY, *count_cols)
        .union(
            country_duplicates_df.select(lit("countries"), "iso3", lit(""), *count_cols)
        )
        .toDF("table_name", "code", "city_name", *count_cols)
    )


def join_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the geography join keeps, drops or duplicates each series, and why.

    Returns one row per series in the weather table, with row counts before and after the join.
    ``status`` identifies the lookup table that needs fixing.
    """
    tables = InputTables(spark, data_dir)
    return quality.classify_join_outcomes(
        tables.weather, tables.cities, tables.countries
    )


def capital_record_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all capital series by record count to help choose the cohort size.

    Records are counted before cleaning, as in cohort selection; ``n_with_target`` is the number of
    usable records. Capitals with no readings rank last.
    """
    tables = InputTables(spark, data_dir)
    capitals_df = cohort.capital_series(
        build_geography_lookup(tables.cities, tables.countries)
    )
    return cohort.rank_by_record_count(tables.weather, capitals_df)


def top_stations_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top ten series by record count, for a cohort not limited to capitals.

    ``share`` is the series' fraction of all readings mapped to its country. Ties are broken by
    ascending key.
    """
    tables = InputTables(spark, data_dir)
    return cohort.top_series_per_country(
        tables.weather, build_geography_lookup(tables.cities, tables.countries)
    )


def capitals_without_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find capitals with no matching station, along with any near matches by name.

    Names must match exactly, so extra whitespace or a different Unicode form silently excludes a
    capital from every cohort. ``near_station_id`` is a station that would match once normalized.
    """
    tables = InputTables(spark, data_dir)
    return cohort.find_unmatched_capitals(tables.cities, tables.countries)


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the length and completeness of each series across the train and test splits.

    Returns one row per series with at least one usable day. ``coverage`` is the fraction of days in
    its date range that have a minimum, and ``longest_run`` is its longest run of consecutive days.
    """
    return continuity.coverage(series_minima(InputTables(spark, data_dir).weather))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each series, where the previous row is not the previous day.

    Returns one row per gap, with its first and last missing day and the minima before and after it.
    A large jump between those values propagates directly into the lag features.
    """
    return continuity.gaps(series_minima(InputTables(spark, data_dir).weather))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of a week or more with an unchanged minimum, which suggest a stuck sensor.

    Returns one row per run, with its first day, last day and value. Persistence has zero error on
    these days, so they make every baseline look more accurate than it is.
    """
    return anomalies.find_stuck_sensor_runs(
        series_minima(InputTables(spark, data_dir).weather)
    )


def climate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minima that are outliers for their series and month, such as Fahrenheit values.

    These values pass range checks, but even a few can skew a model trained on squared error.
    Returns one row per outlier day, with the monthly median and the likely cause.
    """
    minima_df = series_minima(InputTables(spark, data_dir).weather, by_month=True)
    return anomalies.find_climate_outliers(minima_df)


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often a row-based lag would come from the same day or be more than a day old.

    Returns one row per series. A high ``n_same_day`` means the cohort's features leak the target
    day and its scores are optimistic; the network feature table has no such rows.
    """
    return continuity.lag_ages(series_minima(InputTables(spark, data_dir).weather))


def causality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the daily features for look-ahead leakage on the full dataset by perturbing later data.

    Features are built twice, once with all temperatures from 2010 onward raised by 100 degrees.
    ``n_changed`` counts the rows that differ per feature and period, and must be 0 before 2010.
    """
    tables = InputTables(spark, data_dir)
    geography_df = build_geography_lookup(tables.cities, tables.countries)
    return continuity.look_ahead_check(
        tables.weather, lambda df: build_daily_features(df, geography_df)
    )


def temporal_split(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split_year: int = SPLIT_YEAR,
) -> DataFrame:
    """Write the cleaned readings to ``train`` and ``test`` tables and return a split summary.

    The summary has three rows: 'train', 'test' and 'undated' (readings in neither split).
    Raises if the splits overlap, and logs a warning if either is empty.
    """
    output = output or new_scratch_path(spark, "split")
    cleaned_df = quality.drop_missing_target(InputTables(spark, data_dir).weather)
    train_df, test_df = split.split_by_year(cleaned_df, split_year)
    *_, report_df = run_concurrently(
        spark,
        lambda: save_table(train_df, f"{output}/train"),
        lambda: save_table(test_df, f"{output}/test"),
        lambda: save_table(
            split.build_split_report(cleaned_df, split_year), f"{output}/report"
        ),
    )
    for split_name in split.find_empty_splits(report_df.collect()):
        log.warning(
            "the %s side of the split at %d has no rows", split_name, split_year
        )
    return report_df
