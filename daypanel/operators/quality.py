"""Clean readings and report on the rows that cleaning and joins drop or duplicate.

The reports are computed from per-series counts, which avoids shuffling the raw readings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from daypanel.columns import (
    GEOGRAPHY_COLUMNS,
    READING_COLUMNS,
    SERIES_KEY,
    TARGET,
    TEMPERATURE_COLUMNS,
    TEST,
    TRAIN,
)
from daypanel.functions.dates import SPLIT_YEAR, is_train
from daypanel.functions.nulls import all_not_null, count_nulls, total
from daypanel.operators import cohort
from daypanel.operators.features import build_reading_features
from daypanel.operators.geography import build_geography_lookup
from daypanel.settings import HistorySettings

SEASONS = ("Winter", "Spring", "Summer", "Autumn")

# Valid range in degrees Celsius, just beyond the lowest and highest air temperatures on record.
COLDEST, HOTTEST = -90, 60


def drop_missing_target(df: DataFrame, target: str = TARGET) -> DataFrame:
    """Drop rows with a null target, which cannot be used for training or evaluation."""
    return df.filter(all_not_null(target))


def add_rejection_reasons(readings: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of failed validation rules that is empty for valid rows."""
    min_temp, avg_temp, max_temp = map(col, TEMPERATURE_COLUMNS)
    rejection_rules = {
        "no_city": isnull("city_name"),
        "no_date": isnull("date"),
        "no_target": min_temp.isNull(),
        "out_of_range": (least(*TEMPERATURE_COLUMNS) < COLDEST)
        | (greatest(*TEMPERATURE_COLUMNS) > HOTTEST),
        "disordered": (min_temp > avg_temp)
        | (min_temp > max_temp)
        | (avg_temp > max_temp),
        "bad_season": isnull("season") | ~col("season").isin(*SEASONS),
    }
    reasons = (when(condition, reason) for reason, condition in rejection_rules.items())
    return readings.withColumn("reasons", concat_ws(",", *reasons))


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the row count of each table, using a single query."""
    counts = (table.agg(lit(name), count("*")) for name, table in tables.items())
    return dict(map(tuple, reduce(DataFrame.union, counts).collect()))


def count_nulls_per_column(df: DataFrame) -> DataFrame:
    """Return one row per column with ``n_rows`` and ``n_null``, computed in a single pass."""
    counts_df = df.agg(count("*").alias("_n_rows"), *map(count_nulls, df.columns))
    unpivoted_df = counts_df.unpivot("_n_rows", df.columns, "column_name", "n_null")
    return unpivoted_df.select("column_name", col("_n_rows").alias("n_rows"), "n_null")


def _count_entries_per_series(
    lookup: DataFrame, output_col: str, *extra_aggs: Column
) -> DataFrame:
    return lookup.groupBy(*SERIES_KEY).agg(count("*").alias(output_col), *extra_aggs)


def _null_counts_struct(columns: Sequence[str]) -> Column:
    return struct(*map(count_nulls, columns))


def count_nulls_by_stage(readings: DataFrame, geo_lookup: DataFrame) -> DataFrame:
    """Count nulls per column in the raw readings, after the geography join, and after cleaning.

    Within a series, the join is the Cartesian product of its readings and lookup rows, so null
    counts are derived by multiplication without running the row-level join.
    """
    reading_counts_df = readings.groupBy(
        *SERIES_KEY, all_not_null(TARGET).alias("has_target")
    ).agg(
        count("*").alias("n_readings"),
        _null_counts_struct(READING_COLUMNS).alias("reading_nulls"),
    )
    lookup_counts_df = _count_entries_per_series(
        geo_lookup,
        "n_entries",
        _null_counts_struct(GEOGRAPHY_COLUMNS).alias("entry_nulls"),
    )
    counts_df = reading_counts_df.join(lookup_counts_df, list(SERIES_KEY), "left")

    def build_stage_exprs(
        stage: str, fanout: str, predicate: str, geo_columns: Sequence[str]
    ) -> list[str]:
        null_counts = {
            name: f"reading_nulls.{name} * {fanout}" for name in READING_COLUMNS
        }
        null_counts |= {
            name: f"n_readings * entry_nulls.{name}" for name in geo_columns
        }
        return [
            f"struct('{stage}' AS stage, '{name}' AS column_name,"
            f" zeroifnull(sum(n_readings * {fanout}) FILTER (WHERE {predicate})) AS n_rows,"
            f" zeroifnull(sum({n_null}) FILTER (WHERE {predicate})) AS n_null)"
            for name, n_null in null_counts.items()
        ]

    report_exprs = (
        *build_stage_exprs("raw", "1", "true", ()),
        *build_stage_exprs("enriched", "n_entries", "true", GEOGRAPHY_COLUMNS),
        *build_stage_exprs(
            "after_cleaning", "n_entries", "has_target", GEOGRAPHY_COLUMNS
        ),
    )
    report_df = counts_df.agg(
        expr(f"array({', '.join(report_exprs)}) AS lines")
    ).select(inline("lines"))
    return report_df.withColumn("null_share", try_divide("n_null", "n_rows"))


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return duplicate keys with their row count and number of distinct ``value_columns`` combinations.

    Rows with a null in any key column are ignored.
    """
    versions_df = df.filter(all_not_null(*keys)).groupBy(*keys, *value_columns).count()
    return (
        versions_df.groupBy(*keys)
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_versions"))
        .filter(col("n_rows") > 1)
    )


def classify_join_outcomes(
    readings: DataFrame, cities: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return each series' row count before and after the geography join, with its match status."""
    known_ids_df = cities.select("station_id", lit(True).alias("known_id")).distinct()
    counts_df = (
        cohort.count_records_per_series(readings)
        .join(_count_entries_per_series(cities, "n_cities"), list(SERIES_KEY), "left")
        .join(
            _count_entries_per_series(
                build_geography_lookup(cities, countries), "n_entries"
            ),
            list(SERIES_KEY),
            "left",
        )
        .join(known_ids_df, "station_id", "left")
    )
    status = (
        when(isnull("known_id"), "unknown_station")
        .when(isnull("n_cities"), "unknown_name")
        .when(isnull("n_entries"), "no_country")
        .when(col("n_entries") > 1, "multiplied")
        .otherwise("ok")
    )
    n_joined = col("n_rows") * zeroifnull("n_entries")
    return counts_df.select(
        *SERIES_KEY, "n_rows", n_joined.alias("n_joined"), status.alias("status")
    )


def build_cohort_funnel(
    readings: DataFrame,
    cities: DataFrame,
    countries: DataFrame,
    cohort_size: int = 10,
    settings: HistorySettings = HistorySettings(),
    split_year: int = SPLIT_YEAR,
) -> DataFrame:
    """Count the rows and series left after each step, from raw readings to the cohort's train/test split."""
    geo_lookup = build_geography_lookup(cities, countries)
    capitals_df = cohort.capital_series(geo_lookup)
    cohort_members = cohort.select_cohort(readings, capitals_df, cohort_size)
    cleaned_df = drop_missing_target(
        cohort.get_cohort_readings(readings, geo_lookup, cohort_members)
    )
    in_train = is_train(split_year)
    features_by_series = build_reading_features(
        cleaned_df, settings, keep=["station_id"]
    ).groupBy(*SERIES_KEY)

    counts_df = cohort.count_records_per_series(readings)
    for series_stats_df in (
        capitals_df.withColumn("is_capital", lit(1)),
        _count_entries_per_series(cities, "n_cities"),
        _count_entries_per_series(geo_lookup, "n_entries"),
        features_by_series.agg(
            count_if(in_train).alias(TRAIN), count_if(~in_train).alias(TEST)
        ),
    ):
        counts_df = counts_df.join(series_stats_df, list(SERIES_KEY), "left")

    counts_df = counts_df.withColumn(
        "in_cohort", cohort.in_cohort(cohort_members).cast("int")
    )
    n_in_cohort = col("n_rows") * col("in_cohort")
    n_with_target = col("n_with_target") * col("in_cohort") * col("n_entries")
    warm_up_rows = max(
        settings.lag_days,
        settings.trend_lag,
        min(settings.min_periods, max(settings.widths)),
    )
    step_counts = {
        "loaded": col("n_rows"),
        "capitals": col("n_rows") * col("is_capital"),
        "cohort": n_in_cohort,
        "with_city": n_in_cohort * col("n_cities"),
        "with_country": n_in_cohort * col("n_entries"),
        "with_target": n_with_target,
        "with_history": greatest(n_with_target - warm_up_rows, lit(0)),
        "complete": col(TRAIN) + col(TEST),
        TRAIN: col(TRAIN),
        TEST: col(TEST),
    }
    step_structs = [
        struct(
            lit(step_no).alias("step_no"),
            lit(step).alias("step"),
            total(n_rows).alias("n_rows"),
            count_if(n_rows > 0).alias("n_series"),
        )
        for step_no, (step, n_rows) in enumerate(step_counts.items(), start=1)
    ]
    return counts_df.agg(array(step_structs).alias("lines")).select(inline("lines"))
