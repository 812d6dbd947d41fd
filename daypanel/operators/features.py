"""Lag, rolling and trend features computed only from earlier rows of each series, to avoid leakage."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    date_add,
    desc,
    explode,
    expr,
    lead,
    lit,
    posexplode,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from daypanel.columns import (
    CALENDAR_FEATURES,
    FEATURE_TABLE_COLUMNS,
    FULL_WINDOW_FLAGS,
    LAG_FEATURES,
    LOCATION_FEATURES,
    PREVIOUS_MIN,
    READING_KEY,
    ROLLING_FEATURES,
    SERIES_KEY,
    TARGET,
    TEMPERATURE_COLUMNS,
    TREND_FEATURE,
)
from daypanel.functions.dates import calendar_parts
from daypanel.functions.nulls import all_not_null
from daypanel.operators.daily import build_daily_series, filter_valid_readings
from daypanel.operators.geography import deduplicate_geography
from daypanel.operators.ordered import apply_trailing_window
from daypanel.settings import HistorySettings

# Break timestamp ties on the value columns so that results do not depend on input order.
_ROW_ORDER = ("date", *TEMPERATURE_COLUMNS, "season", *LOCATION_FEATURES)


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by date. Assumes at most one row per series and day."""
    return Window.partitionBy(*SERIES_KEY).orderBy("date")


def _aggregate_over_date_range(aggregate: str, farthest: int, nearest: int) -> Column:
    """Apply ``aggregate`` per series over the ``farthest`` to ``nearest`` preceding calendar days.

    A range frame over dates can only be expressed in SQL. Ordering by day number instead would
    make Spark re-sort rows that are already sorted, holding them in memory twice.
    """
    frame = f"RANGE BETWEEN {farthest} PRECEDING AND {nearest} PRECEDING"
    return expr(
        f"{aggregate} OVER (PARTITION BY {', '.join(SERIES_KEY)} ORDER BY date {frame})"
    )


def _lag_source_columns(available_columns: Sequence[str]) -> dict[str, str]:
    return {
        name: source
        for name, source in zip(LAG_FEATURES, TEMPERATURE_COLUMNS)
        if source in available_columns
    }


def _add_history_features(
    rows: DataFrame, window: WindowSpec, settings: HistorySettings
) -> DataFrame:
    """Add a lag for each available temperature column, plus rolling means and trend of the minimum.

    Spark recomputes a sliding frame for every row, so each rolling sum is built from lagged partial
    sums over short chunks. Unlike subtracting cumulative sums, this does not lose precision.
    """
    chunk_size = round(math.sqrt(sum(settings.widths)))
    temp_columns = {
        "_piece": F.sum(TARGET).over(window.rowsBetween(1 - chunk_size, 0)),
        "_n_before": F.count(TARGET).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    }

    def rolling_mean(width: int) -> Column:
        chunked_width = width - width % chunk_size
        partial_sums = [
            F.lag("_piece", 1 + offset).over(window)
            for offset in range(0, chunked_width, chunk_size)
        ]
        if chunked_width < width:
            partial_sums.append(
                F.sum(TARGET).over(window.rowsBetween(-width, -chunked_width - 1))
            )
        n_values = col("_n_before") - F.lag("_n_before", width, 0).over(window)
        mean = try_divide(sum(map(zeroifnull, partial_sums)), n_values)
        min_periods = min(settings.min_periods, width)
        return mean if min_periods == 1 else when(n_values >= min_periods, mean)

    features = {
        name: F.lag(source, settings.lag_days).over(window)
        for name, source in _lag_source_columns(rows.columns).items()
    }
    features |= {
        name: rolling_mean(width)
        for name, width in zip(ROLLING_FEATURES, settings.widths)
    }
    features[TREND_FEATURE] = features[PREVIOUS_MIN] - F.lag(
        TARGET, settings.trend_lag
    ).over(window)
    full_window_flags = {
        name: col("_n_before") >= width
        for name, width in zip(FULL_WINDOW_FLAGS, settings.widths)
    }
    return (
        rows.withColumns(temp_columns)
        .withColumns(features | full_window_flags)
        .drop(*temp_columns)
    )


def add_reading_history_features(
    readings: DataFrame, settings: HistorySettings = HistorySettings()
) -> DataFrame:
    """Add calendar and history features to each reading, using row offsets rather than date offsets.

    ``full_7`` and ``full_30`` flag whether the short and long windows are full. Clean the input
    first: a reading with a null minimum still counts as a window row. Series may be of any length.
    """
    add_features = partial(_add_history_features, settings=settings)
    order_by = [name for name in _ROW_ORDER if name in readings.columns]
    features_df = apply_trailing_window(
        readings, SERIES_KEY, order_by, settings.reach, add_features
    )
    return features_df.withColumns(calendar_parts())


def add_daily_history_features(
    daily_df: DataFrame, settings: HistorySettings = HistorySettings()
) -> DataFrame:
    """Add history features to a table with one row per series and day, ignoring date gaps."""
    return _add_history_features(daily_df, series_window(), settings).drop(
        *FULL_WINDOW_FLAGS
    )


def _select_complete_rows(
    rows: DataFrame, settings: HistorySettings, keep: Sequence[str]
) -> DataFrame:
    # These are non-null whenever date and trend are. Skipping their null check lets Spark prune them if unused.
    implied_non_null = CALENDAR_FEATURES + (
        ROLLING_FEATURES if settings.min_periods == 1 else ()
    )
    is_complete = all_not_null(
        *(name for name in FEATURE_TABLE_COLUMNS if name not in implied_non_null)
    )
    return rows.filter(is_complete).selectExpr(*keep, *FEATURE_TABLE_COLUMNS)


def build_reading_features(
    enriched_df: DataFrame,
    settings: HistorySettings = HistorySettings(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the feature table, plus the ``keep`` columns, from cleaned and enriched readings.

    Incomplete rows are dropped after windowing, so they still contribute to later rows' features.
    """
    projected_df = enriched_df.select(*dict.fromkeys((*SERIES_KEY, *_ROW_ORDER, *keep)))
    return _select_complete_rows(
        add_reading_history_features(projected_df, settings), settings, keep
    )


def build_daily_features(
    readings: DataFrame,
    geo_lookup: DataFrame,
    settings: HistorySettings = HistorySettings(),
) -> DataFrame:
    """Build the feature table with one row per series and day, for the series in ``geo_lookup``.

    Days are deduplicated first so that a second reading of the same day cannot leak into a feature.
    """
    daily_df = add_daily_history_features(build_daily_series(readings), settings)
    enriched_df = daily_df.join(
        deduplicate_geography(geo_lookup), list(SERIES_KEY)
    ).withColumns(calendar_parts())
    return _select_complete_rows(enriched_df, settings, keep=["station_id"])


def build_calendar_history(
    daily_minima: DataFrame, settings: HistorySettings = HistorySettings()
) -> DataFrame:
    """Compute history features over calendar-day ranges, so date gaps yield nulls or lower counts."""
    range_sum = partial(_aggregate_over_date_range, f"sum({TARGET})")
    count_columns = ("n_days_7", "n_days_30")
    window_aggs = {
        name: range_sum(days_ago, days_ago)
        for name, days_ago in (
            (PREVIOUS_MIN, settings.lag_days),
            ("earlier", settings.trend_lag),
        )
    }
    for mean, count, width in zip(ROLLING_FEATURES, count_columns, settings.widths):
        window_aggs |= {
            f"{mean}_sum": range_sum(width, 1),
            count: _aggregate_over_date_range("count(*)", width, 1),
        }
    return daily_minima.withColumns(window_aggs).select(
        *READING_KEY,
        TARGET,
        PREVIOUS_MIN,
        *(
            try_divide(f"{mean}_sum", count).alias(mean)
            for mean, count in zip(ROLLING_FEATURES, count_columns)
        ),
        (col(PREVIOUS_MIN) - col("earlier")).alias(TREND_FEATURE),
        *(col(count).cast("int") for count in count_columns),
    )


def build_lag_pairs(daily_minima: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Return one row per series, day and ``lag_days`` for which the lagged minimum ``earlier`` exists."""
    lagged_values = [
        _aggregate_over_date_range(f"min({TARGET})", lag, lag) for lag in lags
    ]
    lag_days = lit(list(lags))[col("slot")].alias("lag_days")
    return (
        daily_minima.withColumn("partners", array(lagged_values))
        .select("*", posexplode("partners").alias("slot", "earlier"))
        .filter(all_not_null("earlier"))
        .select(*daily_minima.columns, lag_days, "earlier")
    )


def append_next_day(daily_df: DataFrame) -> DataFrame:
    """Append a row for the day after each series ends, flagged ``is_next_day``, with null temperatures.

    Trailing windows then compute features for that day just as they do for any other.
    """
    is_last = lead("date").over(series_window()).isNull()
    flags = when(col("is_next_day"), lit([False, True])).otherwise(lit([False]))
    extended_df = daily_df.withColumn("is_next_day", is_last).withColumn(
        "is_next_day", explode(flags)
    )
    is_next_day = col("is_next_day")
    masked_columns = {
        name: when(~is_next_day, col(name))
        for name in TEMPERATURE_COLUMNS
        if name in daily_df.columns
    }
    return extended_df.withColumns(
        {"date": date_add("date", is_next_day.cast("int")), **masked_columns}
    )


def get_latest_days(
    daily_df: DataFrame, n_days: int, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return the latest ``n_days`` rows of each series, ranked in ``age`` from 1 for the most recent."""
    recency_rank = row_number().over(Window.partitionBy(*keys).orderBy(desc("date")))
    return daily_df.withColumn("age", recency_rank).filter(col("age") <= n_days)


def build_next_day_features(
    daily_df: DataFrame,
    settings: HistorySettings = HistorySettings(),
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Compute history features for the day after each series' latest row.

    If ``daily_df`` has a season column, the latest row's value is carried forward.
    """

    def value_at_lag(column: str, lag: int) -> Column:
        return F.max(when(col("age") == lag, col(column)))

    season_aggs = (
        [value_at_lag("season", 1).alias("season")]
        if "season" in daily_df.columns
        else []
    )
    recent_by_series = get_latest_days(daily_df, settings.reach, keys).groupBy(*keys)
    return recent_by_series.agg(
        date_add(F.max("date"), 1).alias("forecast_date"),
        *season_aggs,
        *(
            value_at_lag(source, settings.lag_days).alias(name)
            for name, source in _lag_source_columns(daily_df.columns).items()
        ),
        *(
            avg(when(col("age") <= width, col(TARGET))).alias(name)
            for name, width in zip(ROLLING_FEATURES, settings.widths)
        ),
        (
            value_at_lag(TARGET, settings.lag_days)
            - value_at_lag(TARGET, settings.trend_lag)
        ).alias(TREND_FEATURE),
    )


def compute_expanding_mean(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean minimum per key and day, and the expanding mean over all rows of prior days."""
    daily = filter_valid_readings(readings, keys).groupBy(*keys, "date")
    daily = daily.agg(F.count("*").alias("n_rows"), F.sum(TARGET).alias("day_sum"))
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_prior = F.sum("n_rows").over(prior_window)
    return daily.select(
        *keys,
        "date",
        "n_rows",
        (col("day_sum") / col("n_rows")).alias("day_mean"),
        coalesce(n_prior, lit(0)).alias("n_prior"),
        (F.sum("day_sum").over(prior_window) / n_prior).alias("prior_mean"),
    )
