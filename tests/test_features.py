"""Tests for lag, trend and rolling features, using series that are easy to verify by hand."""

from datetime import date, datetime
from statistics import fmean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daypanel.columns import (
    FEATURE_TABLE_COLUMNS,
    HISTORY_FEATURES,
    LONG_MEAN,
    PREVIOUS_MIN,
    SHORT_MEAN,
    TREND_FEATURE,
)
from daypanel.operators import daily, features
from daypanel.operators.geography import build_geography_lookup
from daypanel.operators.quality import drop_missing_target
from daypanel.settings import HistorySettings
from tests.support import (
    assert_same_rows,
    collect_column,
    create_df,
    make_series,
    collect_tuples,
)


@pytest.fixture
def entries(spark):
    cities_df = create_df(spark, [("001", "Town", "AAA", 1.0, 2.0)], "cities")
    return build_geography_lookup(
        cities_df, create_df(spark, [("AAA", "Town", "North", "Alpha")], "countries")
    )


def build_history_features(spark, rows, **overrides):
    return features.add_reading_history_features(
        create_df(spark, rows), HistorySettings(**overrides)
    )


def test_extracts_date_parts(spark):
    rows = make_series([5.0], start=datetime(2020, 3, 15)) + make_series(
        [0.0], start=datetime(2020, 12, 31)
    )
    date_parts_df = build_history_features(spark, rows).select("year", "month", "day")
    assert collect_tuples(date_parts_df) == [(2020, 3, 15), (2020, 12, 31)]


def test_lags_and_trend_use_preceding_rows(spark):
    features_df = build_history_features(
        spark, make_series([10.0, 12.0, 8.0, 15.0, 11.0])
    )
    assert collect_column(features_df, PREVIOUS_MIN) == [None, 10, 12, 8, 15]
    assert collect_column(features_df, "prev_day_avg_temp") == [None, 12, 14, 10, 17]
    assert collect_column(features_df, "prev_day_max_temp") == [None, 15, 17, 13, 20]
    assert collect_column(features_df, TREND_FEATURE) == [None, None, 2, -4, 7]


@pytest.mark.parametrize(
    ("min_periods", "expected"),
    [
        (1, [None, 1, 1.5, 2, 3, 4]),
        (2, [None, None, 1.5, 2, 3, 4]),
        (30, [None] * 3 + [2, 3, 4]),
    ],
)
def test_rolling_mean_excludes_current_row(spark, min_periods, expected):
    rows = make_series([1.0, 2.0, 3.0, 4.0, 5.0, 6.0])
    features_df = build_history_features(
        spark, rows, rolling_window_7d=3, min_periods=min_periods
    )
    assert collect_column(features_df, SHORT_MEAN) == expected


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    minima=st.lists(st.none() | st.floats(-60, 60), min_size=45, max_size=70),
    widths=st.tuples(st.integers(1, 12), st.integers(1, 40)),
)
def test_rolling_means_match_mean_of_non_null_values_for_any_window_size(
    spark, minima, widths
):
    short_width, long_width = widths
    features_df = build_history_features(
        spark,
        make_series(minima),
        rolling_window_7d=short_width,
        rolling_window_30d=long_width,
    )
    for index, row in enumerate(features_df.orderBy("date").collect()):
        for column, width in ((SHORT_MEAN, short_width), (LONG_MEAN, long_width)):
            non_null_values = [
                value
                for value in minima[max(0, index - width) : index]
                if value is not None
            ]
            assert row[column] == (
                pytest.approx(fmean(non_null_values), abs=1e-12)
                if non_null_values
                else None
            )


def test_rolling_mean_keeps_precision_over_ten_year_window(spark):
    features_df = build_history_features(
        spark, make_series(map(float, range(4000))), rolling_window_30d=3653
    )
    assert collect_column(features_df, LONG_MEAN)[-1] == fmean(range(3999 - 3653, 3999))


def test_outlier_outside_window_does_not_affect_rolling_mean(spark):
    features_df = build_history_features(spark, make_series([1e18] + [0.1] * 40))
    assert collect_column(features_df, LONG_MEAN)[31:] == pytest.approx(
        [0.1] * 10, abs=1e-15
    )


def test_lags_do_not_leak_across_series(spark):
    features_df = build_history_features(
        spark, make_series([1.0, 2.0], "001") + make_series([7.0, 8.0], "002")
    )
    lags_df = features_df.select("min_temp_c", PREVIOUS_MIN)
    assert collect_tuples(lags_df) == [(1, None), (2, 1), (7, None), (8, 7)]


def test_row_lag_skips_missing_day_but_calendar_lag_is_null(spark):
    cleaned_df = drop_missing_target(
        create_df(spark, make_series([1.0, None, 3.0, 4.0]))
    )
    calendar_df = features.build_calendar_history(daily.daily_minima(cleaned_df))
    assert collect_column(
        features.add_reading_history_features(cleaned_df), PREVIOUS_MIN
    ) == [None, 1, 3]
    assert collect_column(calendar_df, PREVIOUS_MIN) == [None, None, 3]


def test_history_features_stay_below_target_in_increasing_series(spark, entries):
    increasing_df = create_df(spark, make_series([10 + day / 2 for day in range(49)]))
    features_df = features.build_daily_features(increasing_df, entries)
    rows = collect_tuples(
        features_df.select("date", "min_temp_c", PREVIOUS_MIN, SHORT_MEAN, LONG_MEAN)
    )
    assert features_df.columns == ["station_id", *FEATURE_TABLE_COLUMNS]
    assert len(rows) == 47
    assert rows[0] == (date(2020, 1, 3), 11, 10.5, 10.25, 10.25)
    assert rows[-1] == (date(2020, 2, 18), 34, 33.5, 32, 26.25)
    assert all(max(history) < target for _, target, *history in rows)


def test_next_day_features_match_historical_features_for_same_date(spark):
    history_settings = HistorySettings(
        lag_days=2, rolling_window_7d=4, rolling_window_30d=9, trend_lag=5
    )
    rows = make_series([float(day * day % 17) for day in range(20)])
    recent_df = daily.build_daily_series(
        create_df(spark, rows[:-1]), n_latest=history_settings.reach
    )
    historical_df = features.add_daily_history_features(
        daily.build_daily_series(create_df(spark, rows)), history_settings
    )
    assert_same_rows(
        features.build_next_day_features(recent_df, history_settings).select(
            *HISTORY_FEATURES
        ),
        historical_df.filter("date = '2020-01-20'").select(*HISTORY_FEATURES),
    )
