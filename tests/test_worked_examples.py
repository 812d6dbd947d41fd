"""Job tests on small synthetic inputs with hand-computed results, independent of reference SQL."""

import json
import math
from datetime import date, datetime

import pytest

from daypanel.plans import (
    audits,
    baselines,
    features,
    profiles,
)
from tests.support import make_series, collect_tuples, write_tables


def day(offset):
    """Return the date `offset` days from 1 January 2010, the start of the test period."""
    return date.fromordinal(date(2010, 1, 1).toordinal() + offset)


def at(day_offset, hour=0):
    return datetime(*day(day_offset).timetuple()[:3], hour)


def make_reading(station_id, city_name, timestamp, min_temp, season="Winter"):
    return (
        station_id,
        city_name,
        timestamp,
        season,
        min_temp,
        *((None, None) if min_temp is None else (min_temp + 1, min_temp + 3)),
    )


ONE, TWO = ("1", "Capital"), ("2", "Port")

# Series 1 has daily minima 0, 2, 4, 1 on days -3 to 0, and 7 on day 3.
# Series 2, on another continent, has 10, 20, 30 on days 0 to 2.
WEATHER = [
    *(
        make_reading(*ONE, at(offset), min_temp)
        for offset, min_temp in {-3: 0, -2: 2, -1: 4, 0: 1, 3: 7}.items()
    ),
    make_reading(*ONE, at(-1, 12), 6, "winter"),
    make_reading(*ONE, at(1), None),
    make_reading(*ONE, None, 99),
    make_reading("1", None, at(2), 5),
    *(make_reading(*TWO, at(offset), 10 + 10 * offset) for offset in range(3)),
    make_reading("9", "Capital", at(0), 3),
]
CITIES = [
    (*ONE, "AAA", 0.0, 0.0),
    (*TWO, "BBB", 0.0, 0.5),
    (*TWO, "BBB", 0.0, 0.6),
    ("3", " harbour", "BBB", -999.0, 0.0),
    ("4", "Capital", "BBB", 50.0, 0.0),
    (None, "Harbour", "BBB", 0.0, 0.0),
    (None, "Harbour", "BBB", 0.0, 0.0),
]
COUNTRIES = [("AAA", "Capital", "North", "Alpha"), ("BBB", "Harbour", "South", "Beta")]

# Day 0 is corrected after its deadline, day 1 is backfilled, day 4 is new and day -3 is withdrawn.
FEED = [
    (1, at(1, 11), False, *make_reading(*ONE, at(0), -1)),
    (2, at(1, 12), False, *make_reading(*ONE, at(0), -2)),
    (2, at(1, 12), False, *make_reading(*ONE, at(0), -2)),
    (3, at(5), False, *make_reading(*ONE, at(4), 8)),
    (4, at(5), True, *make_reading(*ONE, at(-3), 50)),
    (5, at(5), False, *make_reading("1", None, at(4), None)),
    (6, at(5), False, *make_reading(*ONE, at(1), 3)),
]
LINES = [
    "station_id,city_name,iso3,latitude,longitude",
    "",
    "2,Port,BBB,1,1",
    "2,Port,BBB,2,2",
]
LINES += [
    '07,"A, B",,,',
    '8,"Open,AAA,1,1',
    ",X,AAA,1,1",
    "8,X,AAA,1e1,1",
    "8,X,AAA,91,1",
]

# Inverse distance weight of a station half a degree from a grid point on the equator.
FAR_IDW_WEIGHT = 55.597463**-2

ANGLES = [2 * math.pi * offset / 365.25 for offset in range(365)]
ANNUAL_HARMONIC = [1 + 3 * math.cos(angle) + 4 * math.sin(angle) for angle in ANGLES]
MONTHS = [datetime(2009 + offset // 12, 1 + offset % 12, 1) for offset in range(13)]

# The climatological normal is 2 for January and undefined for February.
TWO_WINTERS = make_series([1, 3], start=MONTHS[0]) + make_series([4, 5], start=at(0))
TWO_WINTERS += make_series([9, 9], start=at(40))

# Jobs that need their own input data: job -> (readings, filter condition, columns, expected rows).
JOB_SPECIFIC_EXAMPLES = {
    features.full_window_features: (
        make_series(range(32)),
        "true",
        "min_temp_c rolling_7d_min_temp rolling_30d_min_temp",
        [(30, 26, 14.5), (31, 27, 15.5)],
    ),
    profiles.annual_harmonics: (
        make_series(ANNUAL_HARMONIC, "year", datetime(2000, 1, 1))
        + make_series(ANNUAL_HARMONIC[1:], "short"),
        "true",
        "station_id mean_level cos_coef sin_coef amplitude",
        [("year", 1.0, 3.0, 4.0, 5.0)],
    ),
    profiles.seasonal_decomposition: (
        [
            make_reading(*ONE, *month)
            for month in zip(MONTHS, [24, *[0] * 5, 12, *[0] * 6])
        ],
        "trend IS NOT NULL OR seasonal IS NOT NULL",
        "month_start trend seasonal remainder",
        [(date(2009, 7, 1), 2.0, 10.0, 0.0)],
    ),
    profiles.feature_correlations: (
        make_series([0, 1, 0, 1, 0, 50], start=at(-5)),
        "feature_a = 'min_temp_c' AND feature_b IN ('prev_day_min_temp', 'year')",
        "feature_b n_rows correlation",
        [("prev_day_min_temp", 3, -1.0), ("year", 3, None)],
    ),
    audits.stuck_sensor_runs: (
        make_series([5, 5, 5, None, 5, 5, 5, 5, 1, *[5] * 6], start=at(0)),
        "true",
        "first_day last_day n_days min_temp_c",
        [(day(0), day(7), 7, 5)],
    ),
    audits.climate_outliers: (
        make_series([*[10] * 20, -99.9, 16, 30, 50])
        + make_series([*[10] * 18, 50], "short"),
        "true",
        "min_temp_c usual_min_temp cause",
        [(-99.9, 10, "impossible"), (30, 10, "unexplained"), (50, 10, "fahrenheit")],
    ),
    baselines.climatology_baseline: (
        TWO_WINTERS,
        "true",
        "n_days climatology_mae bias persistence_mae",
        [(2, 2.5, -2.5, 1)],
    ),
    baselines.lead_time_errors: (
        TWO_WINTERS,
        "true",
        "lead_days n_days persistence_mae climatology_mae skill",
        [(1, 1, 1, 3, 2 / 3)],
    ),
    baselines.frost_warning_skill: (
        make_series([-1, -1, -1, -1, 0, -2, 3, 3], start=at(-3)),
        "model = 'Persistence_min'",
        "n_days n_hits n_misses n_false_alarms threat_score",
        [(5, 1, 1, 2, 0.25)],
    ),
}


def assert_filtered_rows_equal(df, condition, columns, expected):
    actual = collect_tuples(df.filter(condition).select(*columns.split()))
    assert actual == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]


@pytest.mark.parametrize("job", JOB_SPECIFIC_EXAMPLES)
@pytest.mark.side_by_side
def test_job_matches_hand_computed_results_on_longer_series(spark, tmp_path, job):
    weather, *assertion_args = JOB_SPECIFIC_EXAMPLES[job]
    cities = [(*key, "AAA", 0.0, 0.0) for key in {row[:2] for row in weather}]
    data_dir = write_tables(
        tmp_path / job.__name__,
        daily_weather=weather,
        cities=cities,
        countries=COUNTRIES,
    )
    assert_filtered_rows_equal(job(spark, data_dir), *assertion_args)


def test_regression_and_autocorrelation_require_thirty_days_and_nonzero_variance(
    spark, tmp_path
):
    start = datetime(2009, 3, 1)
    minima = {"long": range(32), "short": range(30), "stuck": [5] * 40}
    data_dir = write_tables(
        tmp_path,
        daily_weather=[
            row
            for name, temps in minima.items()
            for row in make_series(temps, name, start)
        ],
        cities=[(name, "Town", "AAA", 0.0, 0.0) for name in minima],
        countries=COUNTRIES,
    )
    regression_df = baselines.per_station_regression(spark, data_dir).drop("city_name")
    assert collect_tuples(regression_df) == [
        pytest.approx(("long", 30, 0, -1, 1, None, None))
    ]
    correlations_df = profiles.lag_autocorrelation(spark, data_dir).filter(
        "lag_days = 1"
    )
    assert collect_tuples(
        correlations_df.select("station_id", "n_pairs", "correlation")
    ) == [
        pytest.approx(("long", 31, 1)),
        ("stuck", 39, None),
    ]
