"""Tests for train/test splits, cross-validation folds and sampling."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import desc

from daypanel.errors import SplitError
from daypanel.operators import split
from daypanel.operators.daily import daily_minima
from daypanel.sources.storage import create_small_df
from tests.support import assert_same_rows, collect_column, create_df, make_series

LAST_MOMENT = datetime(2009, 12, 31, 23, 59, 59, 999999)
NEW_YEAR = datetime(2010, 1, 1)


def create_dates_df(spark, *dates):
    return create_small_df(spark, [(date,) for date in dates], "date timestamp_ntz")


def test_split_by_year_starts_test_set_at_new_year_and_drops_null_dates(spark):
    train_df, test_df = split.split_by_year(
        create_dates_df(spark, LAST_MOMENT, NEW_YEAR, None)
    )
    assert (collect_column(train_df, "date"), collect_column(test_df, "date")) == (
        [LAST_MOMENT],
        [NEW_YEAR],
    )


def test_check_split_reports_counts_shares_and_date_bounds(spark):
    df = create_dates_df(
        spark, *(datetime(year, 1, 1) for year in (2014, 2015, 2016, 2017))
    )
    report = split.check_split(*split.split_by_year(df, 2015))
    assert (report["train"]["n_rows"], report["test"]["share"]) == (1, 0.75)
    assert report["test"]["first_date"] == "2015-01-01 00:00:00"


@pytest.mark.parametrize(("year", "side"), [(2000, "train"), (2030, "test")])
def test_check_split_error_identifies_empty_split(spark, year, side):
    with pytest.raises(SplitError, match=f"no {side} rows"):
        split.check_split(*split.split_by_year(create_dates_df(spark, NEW_YEAR), year))


def test_check_split_rejects_overlapping_date_ranges(spark):
    with pytest.raises(SplitError, match="overlap"):
        split.check_split(
            create_dates_df(spark, LAST_MOMENT, NEW_YEAR),
            create_dates_df(spark, NEW_YEAR),
        )


@pytest.mark.parametrize("n_days", [1, 2, 3, 10, 11])
def test_time_folds_split_distinct_days_evenly(spark, n_days):
    days = [datetime(2009, 1, 1 + 2 * day) for day in range(n_days)]
    folds_df = split.add_time_fold(
        create_dates_df(spark, *days, *[days[0]] * 5), 3
    ).distinct()
    assert collect_column(folds_df, "fold") == [
        3 * day // n_days for day in range(n_days)
    ]


def test_random_folds_are_balanced_and_independent_of_partitioning(spark):
    df = spark.range(3000)
    folds_df = split.add_random_fold(df, 3, seed=1)
    assert_same_rows(folds_df, split.add_random_fold(df.repartition(5), 3, seed=1))
    assert all(
        900 < size < 1100
        for size in Counter(collect_column(folds_df, "fold", "id")).values()
    )


def test_stratified_sample_is_unbiased_deterministic_and_weighted(spark):
    long_series = [
        row
        for station in range(12)
        for row in make_series(map(float, range(300)), f"{station}")
    ]
    daily_df = daily_minima(
        create_df(spark, long_series + make_series([1.0] * 40, "short"))
    )
    sample_df = split.sample_days_per_series(daily_df)
    assert_same_rows(
        sample_df,
        split.sample_days_per_series(daily_df.orderBy(desc("date")).repartition(3)),
    )

    rows = sample_df.orderBy("station_id", "date").collect()
    long_sample = rows[:1200]
    short_sample = rows[1200:]
    assert [(row.draw_no, row.weight) for row in short_sample] == [
        (n + 1, 1) for n in range(40)
    ]
    assert [row.draw_no for row in long_sample] == list(range(1, 101)) * 12
    assert {(row.n_available, row.weight) for row in long_sample} == {(300, 3)}
    assert len({(row.station_id, row.date) for row in long_sample}) == 1200
    assert sum(row.min_temp_c < 150 for row in long_sample) / 1200 == pytest.approx(
        0.5, abs=0.05
    )
