"""Tests for the physical plan properties that determine job cost at scale."""

import re

import pytest
from pyspark.sql import Row

from daypanel.operators.cohort import get_cohort_readings
from daypanel.operators.geography import build_geography_lookup
from daypanel.plans import audits, baselines, features, profiles
from daypanel.sources.tables import InputTables
from tests.support import get_physical_plan


def count_shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(df), re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [
        audits.series_coverage,
        audits.climate_outliers,
        baselines.climatology_baseline,
        baselines.smoothing_baseline,
        features.calendar_window_features,
        features.next_day_features,
        features.rolling_means,
        profiles.lag_autocorrelation,
        profiles.seasonal_decomposition,
    ],
)
def test_per_series_jobs_shuffle_once(spark, sample_dir, job):
    assert count_shuffles(job(spark, sample_dir)) == 1


def test_scan_prunes_columns_and_pushes_down_null_filter(spark, sample_dir):
    plan = get_physical_plan(audits.series_gaps(spark, sample_dir))
    assert "avg_temp_c" not in plan
    assert "IsNotNull(min_temp_c)" in plan


def test_cohort_filter_is_pushed_down_and_enrichment_avoids_shuffle(spark, sample_dir):
    tables = InputTables(spark, sample_dir)
    cohort = [
        Row(station_id=station_id, city_name="Town") for station_id in ("001", "002")
    ]
    geography_df = build_geography_lookup(tables.cities, tables.countries)
    readings_df = get_cohort_readings(tables.weather, geography_df, cohort)
    assert "In(station_id, [001,002])" in get_physical_plan(readings_df)
    assert count_shuffles(readings_df) == 0


def test_next_day_features_apply_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(features.next_day_features(spark, sample_dir))
    assert re.search(r"dense_rank\(.*\), 30, Partial", plan)
