"""Select the series to model: the top capitals, or top stations per country, by record count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
)

from daypanel.columns import SERIES_KEY, TARGET
from daypanel.functions.nulls import all_not_null
from daypanel.functions.text import normalize_name
from daypanel.operators.geography import add_geography
from daypanel.operators.ordered import add_row_number
from daypanel.sources.storage import materialize


def _row_count_desc_order() -> list[Column | str]:
    return [desc("n_rows"), *SERIES_KEY]


def capital_series(geography_df: DataFrame) -> DataFrame:
    """Return the distinct series registered under the name of their country's capital."""
    return geography_df.filter("is_capital").select(*SERIES_KEY).distinct()


def count_records_per_series(readings: DataFrame) -> DataFrame:
    """Count total rows and rows with a non-null target for each series."""
    return readings.groupBy(*SERIES_KEY).agg(
        count("*").alias("n_rows"), count(TARGET).alias("n_with_target")
    )


def select_cohort(readings: DataFrame, candidates: DataFrame, size: int) -> list[Row]:
    """Return the top ``size`` candidates by row count before cleaning, ties by ascending key."""
    counts = count_records_per_series(readings).join(
        candidates, list(SERIES_KEY), "semi"
    )
    return counts.orderBy(*_row_count_desc_order()).take(size)


def in_cohort(cohort: Sequence[Row]) -> Column:
    """Return a predicate matching rows whose series is in the cohort."""
    return array(*SERIES_KEY).isin(
        [lit([series[key] for key in SERIES_KEY]) for series in cohort]
    )


def get_cohort_readings(
    readings: DataFrame, geography_df: DataFrame, cohort: Sequence[Row]
) -> DataFrame:
    """Return the cohort's readings enriched with geography columns.

    Filtering on literal station IDs enables predicate pushdown, so the scan can skip row groups
    that contain none of them.
    """
    station_readings = readings.filter(
        col("station_id").isin([series.station_id for series in cohort])
    )
    return add_geography(
        station_readings, geography_df.filter(in_cohort(cohort)).drop("is_capital")
    )


def rank_by_record_count(
    readings: DataFrame, candidates: DataFrame, size: int = 10
) -> DataFrame:
    """Rank all candidates, including those without readings, and flag a cohort of ``size``."""
    counts = (
        count_records_per_series(readings)
        .join(candidates, list(SERIES_KEY), "right")
        .fillna(0)
    )
    ranked = add_row_number(counts, [], _row_count_desc_order(), "record_rank")
    return ranked.withColumn(
        "in_cohort", (col("record_rank") <= size) & (col("n_rows") > 0)
    )


def top_series_per_country(
    readings: DataFrame, geography_df: DataFrame, size: int = 10
) -> DataFrame:
    """Return each country's top ``size`` series by row count, with their share of its rows.

    The rank filter limits each input partition to ``size`` rows per country before the shuffle, and
    totals are aggregated separately, so a country with most of the stations does not cause skew.
    """
    candidates = geography_df.select("iso3", *SERIES_KEY).distinct()
    counts = count_records_per_series(readings).drop("n_with_target")
    counts = materialize(counts.join(candidates, list(SERIES_KEY)))
    rank = row_number().over(
        Window.partitionBy("iso3").orderBy(*_row_count_desc_order())
    )
    top_series = counts.withColumn("country_rank", rank).filter(
        col("country_rank") <= size
    )
    totals = counts.groupBy("iso3").agg(F.sum("n_rows").alias("country_rows"))
    share = (col("n_rows") / col("country_rows")).alias("share")
    return top_series.join(totals, "iso3").select(
        "iso3", "country_rank", *SERIES_KEY, "n_rows", share
    )


def find_unmatched_capitals(cities: DataFrame, countries: DataFrame) -> DataFrame:
    """Find capitals with no exact station name match, and report any near matches.

    A near match differs only in leading or trailing spaces, case or Unicode normalization form.
    """
    stations = cities.filter(all_not_null("station_id", "iso3")).select(
        "iso3", *SERIES_KEY
    )
    exact_names = stations.select("iso3", col("city_name").alias("capital")).distinct()
    capitals = (
        countries.filter(all_not_null("iso3", "capital"))
        .select("iso3", "capital")
        .distinct()
    )
    unmatched = capitals.join(exact_names, ["iso3", "capital"], "anti")

    station_counts = stations.groupBy("iso3").agg(
        count_distinct("station_id").alias("n_stations")
    )
    normalized_names = (
        stations.withColumn("spelling", normalize_name("city_name"))
        .groupBy("iso3", "spelling")
        .agg(
            count_distinct("station_id").alias("n_near"),
            F.min("station_id").alias("near_station_id"),
        )
    )
    return (
        unmatched.withColumn("spelling", normalize_name("capital"))
        .join(station_counts, "iso3", "left")
        .join(normalized_names, ["iso3", "spelling"], "left")
        .select("iso3", "capital", "n_stations", "n_near", "near_station_id")
        .fillna(0)
    )
