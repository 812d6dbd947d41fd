"""Reduce readings to one row per series and calendar day.

A series' row count is then bounded by its date range, however many sensors feed it, so ordinary
windows and joins by series are safe from skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    dense_rank,
    desc,
    expr,
    lag,
    month,
)

from daypanel.columns import READING_KEY, SERIES_KEY, TARGET, TEMPERATURE_COLUMNS
from daypanel.functions.dates import to_calendar_date
from daypanel.functions.nulls import all_not_null
from daypanel.operators.skew import find_heavy_keys, repartition_by_size

# Deduplication keeps each day's first reading when sorted by these columns, ascending, nulls last.
_DEDUP_ORDER = (*TEMPERATURE_COLUMNS, "season")

MONTH_OF_YEAR = "month_of_year"


def filter_valid_readings(
    readings: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Keep readings with non-null keys, date and minimum, and truncate the date to the day."""
    return readings.filter(all_not_null(*keys, "date", TARGET)).withColumn(
        "date", to_calendar_date()
    )


def daily_minima(readings: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Return the lowest minimum temperature and the reading count for each key and day."""
    return (
        filter_valid_readings(readings, keys)
        .groupBy(*keys, "date")
        .agg(F.min(TARGET).alias(TARGET), count("*").alias("n_readings"))
    )


def station_minima(readings: DataFrame) -> DataFrame:
    """Return the lowest minimum temperature for each station and day, partitioned by station.

    Only skewed stations are aggregated before the shuffle: the others have about one reading a day.
    """
    station_key = ["station_id"]
    df = filter_valid_readings(readings, station_key).select(
        *station_key, "date", TARGET
    )
    n_rows = readings.count()
    if heavy_keys := find_heavy_keys(readings, col("station_id"), n_rows):
        preaggregated_df = daily_minima(
            readings.filter(heavy_keys.matches), station_key
        ).select(*df.columns)
        df = df.filter(~heavy_keys.matches).union(preaggregated_df)
    grouped = repartition_by_size(df, station_key, n_rows).groupBy(*station_key, "date")
    return grouped.agg(F.min(TARGET).alias(TARGET))


def coldest_reading_per_day(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate to one reading per series and day, keeping the row with the lowest minimum.

    Ties are broken by ascending mean, maximum and season, nulls last. ``conflicting`` flags days
    whose readings have different minima. Columns in ``by`` are added to the deduplication key.
    """
    order_sql = ", ".join(
        [TARGET, *(f"{name} IS NULL, {name}" for name in _DEDUP_ORDER[1:])]
    )
    daily_df = filter_valid_readings(readings).groupBy(*READING_KEY, *by)
    daily_df = daily_df.agg(
        expr(f"min(struct({order_sql})) AS kept"),
        F.max(TARGET).alias("warmest"),
        count("*").alias("n_readings"),
    )
    return daily_df.selectExpr(
        *READING_KEY,
        *by,
        *(f"kept.{name} AS {name}" for name in ("season", *TEMPERATURE_COLUMNS)),
        "n_readings",
        f"warmest > kept.{TARGET} AS conflicting",
    )


def deduplicate_days(readings: DataFrame) -> DataFrame:
    """Return the same rows as :func:`coldest_reading_per_day`, optimized for a full archive.

    Selecting a whole row requires a sort. Sorting before the shuffle as well as after it only pays
    off for skewed stations, since the others already have about one reading a day.
    """
    heavy_keys = find_heavy_keys(readings, col("station_id"))
    non_skewed_df = coldest_reading_per_day(
        readings.filter(~heavy_keys.matches).repartition(*SERIES_KEY)
    )
    return non_skewed_df.union(
        coldest_reading_per_day(readings.filter(heavy_keys.matches))
    )


def build_daily_series(
    readings: DataFrame, n_latest: int | None = None, by: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return each day's coldest reading and ``n_readings``, partitioned and sorted by series.

    Aggregating by day and then repartitioning by series would shuffle nearly every row twice, since
    most stations report once a day, so only skewed stations are pre-aggregated. One shuffle by
    series and one sort then cover both deduplication and all downstream windows.
    With ``n_latest``, only that many of each series' most recent days are shuffled and returned.
    Setting ``by`` to a subset of the series key lets a later join on it reuse the partitioning.
    """
    return _aggregate_daily(
        readings, coldest_reading_per_day, _DEDUP_ORDER, n_latest, by
    )


def series_minima(
    readings: DataFrame, n_latest: int | None = None, by_month: bool = False
) -> DataFrame:
    """Return the rows of :func:`daily_minima`, partitioned as in :func:`build_daily_series`.

    ``by_month`` adds ``month_of_year`` and lets windows by series and month reuse the same sort.
    """
    return _aggregate_daily(
        readings, daily_minima, [TARGET], n_latest, by_month=by_month
    )


def _aggregate_daily(
    readings: DataFrame,
    preaggregate: Callable[[DataFrame], DataFrame],
    value_cols: Sequence[str],
    n_latest: int | None,
    by: Sequence[str] = SERIES_KEY,
    by_month: bool = False,
) -> DataFrame:
    df = filter_valid_readings(readings).selectExpr(
        *READING_KEY, *value_cols, "1L AS n_readings"
    )
    n_rows = readings.count() if n_latest is None else 0
    if heavy_keys := find_heavy_keys(readings, col("station_id"), n_rows):
        preaggregated_df = preaggregate(readings.filter(heavy_keys.matches)).select(
            *df.columns
        )
        df = df.filter(~heavy_keys.matches).union(preaggregated_df)

    window = Window.partitionBy(*SERIES_KEY)
    if n_latest is not None:
        recency_rank = dense_rank().over(window.orderBy(desc("date")))
        df = (
            df.withColumn("age", recency_rank)
            .filter(col("age") <= n_latest)
            .drop("age")
        )
    else:
        df = repartition_by_size(df, by, n_rows)
    if by_month:
        df = df.withColumn(MONTH_OF_YEAR, month("date"))
        window = Window.partitionBy(*SERIES_KEY, MONTH_OF_YEAR)
    previous_day = lag("date").over(
        window.orderBy("date", *map(asc_nulls_last, value_cols))
    )
    n_readings = F.sum("n_readings").over(window.orderBy("date").rangeBetween(0, 0))
    return (
        df.withColumn("previous_day", previous_day)
        .withColumn("n_readings", n_readings)
        .filter("previous_day IS DISTINCT FROM date")
        .drop("previous_day")
    )
