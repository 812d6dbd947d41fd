"""Atmospheric features for each station, from a gridded reanalysis.

The grid table is keyed by ``date``, ``grid_lat`` and ``grid_lon``, with points at integer multiples
of a step in degrees. Longitudes may start at -180 or 0. The values are in ``ATMOSPHERE_COLUMNS``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    atan2,
    avg,
    col,
    collect_list,
    date_add,
    degrees,
    floor,
    hypot,
    map_from_entries,
    pmod,
    struct,
    try_element_at,
    when,
)

from daypanel.functions.dates import to_calendar_date
from daypanel.functions.nulls import all_not_null
from daypanel.operators.skew import repartition_by_size
from daypanel.operators.stretches import date_bucket

# Pressure, relative humidity, and the eastward and northward wind components.
ATMOSPHERE_COLUMNS = ("pressure_hpa", "humidity_pct", "wind_east_ms", "wind_north_ms")


def nearest_grid_point(lat_col: str, lon_col: str, step: float) -> dict[str, Column]:
    """Return ``grid_row`` and ``grid_column`` expressions for the nearest grid point."""
    row, column = (floor(col(axis) / step + 0.5) for axis in (lat_col, lon_col))
    return {"grid_row": row, "grid_column": pmod(column, round(360 / step))}


def add_previous_atmosphere(
    daily_df: DataFrame, grid_df: DataFrame, step: float, estimated_rows: int = 0
) -> DataFrame:
    """Add the previous day's pressure, humidity and wind to rows with coordinates and a ``date``.

    Values are daily means at the nearest grid point, or null where the grid has no data, so the
    grid may be daily or finer. Each timestamp has equal weight, however many rows it has. Wind is
    averaged by component; its direction is where it blows from, in degrees clockwise from north.
    The date bucket in the join key spreads a skewed grid point over many tasks, while consecutive
    days stay together and compress well. ``estimated_rows``, the approximate row count of
    ``daily_df``, is used to size the partitions.
    """
    grid_point = nearest_grid_point("grid_lat", "grid_lon", step)
    join_keys = [*grid_point, "stretch"]
    n_rows = max(estimated_rows, grid_df.count())
    avg_exprs = [avg(name).alias(name) for name in ATMOSPHERE_COLUMNS]
    shifted_df = grid_df.withColumns(
        grid_point | {"time": col("date"), "date": date_add(to_calendar_date(), 1)}
    )
    timestamp_means = shifted_df.groupBy(*grid_point, "date", "time").agg(*avg_exprs)
    daily_means = (
        timestamp_means.groupBy(*grid_point, "date")
        .agg(*avg_exprs)
        .filter(all_not_null(*grid_point, "date"))
    )
    daily_means = repartition_by_size(
        daily_means.withColumn("stretch", date_bucket()), join_keys, n_rows
    )
    by_date = map_from_entries(
        collect_list(struct("date", struct(*ATMOSPHERE_COLUMNS)))
    )
    grid_buckets = daily_means.groupBy(join_keys).agg(by_date.alias("by_date"))

    key_exprs = nearest_grid_point("latitude", "longitude", step) | {
        "stretch": date_bucket()
    }
    keyed_df = repartition_by_size(daily_df.withColumns(key_exprs), join_keys, n_rows)
    # Force a sort-merge join: both sides scale with the data, so a low size estimate must not
    # trigger a broadcast.
    joined_df = keyed_df.join(grid_buckets.hint("merge"), join_keys, "left")
    day_values = try_element_at("by_date", "date")

    wind_speed = hypot("wind_east_ms", "wind_north_ms")
    wind_direction = (degrees(atan2("wind_east_ms", "wind_north_ms")) + 180) % 360
    return joined_df.withColumns(
        {name: day_values[name] for name in ATMOSPHERE_COLUMNS}
    ).select(
        *daily_df.columns,
        col("pressure_hpa").alias("prev_day_pressure_hpa"),
        col("humidity_pct").alias("prev_day_humidity_pct"),
        wind_speed.alias("prev_day_wind_speed_ms"),
        when(wind_speed > 0, wind_direction).alias("prev_day_wind_direction"),
    )
