"""Pack daily rows into one row per key and fixed-width date bucket.

Joins and shuffles then process one key and a few flat arrays per bucket instead of one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    floor,
    inline,
    struct,
    unix_date,
)

DATE_BUCKET_DAYS = 64


def date_bucket(date_col: str = "date") -> Column:
    """Return the index of the bucket that contains each date."""
    return floor(unix_date(date_col) / DATE_BUCKET_DAYS)


def pack(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and date bucket (``stretch``), collecting the other columns into aligned arrays."""
    value_columns = [name for name in daily_df.columns if name not in keys]
    grouped = daily_df.groupBy(*keys, date_bucket().alias("stretch"))
    packed_df = grouped.agg(collect_list(struct(*value_columns)).alias("days"))
    return packed_df.select(
        *keys, "stretch", *(col("days")[name].alias(name) for name in value_columns)
    )


def unpack(packed_df: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Explode the arrays in ``value_columns`` back into one row per day, repeating the other columns."""
    other_columns = [name for name in packed_df.columns if name not in value_columns]
    return packed_df.select(
        *other_columns, inline(arrays_zip(*value_columns)).alias(*value_columns)
    )
