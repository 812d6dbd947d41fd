"""Enrich readings with coordinates and region from the city and country lookup tables.

Join keys must match exactly, and null keys never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from daypanel.columns import GEOGRAPHY_COLUMNS, LOCATION_FEATURES, SERIES_KEY
from daypanel.functions.geo import is_valid_coordinate
from daypanel.functions.nulls import all_not_null
from daypanel.operators.skew import join_lookup


def build_geography_lookup(cities: DataFrame, countries: DataFrame) -> DataFrame:
    """Build the geography lookup by inner joining stations to countries on ``iso3``.

    Duplicate keys produce multiple rows per series; stations with no matching country are dropped.
    """
    is_capital = coalesce(col("capital") == col("city_name"), lit(False))
    return (
        cities.filter(all_not_null(*SERIES_KEY))
        .join(countries, "iso3")
        .select(*SERIES_KEY, *GEOGRAPHY_COLUMNS, is_capital.alias("is_capital"))
    )


def add_geography(
    readings: DataFrame, geo_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join readings to the geography lookup on the series key. Duplicate lookup keys fan out rows."""
    geo_columns = [name for name in geo_lookup.columns if name not in SERIES_KEY]
    return join_lookup(readings, geo_lookup, SERIES_KEY, how).select(
        *readings.columns, *geo_columns
    )


def deduplicate_geography(geo_lookup: DataFrame) -> DataFrame:
    """Keep the first valid lookup row per series, ordered by location, so that joins never fan out."""
    return (
        geo_lookup.filter(is_valid_coordinate() & all_not_null("region", "continent"))
        .groupBy(*SERIES_KEY)
        .agg(F.min(struct(*LOCATION_FEATURES)).alias("place"))
        .select(*SERIES_KEY, "place.*")
    )
