"""Numeric expressions for measurement values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, when

# Decimal places to round to so that floating-point error does not break equality comparisons.
DECIMALS = 6


def round_to_precision(value: Column) -> Column:
    """Round ``value`` to ``DECIMALS`` decimal places.

    Spark's ``round`` converts through a decimal string, so it is only used as a fallback for
    near-ties and very large values.
    """
    scaled = value * 10**DECIMALS
    nearest = rint(scaled)
    use_fast_path = (F.abs(scaled - nearest) < 0.49) & (F.abs(scaled) < 1e13)
    return when(use_fast_path, nearest / 10**DECIMALS + 0.0).otherwise(
        F.round(value, DECIMALS)
    )


def fahrenheit_to_celsius(degrees: Column) -> Column:
    """Convert a temperature from Fahrenheit to Celsius."""
    return (degrees - 32) / 1.8
