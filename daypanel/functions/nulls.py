"""Null-handling expressions, with filters written to support Parquet predicate pushdown."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit


def all_not_null(*columns: str) -> Column:
    """Return whether all of the given columns are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def count_nulls(column: str) -> Column:
    """Count the nulls in a column, aliasing the aggregate to the column's name."""
    return expr(f"count_if(`{column}` IS NULL) AS `{column}`")


def total(column: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))
