"""Forecast evaluation metrics as aggregate expressions that can be computed in a single pass."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    signum,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from daypanel.columns import TARGET

METRICS = ("mae", "rmse", "r2")

# Scores within this tolerance are tied, since summation order alone can cause such differences.
TIE_TOLERANCE = 1e-9


def error(prediction: Column | str, target: str = TARGET) -> Column:
    """Return prediction minus target; positive when the forecast is too warm."""
    return (col(prediction) if isinstance(prediction, str) else prediction) - col(
        target
    )


def bias(prediction: Column | str, target: str = TARGET) -> Column:
    """Compute the mean signed error."""
    return avg(error(prediction, target))


def mae(prediction: Column | str, target: str = TARGET) -> Column:
    """Compute the mean absolute error."""
    return avg(F.abs(error(prediction, target)))


def mse(prediction: Column | str, target: str = TARGET) -> Column:
    """Compute the mean squared error."""
    residual = error(prediction, target)
    return avg(residual * residual)


def rmse(prediction: Column | str, target: str = TARGET) -> Column:
    """Compute the root mean squared error."""
    return sqrt(mse(prediction, target))


def varies(column: Column | str) -> Column:
    """Return whether a group has multiple distinct values. Unlike a variance check, this is exact."""
    return F.min(column) < F.max(column)


def r2(prediction: Column | str, target: str = TARGET) -> Column:
    """Compute the coefficient of determination (R-squared), or null if the target is constant."""
    return when(
        varies(target), 1 - try_divide(mse(prediction, target), var_pop(target))
    )


def metrics(
    prediction: Column | str = "prediction", target: str = TARGET
) -> list[Column]:
    """Return the aggregate columns ``mae``, ``rmse`` and ``r2``."""
    return [
        metric_fn(prediction, target).alias(name)
        for name, metric_fn in zip(METRICS, (mae, rmse, r2))
    ]


def correlation(a: str, b: str) -> Column:
    """Compute Pearson's r for two non-null columns, clamped to [-1, 1]; null if either is constant."""
    r = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    return when(varies(a) & varies(b), when(F.abs(r) > 1, signum(r)).otherwise(r))
