"""Date expressions. For TIMESTAMP_NTZ inputs, results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    make_date,
    month,
    unix_date,
    when,
)

from daypanel.columns import CALENDAR_FEATURES, TEST, TRAIN
from daypanel.settings import SplitSettings

SPLIT_YEAR = SplitSettings.split_year


def to_calendar_date(column: str = "date") -> Column:
    """Cast a timestamp column to a date."""
    return col(column).cast("date")


def epoch_week(column: str = "date") -> Column:
    """Return the week index since the Unix epoch, so consecutive weeks differ by one."""
    return floor(unix_date(to_calendar_date(column)) / 7)


def month_number(column: str = "date") -> Column:
    """Return the month index since year 0, so consecutive months differ by one."""
    return F.year(column) * 12 + month(column) - 1


def calendar_parts(column: str = "date") -> dict[str, Column]:
    """Return year, month and day-of-month expressions, keyed by output column name."""
    return {part: expr(f"{part}(`{column}`)") for part in CALENDAR_FEATURES}


def year_start(year: int) -> Column:
    """Return January 1 of ``year`` as a date."""
    return make_date(lit(year), lit(1), lit(1))


def is_train(split_year: int = SPLIT_YEAR) -> Column:
    """Return whether a row is dated before ``split_year``, or null if its date is null."""
    return col("date") < year_start(split_year)


def side(split_year: int = SPLIT_YEAR) -> Column:
    """Return the row's split label, 'train' or 'test', or null if its date is null."""
    is_train_row = is_train(split_year)
    return when(is_train_row, TRAIN).when(~is_train_row, TEST)
