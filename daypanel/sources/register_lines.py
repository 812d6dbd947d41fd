"""Strict parsing of raw CSV lines containing station register changes.

Spark's CSV parser tolerates stray quotes and accepts numbers such as ``1e3`` or ``NaN``. These
lines are edited by hand, so anything ambiguous must be rejected. A single regex therefore defines
the line format.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    length,
    lit,
    nullif,
    regexp_extract,
    replace,
    substr,
    when,
)

from daypanel.columns import SERIES_KEY
from daypanel.functions.geo import is_valid_coordinate
from daypanel.functions.nulls import all_not_null
from daypanel.sources.schemas import REQUIRED_COLUMNS

FIELDS = tuple(REQUIRED_COLUMNS["cities"])
STATUS_ACCEPTED = "ok"

# Possessive quantifiers prevent backtracking, even on long or malformed lines.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,"]*+)'
_LINE_PATTERN = r"\A" + ",".join([_FIELD_PATTERN] * len(FIELDS)) + r"\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def _unquote(field: Column) -> Column:
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unescaped).otherwise(field), lit(""))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` and, for accepted lines, the typed fields. Drop blank and header lines."""
    line_text = col("line_text")
    extracted = lines.filter(~line_text.isin("", ",".join(FIELDS))).withColumns(
        {
            name: regexp_extract(line_text, _LINE_PATTERN, group)
            for group, name in enumerate(FIELDS, start=1)
        }
    )
    latitude = col("latitude")
    longitude = col("longitude")
    status = (
        when(~line_text.rlike(_LINE_PATTERN), "malformed")
        .when(~all_not_null(*SERIES_KEY), "no_key")
        .when(
            ~latitude.rlike(_DECIMAL_PATTERN) | ~longitude.rlike(_DECIMAL_PATTERN),
            "bad_number",
        )
        .when(
            ~is_valid_coordinate(
                latitude.try_cast("double"), longitude.try_cast("double")
            ),
            "out_of_range",
        )
        .otherwise(STATUS_ACCEPTED)
    )
    casts = {
        name: when(col("status") == STATUS_ACCEPTED, col(name).try_cast(data_type))
        for name, data_type in REQUIRED_COLUMNS["cities"].items()
    }
    return (
        extracted.withColumns({name: _unquote(col(name)) for name in FIELDS})
        .withColumn("status", status)
        .withColumns(casts)
    )


def get_accepted_changes(parsed: DataFrame) -> DataFrame:
    """Return the accepted lines as typed register rows, each with its ``line_id``."""
    return parsed.filter(col("status") == STATUS_ACCEPTED).select("line_id", *FIELDS)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection reason."""
    rejected = parsed.filter(col("status") != STATUS_ACCEPTED)
    return rejected.select(
        "line_id", "file_name", "line_text", col("status").alias("reason")
    )
