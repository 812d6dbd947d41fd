"""Schema definitions and schema validation for the input tables."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import (
    BooleanType,
    CharType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from daypanel.errors import SchemaError

_TEXT = StringType()
_TIME = TimestampNTZType()
_NUMBER = DoubleType()
_ID = LongType()

_READING_COLUMNS = {
    "station_id": _TEXT,
    "city_name": _TEXT,
    "date": _TIME,
    "season": _TEXT,
    "min_temp_c": _NUMBER,
    "avg_temp_c": _NUMBER,
    "max_temp_c": _NUMBER,
}

# Columns that the jobs require from each table. Extra columns are allowed.
REQUIRED_COLUMNS: dict[str, dict[str, DataType]] = {
    "daily_weather": _READING_COLUMNS,
    "cities": {
        "station_id": _TEXT,
        "city_name": _TEXT,
        "iso3": _TEXT,
        "latitude": _NUMBER,
        "longitude": _NUMBER,
    },
    "countries": {"iso3": _TEXT, "capital": _TEXT, "region": _TEXT, "continent": _TEXT},
    "weather_feed": {
        "report_id": _ID,
        "received_at": _TIME,
        "withdrawn": BooleanType(),
        **_READING_COLUMNS,
    },
    "city_lines": {"line_id": _ID, "file_name": _TEXT, "line_text": _TEXT},
    "run_documents": {"run_id": _ID, "saved_at": _TIME, "body": _TEXT},
    "reanalysis": {
        "date": _TIME,
        "grid_lat": _NUMBER,
        "grid_lon": _NUMBER,
        "pressure_hpa": _NUMBER,
        "humidity_pct": _NUMBER,
        "wind_east_ms": _NUMBER,
        "wind_north_ms": _NUMBER,
    },
}

_TYPE_CATEGORIES = {
    "text": (StringType, CharType, VarcharType),
    "time": (DateType, TimestampType, TimestampNTZType),
    "number": (NumericType,),
}


class ColumnCheck(NamedTuple):
    """The result of validating one column against the declared schema."""

    column_name: str
    expected_kind: str | None
    found_kind: str | None

    @property
    def status(self) -> str:
        if self.found_kind is None:
            return "missing"
        if self.expected_kind is None:
            return "extra"
        return "ok" if self.found_kind == self.expected_kind else "mistyped"


def get_declared_schema(table: str) -> StructType:
    return StructType(
        [StructField(name, dtype) for name, dtype in REQUIRED_COLUMNS[table].items()]
    )


def get_type_category(data_type: DataType) -> str:
    """Return 'text', 'time', 'number' or 'other'. Types in the same category are compatible."""
    return next(
        (
            category
            for category, types in _TYPE_CATEGORIES.items()
            if isinstance(data_type, types)
        ),
        "other",
    )


def compare_schema(schema: StructType, table: str) -> list[ColumnCheck]:
    """Return a check for each required or present column. Name matching is case-sensitive."""
    expected = {
        name: get_type_category(data_type)
        for name, data_type in REQUIRED_COLUMNS[table].items()
    }
    actual = {field.name: get_type_category(field.dataType) for field in schema}
    return [
        ColumnCheck(name, expected.get(name), actual.get(name))
        for name in expected | actual
    ]


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the required columns and cast them to their declared types.

    Raises ``SchemaError`` if a column is missing or has an incompatible type.
    """
    errors = [
        f"{check.column_name} is {check.status} (expected {check.expected_kind})"
        for check in compare_schema(df.schema, table)
        if check.status in ("missing", "mistyped")
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df.selectExpr(
        *(
            f"CAST({name} AS {dtype.simpleString()}) {name}"
            for name, dtype in REQUIRED_COLUMNS[table].items()
        )
    )


def build_schema_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Report the column checks and row count of each table, without raising on schema mismatches."""

    def build_table_report(table: str) -> DataFrame:
        check_structs = [
            struct(
                *(
                    lit(value).cast("string").alias(name)
                    for name, value in {
                        **check._asdict(),
                        "status": check.status,
                    }.items()
                )
            )
            for check in compare_schema(tables[table].schema, table)
        ]
        row_count_df = tables[table].agg(
            lit(table).alias("table_name"), count("*").alias("n_rows")
        )
        return row_count_df.select("table_name", inline(array(check_structs)), "n_rows")

    return reduce(DataFrame.union, map(build_table_report, tables))
