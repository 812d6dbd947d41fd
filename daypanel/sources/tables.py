"""Readers for the input tables, stored as ``<name>.parquet`` files or directories in one directory.

The two manually maintained reference tables may instead both be provided as ``<name>.csv``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from daypanel.errors import SettingsError
from daypanel.sources import csv_files
from daypanel.sources.schemas import enforce_schema
from daypanel.sources.storage import exists

REGISTERS = ("cities", "countries")


def require_paths_exist(spark: SparkSession, *paths: str) -> None:
    """Raise ``SettingsError`` if any of ``paths`` does not exist."""
    if missing_paths := [path for path in paths if not exists(spark, path)]:
        raise SettingsError(f"no input at {', '.join(missing_paths)}")


def read_table(
    spark: SparkSession, path: str, table: str, file_format: str
) -> DataFrame:
    """Read the required columns of ``table`` from 'csv' or 'parquet'. Raises if any is invalid."""
    require_paths_exist(spark, path)
    if file_format == "csv":
        return csv_files.read_register(spark, path, table)
    return enforce_schema(spark.read.parquet(path), table)


class InputTables:
    """Lazily loads each input table and validates it against its declared schema."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def file_format(self, table: str) -> str:
        """Return the table's file format, either 'csv' or 'parquet'."""
        is_csv = table in REGISTERS and exists(
            self.spark, f"{self.data_dir}/cities.csv"
        )
        return "csv" if is_csv else "parquet"

    def path(self, table: str) -> str:
        """Return the path of the table's file or directory."""
        return f"{self.data_dir}/{table}.{self.file_format(table)}"

    def unchecked(self, table: str) -> DataFrame:
        """Read the table without schema validation."""
        if self.file_format(table) == "csv":
            return csv_files.read_csv_unvalidated(self.spark, self.path(table), table)
        return self.spark.read.parquet(self.path(table))

    def _checked(self, table: str) -> DataFrame:
        return read_table(self.spark, self.path(table), table, self.file_format(table))

    @cached_property
    def weather(self) -> DataFrame:
        """The archive of historical weather readings."""
        return self._checked("daily_weather")

    @cached_property
    def cities(self) -> DataFrame:
        """The station reference table."""
        return self._checked("cities")

    @cached_property
    def countries(self) -> DataFrame:
        """The country reference table."""
        return self._checked("countries")

    @cached_property
    def feed(self) -> DataFrame:
        """Reports received after the archive cutoff."""
        return self._checked("weather_feed")

    @cached_property
    def city_lines(self) -> DataFrame:
        """Raw CSV lines with updates to the station reference table."""
        return self._checked("city_lines")

    @cached_property
    def run_documents(self) -> DataFrame:
        """The results documents of earlier runs."""
        return self._checked("run_documents")

    @cached_property
    def reanalysis(self) -> DataFrame:
        """Gridded pressure, humidity and wind data."""
        return self._checked("reanalysis")
