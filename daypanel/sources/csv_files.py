"""Lossless reading and writing of CSV directories with headers, using explicit schemas."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    nullif,
    regexp_count,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from daypanel.errors import SchemaError, StageError
from daypanel.sources.schemas import REQUIRED_COLUMNS, enforce_schema

# RFC 4180 quoting, no whitespace trimming, and microsecond-precision timestamps.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Multiline CSV files are not splittable (one task per file), so keep them small.
ROWS_PER_FILE = 1_000_000

# The fastest compression level already removes the redundancy between consecutive rows.
_FAST_GZIP_OPTIONS = {"zlib.compress.level": "BEST_SPEED"}

_CORRUPT_RECORD_COLUMN = "_malformed"


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that validates headers and preserves quoted newlines and empty strings.

    Spark reads a quoted empty string as null unless ``nullValue`` is overridden. A random sentinel
    keeps the two distinct, because an unquoted empty field is null regardless of ``nullValue``.
    """
    reader = spark.read.options(**_CSV_OPTIONS)
    return reader.options(enforceSchema=False, multiLine=True, nullValue=uuid4().hex)


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> int:
    """Overwrite the directory ``path`` with ``df`` as CSV and return the number of rows written."""
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("n_rows"))
    writer = observed_df.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.options(**_FAST_GZIP_OPTIONS).csv(
        path, mode="overwrite", compression=compression
    )
    return observation.get["n_rows"]


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV directory written by :func:`write_csv`."""
    return _csv_reader(spark).csv(path, schema=schema, mode="FAILFAST", lineSep="\n")


def round_trip_csv(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to ``path`` and return the reloaded data. Raises if the row counts differ."""
    n_written = write_csv(df, path, compression)
    reloaded = read_csv(df.sparkSession, path, df.schema)
    n_read = reloaded.count()
    if n_read != n_written:
        raise StageError(
            f"{n_written} rows were written to {path}, but {n_read} came back"
        )
    return reloaded


def _read_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read all fields as strings. Large files are split across tasks unless records span lines."""
    file_path = col("_metadata.file_path")
    unbalanced_quote_lines = spark.read.text(path).filter(
        regexp_count("value", lit('"')) % 2 == 1
    )
    multiline_files = (
        unbalanced_quote_lines.select(file_path)
        .agg(collect_set("file_path"))
        .first()[0]
    )
    column_names = (*_csv_reader(spark).csv(path).columns, _CORRUPT_RECORD_COLUMN)
    schema = StructType([StructField(name, StringType()) for name in column_names])

    def read(multiline: bool) -> DataFrame:
        reader = _csv_reader(spark).options(
            multiLine=multiline, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
        )
        return reader.csv(path, schema=schema)

    if not multiline_files:
        return read(False)
    return (
        read(False)
        .filter(~file_path.isin(multiline_files))
        .union(read(True).filter(file_path.isin(multiline_files)))
    )


def _cast_columns(raw_df: DataFrame, table: str) -> dict[str, Column]:
    return {
        name: col(name).try_cast(data_type)
        for name, data_type in REQUIRED_COLUMNS[table].items()
        if name in raw_df.columns and data_type != StringType()
    }


def _uncastable_value(name: str, cast_col: Column) -> Column:
    """Return the raw value of a non-empty field that fails to cast, otherwise null."""
    return when(cast_col.isNull(), nullif(name, lit("")))


def read_csv_unvalidated(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read all header columns, casting each to its declared type only if every value is valid."""
    df = _read_as_strings(spark, path)
    if casts := _cast_columns(df, table):
        failure_counts = df.agg(
            *(count(_uncastable_value(*item)) for item in casts.items())
        ).first()
        df = df.withColumns(
            {name: casts[name] for name, n in zip(casts, failure_counts) if n == 0}
        )
    return df.drop(_CORRUPT_RECORD_COLUMN)


def read_register(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the manually maintained register ``table`` from a CSV file or directory.

    Columns are matched by header name and cast to their declared types, so IDs keep their leading
    zeros. Raises if a required column is missing or contains a value that cannot be cast, or if a
    record has the wrong number of fields, for example after an unclosed quote.
    """
    raw_df = _read_as_strings(spark, path)
    casts = _cast_columns(raw_df, table)
    register = enforce_schema(raw_df.withColumns(casts), table)

    checks = {"a record is malformed": col(_CORRUPT_RECORD_COLUMN)} | {
        f"{name} is mistyped": _uncastable_value(name, cast_col)
        for name, cast_col in casts.items()
    }
    # Hash all columns to prevent column pruning: Spark checks field counts only if all are read.
    examples = raw_df.agg(*map(F.min, checks.values()), F.max(F.hash("*"))).first()
    for message, example in zip(checks, examples):
        if example is not None:
            raise SchemaError(f"{table}: {message}: {example!r:.200}")
    return register
