"""Helpers for building small test tables and comparing results against reference SQL."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from daypanel.operators.skew import BROADCAST_BYTES, HEAVY_KEY_ROWS
from daypanel.plans.sql import expand_subqueries
from daypanel.sources.schemas import REQUIRED_COLUMNS, get_declared_schema
from daypanel.sources.storage import create_small_df

# Spark config that forces small test tables through the large-data code paths.
LARGE_DATA_CONF = {
    HEAVY_KEY_ROWS: 150,
    BROADCAST_BYTES: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@contextmanager
def settings(spark: SparkSession, values: dict) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    """Write ``rows`` as one Parquet file with the declared schema of ``table``."""
    schema = to_arrow_schema(get_declared_schema(table))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, n_files: int = 1, **tables: list[tuple]) -> str:
    """Write the tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table in REQUIRED_COLUMNS:
        for part in range(n_files):
            rows = tables.get(table, [])[part::n_files]
            write_rows(data_dir / f"{table}.parquet" / f"{part}.parquet", table, rows)
    return str(data_dir)


def count_parquet_rows(directory: Path) -> int:
    """Count the rows in all Parquet part files under ``directory``, including stale files."""
    return sum(
        pq.read_metadata(path).num_rows for path in directory.rglob("part-*.parquet")
    )


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in REQUIRED_COLUMNS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.sql(expand_subqueries(sql)).to_arrow_table()


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by the non-float64 columns, then by the quantized float64 columns.

    The offset keeps bucket boundaries away from real values, so floating-point error
    does not change the order.
    """
    exact_columns = {
        n: c
        for n, c in zip(table.column_names, table.columns)
        if c.type != pa.float64()
    }
    quantized_columns = {
        name: pc.floor(pc.add(pc.multiply(table[name], 1e6), 0.318309886))
        for name in table.column_names
        if name not in exact_columns
    }
    sort_keys = pa.table(exact_columns | quantized_columns)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal schemas and rows, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_for_comparison(actual), _sort_for_comparison(expected)
    for name in actual.column_names:
        if actual[name].type == pa.float64():
            actual_values = actual[name].to_numpy()
            expected_values = expected[name].to_numpy()
            np.testing.assert_allclose(
                actual_values, expected_values, rtol=1e-12, atol=tolerance, err_msg=name
            )
            assert actual[name].null_count == expected[name].null_count, name
        else:
            assert actual[name].equals(expected[name]), name


def collect_tuples(df: DataFrame, *order_by: str) -> list[tuple]:
    """Collect ``df`` as plain tuples, sorted by ``order_by`` (all columns by default)."""
    return [tuple(row) for row in df.orderBy(*(order_by or df.columns)).collect()]


def create_df(
    spark: SparkSession, rows: Iterable[tuple], table: str = "daily_weather"
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the declared schema of ``table``."""
    return create_small_df(spark, rows, get_declared_schema(table).toDDL())


def make_series(
    min_temps: Iterable[float | None],
    station: str = "001",
    start: datetime = datetime(2020, 1, 1),
) -> list[tuple]:
    """Build consecutive daily readings, with the mean at min + 2 degrees and the max at min + 5."""
    return [
        (station, "Town", start + timedelta(days=day), "Winter", min_temp)
        + ((None, None) if min_temp is None else (min_temp + 2, min_temp + 5))
        for day, min_temp in enumerate(min_temps)
    ]


def collect_column(df: DataFrame, column: str, order_by: str = "date") -> list:
    """Collect the values of ``column``, sorted by ``order_by``."""
    return [row[column] for row in df.orderBy(order_by).collect()]


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of ``df``."""
    partition_sizes = Counter(df.select(spark_partition_id()).collect()).values()
    return max(partition_sizes) / sum(partition_sizes)
