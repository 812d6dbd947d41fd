"""Tests for schemas, CSV I/O and shared storage. All edge-case strings and malformed files are synthetic."""

from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import expr, lit, to_date

from daypanel.errors import SchemaError
from daypanel.operators.quality import count_nulls_per_column
from daypanel.plans import audits, sql
from daypanel.plans.features import enriched_readings
from daypanel.sources import csv_files, schemas, storage
from tests.support import (
    assert_same_rows,
    create_df,
    max_partition_fraction,
    make_series,
    settings,
    collect_tuples,
)

HEADER = "station_id,city_name,iso3,latitude,longitude"


def register(spark, tmp_path, csv_text):
    (tmp_path / "cities.csv").write_bytes(csv_text.encode())
    return csv_files.read_register(spark, str(tmp_path / "cities.csv"), "cities")


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    tokens = ["", " ", ",", '"', "\n", "\r", "\\", "#", "\t", "\0", "é", "007", "null"]
    values = [
        None,
        "name",
        *("".join(combination) for combination in product(tokens, repeat=3)),
    ]
    df = storage.create_small_df(
        spark,
        [(value, 1, value) for value in values],
        "name string, n int, last string",
    )
    assert_same_rows(csv_files.round_trip_csv(df, str(tmp_path / "csv")), df)


def test_csv_export_overwrites_output_and_preserves_numbers_and_timestamps(
    spark, tmp_path
):
    # The session time zone skips midnight on this date (DST transition).
    timestamp = datetime(2009, 10, 18, 0, 30, 0, 1)
    rows = [
        (0.1 + 0.2, timestamp, date(2009, 10, 18)),
        (5e-324, None, None),
        (None, timestamp, None),
    ]
    df = storage.create_small_df(
        spark, rows, "x double, moment timestamp_ntz, day date"
    )
    csv_files.round_trip_csv(df.repartition(3), str(tmp_path / "csv"))
    reloaded_df = csv_files.round_trip_csv(df, str(tmp_path / "csv"))
    assert collect_tuples(reloaded_df) == collect_tuples(df)


def test_lookup_csv_maps_columns_by_header_and_reads_ids_as_strings(spark, tmp_path):
    lines = [
        "iso3,note,longitude,latitude,city_name,station_id",
        'AAA,x,2,"","A, ""B""",007',
        "",
    ]
    cities_df = register(spark, tmp_path, "\r\n".join(lines))
    assert collect_tuples(cities_df) == [("007", 'A, "B"', "AAA", None, 2.0)]


def test_large_lookup_csv_is_split_across_partitions(spark, tmp_path):
    lines = [HEADER, *(f'{i:05},"",AAA,1,2' for i in range(1000))]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        cities_df = register(spark, tmp_path, "\n".join(lines))
        assert max_partition_fraction(cities_df) < 0.3
        assert collect_tuples(cities_df) == [
            (f"{i:05}", "", "AAA", 1, 2) for i in range(1000)
        ]


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("station_id,city_name,iso3,latitude\n1,A,AAA,1\n", "longitude is missing"),
        (f"{HEADER}\n1,A,AAA,north,1\n", "latitude is mistyped: 'north'"),
        (f'{HEADER}\n1,"Open,AAA,1,1\n2,B,AAA,1,1\n', "a record is malformed"),
        (f"{HEADER}\n1,A,AAA,1,1,surplus\n", "a record is malformed"),
    ],
)
def test_invalid_lookup_csv_raises_schema_error(spark, tmp_path, text, message):
    with pytest.raises(SchemaError, match=message):
        register(spark, tmp_path, text)


def test_multiline_record_in_one_file_keeps_other_files_splittable(spark, tmp_path):
    lines = [HEADER, *(f"{i:05},Town,AAA,1,2" for i in range(1000))]
    (tmp_path / "large.csv").write_text("\n".join(lines))
    (tmp_path / "two lines.csv").write_text(f'{HEADER}\nX,"Two\nLines",AAA,1,2\n')
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        cities_df = csv_files.read_register(spark, str(tmp_path), "cities")
        assert max_partition_fraction(cities_df) < 0.3
        assert collect_tuples(cities_df.groupBy("city_name").count()) == [
            ("Town", 1000),
            ("Two\nLines", 1),
        ]


def test_schema_report_detects_type_mismatch_in_lookup_csv(spark, tmp_path):
    create_df(spark, []).write.parquet(f"{tmp_path}/daily_weather.parquet")
    (tmp_path / "cities.csv").write_text(f"{HEADER}\n1,A,AAA,north,\n2,B,AAA,4,5\n")
    (tmp_path / "countries.csv").write_text("iso3,capital,region,continent\n")
    violations_df = audits.raw_schema_report(spark, str(tmp_path)).filter(
        "status != 'ok'"
    )
    assert collect_tuples(violations_df) == [
        ("cities", "latitude", "number", "text", "mistyped", 2)
    ]


def test_schema_violations_are_reported_and_raise_on_enforcement(spark):
    cities_df = spark.sql(
        "SELECT 7 AS station_id, 'A' AS City_Name, 'AAA' AS iso3, 1 AS latitude"
    )
    report_df = schemas.build_schema_report({"cities": cities_df})
    assert dict(collect_tuples(report_df.select("column_name", "status"))) == {
        "station_id": "mistyped",
        "city_name": "missing",
        "City_Name": "extra",
        "iso3": "ok",
        "latitude": "ok",
        "longitude": "missing",
    }
    with pytest.raises(
        SchemaError, match="station_id is mistyped.*city_name is missing"
    ):
        schemas.enforce_schema(cities_df, "cities")


def test_enforce_schema_casts_compatible_types(spark):
    expected_df = create_df(spark, make_series([1.0, 2.0]))
    input_df = expected_df.withColumns(
        {"date": to_date("date"), "min_temp_c": expr("int(min_temp_c)")}
    )
    assert_same_rows(
        schemas.enforce_schema(input_df.withColumn("extra", lit(0)), "daily_weather"),
        expected_df,
    )


@pytest.mark.parametrize("minima", [[], [1.0, 2.0], [10.0, None, 5.0, None]])
def test_counts_nulls_per_column(spark, minima):
    null_counts_df = count_nulls_per_column(
        create_df(spark, make_series(minima)).select("city_name", "min_temp_c")
    )
    n_rows = len(minima)
    assert collect_tuples(null_counts_df) == [
        ("city_name", n_rows, 0),
        ("min_temp_c", n_rows, minima.count(None)),
    ]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = storage.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_temporary_folder_cleanup_preserves_other_tables(spark):
    retained_df = storage.materialize(spark.range(3))
    with storage.temporary_folder(spark) as temp_dir:
        storage.materialize(spark.range(3), temp_dir)
    assert not storage.exists(spark, temp_dir)
    assert retained_df.count() == 3
