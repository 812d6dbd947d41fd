"""Tests that large-table code paths use more tasks and shuffle less data without changing results."""

import gzip
import re
from contextlib import contextmanager
from datetime import date
from threading import Barrier
from uuid import uuid4

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from daypanel.models import graph
from daypanel.models.boosting import Trees
from daypanel.operators import daily, skew
from daypanel.plans import audits, features, forecasts, sql
from daypanel.sources.storage import materialize, save_table
from tests.support import assert_same_rows, get_physical_plan, query_duckdb, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@contextmanager
def small_tasks(spark, n_rows):
    """Disable auto-broadcast and size tasks so ``n_rows`` rows need twice the session's shuffle partitions."""
    rows_per_task = max(1, n_rows // (2 * skew.get_shuffle_partitions(spark)))
    with settings(spark, NO_BROADCAST_CONF | {skew.TASK_ROWS: rows_per_task}):
        yield


def run_with_max_task_count(spark, job):
    """Run a job and return its result and the maximum task count across its stages."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result_df = job().localCheckpoint()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id)
        for job_info in job_infos
        if job_info
        for stage_id in job_info.stageIds
    ]
    return result_df, max(stage.numTasks for stage in stages if stage)


def get_shuffle_row_counts(df):
    """Execute ``df`` and return the number of rows written by each shuffle in its plan."""

    def iter_shuffle_counts(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for index in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(index))

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        replanned_df = df.select("*")
        replanned_df.collect()
        return list(
            iter_shuffle_counts(replanned_df._jdf.queryExecution().executedPlan())
        )


def assert_tasks_grow_with_rows(spark, job, data_dir):
    expected_df = job(spark, data_dir).localCheckpoint()
    with small_tasks(
        spark, spark.read.parquet(f"{data_dir}/daily_weather.parquet").count()
    ):
        actual_df, n_tasks = run_with_max_task_count(
            spark, lambda: job(spark, data_dir)
        )
    assert n_tasks >= 2 * skew.get_shuffle_partitions(spark)
    assert_same_rows(actual_df, expected_df)


def assert_sorted_once(spark, job, data_dir):
    """Assert that the job sorts once and matches its reference SQL query.

    Each sort buffers all of its task's rows in memory, on top of those held by the previous sort.
    """
    actual_df = job(spark, data_dir)
    assert (
        len(re.findall(r"^\(\d+\) Sort\b", get_physical_plan(actual_df), re.MULTILINE))
        == 1
    )
    assert_same_rows(
        actual_df, query_duckdb(data_dir, sql.load_statement(job.__name__))
    )


def test_signals_propagate_across_tiles_with_bounded_task_size(spark):
    # Ring graph: each station's neighbour is the next one. Station n warms by n / 10; the last is isolated.
    minima_df = spark.range(202).selectExpr(
        "string(id div 2) AS station_id",
        "date_from_unix_date(int(id % 2)) AS date",
        "id % 2 * (id div 2) / 10 AS min_temp_c",
    )
    neighbours_df = spark.range(100).selectExpr(
        "string(id) AS station_id",
        "string((id + 1) % 100) AS neighbour_id",
        "2d AS distance_km",
    )
    with small_tasks(spark, 202):
        signals_df, n_tasks = run_with_max_task_count(
            spark, lambda: graph.propagate_signals(minima_df, neighbours_df, n_days=202)
        )
    assert n_tasks >= 2 * skew.get_shuffle_partitions(spark)
    assert signals_df.count() == 202
    expected_df = spark.range(101).selectExpr(
        "string(id) AS station_id",
        *(f"if(id = 100, 0, (id + {hop}) % 100) / 10 AS rise_{hop}" for hop in (1, 2)),
        "if(id = 100, 0, (id + 2) % 100) / 20 AS above_week_2",
    )
    assert_same_rows(
        signals_df.filter("is_next_day").select(expected_df.columns), expected_df
    )


@pytest.mark.parametrize("change", ["sin(id) + cos(3 * id) / 2 + 1", "2d"])
def test_readout_matches_mllib_ridge_regression(spark, change):
    signal_exprs = {
        "above_week_0": "3 * sin(id)",
        "above_month_0": "sin(id) - id % 3",
        "rise_0": "0d",
    }
    df = spark.range(200).selectExpr(
        *(f"{expr} AS {name}" for name, expr in signal_exprs.items()),
        "id",
        "0d AS prev_day_min_temp",
        f"{change} AS min_temp_c",
    )
    vectors_df = VectorAssembler(
        inputCols=list(signal_exprs), outputCol="features"
    ).transform(df)
    ridge = LinearRegression(labelCol="min_temp_c", predictionCol="step", regParam=1e-4)
    actual_model = graph.fit_readout(df, 0)
    expected_model = ridge.fit(vectors_df)
    assert_same_rows(
        *(
            model.transform(vectors_df).select("id", "step")
            for model in (actual_model, expected_model)
        )
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2000])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_bloom_filter_join_matches_regular_join(spark, how, broadcast_bytes):
    df = spark.range(3000).selectExpr(
        "nullif(string(id % 2000), '7') AS key", "id % 5 AS value"
    )
    lookup_df = spark.range(300).selectExpr(
        "nullif(string(id % 250 * 9), '9') AS key", "id AS tag"
    )
    with settings(spark, {skew.BROADCAST_BYTES: broadcast_bytes}):
        actual_df = skew.bloom_filter_join(df, lookup_df, ["key"], how)
    assert_same_rows(actual_df, df.join(lookup_df, "key", how))


@pytest.fixture
def minima(spark):
    """Return daily minima for five stations with 640 days each."""
    return spark.range(3200).selectExpr(
        "string(id div 640) AS station_id",
        "date_from_unix_date(int(id % 640)) AS date",
        "double(id % 640) AS min_temp_c",
    )


def test_export_writes_compressed_csv_with_headers(spark, fronts_dir, tmp_path):
    reloaded_df = features.feature_csv_export(spark, fronts_dir, str(tmp_path))
    assert_same_rows(reloaded_df, features.network_features(spark, fronts_dir))
    compressed_parts = [
        file.read_bytes() for file in (tmp_path / "features_csv").glob("part-*")
    ]
    decompressed_parts = [gzip.decompress(part) for part in compressed_parts]
    assert all(
        part.startswith(b"station_id,city_name,date,") for part in decompressed_parts
    )
    assert 2 * sum(map(len, compressed_parts)) < sum(map(len, decompressed_parts))


def test_partitioned_write_avoids_sort(spark, tmp_path):
    df = spark.range(100).selectExpr("id", "int(nullif(id % 7, 0)) AS year")
    original_conf = spark.conf.getAll
    saved_df = save_table(df, str(tmp_path), "year")
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    write_execution = (
        spark._jsparkSession.sharedState().statusStore().executionsList().last()
    )
    assert "WriteFiles" in write_execution.physicalPlanDescription()
    assert "Sort" not in write_execution.physicalPlanDescription()
    assert spark.conf.getAll == original_conf
    assert_same_rows(saved_df, df)


def test_causality_check_shuffles_each_feature_build_once(spark, fronts_dir):
    n_rows = features.network_features(spark, fronts_dir).count()
    with small_tasks(spark, n_rows):
        shuffle_counts = get_shuffle_row_counts(
            audits.causality_check(spark, fronts_dir)
        )
    assert sum(n_shuffled >= n_rows for n_shuffled in shuffle_counts) == 2


def test_network_scoring_and_model_save_run_concurrently(
    spark, fronts_dir, monkeypatch
):
    barrier = Barrier(2, timeout=60)
    monkeypatch.setattr(forecasts.NetworkModel, "save", lambda *_: barrier.wait())
    monkeypatch.setattr(
        forecasts, "save_table", lambda *args: (barrier.wait(), save_table(*args))[1]
    )
    predictions_df = forecasts.network_model_predictions(
        spark, fronts_dir, trees=Trees(1, 1)
    )
    assert (
        predictions_df.count() == features.network_features(spark, fronts_dir).count()
    )


@pytest.mark.parametrize("gather", [daily.series_minima, daily.station_minima])
def test_station_exceeding_task_size_is_preaggregated_regardless_of_row_share(
    spark, gather
):
    # One station has 100 of the 20,000 readings, spread over ten days. The others have one per day.
    readings_df = spark.range(20_000).selectExpr(
        "string(if(id < 100, 0, id div 10)) AS station_id",
        "'Town' AS city_name",
        "date_from_unix_date(int(id % 10)) AS date",
        "double(id) AS min_temp_c",
    )
    with settings(spark, {skew.TASK_ROWS: 99, skew.HEAVY_KEY_ROWS: 50}):
        actual_df = gather(readings_df)
    expected_df = daily.daily_minima(readings_df).select(actual_df.columns)
    assert max(get_shuffle_row_counts(actual_df)) == expected_df.count()
    assert_same_rows(actual_df, expected_df)
