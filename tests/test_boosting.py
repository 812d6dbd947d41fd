"""Tests for histogram-based boosting on packed rows against MLlib trained on the same data."""

from threading import Barrier

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import expr, floor, lit, pmod, xxhash64, year

from daypanel.columns import HISTORY_FEATURES, TARGET
from daypanel.models import boosting, histograms, mllib_trees, one_hot, tuning
from daypanel.models.boosting import (
    DIRECT_FIT_ROWS_CONF_KEY,
    PACKED_FIT_ROWS_CONF_KEY,
    Trees,
)
from daypanel.settings import TuningSettings
from daypanel.sources.storage import materialize
from tests.support import assert_same_rows, get_physical_plan, settings

TREES = Trees(max_iter=3, max_depth=3, step_size=0.2)


def noise_column(name):
    return pmod(xxhash64(lit(name), "id"), 10_007) / 10_007


@pytest.fixture(scope="module")
def rows(spark):
    """Build independent features so no splits tie. A fifth of the distinct rows are duplicated."""
    cardinalities = {"city_name": 9, "season": 4, "region": 40, "continent": 3}
    numeric_columns = ("latitude", "longitude", "month", "day", *HISTORY_FEATURES)
    features_df = spark.range(15_000).selectExpr("id % 12500 AS id")
    features_df = features_df.select(
        "id",
        expr("date_add(DATE'2008-01-01', int(id % 1400))").alias("date"),
        *(noise_column(name).alias(name) for name in numeric_columns),
        *(
            floor(noise_column(name) * n).cast("string").alias(name)
            for name, n in cardinalities.items()
        ),
    )
    signal = "9 * prev_day_min_temp + 4 * latitude * day + sin(int(region)) + int(season) % 2"
    target = expr(signal) + noise_column(TARGET)
    return materialize(features_df.withColumns({"year": year("date"), TARGET: target}))


@pytest.fixture
def both_ways(spark, monkeypatch):
    """Run a job on the small-data path, then on the packed path with MLlib training disabled."""

    def run(job):
        expected = job()
        with monkeypatch.context() as patch, settings(
            spark, {PACKED_FIT_ROWS_CONF_KEY: 0}
        ):
            patch.setattr(GBTRegressor, "fit", None)
            return job(), expected

    return run


def collect_predictions(scored_df):
    return (
        scored_df.select("id", "prediction")
        .toPandas()
        .sort_values("id")
        .prediction.to_numpy()
    )


def test_cv_candidates_share_training_passes_within_each_fold(
    rows, both_ways, monkeypatch
):
    batch_sizes, original_boost = [], histograms.boost
    monkeypatch.setattr(
        histograms,
        "boost",
        lambda *args: batch_sizes.append(len(args[2])) or original_boost(*args),
    )
    grid = TuningSettings((1, 3), (1, 3), (0.1, 0.3), num_folds=2)
    actual, expected = both_ways(lambda: tuning.cross_validate(rows, grid))
    assert batch_sizes == [4, 4]
    assert actual == pytest.approx(expected)


def test_packed_fit_matches_mllib_feature_importances(spark, rows, both_ways):
    actual, expected = both_ways(lambda: one_hot.fit_one_hot_model(rows, TREES))
    assert_same_rows(
        *(one_hot.build_importance_table(spark, model) for model in (actual, expected))
    )


def test_packed_cohort_model_keeps_params_and_predictions_after_reload(
    rows, both_ways, tmp_path
):
    actual, expected = both_ways(lambda: one_hot.fit_one_hot_model(rows, TREES))
    actual.write().overwrite().save(str(tmp_path))
    reloaded = PipelineModel.load(str(tmp_path))
    for model in (actual, reloaded):
        assert one_hot.get_boosting_params(model) == TREES
        predictions = collect_predictions(model.transform(rows))
        assert predictions == pytest.approx(
            collect_predictions(expected.transform(rows))
        )


def test_cv_candidates_are_evaluated_without_conversion_to_mllib_models(
    rows, both_ways, monkeypatch
):
    monkeypatch.setattr(mllib_trees, "as_model", None)
    grid = TuningSettings((1, 2), (1, 2), (0.3,), num_folds=2, cv_metric="rmse")
    actual, expected = both_ways(lambda: tuning.cross_validate(rows, grid))
    assert len(set(actual.values())) == 4
    assert actual == pytest.approx(expected)


def test_largest_concurrent_fit_can_use_all_cores(spark):
    n_cores = spark.sparkContext.defaultParallelism
    assert (
        boosting._choose_packed_partitions(spark, n_cores * 1_000_000, n_fits=n_cores)
        == n_cores
    )
    assert boosting._choose_packed_partitions(spark, 900_000, n_fits=n_cores) == 1


@pytest.fixture
def direct(spark, monkeypatch):
    """Run a job on the small-data path, then on the direct path, which vectorizes only a sample."""

    def run(job):
        expected = job()
        direct_fit_conf = {PACKED_FIT_ROWS_CONF_KEY: 0, DIRECT_FIT_ROWS_CONF_KEY: 0}
        with monkeypatch.context() as patch, settings(spark, direct_fit_conf):
            for module in ("network", "one_hot", "tuning"):
                patch.setattr(f"daypanel.models.{module}.training_set", None)
            return job(), expected

    return run


@pytest.fixture(scope="module")
def few(rows):
    """Return a subset small enough that every fit path computes bin boundaries from all rows."""
    return rows.where("id < 6000")


def test_direct_fit_matches_mllib_cv_scores(few, direct):
    grid = TuningSettings((1, 3), (3,), (0.3,), num_folds=2)
    actual, expected = direct(lambda: tuning.cross_validate(few, grid))
    assert actual == pytest.approx(expected)


def test_single_candidate_is_refitted_concurrently_with_cross_validation(
    few, monkeypatch
):
    barrier = Barrier(2, timeout=20)
    monkeypatch.setattr(
        tuning, "cross_validate", lambda *_: (barrier.wait(), {TREES: 1.5})[1]
    )
    monkeypatch.setattr(
        tuning, "fit_one_hot_model", lambda *args: (barrier.wait(), args[1])[1]
    )
    fitted, candidates_df = tuning.tune_and_fit(few, TuningSettings((3,), (3,), (0.2,)))
    assert fitted == TREES
    assert [(row.cv_mae, row.is_best) for row in candidates_df.collect()] == [
        (1.5, True)
    ]


def test_direct_cohort_fit_matches_mllib_feature_importances(spark, few, direct):
    actual, expected = direct(lambda: one_hot.fit_one_hot_model(few, TREES))
    assert_same_rows(
        *(one_hot.build_importance_table(spark, model) for model in (actual, expected))
    )


def test_saved_cohort_model_scores_large_input_in_batches(few, both_ways, tmp_path):
    one_hot.fit_one_hot_model(few, Trees(3, 6, 0.2)).write().overwrite().save(
        str(tmp_path)
    )
    model = PipelineModel.load(str(tmp_path))
    season = expr("CASE id % 3 WHEN 0 THEN 'new' WHEN 1 THEN season END")
    edge_case_df = few.withColumn("season", season)
    actual, expected = both_ways(
        lambda: one_hot.score_saved_model(model, str(tmp_path), edge_case_df)
    )
    assert "UDF(" in get_physical_plan(expected) and "UDF(" not in get_physical_plan(
        actual
    )
    assert collect_predictions(actual) == pytest.approx(
        collect_predictions(model.transform(edge_case_df)), 1e-12
    )
