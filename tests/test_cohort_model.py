"""Tests comparing one-hot encoding and hyperparameter tuning with their MLlib equivalents."""

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from daypanel.columns import NUMERIC_FEATURES, TARGET, CATEGORICAL_FEATURES
from daypanel.errors import SplitError
from daypanel.functions.dates import is_train
from daypanel.models import tuning
from daypanel.models.boosting import Trees
from daypanel.models.one_hot import build_one_hot_encoder
from daypanel.models.vectors import VectorLayout, read_vectors
from daypanel.operators.split import add_random_fold, add_time_fold
from daypanel.plans import capitals, forecasts
from daypanel.plans.features import network_features
from daypanel.settings import TuningSettings
from daypanel.sources.storage import materialize
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def features(spark, fronts_dir):
    return materialize(network_features(spark, fronts_dir))


def vectors(df):
    return {(row.station_id, row.date): row.features.toArray() for row in df.collect()}


def test_joined_vectors_match_mllib(spark, fronts_dir, features, tmp_path):
    expanded_df = forecasts.model_vectors(spark, fronts_dir, str(tmp_path))
    actual = vectors(read_vectors(spark, f"{tmp_path}/vectors"))
    expected = vectors(
        build_one_hot_encoder().fit(features.filter(is_train())).transform(features)
    )
    assert actual.keys() == expected.keys()
    assert all(actual[key] == pytest.approx(vector) for key, vector in expected.items())

    # Of this station's four categorical values, only the season appears in the training data.
    unseen_station_vectors = [
        vector for (station_id, _), vector in actual.items() if station_id == "005"
    ]
    assert {
        sum(vector[len(NUMERIC_FEATURES) :]) for vector in unseen_station_vectors
    } == {1}

    reloaded_layout = VectorLayout.load(spark, f"{tmp_path}/layout")
    assert_same_rows(
        reloaded_layout.apply(features).select(expanded_df.columns), expanded_df
    )


@pytest.mark.parametrize(("metric", "fold_by"), [("mae", "random"), ("r2", "time")])
def test_tuning_matches_mllib_cross_validator(features, metric, fold_by):
    # Tree splits on location features tie, and the tie-break only affects this station's single row.
    train_df = features.filter(is_train()).filter("station_id != '006'")
    settings = TuningSettings((2, 4), (2,), (0.1,), 2, fold_by, metric)
    cv_scores = tuning.cross_validate(train_df, settings)

    gbt = GBTRegressor(labelCol=TARGET, maxDepth=2, stepSize=0.1, seed=settings.seed)
    cross_validator = CrossValidator(
        estimator=Pipeline(stages=[build_one_hot_encoder(), gbt]),
        estimatorParamMaps=ParamGridBuilder().addGrid(gbt.maxIter, [2, 4]).build(),
        evaluator=RegressionEvaluator(labelCol=TARGET, metricName=metric),
        numFolds=2,
        foldCol="fold",
        parallelism=2,
    )
    use_time_folds = fold_by == "time"
    folds_df = (
        add_time_fold(train_df, 2)
        if use_time_folds
        else add_random_fold(train_df, 2, settings.seed)
    )
    assert list(cv_scores.values()) == pytest.approx(
        cross_validator.fit(folds_df).avgMetrics
    )
    assert tuning.select_best_candidate(cv_scores, metric) == Trees(4, 2, 0.1)


def test_tie_break_selects_simplest_candidate():
    tied_scores = {
        Trees(100, 5, 0.05): 1.0,
        Trees(50, 7, 0.05): 1.0,
        Trees(50, 5, 0.1): 1.0,
    }
    assert tuning.select_best_candidate(
        tied_scores | {Trees(50, 5, 0.05): 1.1}
    ) == Trees(50, 5, 0.1)


def test_cross_validation_raises_on_too_few_rows(features):
    with pytest.raises(SplitError, match="too few train rows"):
        tuning.cross_validate(features.limit(2), TuningSettings())


def test_importances_cover_all_features_and_sum_to_one(spark, fronts_dir):
    rows = capitals.feature_importance(spark, fronts_dir, Trees(4, 3, 0.3)).collect()
    ranked_rows = sorted(
        (row for row in rows if row.is_numeric), key=lambda row: row.numeric_rank
    )
    categories = [(row.feature, row.label) for row in rows if not row.is_numeric]
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert {row.feature for row in ranked_rows} == set(NUMERIC_FEATURES)
    assert ranked_rows == sorted(ranked_rows, key=lambda row: -row.importance)
    assert len(categories) == 2 * len(CATEGORICAL_FEATURES)
    assert ("city_name", "") in categories
