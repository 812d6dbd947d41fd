"""Tests for the station network model and its experiments, evaluated on held-out data."""

from datetime import date

import pytest

from daypanel.columns import PREVIOUS_MIN, TARGET
from daypanel.functions.dates import is_train
from daypanel.models.boosting import Trees
from daypanel.plans import forecasts, sql
from daypanel.plans.features import network_features
from tests import fronts
from tests.support import assert_same_rows, query_duckdb, write_tables

TREES = Trees(max_iter=5, max_depth=4, step_size=0.3)


@pytest.fixture(scope="module")
def table(fronts_dir):
    """Return the feature table computed by the reference SQL query."""
    return query_duckdb(fronts_dir, sql.load_statement("network_features")).to_pandas()


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("model"))


@pytest.fixture(scope="module")
def predictions(spark, fronts_dir, output):
    return forecasts.network_model_predictions(spark, fronts_dir, output, TREES)


@pytest.fixture(scope="module")
def held_out(predictions):
    return predictions.where("side = 'test'").toPandas()


def mae(pdf, prediction_col="prediction"):
    return (pdf[prediction_col] - pdf[TARGET]).abs().mean(skipna=False)


def test_model_scores_every_row_and_beats_persistence_baseline(
    predictions, held_out, table
):
    assert predictions.count() == len(table)
    assert mae(held_out) < 0.8 * mae(held_out, PREVIOUS_MIN)


def test_fit_is_independent_of_test_rows_and_row_order(spark, predictions, tmp_path):
    tables = fronts.build_tables()
    tables["daily_weather"] = [
        (*row[:3], "Other", 40.0, 45.0, 50.0) if row[2] and row[2].year >= 2010 else row
        for row in reversed(tables["daily_weather"])
    ]
    modified_dir = write_tables(tmp_path, n_files=4, **tables)
    refitted_df = forecasts.network_model_predictions(spark, modified_dir, trees=TREES)
    assert_same_rows(refitted_df.where(is_train()), predictions.where(is_train()))


def test_weighted_regional_mae_matches_overall_mae(spark, fronts_dir, held_out):
    regions_pdf = forecasts.model_skill_by_region(spark, fronts_dir, TREES).toPandas()
    assert regions_pdf.model_mae.dot(regions_pdf.n_rows) == pytest.approx(
        mae(held_out) * len(held_out)
    )
    assert list(regions_pdf.skill) == pytest.approx(
        1 - regions_pdf.model_mae / regions_pdf.persistence_min_mae
    )


def test_boosting_curve_decreases_and_ends_at_final_model_error(
    spark, fronts_dir, held_out
):
    curve_pdf = (
        forecasts.boosting_curve(spark, fronts_dir, TREES)
        .toPandas()
        .set_index("n_trees")
    )
    assert curve_pdf.train_rmse.is_monotonic_decreasing
    assert curve_pdf.test_mae[TREES.max_iter] == pytest.approx(mae(held_out))
    assert list(curve_pdf.index[curve_pdf.is_lowest]) == [curve_pdf.test_mae.idxmin()]


def test_ablating_history_features_increases_mae_most(spark, fronts_dir, held_out):
    ablation_pdf = forecasts.feature_group_ablation(spark, fronts_dir, TREES).toPandas()
    assert list(ablation_pdf.n_features) == [15, 12, 13, 14, 9, 11, 10]
    assert list(ablation_pdf.test_mae - ablation_pdf.mae_increase) == pytest.approx(
        [mae(held_out)] * 7
    )
    assert ablation_pdf.variant[ablation_pdf.mae_increase.idxmax()] == "no_history"


def test_time_blocked_validation_trains_on_remaining_folds(spark, fronts_dir, table):
    train_pdf = table[table.year < 2010]
    fold_ids = 3 * (train_pdf.date.rank(method="dense") - 1) // train_pdf.date.nunique()
    results = forecasts.time_blocked_validation(spark, fronts_dir, TREES).collect()
    assert [row.fold for row in results] == [0, 1, 2]
    for row in results:
        validation_pdf = train_pdf[fold_ids == row.fold].assign(
            constant=train_pdf[fold_ids != row.fold][TARGET].mean()
        )
        assert row[1:4] == (
            validation_pdf.date.min(),
            validation_pdf.date.max(),
            len(validation_pdf),
        )
        assert row.constant_mae == pytest.approx(mae(validation_pdf, "constant"))
        assert (
            row.model_mae
            < row.persistence_mae
            == pytest.approx(mae(validation_pdf, PREVIOUS_MIN))
        )


def test_duplicate_stations_are_held_out_in_same_fold(spark, tmp_path):
    tables = fronts.build_tables(spell_degrees=15)
    original_dir = write_tables(tmp_path / "single", **tables)
    for name in ("daily_weather", "cities"):
        tables[name] += [
            (f"{station_id} twin", *rest) for station_id, *rest in tables[name]
        ]
    duplicated_dir = write_tables(tmp_path / "twinned", **tables)

    original_pdf, duplicated_pdf = (
        forecasts.network_holdout_validation(
            spark, data_dir, TREES, n_folds=2
        ).toPandas()
        for data_dir in (original_dir, duplicated_dir)
    )
    assert list(duplicated_pdf.n_rows) == list(2 * original_pdf.n_rows)
    assert list(duplicated_pdf.persistence_mae) == pytest.approx(
        original_pdf.persistence_mae
    )
    assert (duplicated_pdf.model_mae < duplicated_pdf.constant_mae).all()


def test_walk_forward_backtest_trains_on_all_prior_years(spark, fronts_dir, table):
    results = forecasts.walk_forward_backtest(spark, fronts_dir, TREES).collect()
    assert [row[:3] for row in results] == [
        (year, (table.year < year).sum(), (table.year == year).sum())
        for year in (2010, 2011)
    ]
    assert all(
        row.model_mae < min(row.model_rmse, row.persistence_mae) for row in results
    )


def test_model_trained_on_capitals_generalizes_to_other_stations(spark, tmp_path):
    data_dir = write_tables(tmp_path, **fronts.build_tables(spell_degrees=15))
    features_pdf = query_duckdb(
        data_dir, sql.load_statement("network_features")
    ).to_pandas()
    predictions_pdf = forecasts.noncapital_transfer(spark, data_dir, TREES).toPandas()
    train_pdf = features_pdf[
        features_pdf.station_id.isin(["001", "003"]) & (features_pdf.year < 2010)
    ]
    assert set(predictions_pdf.station_id) == {"002", "004", "005", "006"}
    assert list(predictions_pdf.constant_prediction.unique()) == pytest.approx(
        [train_pdf[TARGET].mean()]
    )
    assert mae(predictions_pdf) < mae(predictions_pdf, "constant_prediction")


def test_fits_one_model_per_continent_with_training_data(spark, fronts_dir, table):
    predictions_pdf = forecasts.per_continent_models(
        spark, fronts_dir, TREES
    ).toPandas()
    train_counts = table[table.year < 2010].continent.value_counts().to_dict()
    assert dict(zip(predictions_pdf.continent, predictions_pdf.n_train)) == train_counts
    assert train_counts["Delta"] == 1 and "Gamma" not in train_counts
    assert mae(predictions_pdf) < 0.8 * mae(predictions_pdf, "constant_prediction")
