"""Network-wide model jobs: feature encoding, forecasting and experiments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from daypanel.columns import (
    HISTORY_FEATURES,
    PREVIOUS_MIN,
    READING_KEY,
    SERIES_KEY,
    SHORT_MEAN,
    TARGET,
)
from daypanel.concurrency import run_concurrently
from daypanel.functions.dates import is_train, side
from daypanel.functions.scores import mae
from daypanel.models import experiments
from daypanel.models.boosting import SEED, Trees
from daypanel.models.network import NetworkModel
from daypanel.models.vectors import VectorLayout, index_labels
from daypanel.operators.cohort import capital_series
from daypanel.operators.daily import daily_minima
from daypanel.operators.features import build_daily_features
from daypanel.operators.geography import build_geography_lookup
from daypanel.operators.replay import replayed_inputs
from daypanel.operators.revisions import overlay, winning_reports
from daypanel.operators.skew import join_lookup
from daypanel.operators.split import split_by_year, add_random_fold, add_time_fold
from daypanel.plans.features import network_features, next_day_features, train_features
from daypanel.plans.spatial import station_networks
from daypanel.sources.storage import new_scratch_path, materialize, save_table
from daypanel.sources.tables import InputTables
from daypanel.sources.versioned import VersionedTable

FORECAST_KEY = [*SERIES_KEY, "forecast_date"]


def _materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(network_features(spark, data_dir))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index of every categorical label, including labels unseen in training.

    Each column's most frequent training label has index 0. Unseen labels share the index ``width``
    and are one-hot encoded as all zeros, so many such rows mean the model needs retraining.
    """
    return index_labels(network_features(spark, data_dir), is_train())


def model_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the one-hot vectors and their train-fitted layout; return the vectors as plain columns.

    The eleven scaled numeric features come first, followed by one block per categorical feature.
    Each ``_slot`` column holds the position of its block's 1, or null for a label unseen in
    training.
    """
    output = output or new_scratch_path(spark, "vectors")
    features_df = _materialize_features(spark, data_dir)
    layout = VectorLayout.fit(features_df.filter(is_train()))
    layout.save(f"{output}/layout")
    vectors_df = layout.apply(features_df).select(
        *READING_KEY, *layout.plain_columns, "features"
    )
    return save_table(vectors_df, f"{output}/vectors").drop("features")


def network_model_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trees: Trees = Trees(),
) -> DataFrame:
    """Fit one model on the train split and save it with its predictions for every series and day.

    Writes ``model`` (readable with :meth:`NetworkModel.load`) and ``predictions`` under ``output``.
    Each row includes the previous minimum so that any subset can be compared with persistence.
    """
    output = output or new_scratch_path(spark, "network-model")
    features_df = _materialize_features(spark, data_dir)
    model = NetworkModel.fit(features_df.filter(is_train()), trees)
    scored_df = model.score(features_df)
    scored_df = scored_df.select(
        *READING_KEY, side().alias("side"), TARGET, PREVIOUS_MIN, "prediction"
    )
    _, predictions_df = run_concurrently(
        spark,
        lambda: model.save(spark, f"{output}/model"),
        lambda: save_table(scored_df, f"{output}/predictions"),
    )
    return predictions_df


def _upsert_forecasts(forecasts_df: DataFrame, output: str) -> DataFrame:
    """Upsert rows into the ``forecasts`` table, keyed by series and forecast date."""
    forecasts_df = materialize(forecasts_df)
    year = F.year("forecast_date")
    table = VersionedTable(
        forecasts_df.sparkSession, f"{output}/forecasts", year, forecasts_df.schema
    )
    table.swap(forecasts_df.select(FORECAST_KEY), forecasts_df)
    return forecasts_df


def next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trees: Trees = Trees(),
) -> DataFrame:
    """Forecast each series' next day from the full history and upsert it by series and date.

    Rows for other dates remain in the ``forecasts`` table; a rerun overwrites only its own rows.
    """
    features_df = _materialize_features(spark, data_dir)
    model = NetworkModel.fit(features_df, trees)
    forecasts_df = experiments.forecast_next_day(
        model, features_df, next_day_features(spark, data_dir)
    )
    forecasts_df = forecasts_df.select(
        *FORECAST_KEY, PREVIOUS_MIN, SHORT_MEAN, "prediction"
    )
    return _upsert_forecasts(
        forecasts_df, output or new_scratch_path(spark, "next-day")
    )


def daily_forecast_replay(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trees: Trees = Trees(),
    first_day: date = date(2013, 1, 1),
) -> DataFrame:
    """Replay daily forecasts using the reports available at noon and join them to final readings.

    This estimates production error, where inputs arrive late and uncorrected. A single model is
    fitted on all days before ``first_day``. The ``forecasts`` table keeps one row per series and
    date across reruns, and ``daily_errors`` holds each day's counts and errors.
    """
    output = output or new_scratch_path(spark, "replay")
    tables = InputTables(spark, data_dir)
    in_replay_period = col("date") >= first_day
    features_df = materialize(
        network_features(spark, data_dir).filter(~in_replay_period)
    )
    weather_df, feed_df = tables.weather, tables.feed
    model, inputs_df = run_concurrently(
        spark,
        lambda: NetworkModel.fit(features_df, trees),
        lambda: replayed_inputs(weather_df, feed_df, first_day),
    )
    forecasts_df = experiments.forecast_next_day(model, features_df, inputs_df)

    final_reports_df = materialize(winning_reports(feed_df.filter(in_replay_period)))
    actuals_df = daily_minima(
        overlay(weather_df.filter(in_replay_period), final_reports_df)
    )
    verified_df = forecasts_df.join(
        actuals_df.withColumnRenamed("date", "forecast_date"), FORECAST_KEY, "left"
    )
    verified_df = verified_df.select(
        *FORECAST_KEY, "season", *HISTORY_FEATURES, "prediction", TARGET
    )
    verified_df = _upsert_forecasts(verified_df, output)
    daily_errors_df = verified_df.groupBy("forecast_date").agg(
        count("*").alias("n_forecasts"),
        count(TARGET).alias("n_verified"),
        mae("prediction").alias("model_mae"),
        mae(PREVIOUS_MIN).alias("persistence_mae"),
    )
    save_table(daily_errors_df, f"{output}/daily_errors")
    return verified_df


def model_skill_by_region(
    spark: SparkSession, data_dir: str, trees: Trees = Trees()
) -> DataFrame:
    """Compare the model with the naive forecasts by region on the test split.

    A single model is fitted for the full network. ``skill`` is its relative error reduction over
    persistence in each region; a negative value means persistence performs better.
    """
    train_df, test_df = split_by_year(_materialize_features(spark, data_dir))
    scored_df = NetworkModel.fit(train_df, trees).score(test_df)
    return experiments.skill_by_group(scored_df, ["continent", "region"])


def feature_group_ablation(
    spark: SparkSession, data_dir: str, trees: Trees = Trees()
) -> DataFrame:
    """Measure each feature group's contribution by refitting the model without it.

    Importance is split among correlated features, whereas ablation isolates a group's unique
    contribution. Returns one row per variant, with the increase in test error relative to 'all'.
    """
    return experiments.ablate(_materialize_features(spark, data_dir), trees)


def time_blocked_validation(
    spark: SparkSession, data_dir: str, trees: Trees = Trees(), n_folds: int = 3
) -> DataFrame:
    """Cross-validate on time blocks, since random folds give optimistic scores on daily weather.

    With random folds, the days adjacent to a held-out day leak into training. Returns one row per
    block of training days; the test split is never used.
    """
    train_df = materialize(train_features(spark, data_dir))
    return experiments.hold_out_folds(add_time_fold(train_df, n_folds), trees)


def network_holdout_validation(
    spark: SparkSession, data_dir: str, trees: Trees = Trees(), n_folds: int = 3
) -> DataFrame:
    """Cross-validate with folds grouped by station network to estimate error at a new location.

    Each station is held out together with its close neighbors, whose near-duplicate readings would
    otherwise leak into training.
    """
    networks_df = station_networks(spark, data_dir)
    folds_df = add_random_fold(networks_df, n_folds, SEED, ["network_id"]).select(
        "station_id", "fold"
    )
    train_df = join_lookup(
        train_features(spark, data_dir), materialize(folds_df), ["station_id"]
    )
    return experiments.hold_out_folds(materialize(train_df), trees).drop(
        "first_date", "last_date"
    )


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, trees: Trees = Trees()
) -> DataFrame:
    """Run a walk-forward backtest that retrains the model at the start of each year.

    Returns one row per year from 2010 onward, each from a new model fitted on all earlier years. If
    errors do not decrease with more history, frequent retraining is unlikely to help.
    """
    return experiments.walk_forward(_materialize_features(spark, data_dir), trees)


def noncapital_transfer(
    spark: SparkSession, data_dir: str, trees: Trees = Trees()
) -> DataFrame:
    """Forecast non-capital stations with a model trained only on capitals.

    Shows whether results for capitals generalize to other locations. Returns one row per series and
    test day, with persistence and the capitals' mean minimum as baselines.
    """
    tables = InputTables(spark, data_dir)
    geography_df = build_geography_lookup(tables.cities, tables.countries)
    capitals_df = materialize(capital_series(geography_df))
    capital_features_df = build_daily_features(
        join_lookup(tables.weather, capitals_df, SERIES_KEY, "semi"), geography_df
    )
    features_df = network_features(spark, data_dir)
    scored_df = experiments.transfer(
        features_df, capitals_df, trees, known_features=capital_features_df
    )
    return scored_df.select(
        *READING_KEY, TARGET, PREVIOUS_MIN, "constant_prediction", "prediction"
    )


def per_continent_models(
    spark: SparkSession, data_dir: str, trees: Trees = Trees()
) -> DataFrame:
    """Fit a separate model per continent and return its test predictions.

    Compare these with the single network model's predictions to see whether separate models help.
    Continents with no training rows get no predictions.
    """
    scored_df = experiments.fit_per_group(
        _materialize_features(spark, data_dir), "continent", trees
    )
    return scored_df.select(
        *READING_KEY,
        "continent",
        TARGET,
        "n_train",
        "constant_prediction",
        "prediction",
    )


def boosting_curve(
    spark: SparkSession, data_dir: str, trees: Trees = Trees()
) -> DataFrame:
    """Compute train and test error per boosting iteration to help choose the number of trees.

    Returns one row per ensemble size, all from a single fit. Rising test error with falling train
    error indicates overfitting.
    """
    train_df, test_df = split_by_year(_materialize_features(spark, data_dir))
    return experiments.error_by_size(
        NetworkModel.fit(train_df, trees), train_df, test_df
    )
