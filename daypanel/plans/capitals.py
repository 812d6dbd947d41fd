"""Forecast jobs for the capital cohort: the full pipeline, individual stages and variants."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from daypanel.columns import PREVIOUS_MIN, TEST, TRAIN
from daypanel.errors import StageError
from daypanel.functions import scores
from daypanel.functions.dates import side
from daypanel.models import one_hot
from daypanel.models.boosting import Trees
from daypanel.models.tuning import tune_and_fit
from daypanel.operators.quality import count_nulls_per_column
from daypanel.operators.split import check_split, split_by_year
from daypanel.operators.verification import diebold_mariano_test
from daypanel.plans.staged import NAIVE_COLUMNS, ForecastRun, run
from daypanel.settings import parse_settings
from daypanel.sources.csv_files import round_trip_csv
from daypanel.sources.storage import (
    new_scratch_path,
    materialize,
    save_table,
    create_small_df,
)
from daypanel.sources.tables import InputTables

log = logging.getLogger(__name__)

# Configuration overrides, keyed by section name.
ConfigSections = Mapping[str, Mapping[str, Any]]

# A broader study: more capitals, a three-day forecast horizon, longer windows and a later split.
WIDE_STUDY = {
    "data": {"top_n_cities": 25},
    "features": {
        "lag_days": 3,
        "rolling_window_7d": 14,
        "rolling_window_30d": 60,
        "trend_lag": 5,
    },
    "split": {"split_year": 2011},
}


def configuration(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sections: ConfigSections | None = None,
) -> dict[str, Any]:
    """Build the configuration for the tables in ``data_dir``, applying ``sections`` overrides."""
    tables = InputTables(spark, data_dir)
    sections = sections or {}
    data_config = {
        "raw_weather_path": tables.path("daily_weather"),
        "cities_path": tables.path("cities"),
        "countries_path": tables.path("countries"),
        "register_format": tables.file_format("cities"),
        **sections.get("data", {}),
    }
    output = (
        output or data_config.get("output_path") or new_scratch_path(spark, "forecast")
    )
    return {**sections, "data": data_config | {"output_path": output}}


def _run_through_stage(
    stage: str,
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    sections: ConfigSections | None,
) -> ForecastRun:
    return run(
        spark,
        configuration(spark, data_dir, output, sections),
        stage,
        with_earlier=True,
    )


def compare_with_baselines(forecast_run: ForecastRun) -> DataFrame:
    """Compare an evaluated run's model with the naive forecasts, per split and metric."""
    split_stats = forecast_run.report("features")
    evaluation_report = forecast_run.report("evaluate")
    metrics_by_model = evaluation_report["models"]
    return create_small_df(
        forecast_run.spark,
        [
            (
                split_name,
                metric,
                split_stats[split_name]["n_rows"],
                *(
                    model_metrics[split_name][metric]
                    for model_metrics in metrics_by_model.values()
                ),
                *evaluation_report["best_params"].values(),
            )
            for split_name in (TRAIN, TEST)
            for metric in scores.METRICS
        ],
        "side string, metric string, n_rows long, "
        + "".join(f"{model.lower()} double, " for model in metrics_by_model)
        + "max_iter int, max_depth int, step_size double",
    )


def _summary_aggregates() -> list[Column]:
    return [
        count("*").alias("n_rows"),
        count_distinct("city_name").alias("n_cities"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ]


def describe_stages(
    forecast_run: ForecastRun,
    stages: Sequence[str] = ("ingest", "features", "baselines"),
) -> DataFrame:
    """Report the counts and date range of each stage's output, and whether this run reused it."""
    summary_dfs = (
        forecast_run.table(stage).agg(
            lit(stage).alias("stage"),
            lit(forecast_run.outcomes[stage].reused).alias("reused"),
            *_summary_aggregates(),
        )
        for stage in stages
    )
    return reduce(DataFrame.union, summary_dfs)


def forecast_full_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sections: ConfigSections | None = None,
) -> DataFrame:
    """Run all stages from the raw files and compare the tuned model with the naive forecasts.

    Returns one row per split and metric. The stage tables, the model and ``metrics.json`` are
    saved under ``output``; ``sections`` overrides settings by configuration section.
    """
    return compare_with_baselines(
        _run_through_stage("all", spark, data_dir, output, sections)
    )


def ingest_stage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sections: ConfigSections | None = None,
) -> DataFrame:
    """Return cleaned readings with geography for the top ten capital series by record count.

    Cleaning only drops readings with no minimum. If a series appears twice in the lookup tables,
    the join duplicates each of its readings.
    """
    return _run_through_stage("ingest", spark, data_dir, output, sections).table(
        "ingest"
    )


def features_stage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sections: ConfigSections | None = None,
) -> DataFrame:
    """Build the cohort's feature table, with one row per reading labeled as train or test.

    History features use row-based windows within each series. Rows with any null are then dropped,
    including at least the first two of each series. Runs the ingest stage first unless it has
    already completed.
    """
    return _run_through_stage("features", spark, data_dir, output, sections).table(
        "features"
    )


def configured_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sections: ConfigSections = WIDE_STUDY,
) -> DataFrame:
    """Build the cohort's feature table with non-default settings.

    ``sections`` holds the overrides. Column names do not depend on the lags or window sizes, so
    downstream stages need no changes.
    """
    return _run_through_stage("features", spark, data_dir, output, sections).table(
        "features"
    )


def train_stage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sections: ConfigSections | None = None,
) -> DataFrame:
    """Tune, refit and save the cohort's model; return each candidate's cross-validated error.

    By default, twelve candidates are evaluated with three-fold cross-validation on the train split.
    ``persistence_mae`` is included as a baseline.
    """
    return _run_through_stage("train", spark, data_dir, output, sections).table("train")


def evaluate_stage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sections: ConfigSections | None = None,
) -> DataFrame:
    """Score every row with the saved model and the naive forecasts, and write ``metrics.json``.

    Uses the feature table and model already saved under ``output``, regardless of the settings that
    produced them. Neither is ever rebuilt, and the job fails if either is missing.
    """
    return run(
        spark, configuration(spark, data_dir, output, sections), "evaluate"
    ).table("evaluate")


def model_gain_significance(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sections: ConfigSections | None = None,
) -> DataFrame:
    """Test whether the tuned model significantly beats each naive forecast on the test split.

    A gain of a few percent may be noise from a few favorable weeks. Returns one row per naive
    forecast, with the mean daily gain in degrees and its standard error. A model already saved
    under ``output`` is tested as is; otherwise the stages up to and including training run first.
    """
    forecast_run = ForecastRun(
        spark, parse_settings(configuration(spark, data_dir, output, sections))
    )
    evaluated_run = run(
        spark, forecast_run.settings, "evaluate", not forecast_run.is_finished("train")
    )
    test_df = evaluated_run.table("evaluate").filter(col("side") == TEST)
    return diebold_mariano_test(test_df, "prediction", NAIVE_COLUMNS)


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    trees: Trees = Trees(),
    sections: ConfigSections | None = None,
) -> DataFrame:
    """Compute the importance of each numeric feature and one-hot category in the cohort's model.

    Returns one row per feature vector slot; the importances sum to 1. Numeric features are also
    ranked separately.
    """
    forecast_run = _run_through_stage("features", spark, data_dir, None, sections)
    train_df = forecast_run.table("features").filter(col("side") == TRAIN)
    model = one_hot.fit_one_hot_model(train_df, trees, forecast_run.settings.model.seed)
    return one_hot.build_importance_table(spark, model)


def csv_handoff_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sections: ConfigSections | None = None,
) -> DataFrame:
    """Export the feature table to CSV, then tune and score using only the reloaded data.

    Intended for teams that exchange features as files. Returns each split's counts, date range and
    metrics. The CSV directory, tuning candidates and importances are saved under ``handoff``.
    """
    forecast_run = _run_through_stage("features", spark, data_dir, output, sections)
    features_df = forecast_run.table("features").drop("side")
    if (
        null_counts := count_nulls_per_column(features_df)
        .filter("n_null > 0")
        .collect()
    ):
        raise StageError(
            f"the model table has nulls in {[row.column_name for row in null_counts]}"
        )
    reloaded_df = round_trip_csv(features_df, forecast_run.path("handoff/features_csv"))

    split_year = forecast_run.settings.split.split_year
    train_df, test_df = split_by_year(reloaded_df, split_year)
    log.info("sides: %s", check_split(train_df, test_df))
    model, candidates_df = tune_and_fit(
        materialize(train_df), forecast_run.settings.model
    )
    save_table(candidates_df, forecast_run.path("handoff/candidates"))
    save_table(
        one_hot.build_importance_table(spark, model),
        forecast_run.path("handoff/importances"),
    )
    persistence_mae = scores.mae(PREVIOUS_MIN).alias("persistence_mae")
    grouped_by_split = model.transform(reloaded_df).groupBy(
        side(split_year).alias("side")
    )
    return grouped_by_split.agg(
        *_summary_aggregates(), persistence_mae, *scores.metrics()
    )
