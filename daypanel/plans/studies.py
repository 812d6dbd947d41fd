"""Run and compare cohort forecast experiments with different configurations."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from daypanel.concurrency import side_by_side
from daypanel.errors import StageError
from daypanel.plans.capitals import WIDE_STUDY, ConfigSections, configuration
from daypanel.plans.staged import FORECAST_COLUMNS, run
from daypanel.sources import results
from daypanel.sources.storage import new_scratch_path, read_json, save_table, write_json

EXPERIMENTS = {
    "base": {
        "model": {
            "max_iter_grid": [100],
            "max_depth_grid": [7],
            "step_size_grid": [0.1],
        }
    },
    "custom": {
        **WIDE_STUDY,
        "model": {
            "max_iter_grid": [20, 40],
            "max_depth_grid": [4, 6],
            "step_size_grid": [0.2],
            "num_folds": 2,
            "cv_metric": "rmse",
        },
    },
}


def _load_result_documents(
    spark: SparkSession, folders: Mapping[str, str]
) -> DataFrame:
    """Load and parse each completed run's results document, using its name as ``run_id``."""

    def read_document(name: str) -> DataFrame:
        required_paths = (
            f"{folders[name]}/{file}"
            for file in ("stages/evaluate.json", "metrics.json")
        )
        if not all(read_json(spark, path) for path in required_paths):
            raise StageError(f"there is no evaluated run at {folders[name]}")
        document = results.read_result_files(spark, f"{folders[name]}/metrics.json")
        return document.withColumn("run_id", lit(name))

    return results.parse_documents(reduce(DataFrame.union, map(read_document, folders)))


def compare_runs(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Return the saved scores of all four forecasts for each completed run, split and metric.

    ``folders`` maps each run name to its output directory. Nothing is fitted or written.
    """

    def count_rows_per_split(name: str) -> DataFrame:
        grouped = spark.read.parquet(f"{folders[name]}/features").groupBy("side")
        return grouped.agg(lit(name).alias("run_id"), count("*").alias("n_rows"))

    scores = results.scores_by_metric(
        _load_result_documents(spark, folders), FORECAST_COLUMNS
    )
    joined = scores.join(
        reduce(DataFrame.union, map(count_rows_per_split, folders)), ["run_id", "side"]
    )
    leading_cols = [col("run_id").alias("experiment"), "side", "metric", "n_rows"]
    return joined.select(
        *leading_cols, *scores.drop("run_id", "side", "metric").columns
    )


def leading_features(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Return the top 10 features of each completed run."""
    top_features = results.leading_features(_load_result_documents(spark, folders))
    return top_features.withColumnRenamed("run_id", "experiment")


def experiment_comparison(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    experiments: Mapping[str, ConfigSections] = EXPERIMENTS,
) -> DataFrame:
    """Run each experiment stage by stage with its own configuration and compare the results.

    Each experiment writes its ``configuration.json`` and stage output to a subdirectory of
    ``output``. The comparison is read from those, and ``leading_features`` is saved alongside them.
    """
    output = output or new_scratch_path(spark, "experiments")
    folders = {name: f"{output}/{name}" for name in experiments}

    def run_experiment(name: str) -> None:
        config_path = f"{folders[name]}/configuration.json"
        write_json(
            spark,
            config_path,
            configuration(spark, data_dir, folders[name], experiments[name]),
        )
        for stage in ("ingest", "features", "train", "evaluate"):
            run(spark, config_path, stage)

    side_by_side(spark, run_experiment, experiments)
    save_table(leading_features(spark, folders), f"{output}/leading_features")
    return compare_runs(spark, folders)
