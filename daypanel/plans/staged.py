"""Staged forecast pipeline for the capital cohort, in which each stage persists its output.

``ingest`` -> ``features`` -> ``baselines``, ``train`` -> ``evaluate``

Any stage can run on its own from saved upstream output. A stage's completion record under
``stages/`` is invalidated before its output is modified and rewritten only on success, so partial
output is never read. The record stores the settings and inputs used; a restart reuses the output
as long as they are unchanged.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from daypanel.columns import TARGET, TEST, TRAIN
from daypanel.concurrency import side_by_side, run_concurrently
from daypanel.errors import SettingsError, StageError
from daypanel.functions.dates import side
from daypanel.functions.nulls import count_nulls
from daypanel.models.boosting import Trees
from daypanel.models.one_hot import (
    fit_one_hot_model,
    rank_numeric_importances,
    score_saved_model,
    get_boosting_params,
)
from daypanel.models.tuning import tune_and_fit
from daypanel.operators.baselines import (
    NAIVE_FORECASTS,
    score_forecasts,
    stack_forecasts,
)
from daypanel.operators.cohort import capital_series, select_cohort, get_cohort_readings
from daypanel.operators.features import build_reading_features
from daypanel.operators.geography import build_geography_lookup
from daypanel.operators.quality import count_rows, drop_missing_target
from daypanel.operators.split import check_split
from daypanel.settings import Settings, parse_document, parse_settings
from daypanel.sources import storage
from daypanel.sources.results import build_results_document
from daypanel.sources.tables import REGISTERS, read_table, require_paths_exist

log = logging.getLogger(__name__)

INPUT_TABLES = ("daily_weather", *REGISTERS)

# Stages in execution order, each mapped to the upstream stages whose output it reads.
STAGE_DEPENDENCIES = {
    "ingest": (),
    "features": ("ingest",),
    "baselines": ("features",),
    "train": ("features",),
    "evaluate": ("features", "train"),
}

# Map each forecast name to its column in the evaluate stage's output table.
NAIVE_COLUMNS = {name: name.lower() for name in NAIVE_FORECASTS}
FORECAST_COLUMNS = {"GBT": "prediction"} | NAIVE_COLUMNS


class StageResult(NamedTuple):
    """Whether a stage's existing output was reused, and the report from when it last ran."""

    reused: bool
    report: dict[str, Any]


class ForecastRun:
    """Run pipeline stages and access their output. ``outcomes`` holds each stage's result."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings
        self.outcomes: dict[str, StageResult] = {}

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the run's output directory."""
        return f"{self.settings.data.output_path.rstrip('/')}/{name}"

    def table(self, stage: str) -> DataFrame:
        """Read the output table of ``stage``."""
        self._finished(stage)
        return self.spark.read.parquet(self.path(stage))

    def is_finished(self, stage: str) -> bool:
        """Return whether the output of ``stage`` is complete and up to date with its upstream."""
        try:
            self._finished(stage)
        except StageError:
            return False
        return True

    def report(self, stage: str) -> dict[str, Any]:
        """Return the report saved when ``stage`` ran."""
        return self._finished(stage)["report"]

    def model(self) -> PipelineModel:
        """Load the model saved by the train stage."""
        self._finished("train")
        return PipelineModel.load(self.path("model"))

    def execute(self, stage: str, force: bool = False) -> StageResult:
        """Run ``stage`` unless it has already completed with the same settings and inputs."""
        return self._attempt(
            stage, self._basis(stage), getattr(self, f"_{stage}"), force
        )

    def fit_untuned(self, trees: Trees) -> StageResult:
        """Fit and save a model with fixed hyperparameters in place of the train stage."""

        def fit() -> dict[str, Any]:
            model = fit_one_hot_model(
                self._train_rows(), trees, self.settings.model.seed
            )
            schema = "max_iter int, max_depth int, step_size double"
            return self._save_model(
                model, storage.create_small_df(self.spark, [trees], schema)
            )

        return self._attempt(
            "train", {"untuned": trees, "seed": self.settings.model.seed}, fit
        )

    def _attempt(
        self,
        stage: str,
        basis: Any,
        stage_fn: Callable[..., dict[str, Any]],
        force: bool = False,
    ) -> StageResult:
        basis = json.loads(json.dumps(basis))
        upstream_attempts = {
            name: self._finished(name)["attempt"] for name in STAGE_DEPENDENCIES[stage]
        }
        record = None if force else self._record(stage)
        reused = record is not None and (record["basis"], record["sources"]) == (
            basis,
            upstream_attempts,
        )
        if not reused:
            # Validate inputs before invalidating the record, so a failure leaves old output usable.
            inputs = self._open_inputs() if stage == "ingest" else ()
            storage.write_json(self.spark, self._record_path(stage), None)
            report = stage_fn(*inputs)
            record = {
                "attempt": uuid4().hex,
                "basis": basis,
                "sources": upstream_attempts,
                "report": report,
            }
            storage.write_json(self.spark, self._record_path(stage), record)
        log.info(
            "%s %s: %s", stage, "reused" if reused else "finished", record["report"]
        )
        self.outcomes[stage] = StageResult(reused, record["report"])
        return self.outcomes[stage]

    def _basis(self, stage: str) -> dict[str, Any]:
        """Return the stage's cache key: everything it depends on except upstream stages."""
        data_settings = self.settings.data
        if stage == "ingest":
            require_paths_exist(self.spark, *data_settings.input_paths)
            fingerprint = storage.fingerprint_files(
                self.spark, list(data_settings.input_paths)
            )
            return asdict(data_settings) | {"output_path": None, "files": fingerprint}
        if stage == "features":
            return asdict(self.settings.features) | asdict(self.settings.split)
        if stage == "train":
            return asdict(self.settings.model) | {"parallelism": None}
        return {}

    def _record_path(self, stage: str) -> str:
        return self.path(f"stages/{stage}.json")

    def _record(self, stage: str) -> dict[str, Any] | None:
        """Return the completion record, or None if ``stage`` is unfinished or output is missing."""
        outputs = [
            stage,
            *{"train": ["model"], "evaluate": ["metrics.json"]}.get(stage, []),
        ]
        if not all(storage.exists(self.spark, self.path(name)) for name in outputs):
            return None
        return storage.read_json(self.spark, self._record_path(stage))

    def _finished(self, stage: str) -> dict[str, Any]:
        """Return the completion record. Raises if it is missing or an upstream stage has rerun."""
        record = self._record(stage)
        if record is None:
            raise StageError(
                f"run stage '{stage}' first: no finished output at {self.path(stage)}"
            )
        for upstream, attempt_id in record["sources"].items():
            if (
                self._record(upstream)
                and self._finished(upstream)["attempt"] != attempt_id
            ):
                raise StageError(
                    f"stage '{stage}' is older than stage '{upstream}'; run it again"
                )
        return record

    def _open_inputs(self) -> list[DataFrame]:
        """Read the ``INPUT_TABLES`` and validate that they have the required columns."""
        data_settings = self.settings.data
        paths = dict(zip(INPUT_TABLES, data_settings.input_paths))

        def read_input(table: str) -> DataFrame:
            file_format = (
                data_settings.register_format if table in REGISTERS else "parquet"
            )
            return read_table(self.spark, paths[table], table, file_format)

        return side_by_side(self.spark, read_input, INPUT_TABLES)

    def _ingest(self, *inputs: DataFrame) -> dict[str, Any]:
        weather, cities, countries = inputs
        geography = build_geography_lookup(cities, countries)
        capitals = capital_series(geography)
        cohort, row_counts = run_concurrently(
            self.spark,
            lambda: select_cohort(weather, capitals, self.settings.data.top_n_cities),
            lambda: count_rows(dict(zip(INPUT_TABLES, inputs), capitals=capitals)),
        )

        # Observe the counts during the write to avoid a second pass over the data.
        raw_metrics = Observation()
        cleaned_metrics = Observation()
        enriched = get_cohort_readings(weather, geography, cohort).observe(
            raw_metrics, count_nulls(TARGET)
        )
        cleaned = drop_missing_target(enriched).observe(
            cleaned_metrics,
            F.count("*").alias("n_rows"),
            *map(count_nulls, enriched.columns),
        )
        storage.save_table(cleaned, self.path("ingest"))
        null_counts = {
            name: count
            for name, count in cleaned_metrics.get.items()
            if count and name != "n_rows"
        }
        if null_counts:
            log.warning("nulls remain after cleaning: %s", null_counts)
        return {
            "capital_series": row_counts.pop("capitals"),
            "rows_loaded": row_counts,
            "cohort": [series.asDict() for series in cohort],
            "rows_without_target": raw_metrics.get[TARGET],
            "rows_saved": cleaned_metrics.get["n_rows"],
            "nulls": null_counts,
        }

    def _features(self) -> dict[str, Any]:
        features = build_reading_features(self.table("ingest"), self.settings.features)
        features = features.withColumn("side", side(self.settings.split.split_year))
        saved = storage.save_table(features, self.path("features"), "side")
        split_stats = check_split(
            *(saved.filter(col("side") == name) for name in (TRAIN, TEST))
        )
        n_ingested = self.report("ingest")["rows_saved"]
        return {
            "rows_incomplete": n_ingested
            - sum(s["n_rows"] for s in split_stats.values()),
            **split_stats,
        }

    def _baselines(self) -> dict[str, Any]:
        forecasts = stack_forecasts(self.table("features"))
        output_df = forecasts.select(
            "city_name", "date", "side", "model", TARGET, "prediction"
        )
        return {
            "rows_saved": storage.save_table(output_df, self.path("baselines")).count()
        }

    def _train_rows(self) -> DataFrame:
        return self.table("features").filter(col("side") == TRAIN).drop("side")

    def _train(self) -> dict[str, Any]:
        return self._save_model(*tune_and_fit(self._train_rows(), self.settings.model))

    def _save_model(
        self, model: PipelineModel, candidates: DataFrame
    ) -> dict[str, Any]:
        model.write().overwrite().save(self.path("model"))
        storage.save_table(candidates, self.path("train"))
        return {
            "candidates": [candidate.asDict() for candidate in candidates.collect()]
        }

    def _evaluate(self) -> dict[str, Any]:
        model = self.model()
        naive_cols = [
            col(NAIVE_FORECASTS[name]).alias(alias)
            for name, alias in NAIVE_COLUMNS.items()
        ]
        scored = score_saved_model(model, self.path("model"), self.table("features"))
        scored = scored.select(
            "city_name", "date", "side", TARGET, *naive_cols, "prediction"
        )
        saved = storage.save_table(scored, self.path("evaluate"))
        document = build_results_document(
            get_boosting_params(model)._asdict(),
            score_forecasts(saved, ["side"], FORECAST_COLUMNS).collect(),
            rank_numeric_importances(model),
        )
        storage.write_json(self.spark, self.path("metrics.json"), document)
        return document


def _load_settings(
    spark: SparkSession, configuration: Settings | Mapping[str, Any] | str
) -> Settings:
    if isinstance(configuration, Settings):
        return configuration
    if not isinstance(configuration, str):
        return parse_settings(configuration)
    if (content := storage.read_bytes(spark, configuration)) is None:
        raise SettingsError(f"no configuration file at {configuration}")
    return parse_settings(parse_document(content.decode(), configuration))


def run(
    spark: SparkSession,
    configuration: Settings | Mapping[str, Any] | str,
    stage: str = "all",
    with_earlier: bool = False,
    force: bool = False,
) -> ForecastRun:
    """Run all stages or a single stage, including its dependencies if ``with_earlier`` is set.

    ``configuration`` may be a file path on any filesystem that Spark can access.
    Stages already completed with the same settings and inputs are skipped unless ``force`` is set.
    """
    settings = _load_settings(spark, configuration)
    if stage != "all" and stage not in STAGE_DEPENDENCIES:
        raise SettingsError(
            f"unknown stage {stage!r}; choose from all, {', '.join(STAGE_DEPENDENCIES)}"
        )
    selected_stages = set(STAGE_DEPENDENCIES) if stage == "all" else {stage}
    for name in reversed(STAGE_DEPENDENCIES):
        if with_earlier and name in selected_stages:
            selected_stages.update(STAGE_DEPENDENCIES[name])

    forecast_run = ForecastRun(spark, settings)
    for name in STAGE_DEPENDENCIES:
        if name in selected_stages:
            forecast_run.execute(name, force)
    return forecast_run
