"""Grid search with cross-validation over the cohort model's tree hyperparameters.

This is much cheaper than fitting every candidate on every fold. Boosting adds trees sequentially,
so a smaller ensemble is a prefix of a larger one: only the largest is fitted, and the others are
scored from its per-iteration losses. Each fold is encoded once, with encoders fitted on its own
training rows, and on large datasets its candidates share every pass over the data.
"""

from __future__ import annotations

import logging
import math
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, var_pop

from daypanel.columns import MODEL_FEATURES, PREVIOUS_MIN, TARGET
from daypanel.concurrency import side_by_side, run_concurrently
from daypanel.errors import SplitError
from daypanel.functions.scores import mae
from daypanel.models.boosting import (
    DirectTrainingSet,
    Trees,
    evaluate_candidates,
    build_direct_training_set,
    training_set,
)
from daypanel.models.one_hot import (
    fit_one_hot_model,
    build_one_hot_encoder,
    encoded_feature_array,
)
from daypanel.operators.split import add_random_fold, add_time_fold
from daypanel.settings import TuningSettings
from daypanel.sources.storage import materialize, create_small_df

log = logging.getLogger(__name__)


class _Fold(NamedTuple):
    training: DataFrame | DirectTrainingSet
    held_out: DataFrame
    variance: float


def build_param_grid(settings: TuningSettings) -> list[Trees]:
    """Return all hyperparameter combinations, simplest first."""
    step_sizes = map(float, settings.step_size_grid)
    combinations = product(settings.max_iter_grid, settings.max_depth_grid, step_sizes)
    return [Trees(*combination) for combination in combinations]


def _metric_by_iteration(losses: list[float], fold: _Fold, metric: str) -> list[float]:
    """Convert the validation loss after each boosting iteration to the requested metric."""
    if metric == "rmse":
        return [math.sqrt(loss) for loss in losses]
    if metric == "r2":
        return [1 - loss / fold.variance for loss in losses]
    return losses


def cross_validate(train: DataFrame, settings: TuningSettings) -> dict[Trees, float]:
    """Return each candidate's validation metric, averaged over the folds."""
    spark = train.sparkSession
    if settings.fold_by == "time":
        folds_df = materialize(add_time_fold(train, settings.num_folds))
    else:
        folds_df = materialize(
            add_random_fold(train, settings.num_folds, settings.seed)
        )
    agg_exprs = count("*").alias("n_rows"), var_pop(TARGET).alias("variance")
    fold_stats = {
        row.fold: row for row in folds_df.groupBy("fold").agg(*agg_exprs).collect()
    }
    if len(fold_stats) < settings.num_folds:
        raise SplitError(
            f"there are too few train rows to fill {settings.num_folds} folds"
        )
    if settings.cv_metric == "r2" and not all(
        row.variance for row in fold_stats.values()
    ):
        raise SplitError(
            "r2 cannot rank the candidates: the target is constant in a fold"
        )

    max_trees = max(settings.max_iter_grid)
    max_iter_candidates = [
        params
        for params in reversed(build_param_grid(settings))
        if params.max_iter == max_trees
    ]
    n_parallel_fits = min(
        settings.parallelism, len(max_iter_candidates) * len(fold_stats)
    )
    n_parallel_folds = min(settings.parallelism, len(fold_stats))
    fits_per_fold = settings.parallelism // n_parallel_folds
    loss = "absolute" if settings.cv_metric == "mae" else "squared"

    def prepare_fold(fold_id: int) -> _Fold:
        train_df = folds_df.filter(col("fold") != fold_id)
        val_df = folds_df.filter(col("fold") == fold_id)
        n_rows = (
            sum(row.n_rows for row in fold_stats.values()) - fold_stats[fold_id].n_rows
        )
        encoder = build_one_hot_encoder().fit(train_df)
        feature_array = encoded_feature_array(encoder)
        max_depth = max(settings.max_depth_grid)
        if direct_set := build_direct_training_set(
            train_df, MODEL_FEATURES, encoder, feature_array, n_rows, max_depth
        ):
            return _Fold(
                direct_set,
                val_df.withColumn("features", feature_array),
                fold_stats[fold_id].variance,
            )
        encoded_df = training_set(
            train_df, MODEL_FEATURES, encoder, n_rows, n_parallel_fits
        )
        return _Fold(
            encoded_df, encoder.transform(val_df), fold_stats[fold_id].variance
        )

    def evaluate_fold(fold_id: int) -> dict[Trees, list[float]]:
        fold = prepare_fold(fold_id)
        loss_curves = evaluate_candidates(
            fold.training,
            fold.held_out,
            max_iter_candidates,
            loss,
            settings.seed,
            n_parallel_folds,
            fits_per_fold,
        )
        return {
            params: _metric_by_iteration(losses, fold, settings.cv_metric)
            for params, losses in zip(max_iter_candidates, loss_curves)
        }

    fold_curves = side_by_side(
        spark, evaluate_fold, sorted(fold_stats), n_parallel_folds
    )
    return {
        params: fmean(
            curves[params._replace(max_iter=max_trees)][params.max_iter - 1]
            for curves in fold_curves
        )
        for params in build_param_grid(settings)
    }


def select_best_candidate(scores: dict[Trees, float], metric: str = "mae") -> Trees:
    """Return the best-scoring candidate, breaking ties in favour of the simplest."""
    sign = -1 if metric == "r2" else 1
    return min(scores, key=lambda candidate: (sign * scores[candidate], candidate))


def tune_and_fit(
    train: DataFrame, settings: TuningSettings
) -> tuple[PipelineModel, DataFrame]:
    """Refit the best candidate on all of ``train``; return the model and all candidates' scores.

    If the grid has only one candidate, the refit runs concurrently with cross-validation.
    """
    first_candidate, *other_candidates = build_param_grid(settings)
    if other_candidates:
        cv_scores, model = cross_validate(train, settings), None
    else:
        cv_scores, model = run_concurrently(
            train.sparkSession,
            lambda: cross_validate(train, settings),
            lambda: fit_one_hot_model(train, first_candidate, settings.seed),
        )
    best_params = select_best_candidate(cv_scores, settings.cv_metric)
    for candidate, score in cv_scores.items():
        log.info("%s: cross-validated %s %s", candidate, settings.cv_metric, score)
    log.info("chosen: %s", best_params)
    baseline_stats = train.agg(count("*"), mae(PREVIOUS_MIN)).first()
    results_df = create_small_df(
        train.sparkSession,
        [
            (*params, *baseline_stats, score, params == best_params)
            for params, score in cv_scores.items()
        ],
        "max_iter int, max_depth int, step_size double, n_train long, persistence_mae double,"
        f" cv_{settings.cv_metric} double, is_best boolean",
    )
    return model or fit_one_hot_model(train, best_params, settings.seed), results_df
