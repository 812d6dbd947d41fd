"""Reports built from the results documents of previous runs.

The data directory contains either the ``run_documents`` table or run output directories nested at
any depth. In the latter case, each run is identified by the path of its ``metrics.json``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from daypanel.sources import results
from daypanel.sources.storage import exists, new_scratch_path, save_table
from daypanel.sources.tables import InputTables, require_paths_exist

log = logging.getLogger(__name__)


def _load_result_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = InputTables(spark, data_dir)
    if exists(spark, tables.path("run_documents")):
        return results.parse_documents(tables.run_documents)
    require_paths_exist(spark, data_dir)
    return results.parse_documents(results.read_result_files(spark, data_dir))


def saved_model_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare test metrics across runs and models, writing unparseable runs to ``unreadable``.

    Returns one row per run and model, ranked by MAE within the run, with the run's selected tree
    hyperparameters. Missing, mistyped and infinite values are null.
    """
    unreadable_path = f"{output or new_scratch_path(spark, 'past-runs')}/unreadable"
    parsed = _load_result_documents(spark, data_dir)
    if n_unreadable := save_table(
        results.find_unreadable_runs(parsed), unreadable_path
    ).count():
        log.warning(
            "%d runs have no readable document; they are listed at %s",
            n_unreadable,
            unreadable_path,
        )
    return results.compare_models(parsed)


def saved_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 features of each run.

    Shows whether models rely on the same features across runs. Ranks follow the order in each
    document; unreadable documents produce no rows.
    """
    return results.leading_features(_load_result_documents(spark, data_dir))
