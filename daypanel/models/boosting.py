"""Reproducible training of gradient-boosted regression trees as MLlib models.

``spark.daypanel.packedFitRows``
    Minimum number of distinct rows for training with :mod:`daypanel.models.histograms`. Below it,
    Python task startup outweighs the speedup, so MLlib is used instead. Both backends use the same
    bins and split criterion, but may break ties between splits of equal gain differently.
``spark.daypanel.directFitRows``
    Minimum number of rows for packing directly from the source table; see
    :func:`build_direct_training_set`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_prepend,
    array_repeat,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StringType

from daypanel.columns import TARGET
from daypanel.concurrency import side_by_side
from daypanel.models import histograms, mllib_trees
from daypanel.settings import TuningSettings
from daypanel.sources.storage import checkpoint

SEED = TuningSettings.seed
_NUMERIC_BINS = 32

PACKED_FIT_ROWS_CONF_KEY = "spark.daypanel.packedFitRows"
_MIN_PACKED_ROWS = 100_000

DIRECT_FIT_ROWS_CONF_KEY = "spark.daypanel.directFitRows"
_MIN_DIRECT_ROWS = 1_000_000

# MLlib computes bin boundaries from a sample of 10,000 distinct rows, drawn from this many rows.
_BIN_SAMPLE_ROWS = 30_000

# Below this ratio of distinct rows, deduplication saves more than it costs.
_MIN_DISTINCT_RATIO = 0.6

# Packed rows are compact and fast to aggregate, so each task can process more of them.
_MIN_PACKED_TASK_ROWS = 100_000
_MAX_PACKED_TASK_ROWS = 8_000_000

# A fit may exceed its fair share of cores as long as each task gets this many packed rows.
_TARGET_PACKED_TASK_ROWS = 1_000_000

# Each task holds the histograms for a whole tree level. Deeper trees fall back to MLlib, which
# processes a level in batches.
_MAX_PACKED_DEPTH = 12

# Each level of each tree is a Spark job. Below the minimum, task startup overhead dominates; above
# the maximum, a partition no longer fits comfortably in an executor's cache.
_MIN_TASK_ROWS = 10_000
_MAX_TASK_ROWS = 2_000_000

# Number of trees between residual checkpoints. Every task is serialized with all trees built since
# the last checkpoint.
_CHECKPOINT_INTERVAL = 4

# monotonically_increasing_id() starts at a multiple of this in every partition.
_ROWS_PER_PARTITION_ID = 2**33


class Trees(NamedTuple):
    """Ensemble size and learning rate. Tuple ordering sorts simpler models first."""

    max_iter: int = 100
    max_depth: int = 7
    step_size: float = 0.1


class DirectTrainingSet(NamedTuple):
    """All training rows with ``features`` as arrays, plus a sample used only to compute bins."""

    rows: DataFrame
    n_rows: int
    for_bins: DataFrame


def _get_min_packed_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(PACKED_FIT_ROWS_CONF_KEY, str(_MIN_PACKED_ROWS)))


def choose_training_partitions(
    spark: SparkSession, n_rows: int, n_fits: int = 1
) -> int:
    """Return the number of partitions to use for one of ``n_fits`` concurrent fits."""
    cores_per_fit = math.ceil(spark.sparkContext.defaultParallelism / n_fits)
    return max(
        1, min(cores_per_fit, n_rows // _MIN_TASK_ROWS), n_rows // _MAX_TASK_ROWS
    )


def _required_bins(encoded_df: DataFrame) -> int:
    """Return ``maxBins``; MLlib needs one bin per category of each categorical feature."""
    nominal_attrs = (
        encoded_df.schema["features"].metadata["ml_attr"]["attrs"].get("nominal", [])
    )
    return max([_NUMERIC_BINS, *(len(attr.get("vals", ())) for attr in nominal_attrs)])


def find_high_cardinality_features(encoded_df: DataFrame) -> set[int]:
    """Return the indices of categorical features that raise the bin count for all features."""
    nominal_attrs = (
        encoded_df.schema["features"].metadata["ml_attr"]["attrs"].get("nominal", [])
    )
    return {
        attr["idx"]
        for attr in nominal_attrs
        if len(attr.get("vals", ())) > _NUMERIC_BINS
    }


def training_set(
    df: DataFrame,
    input_cols: Sequence[str],
    encoder: Transformer,
    n_rows: int,
    n_fits: int = 1,
) -> DataFrame:
    """Encode about ``n_rows`` rows for :func:`fit_trees`, on a cluster shared by ``n_fits`` fits.

    Duplicate rows are collapsed into one weighted row. Rows are partitioned and sorted by value, so
    the fit is independent of the input's physical layout. The result is checkpointed so that it is
    never recomputed during the hundreds of training passes.
    """
    n_partitions = choose_training_partitions(df.sparkSession, n_rows, n_fits)
    key_cols = [*input_cols, TARGET]
    grouped = (
        df.select(*key_cols).repartition(n_partitions, *key_cols).groupBy(*key_cols)
    )
    weighted_df = grouped.agg(count("*").cast("double").alias("weight"))
    encoded_df = encoder.transform(weighted_df.sortWithinPartitions(*key_cols))

    # MLlib rejects more bins than rows. Pad with zero-weight copies of each partition's first row,
    # which do not affect the fit.
    is_first = monotonically_increasing_id() % _ROWS_PER_PARTITION_ID == 0
    zero_weights = array_repeat(
        lit(0.0), is_first.cast("int") * _required_bins(encoded_df)
    )
    padded_df = encoded_df.withColumn(
        "weights", array_prepend(zero_weights, col("weight"))
    )
    return checkpoint(
        padded_df.select("features", TARGET, explode("weights").alias("weight"))
    )


def _can_pack(n_bins: int, max_depth: int) -> bool:
    return n_bins <= histograms.MAX_BINS and max_depth <= _MAX_PACKED_DEPTH


def build_direct_training_set(
    df: DataFrame,
    input_cols: Sequence[str],
    encoder: Transformer,
    features: Column,
    n_rows: int,
    max_depth: int,
) -> DirectTrainingSet | None:
    """Build a direct training set for large inputs, or return None if :func:`training_set` is better.

    ``features`` is an array of the values that ``encoder`` assembles into its vector. Histograms
    are independent of row order, so rows are not deduplicated, sorted, vectorized or checkpointed.
    The binning sample is selected by hashing the numeric columns, so it is independent of the
    input's physical layout.
    """
    spark = df.sparkSession
    min_direct_rows = int(
        spark.conf.get(DIRECT_FIT_ROWS_CONF_KEY, str(_MIN_DIRECT_ROWS))
    )
    if n_rows < max(min_direct_rows, _get_min_packed_rows(spark)):
        return None
    input_schema = df.select(*input_cols).schema
    numeric_cols = [
        f.name for f in input_schema if f.dataType != StringType() and not f.metadata
    ]
    sample_df = df.filter(
        pmod(xxhash64(*numeric_cols, TARGET), n_rows) < _BIN_SAMPLE_ROWS
    )
    bin_sample_df = training_set(sample_df, input_cols, encoder, _MIN_TASK_ROWS)
    is_mostly_distinct = bin_sample_df.count() >= _MIN_DISTINCT_RATIO * min(
        n_rows, _BIN_SAMPLE_ROWS
    )
    if not (is_mostly_distinct and _can_pack(_required_bins(bin_sample_df), max_depth)):
        return None
    encoded_df = df.select(features.alias("features"), TARGET, lit(1.0).alias("weight"))
    return DirectTrainingSet(encoded_df, n_rows, bin_sample_df)


def _get_vector_df(train_set: DataFrame | DirectTrainingSet) -> DataFrame:
    return train_set.for_bins if isinstance(train_set, DirectTrainingSet) else train_set


def _choose_packed_partitions(spark: SparkSession, n_rows: int, n_fits: int) -> int:
    """Return the partition count, letting a large fit use cores that smaller fits leave idle."""
    total_cores = spark.sparkContext.defaultParallelism
    cores = max(
        math.ceil(total_cores / n_fits),
        min(total_cores, n_rows // _TARGET_PACKED_TASK_ROWS),
    )
    n_waves = math.ceil(n_rows / (cores * _MAX_PACKED_TASK_ROWS))
    return max(1, min(n_waves * cores, n_rows // _MIN_PACKED_TASK_ROWS))


def choose_fit_parallelism(spark: SparkSession, n_rows: int, n_fits: int) -> int:
    """Return how many of ``n_fits`` fits, each on up to ``n_rows`` rows, to run concurrently.

    One large fit saturates the cores, and a second uses the idle time between its jobs. Any more
    would only evict each other's cached rows from executor memory.
    """
    is_large = (
        n_rows >= 2 * spark.sparkContext.defaultParallelism * _TARGET_PACKED_TASK_ROWS
    )
    return max(1, min(n_fits, 2 if is_large else TuningSettings.parallelism))


def _build_regressor(
    train_set: DataFrame | DirectTrainingSet, params: Trees, seed: int
) -> GBTRegressor:
    return GBTRegressor(
        labelCol=TARGET,
        weightCol="weight",
        maxIter=params.max_iter,
        maxDepth=params.max_depth,
        stepSize=params.step_size,
        maxBins=_required_bins(_get_vector_df(train_set)),
        checkpointInterval=_CHECKPOINT_INTERVAL,
        seed=seed,
    )


def _fit_packed_ensembles(
    train_set: DataFrame | DirectTrainingSet,
    candidates: Sequence[Trees],
    seed: int,
    n_fits: int,
    excluded_features: Sequence[Sequence[int]] = (),
) -> tuple[list[histograms.FeatureBins], list[list[histograms.Tree]]] | None:
    """Return the feature bins and each candidate's trees, or None to fall back to MLlib."""
    if isinstance(train_set, DirectTrainingSet):
        df, n_rows = train_set.rows, train_set.n_rows
    else:
        df, n_rows = train_set, train_set.count()
        max_depth = max(params.max_depth for params in candidates)
        if n_rows < _get_min_packed_rows(df.sparkSession) or not _can_pack(
            _required_bins(df), max_depth
        ):
            return None
    feature_bins = mllib_trees.find_bins(
        _get_vector_df(train_set), _build_regressor(train_set, candidates[0], seed)
    )
    n_partitions = _choose_packed_partitions(df.sparkSession, n_rows, n_fits)
    return feature_bins, histograms.boost(
        df, feature_bins, candidates, n_partitions, excluded_features
    )


def fit_trees(
    train_set: DataFrame | DirectTrainingSet,
    params: Trees = Trees(),
    seed: int = SEED,
    n_fits: int = 1,
) -> GBTRegressionModel:
    """Fit boosted trees with squared loss on a :func:`training_set` or a direct training set."""
    regressor = _build_regressor(train_set, params, seed)
    if packed_result := _fit_packed_ensembles(train_set, [params], seed, n_fits):
        feature_bins, (trees,) = packed_result
        return mllib_trees.as_model(
            _get_vector_df(train_set).sparkSession, regressor, trees, feature_bins
        )
    return regressor.fit(train_set)


def prepare_for_scoring(
    spark: SparkSession, model: GBTRegressionModel, path: str, n_rows: int
) -> GBTRegressionModel:
    """Convert ``model``, loaded from ``path``, to a batched model if that suits ``n_rows`` rows."""
    is_packable = _can_pack(model.getMaxBins(), model.getMaxDepth())
    if is_packable and n_rows >= _get_min_packed_rows(spark):
        return mllib_trees.to_batched_model(spark, model, path)
    return model


def evaluate_candidates(
    train_set: DataFrame | DirectTrainingSet,
    validation_df: DataFrame,
    candidates: Sequence[Trees],
    loss: str,
    seed: int = SEED,
    n_fits: int = 1,
    parallelism: int = 1,
) -> list[list[float]]:
    """Fit each candidate on one :func:`training_set` and return its validation loss per iteration.

    On large inputs, all candidates are trained in shared passes and evaluated in one more pass,
    without building MLlib models. Otherwise they are fitted ``parallelism`` at a time.
    """
    if packed_result := _fit_packed_ensembles(train_set, candidates, seed, n_fits):
        feature_bins, ensembles = packed_result
        steps = [
            mllib_trees.to_boosting_steps(trees, c.step_size)
            for trees, c in zip(ensembles, candidates)
        ]
        return [
            curve
            for (curve,) in mllib_trees.compute_error_curves(
                validation_df, feature_bins, steps, [loss]
            )
        ]

    def fit_and_evaluate(params: Trees) -> list[float]:
        return losses_by_size(
            _build_regressor(train_set, params, seed).fit(train_set),
            validation_df,
            loss,
        )[0]

    return side_by_side(
        train_set.sparkSession, fit_and_evaluate, candidates, parallelism
    )


def compute_ablation_errors(
    train_set: DirectTrainingSet,
    validation_df: DataFrame,
    params: Trees,
    excluded_features: Sequence[Sequence[int]],
) -> list[float | None]:
    """Return the validation MAE of an ensemble trained without each set of ``excluded_features``.

    All ensembles are trained in shared passes and evaluated in one more pass.
    """
    feature_bins, ensembles = _fit_packed_ensembles(
        train_set, [params] * len(excluded_features), SEED, 1, excluded_features
    )
    steps = [
        mllib_trees.to_boosting_steps(ensemble, params.step_size)
        for ensemble in ensembles
    ]
    curves = mllib_trees.compute_error_curves(
        validation_df, feature_bins, steps, ["absolute"]
    )
    return [curve[-1] if curve else None for (curve,) in curves]


def losses_by_size(
    model: GBTRegressionModel, encoded_df: DataFrame, *losses: str
) -> list[list[float]]:
    """Return the mean error after each boosting iteration, per loss ('absolute' or 'squared')."""
    if isinstance(model, mllib_trees.BatchedModel):
        return model.losses_by_size(encoded_df, losses)
    weighted_df = encoded_df.withColumn("weight", lit(1.0))
    return [list(model.evaluateEachIteration(weighted_df, loss)) for loss in losses]
