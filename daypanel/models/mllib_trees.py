"""MLlib interop for histogram-based boosting: feature binning and model conversion."""

from __future__ import annotations

import json
import time
from collections import deque
from collections.abc import Iterator, Sequence
from itertools import chain, islice
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from daypanel.columns import TARGET
from daypanel.models import histograms
from daypanel.models.histograms import (
    BATCHES_PER_BLOCK,
    FeatureBins,
    BoostingStep,
    Tree,
    bin_batches,
    make_staged_predictor,
)
from daypanel.sources.storage import temporary_folder, write_bytes


def find_bins(train_df: DataFrame, learner: GBTRegressor) -> list[FeatureBins]:
    """Return the bins that ``learner`` would use for ``train_df``. Raises on rows MLlib rejects.

    MLlib has no public API for this, so its internals are called through the JVM gateway.
    """
    jvm = train_df.sparkSession._jvm

    def get_scala_object(name: str) -> Any:
        return getattr(getattr(jvm, f"org.apache.spark.{name}$"), "MODULE$")

    learner._transfer_params_to_java()
    java_estimator = learner._java_obj
    jdf = train_df._jdf
    category_counts = get_scala_object("ml.util.MetadataUtils").getCategoricalFeatures(
        jdf.schema().apply("features")
    )
    regression = get_scala_object("mllib.tree.configuration.Algo").Regression()
    strategy = java_estimator.getOldBoostingStrategy(
        category_counts, regression
    ).treeStrategy()
    instances = get_scala_object("ml.util.DatasetUtils").extractInstances(
        java_estimator, jdf, jvm.scala.Option.empty()
    )
    metadata = get_scala_object("ml.tree.impl.DecisionTreeMetadata").buildMetadata(
        instances, strategy, 1, "all"
    )
    splits = get_scala_object("ml.tree.impl.RandomForest").findSplits(
        instances, metadata, learner.getSeed()
    )
    return [
        (
            FeatureBins(category_counts.apply(slot))
            if metadata.isCategorical(slot)
            else FeatureBins(
                len(slot_splits) + 1,
                np.array([split.threshold() for split in slot_splits]),
            )
        )
        for slot, slot_splits in enumerate(splits)
    ]


def _build_node_table(
    number: int, tree: Tree, slots: Sequence[FeatureBins]
) -> pa.Table:
    """Build a tree's node table in MLlib's saved model format.

    Variances are set to NaN, since neither predictions nor feature importances use them.
    """
    is_leaf = tree.left < 0
    goes_left = ~tree.goes_right
    n_left = goes_left.sum(axis=1)
    split_values: list[list[float]] = [[] for _ in is_leaf]
    n_categories = np.full(len(split_values), -1, np.int32)
    for node in np.flatnonzero(~is_leaf):
        n_bins, thresholds = slots[tree.tested[node]]
        if thresholds is None:
            split_values[node] = np.flatnonzero(goes_left[node, :n_bins]).tolist()
            n_categories[node] = n_bins
        else:
            split_values[node] = [thresholds[n_left[node] - 1]]
    split = {
        "featureIndex": np.where(is_leaf, -1, tree.tested).astype(np.int32),
        "leftCategoriesOrThreshold": pa.array(split_values, pa.list_(pa.float64())),
        "numCategories": n_categories,
    }

    # After the first tree, MLlib fits the negative gradient of squared error: twice the residual.
    scale = 2 if number else 1
    nans = np.full(len(split_values), np.nan)
    moments = np.column_stack([tree.sums.real, scale * tree.sums.imag, nans]).ravel()
    nodes = {
        "id": np.arange(len(split_values), dtype=np.int32),
        "prediction": scale * tree.means,
        "impurity": nans,
        "impurityStats": pa.ListArray.from_arrays(
            np.arange(0, len(moments) + 1, 3), moments
        ),
        "rawCount": tree.sums.real.astype(np.int64),
        "gain": np.where(is_leaf, -1, scale**2 * tree.gains),
        "leftChild": tree.left.astype(np.int32),
        "rightChild": np.where(is_leaf, -1, tree.left + 1).astype(np.int32),
        "split": pa.record_batch(split).to_struct_array(),
    }
    tree_ids = np.full(len(split_values), number, np.int32)
    return pa.table(
        {"treeID": tree_ids, "nodeData": pa.record_batch(nodes).to_struct_array()}
    )


def _to_parquet_bytes(table: pa.Table) -> bytes:
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer)
    return buffer.getvalue().to_pybytes()


class BatchedModel(GBTRegressionModel):
    """A GBT model that scores batches of rows tree by tree, whereas MLlib scores row by row.

    It is saved in the standard format and loads as a plain model with identical predictions. Use
    :func:`to_batched_model` to restore batched scoring.
    """

    slots: Sequence[FeatureBins]
    steps: Sequence[BoostingStep]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        slots, steps = self.slots, self.steps

        @arrow_udf("double")
        def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            staged_predict = make_staged_predictor(steps)
            while block := list(islice(batches, BATCHES_PER_BLOCK)):
                yield pa.array(
                    deque(staged_predict(bin_batches(slots, block)), maxlen=1).pop()
                )

        features = histograms.feature_array(dataset, self.getFeaturesCol())
        return dataset.withColumn(self.getPredictionCol(), predict_udf(features))

    def losses_by_size(
        self, dataset: DataFrame, losses: Sequence[str]
    ) -> list[list[float]]:
        """Compute each mean loss ('absolute' or 'squared') after each tree, in a single pass."""
        columns = self.getFeaturesCol(), self.getLabelCol()
        return compute_error_curves(
            dataset, self.slots, [self.steps], losses, *columns
        )[0]


def compute_error_curves(
    dataset: DataFrame,
    slots: Sequence[FeatureBins],
    ensembles: Sequence[Sequence[BoostingStep]],
    losses: Sequence[str],
    features: str = "features",
    target_col: str = TARGET,
) -> list[list[list[float]]]:
    """Compute the mean error after each tree, indexed by ensemble and loss, in a single pass."""
    n_trees = sum(map(len, ensembles))

    def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_rows, absolute_sums, squared_sums = np.zeros((3, n_trees))
        predictors = [make_staged_predictor(steps) for steps in ensembles]
        while block := list(islice(batches, BATCHES_PER_BLOCK)):
            bins = bin_batches(slots, [batch["features"] for batch in block])
            targets = np.concatenate([batch["target"].to_numpy() for batch in block])
            n_rows += len(targets)
            for tree_id, predictions in enumerate(
                chain.from_iterable(predict(bins) for predict in predictors)
            ):
                errors = np.abs(predictions - targets)
                absolute_sums[tree_id] += errors.sum()
                squared_sums[tree_id] += errors @ errors
        sums = {"n_rows": n_rows, "absolute": absolute_sums, "squared": squared_sums}
        if n_rows.any():
            yield pa.record_batch({"tree": np.arange(n_trees), **sums})

    input_df = dataset.select(
        histograms.feature_array(dataset, features).alias("features"),
        col(target_col).cast("double").alias("target"),
    )
    sums_df = input_df.mapInArrow(
        sum_errors, "tree long, n_rows double, absolute double, squared double"
    )
    means_df = sums_df.groupBy("tree").agg(
        *((F.sum(c) / F.sum("n_rows")).alias(c) for c in losses)
    )
    points = iter(sorted(means_df.collect()))
    curves = [list(islice(points, len(steps))) for steps in ensembles]
    return [[[point[loss] for point in curve] for loss in losses] for curve in curves]


def to_boosting_steps(trees: Sequence[Tree], step_size: float) -> list[BoostingStep]:
    """Convert an ensemble's trees to boosting steps with scaled node values."""
    return [tree.step(tree_id, step_size) for tree_id, tree in enumerate(trees)]


def as_model(
    spark: SparkSession,
    learner: GBTRegressor,
    trees: Sequence[Tree],
    slots: Sequence[FeatureBins],
) -> BatchedModel:
    """Build a model with ``learner``'s params by saving and loading the trees in MLlib's format."""

    def build_metadata(class_name: str, param_map: dict[str, Any]) -> str:
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.regression.{class_name}",
                "timestamp": int(1000 * time.time()),
                "sparkVersion": spark.version,
                "uid": learner.uid,
                "paramMap": param_map,
                "defaultParamMap": {"impurity": "variance"},
                "numFeatures": len(slots),
                "numTrees": len(trees),
            }
        )

    param_map = {
        p.name: learner.getOrDefault(p) for p in learner.params if learner.isSet(p)
    }
    tree_metadata = build_metadata(
        "DecisionTreeRegressionModel", {"maxDepth": learner.getMaxDepth()}
    )
    metadata_columns = {
        "treeID": np.arange(len(trees), dtype=np.int32),
        "metadata": [tree_metadata] * len(trees),
        "weights": [1.0] + [learner.getStepSize()] * (len(trees) - 1),
    }
    nodes = pa.concat_tables(
        _build_node_table(tree_id, tree, slots) for tree_id, tree in enumerate(trees)
    )
    files = {
        "metadata/part-0": build_metadata("GBTRegressionModel", param_map).encode(),
        "treesMetadata/part-0.parquet": _to_parquet_bytes(pa.table(metadata_columns)),
        "data/part-0.parquet": _to_parquet_bytes(nodes),
    }
    with temporary_folder(spark) as temp_dir:
        for name, content in files.items():
            write_bytes(spark, f"{temp_dir}/{name}", content)
        loaded = GBTRegressionModel.read().session(spark).load(temp_dir)
    return _build_batched_model(
        loaded, slots, to_boosting_steps(trees, learner.getStepSize())
    )


def _build_batched_model(
    loaded: GBTRegressionModel,
    slots: Sequence[FeatureBins],
    steps: Sequence[BoostingStep],
) -> BatchedModel:
    model = BatchedModel(loaded._java_obj.copy(loaded._empty_java_param_map()))
    model._transfer_params_from_java()
    model.slots, model.steps = slots, steps
    return model


def _load_feature_bins(splits: pd.DataFrame) -> FeatureBins:
    """Reconstruct one feature's bins from its saved ``splits``."""
    if (splits.numCategories > 0).any():
        return FeatureBins(int(splits.numCategories.max()))
    thresholds = np.unique(
        [threshold for (threshold,) in splits.leftCategoriesOrThreshold]
    )
    return FeatureBins(len(thresholds) + 1, thresholds)


def _load_boosting_step(
    nodes: pd.DataFrame, weight: float, slots: Sequence[FeatureBins]
) -> BoostingStep:
    """Reconstruct one boosting step from a tree's saved nodes, which must be sorted by id."""
    children = nodes[["leftChild", "rightChild"]].to_numpy()
    split_features = nodes.featureIndex.to_numpy()
    split_values = nodes.leftCategoriesOrThreshold.to_numpy()
    goes_right = np.ones((len(nodes), max(slot.n_bins for slot in slots)), bool)
    depth, frontier = 0, np.zeros(1, int)
    while len(frontier := frontier[children[frontier, 0] >= 0]):
        for node in frontier:
            if (thresholds := slots[split_features[node]].thresholds) is None:
                goes_right[node, split_values[node].astype(int)] = False
            else:
                goes_right[
                    node, : thresholds.searchsorted(split_values[node][0]) + 1
                ] = False
        depth = depth + 1
        frontier = children[frontier].ravel()
    compact_tree = histograms.to_compact_tree(
        depth, split_features.clip(0), children, goes_right
    )
    return compact_tree, weight * nodes.prediction.to_numpy()


def to_batched_model(
    spark: SparkSession, loaded: GBTRegressionModel, path: str
) -> BatchedModel:
    """Convert the model ``loaded`` from ``path`` to a batched model by reading its saved trees."""
    saved_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    nodes_df = saved_df.select(
        "treeID", "id", "prediction", "leftChild", "rightChild", "split.*"
    )
    nodes = nodes_df.toArrow().to_pandas().sort_values(["treeID", "id"])
    slots = [
        _load_feature_bins(nodes[nodes.featureIndex == slot])
        for slot in range(loaded.numFeatures)
    ]
    weights = list(loaded.treeWeights)
    steps = [
        _load_boosting_step(tree, weights[tree_id], slots)
        for tree_id, tree in nodes.groupby("treeID")
    ]
    return _build_batched_model(loaded, slots, steps)
