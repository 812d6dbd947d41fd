"""The cohort model: an MLlib pipeline of boosted trees over scaled and one-hot encoded features.

One-hot encoding suits a cohort, whose size is set by configuration. For a whole network, where the
cardinality of place names grows with the data, see :mod:`daypanel.models.network`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml import feature as ml
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col

from daypanel.columns import MODEL_FEATURES, NUMERIC_FEATURES, CATEGORICAL_FEATURES
from daypanel.errors import SplitError
from daypanel.models.boosting import (
    SEED,
    Trees,
    build_direct_training_set,
    fit_trees,
    prepare_for_scoring,
    training_set,
)
from daypanel.models.mllib_trees import BatchedModel
from daypanel.sources.storage import create_small_df


def build_one_hot_encoder(
    numeric_cols: Sequence[str] = NUMERIC_FEATURES,
    categorical_cols: Sequence[str] = CATEGORICAL_FEATURES,
) -> Pipeline:
    """Build the ``features`` pipeline: numerics scaled to unit variance, then one-hot vectors.

    Labels not seen during fitting are encoded as all zeros. Labels are prefixed with '=' because
    MLlib rejects empty ones.
    """
    label_cols, index_cols, one_hot_cols = (
        [f"{c}_{suffix}" for c in categorical_cols]
        for suffix in ("label", "rank", "block")
    )
    label_exprs = ", ".join(
        f"concat('=', {column}) AS {label}"
        for column, label in zip(categorical_cols, label_cols)
    )
    return Pipeline(
        stages=[
            ml.VectorAssembler(inputCols=list(numeric_cols), outputCol="numbers"),
            ml.StandardScaler(inputCol="numbers", outputCol="scaled", withMean=False),
            ml.SQLTransformer(statement=f"SELECT *, {label_exprs} FROM __THIS__"),
            ml.StringIndexer(
                inputCols=label_cols, outputCols=index_cols, handleInvalid="keep"
            ),
            ml.OneHotEncoder(
                inputCols=index_cols, outputCols=one_hot_cols, dropLast=True
            ),
            ml.VectorAssembler(
                inputCols=["scaled", *one_hot_cols], outputCol="features"
            ),
        ]
    )


def _get_one_hot_labels(model: PipelineModel) -> list[tuple[str, str]]:
    """Return the (column, label) pair for each one-hot slot of the feature vector."""
    indexer = next(
        stage for stage in model.stages if isinstance(stage, ml.StringIndexerModel)
    )
    return [
        (column.removesuffix("_label"), label.removeprefix("="))
        for column, labels in zip(indexer.getInputCols(), indexer.labelsArray)
        for label in labels
    ]


def encoded_feature_array(encoder: PipelineModel) -> Column:
    """Return the encoder's output as an array of native Spark expressions, which is much faster."""
    assembler, scaler = encoder.stages[:2]
    scaled = [
        col(name) * (1 / std if std else 0.0)
        for name, std in zip(assembler.getInputCols(), scaler.std.toArray().tolist())
    ]
    indicators = [
        col(name).eqNullSafe(label) for name, label in _get_one_hot_labels(encoder)
    ]
    return array([value.cast("double") for value in (*scaled, *indicators)])


def fit_one_hot_model(
    train_df: DataFrame, params: Trees = Trees(), seed: int = SEED
) -> PipelineModel:
    """Fit the encoder and trees on ``train_df``. The model's ``transform`` adds ``prediction``."""
    n_rows = train_df.count()
    if n_rows == 0:
        raise SplitError("there are no rows to fit a model on")
    encoder = build_one_hot_encoder().fit(train_df)
    features = encoded_feature_array(encoder)
    direct_set = build_direct_training_set(
        train_df, MODEL_FEATURES, encoder, features, n_rows, params.max_depth
    )
    ensemble = fit_trees(
        direct_set or training_set(train_df, MODEL_FEATURES, encoder, n_rows),
        params,
        seed,
    )
    return PipelineModel([*encoder.stages, ensemble])


def score_saved_model(model: PipelineModel, path: str, df: DataFrame) -> DataFrame:
    """Add ``prediction`` using the model loaded from ``path``. Large inputs are scored in batches."""
    trees_path = f"{path}/stages/{len(model.stages) - 1}_*"
    ensemble = prepare_for_scoring(
        df.sparkSession, model.stages[-1], trees_path, df.count()
    )
    if isinstance(ensemble, BatchedModel):
        scored_df = ensemble.transform(
            df.withColumn("features", encoded_feature_array(model))
        )
    else:
        scored_df = model.transform(df)
    return scored_df.select(*df.columns, "prediction")


def get_boosting_params(model: PipelineModel) -> Trees:
    """Return the hyperparameters that a fitted or reloaded model was trained with."""
    ensemble = model.stages[-1]
    return Trees(ensemble.getMaxIter(), ensemble.getMaxDepth(), ensemble.getStepSize())


def _get_feature_importances(
    model: PipelineModel,
) -> list[tuple[str, str | None, float]]:
    """Return (column, label, importance) for each vector slot. Numeric features have label None."""
    slots = [
        (name, None) for name in model.stages[0].getInputCols()
    ] + _get_one_hot_labels(model)
    importances = model.stages[-1].featureImportances.toArray().tolist()
    return [
        (*slot, importance) for slot, importance in zip(slots, importances, strict=True)
    ]


def rank_numeric_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """Return the numeric features by descending importance. Ties keep feature vector order."""
    importances = [
        (name, importance)
        for name, label, importance in _get_feature_importances(model)
        if label is None
    ]
    return sorted(importances, key=lambda entry: -entry[1])


def build_importance_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Build a table of gain-based importances by feature and label. The importances sum to 1."""
    ranks = {
        name: rank
        for rank, (name, _) in enumerate(rank_numeric_importances(model), start=1)
    }
    return create_small_df(
        spark,
        [
            (name, label or "", label is None, importance, ranks.get(name))
            for name, label, importance in _get_feature_importances(model)
        ],
        "feature string, label string, is_numeric boolean, importance double, numeric_rank int",
    )
