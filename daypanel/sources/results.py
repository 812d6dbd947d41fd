"""Build the JSON results document for a run, and query many such documents as tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    isnull,
    length,
    lit,
    map_entries,
    md5,
    posexplode,
    schema_of_variant,
    sort_array,
    struct,
    transform,
    translate,
    try_variant_get,
    when,
)

from daypanel.columns import TEST, TRAIN
from daypanel.functions.scores import METRICS

# Maps tree hyperparameter column names to their keys in the JSON document.
PARAMETER_NAMES = {
    "max_iter": "maxIter",
    "max_depth": "maxDepth",
    "step_size": "stepSize",
}

# Leaf fields are VARIANT because a typed read would coerce "1.5" to a number and 7 to a string.
DOCUMENT_SCHEMA = """STRUCT<
    best_params: STRUCT<maxIter: VARIANT, maxDepth: VARIANT, stepSize: VARIANT>,
    models: MAP<STRING, STRUCT<
        train: STRUCT<mae: VARIANT, rmse: VARIANT, r2: VARIANT>,
        test: STRUCT<mae: VARIANT, rmse: VARIANT, r2: VARIANT>>>,
    feature_importance: ARRAY<STRUCT<feature: VARIANT, importance: VARIANT>>>"""

# Spark's JSON parser also accepts these spellings of infinity, which are invalid in a results
# document unless they appear inside a string.
_NONSTANDARD_INFINITY_PATTERN = (
    r'\A(?:"(?:[^"\\]++|\\.)*+"|(?!INF|\+I)[^"])*+(?:INF|\+I)'
)


def build_results_document(
    best_params: Mapping[str, Any],
    score_rows: Iterable[Row],
    importances: Iterable[tuple[str, float]],
) -> dict[str, Any]:
    """Build a document of best hyperparameters, metrics by model and split, and ranked features."""
    models: dict[str, dict] = {}
    for row in score_rows:
        models.setdefault(row.model, {})[row.side] = {
            metric: row[metric] for metric in METRICS
        }
    return {
        "best_params": {
            PARAMETER_NAMES[name]: value for name, value in best_params.items()
        },
        "models": models,
        "feature_importance": [
            dict(feature=name, importance=score) for name, score in importances
        ],
    }


def read_result_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Recursively read each ``metrics.json`` under ``pattern``, using its path as the run ID."""
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="metrics.json")
    return reader.text(pattern, wholetext=True).select(
        col("_metadata.file_path").alias("run_id"),
        col("_metadata.file_modification_time").alias("saved_at"),
        col("value").alias("body"),
    )


def _cast_variant(value: Column, json_types: str, data_type: str) -> Column:
    return when(
        schema_of_variant(value).rlike(f"^({json_types})"), value.try_cast(data_type)
    )


def _finite_number(value: Column) -> Column:
    number = _cast_variant(value, "BIGINT|DECIMAL|DOUBLE", "double")
    return when(F.abs(number) < float("inf"), number)


def parse_documents(runs_df: DataFrame) -> DataFrame:
    """Parse ``body`` into ``document``, which is null unless the body is exactly one JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the body is
    wrapped in an array with its own checksum as a sentinel. The sentinel is the second element
    only if the body is a single complete value.
    """
    sentinel = md5("body")
    wrapped_json = concat(lit("["), "body", lit(',"'), sentinel, lit('"]'))
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
    parsed_df = runs_df.withColumn(
        "values", from_json(wrapped_json, "ARRAY<VARIANT>", options)
    )
    is_valid = get("values", 1).try_cast("string") == sentinel
    is_valid &= ~col("body").rlike(_NONSTANDARD_INFINITY_PATTERN)
    document = when(is_valid, try_variant_get(get("values", 0), "$", DOCUMENT_SCHEMA))
    return parsed_df.withColumn("document", document).drop("values")


def find_unreadable_runs(parsed_df: DataFrame) -> DataFrame:
    """Return runs that could not be parsed, with a ``reason`` of 'absent' or 'malformed'."""
    reason = when(length("body") > 0, "malformed").otherwise("absent").alias("reason")
    return parsed_df.filter(isnull("document")).select("run_id", "saved_at", reason)


def _best_param_columns() -> list[Column]:
    best_params = col("document.best_params")
    return [
        _cast_variant(best_params["maxIter"], "BIGINT", "int").alias("max_iter"),
        _cast_variant(best_params["maxDepth"], "BIGINT", "int").alias("max_depth"),
        _finite_number(best_params["stepSize"]).alias("step_size"),
    ]


def scores_by_metric(parsed_df: DataFrame, models: Iterable[str]) -> DataFrame:
    """Return one row per run, split and metric, with a column for each of ``models``."""
    scores = col("document.models")
    metric_structs = (
        struct(
            lit(split).alias("side"),
            lit(metric).alias("metric"),
            *(
                _finite_number(scores[model][split][metric]).alias(model.lower())
                for model in models
            ),
        )
        for split in (TRAIN, TEST)
        for metric in METRICS
    )
    top_feature = _cast_variant(
        get("document.feature_importance", 0)["feature"], "STRING", "string"
    )
    return parsed_df.select(
        "run_id",
        inline(array(*metric_structs)),
        *_best_param_columns(),
        top_feature.alias("top_feature"),
    )


def compare_models(parsed_df: DataFrame, split: str = "test") -> DataFrame:
    """Return one row per run and model with its ``split`` metrics, ranked by MAE within the run."""

    def to_sortable_struct(entry: Column) -> Column:
        mae, rmse, r2 = (
            _finite_number(entry["value"][split][name]).alias(name) for name in METRICS
        )
        model = translate(entry["key"], "_", " ").alias("model")
        return struct(mae.isNull().alias("unscored"), mae, model, rmse, r2)

    models = sort_array(transform(map_entries("document.models"), to_sortable_struct))
    return parsed_df.select(
        "run_id", "document", posexplode(models).alias("slot", "scores")
    ).select(
        "run_id",
        *(f"scores.{name}" for name in ("model", *METRICS)),
        *_best_param_columns(),
        (col("slot") + 1).alias("mae_rank"),
    )


def leading_features(parsed_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the first ``top_n`` features of each run, in stored order."""
    top_features = posexplode(F.slice("document.feature_importance", 1, top_n)).alias(
        "slot", "entry"
    )
    return parsed_df.select("run_id", top_features).select(
        "run_id",
        (col("slot") + 1).alias("feature_rank"),
        _cast_variant(col("entry.feature"), "STRING", "string").alias("feature"),
        _finite_number(col("entry.importance")).alias("importance"),
    )
