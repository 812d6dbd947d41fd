"""Simple exponential smoothing with the smoothing factor tuned per series.

Smoothing is a recurrence, which Spark could only evaluate as an interpreted fold over an array.
Instead, Spark collects each series' daily minima into an array, bounded by the number of calendar
days, and NumPy iterates over the days, vectorized across all alphas and all series in an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, count_if, sort_array, struct

from daypanel.columns import SERIES_KEY, TARGET
from daypanel.functions.dates import SPLIT_YEAR, is_train
from daypanel.functions.scores import TIE_TOLERANCE

ALPHAS = tuple(tenths / 10 for tenths in range(1, 11))


def _best_fit(alphas: np.ndarray) -> Column:
    """Return a struct of the best alpha, its total absolute train and test errors, and its final level.

    The best alpha minimizes train MAE. Ties go to the smallest, given ascending ``alphas``.
    """

    @arrow_udf("alpha double, train_missed double, test_missed double, level double")
    def fit(minima: pa.Array, n_train: pa.Array) -> pa.Array:
        values = minima.flatten().to_numpy()
        lengths = minima.value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        last_train_idx = n_train.to_numpy()
        levels = np.repeat(values[offsets, None], len(alphas), axis=1)
        abs_error_sums = np.zeros((2, *levels.shape))
        for day in range(1, lengths.max(initial=0)):
            active_idx = np.flatnonzero(lengths > day)
            actual = values[offsets[active_idx] + day, None]
            split_idx = (day > last_train_idx[active_idx]).astype(int)
            abs_error_sums[split_idx, active_idx] += abs(actual - levels[active_idx])
            levels[active_idx] = alphas * actual + (1 - alphas) * levels[active_idx]

        train_mae = abs_error_sums[0] / last_train_idx[:, None]
        best_idx = np.argmax(
            train_mae - train_mae.min(axis=1, keepdims=True) <= TIE_TOLERANCE, axis=1
        )
        best_results = (
            matrix[np.arange(len(best_idx)), best_idx]
            for matrix in (*abs_error_sums, levels)
        )
        field_names = ["alpha", "train_missed", "test_missed", "level"]
        return pa.StructArray.from_arrays(
            [alphas[best_idx], *best_results], field_names
        )

    return fit("minima", "n_train")


def tune_smoothing(
    daily_minima: DataFrame,
    alphas: Sequence[float] = ALPHAS,
    split_year: int = SPLIT_YEAR,
) -> DataFrame:
    """Select each series' smoothing factor on the train split and evaluate it on the test split."""
    series_df = daily_minima.groupBy(*SERIES_KEY).agg(
        sort_array(collect_list(struct("date", TARGET)))[TARGET].alias("minima"),
        (count_if(is_train(split_year)) - 1).alias("n_train"),
        count_if(~is_train(split_year)).alias("n_test"),
    )
    fitted_df = series_df.filter("n_train > 0").withColumn(
        "fit", _best_fit(np.sort(alphas))
    )
    return fitted_df.selectExpr(
        *SERIES_KEY,
        "fit.alpha",
        "n_train",
        "n_test",
        "fit.train_missed / n_train AS train_mae",
        "try_divide(fit.test_missed, n_test) AS test_mae",
        "fit.level AS next_prediction",
    )
