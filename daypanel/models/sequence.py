"""A recurrent neural network that forecasts a day's minimum from the series' preceding days.

Spark builds the sequences with a window and assigns them to mini-batches by hashing their key. At
each step, every task sums the gradients for its partition of one mini-batch, an aggregation
combines the partial sums, and Adam (Kingma and Ba, 2015) updates the weights. The sum is independent
of partitioning, so the weights are too. Only the aggregated gradient is collected to the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    datediff,
    lag,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from daypanel.columns import READING_KEY, SHORT_MEAN, TARGET, TEMPERATURE_COLUMNS
from daypanel.errors import SplitError
from daypanel.operators.features import series_window
from daypanel.sources.storage import save_table, temporary_folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEQUENCE_LENGTH = 14
N_CHANNELS = len(TEMPERATURE_COLUMNS) + 1
HIDDEN_SIZE = 16

# Input and output temperatures are anomalies from the weekly mean, divided by this scale.
TEMPERATURE_SCALE = 5.0

_CELL_INPUT_SIZE = N_CHANNELS + HIDDEN_SIZE + 1
N_WEIGHTS = _CELL_INPUT_SIZE * HIDDEN_SIZE + HIDDEN_SIZE + 1

# Sequences per chunk, small enough that hidden states stay in the CPU cache between time steps.
_CHUNK_ROWS = 256

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
_MOST_METHOD_BYTES = 8000

# Adam's exponential decay rates for the first and second moment estimates.
_ADAM_BETAS = np.array([[0.8], [0.99]])


def add_sequences(daily_df: DataFrame) -> DataFrame:
    """Add a ``sequence`` of each row's preceding rows, oldest first, to daily rows with history.

    Each time step holds the three temperatures and a recency value that decays with the row's age
    in days, so the model can detect gaps. Missing values and missing steps are filled with 0.
    """
    values = []
    for offset in range(SEQUENCE_LENGTH, 0, -1):
        for name in TEMPERATURE_COLUMNS:
            anomaly = lag(name, offset).over(series_window()) - col(SHORT_MEAN)
            values.append(anomaly / TEMPERATURE_SCALE)
        values.append(
            offset / datediff("date", lag("date", offset).over(series_window()))
        )
    return daily_df.withColumn(
        "sequence", array([zeroifnull(v).cast("float") for v in values])
    )


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the size of generated methods, unless the user has already set a limit.

    Evaluate :func:`add_sequences` inside this context, or Spark generates a single method that is
    too large to JIT-compile.
    """
    if is_unset := spark.conf.get(METHOD_LIMIT, None) is None:
        spark.conf.set(METHOD_LIMIT, _MOST_METHOD_BYTES)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(METHOD_LIMIT)


def _to_tensor(sequences: pa.Array) -> np.ndarray:
    return sequences.flatten().to_numpy().reshape(-1, SEQUENCE_LENGTH, N_CHANNELS)


def _unpack_weights(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (
        weights[: _CELL_INPUT_SIZE * HIDDEN_SIZE].reshape(
            _CELL_INPUT_SIZE, HIDDEN_SIZE
        ),
        weights[_CELL_INPUT_SIZE * HIDDEN_SIZE :],
    )


def _chunk_slices(n_rows: int) -> list[slice]:
    return [
        slice(start, start + _CHUNK_ROWS) for start in range(0, n_rows, _CHUNK_ROWS)
    ]


def forward(
    weights: np.ndarray, sequences: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward pass, returning the outputs and the cell inputs by time step, input and row.

    Each cell input concatenates the step's channels, the hidden state and a bias term of 1.
    """
    cell, readout = _unpack_weights(weights)
    cell_inputs = np.zeros((SEQUENCE_LENGTH + 1, _CELL_INPUT_SIZE, len(sequences)))
    cell_inputs[:SEQUENCE_LENGTH, :N_CHANNELS] = sequences.transpose(1, 2, 0)
    cell_inputs[:, -1] = 1
    for step in range(SEQUENCE_LENGTH):
        np.tanh(cell.T @ cell_inputs[step], out=cell_inputs[step + 1, N_CHANNELS:-1])
    return readout @ cell_inputs[SEQUENCE_LENGTH, N_CHANNELS:], cell_inputs


def compute_gradient(
    weights: np.ndarray, sequences: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the mean Huber loss, which limits the influence of faulty readings."""
    cell, readout = _unpack_weights(weights)
    grad_cell = np.zeros_like(cell)
    grad_readout = np.zeros_like(readout)
    for chunk in _chunk_slices(len(targets)):
        outputs, cell_inputs = forward(weights, sequences[chunk])
        grad_outputs = np.clip(outputs - targets[chunk], -1, 1) / len(targets)
        grad_readout += cell_inputs[SEQUENCE_LENGTH, N_CHANNELS:] @ grad_outputs
        grad_hidden = np.outer(readout[:-1], grad_outputs)
        for step in reversed(range(SEQUENCE_LENGTH)):
            grad_preactivation = grad_hidden * (
                1 - cell_inputs[step + 1, N_CHANNELS:-1] ** 2
            )
            grad_cell += cell_inputs[step] @ grad_preactivation.T
            grad_hidden = cell[N_CHANNELS:-1] @ grad_preactivation
    return np.concatenate([grad_cell.ravel(), grad_readout])


def _sum_gradients(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's gradient sum and row count for a training step."""
    grad_sum, n_rows = np.zeros_like(weights), 0
    for batch in batches:
        sequences = _to_tensor(batch["sequence"])
        targets = batch["departure"].to_numpy()
        grad_sum += len(targets) * compute_gradient(weights, sequences, targets)
        n_rows += len(targets)
    indices = np.arange(N_WEIGHTS)
    yield pa.record_batch(
        {"slot": indices, "total": grad_sum, "n_rows": np.full_like(indices, n_rows)}
    )


def _mean_gradient(weights: np.ndarray, examples_df: DataFrame) -> np.ndarray:
    sums_df = examples_df.mapInArrow(
        partial(_sum_gradients, weights), "slot long, total double, n_rows long"
    )
    means_df = sums_df.groupBy("slot").agg(F.sum("total") / F.sum("n_rows"))
    return np.array([mean for _, mean in sorted(means_df.collect())])


@dataclass(frozen=True)
class SequenceModel:
    """A fitted recurrent network, stored as a flat weight vector."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        n_steps: int = 60,
        n_batches: int = 12,
        learning_rate: float = 0.05,
        seed: int = 42,
    ) -> SequenceModel:
        """Fit on all of ``train_df``: :func:`add_sequences` output with target and weekly mean.

        Mini-batches are used round-robin, so training runs for ``n_steps / n_batches`` epochs.
        """
        anomaly = ((col(TARGET) - col(SHORT_MEAN)) / TEMPERATURE_SCALE).alias(
            "departure"
        )
        batch_id = pmod(
            xxhash64(lit(seed), *READING_KEY), min(n_batches, n_steps)
        ).alias("lot")
        weights = np.random.default_rng(seed).normal(0, 0.1, N_WEIGHTS)
        moments = np.zeros((2, N_WEIGHTS))
        with temporary_folder(train_df.sparkSession) as temp_dir:
            examples_df = save_table(
                train_df.select("sequence", anomaly, batch_id), temp_dir, "lot"
            )
            batch_ids = sorted(examples_df.agg(collect_set("lot")).first()[0])
            if not batch_ids:
                raise SplitError("there are no rows to fit a model on")
            for step in range(n_steps):
                gradient = _mean_gradient(
                    weights,
                    examples_df.filter(col("lot") == batch_ids[step % len(batch_ids)]),
                )
                moments = _ADAM_BETAS * moments + (1 - _ADAM_BETAS) * [
                    gradient,
                    gradient**2,
                ]
                m_hat, v_hat = moments / (1 - _ADAM_BETAS ** (step + 1))
                weights = weights - learning_rate * (1 - step / n_steps) * m_hat / (
                    np.sqrt(v_hat) + 1e-6
                )
        return cls(weights)

    def score(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the predicted minimum temperature as ``output_col``."""
        weights = self.weights

        @arrow_udf("double")
        def predict_anomaly(sequences: pa.Array) -> pa.Array:
            tensor = _to_tensor(sequences)
            outputs = [
                forward(weights, tensor[chunk])[0]
                for chunk in _chunk_slices(len(tensor))
            ]
            return pa.array(np.concatenate(outputs))

        return df.withColumn(
            output_col,
            col(SHORT_MEAN) + TEMPERATURE_SCALE * predict_anomaly("sequence"),
        )
