"""Tests for the challenger models: the recurrent network and the graph model."""

import tracemalloc

import numpy as np
import pytest

from daypanel.models import graph, sequence
from daypanel.operators.daily import daily_minima, build_daily_series
from daypanel.operators.features import add_daily_history_features
from tests.support import assert_same_rows, create_df, make_series


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.3, sequence.N_WEIGHTS)
    inputs = rng.normal(size=(9, sequence.SEQUENCE_LENGTH, sequence.N_CHANNELS))
    targets = rng.normal(size=9)

    def huber_loss(params):
        abs_error = abs(sequence.forward(params, inputs)[0] - targets)
        return np.where(abs_error < 1, abs_error**2 / 2, abs_error - 0.5).mean()

    steps = 1e-6 * np.eye(len(weights))
    numerical_gradient = [
        (huber_loss(weights + step) - huber_loss(weights - step)) / 2e-6
        for step in steps
    ]
    assert sequence.compute_gradient(weights, inputs, targets) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_sequences_do_not_leak_target(spark):
    def build_sequences(last_value):
        daily_df = build_daily_series(
            create_df(spark, make_series([*map(float, range(20)), last_value]))
        )
        return sequence.add_sequences(add_daily_history_features(daily_df)).select(
            "date", "sequence"
        )

    assert sorted(build_sequences(0.0).collect()) == sorted(
        build_sequences(50.0).collect()
    )


def test_weights_are_independent_of_partition_count(spark):
    daily_df = build_daily_series(
        create_df(
            spark, make_series(np.random.default_rng(1).normal(0, 3, 300).tolist())
        )
    )
    train_df = sequence.add_sequences(add_daily_history_features(daily_df)).dropna(
        subset="rolling_7d_min_temp"
    )
    expected, actual = (
        sequence.SequenceModel.fit(train_df.repartition(n), 6, 3).weights
        for n in (1, 8)
    )
    assert expected == pytest.approx(actual, abs=1e-9)


def test_graph_signals_do_not_leak_target(spark):
    neighbours_df = spark.sql(
        "VALUES ('a', 'b', 5d), ('b', 'a', 5d) AS t(station_id, neighbour_id, distance_km)"
    )

    def build_signals(last_value):
        readings_df = create_df(
            spark,
            make_series([1.0, 4.0, last_value], "a")
            + make_series([2.0, 0.0, last_value], "b"),
        )
        df = graph.propagate_signals(
            daily_minima(readings_df, ["station_id"]), neighbours_df
        )
        return df.filter("NOT is_next_day").drop("min_temp_c")

    signals_df = build_signals(0.0)
    assert_same_rows(signals_df, build_signals(50.0))
    last_row = signals_df.filter("station_id = 'a' AND date = '2020-01-03'").first()
    assert (last_row.rise_0, last_row.rise_1, last_row.rise_2) == pytest.approx(
        (3, -2, 3)
    )


def test_large_batch_gradient_uses_bounded_memory():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.3, sequence.N_WEIGHTS)
    targets = rng.normal(size=10_000)
    inputs = rng.normal(size=(10_000, sequence.SEQUENCE_LENGTH, sequence.N_CHANNELS))
    tracemalloc.start()
    gradient = sequence.compute_gradient(weights, inputs, targets)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 4 * 2**20
    batch_gradients = [
        sequence.compute_gradient(weights, inputs[n::100], targets[n::100])
        for n in range(100)
    ]
    assert gradient == pytest.approx(np.mean(batch_gradients, axis=0), abs=1e-12)
