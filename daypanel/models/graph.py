"""A joint forecast for all stations, learned over their nearest-neighbour graph.

This is a simplified graph convolution (Wu et al., "Simplifying Graph Convolutional Networks", 2019):
each day's signals are propagated a few hops along weighted edges, and a linear readout shared by
all stations maps each station's aggregated signals to its next daily minimum.

Signals are many times larger than the minima they are derived from, so they are never shuffled.
Instead, joins partition the graph into small tiles, and each tile receives the minima of all
stations whose signals reach it.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    unix_date,
    xxhash64,
)

from daypanel.columns import PREVIOUS_MIN, TARGET
from daypanel.errors import SplitError
from daypanel.functions.geo import inverse_square_weight
from daypanel.operators.skew import repartition_by_size
from daypanel.sources.storage import materialize

# Pickle this module by value, so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The daily minimum minus its 7-day rolling mean, its 30-day rolling mean, and the previous day's
# minimum. Differences are comparable between warm and cold stations.
SIGNALS = ("above_week", "above_month", "rise")
HOPS = 2

# A larger difference indicates a sentinel value or a unit error. Signals and target changes are
# clipped to this limit so that one outlier cannot dominate the least-squares fit. Every day is
# still used and scored.
_MAX_SIGNAL_DEGREES = 25.0

_RIDGE_PENALTY = 1e-4

# Any variance below this is rounding error in a constant column.
_MIN_VARIANCE = 1e-10

# Large groups of stations that share neighbours are salted into tiles of about this size.
_TILE_STATIONS = 32

# Within a tile, (station, date) is encoded as one key: station index * _STATION_STRIDE + date.
_STATION_STRIDE = 2**33


def _clip_signal(difference: Column) -> Column:
    return greatest(
        least(difference, lit(_MAX_SIGNAL_DEGREES)), lit(-_MAX_SIGNAL_DEGREES)
    )


def _signal_columns(hop: int) -> list[str]:
    return [f"{signal}_{hop}" for signal in SIGNALS]


def _assign_tiles(neighbours_df: DataFrame, hops: int) -> DataFrame:
    """Assign each station to its own ``tile`` and to all others its signals reach within ``hops``.

    Stations are grouped by their lowest reachable ID, so their neighbourhoods mostly overlap.
    """
    edges_df = neighbours_df.selectExpr("station_id AS member", "neighbour_id")
    endpoints_df = neighbours_df.select(
        explode(array("station_id", "neighbour_id")).alias("station_id")
    )
    reachable_df = endpoints_df.distinct().withColumn("member", col("station_id"))
    for _ in range(hops):
        next_hop_df = reachable_df.join(edges_df, "member").select(
            "station_id", "neighbour_id"
        )
        reachable_df = reachable_df.union(next_hop_df).distinct()
    reachable_df = materialize(reachable_df)

    anchors_df = reachable_df.groupBy("station_id").agg(F.min("member").alias("anchor"))
    salt = pmod(xxhash64("station_id"), ceil(col("count") / _TILE_STATIONS))
    primary_tiles_df = anchors_df.join(anchors_df.groupBy("anchor").count(), "anchor")
    primary_tiles_df = primary_tiles_df.select(
        "station_id", xxhash64("anchor", salt).alias("tile")
    )
    members_df = reachable_df.join(primary_tiles_df, "station_id").groupBy(
        "tile", "member"
    )
    members_df = members_df.agg(
        bool_or(col("member") == col("station_id")).alias("is_own")
    )
    return members_df.withColumnRenamed("member", "station_id")


def _compute_station_signals(day_keys: np.ndarray, minima: np.ndarray) -> np.ndarray:
    """Compute ``SIGNALS`` for the ascending ``day_keys`` from current and earlier ``minima``."""
    ends = np.arange(1, len(day_keys) + 1)
    signals = []
    for window_days in (7, 30):
        starts = np.searchsorted(day_keys, day_keys - window_days, side="right")
        sums = np.add.reduceat(
            np.append(minima, 0), np.column_stack([starts, ends]).ravel()
        )[::2]
        signals.append(minima - sums / (ends - starts))
    signals.append(
        np.where(np.roll(day_keys, 1) == day_keys - 1, minima - np.roll(minima, 1), 0)
    )
    return np.fmax(np.fmin(signals, _MAX_SIGNAL_DEGREES), -_MAX_SIGNAL_DEGREES)


def _propagate_in_tile(tile: pa.Table, hops: int) -> pa.Table:
    """Compute :func:`propagate_signals` rows for a tile's own stations, given a row per member."""
    series = tile["days"].combine_chunks()
    station_indices = series.value_parent_indices().to_numpy()
    dates, minima = (values.to_numpy() for values in series.flatten().flatten())
    order = np.argsort(station_indices * _STATION_STRIDE + dates, kind="stable")
    dates, minima = dates[order], minima[order]
    day_keys = station_indices * _STATION_STRIDE + dates

    # Expand each edge to one entry per day on which both endpoints have a minimum.
    index_by_id = {
        station_id: idx for idx, station_id in enumerate(tile["station_id"].to_pylist())
    }
    offsets = np.searchsorted(station_indices, np.arange(len(tile) + 1))
    daily_edges = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for idx, edges in enumerate(tile["edges"].to_pylist()):
        rows = np.arange(offsets[idx], offsets[idx + 1])
        for edge in edges or ():
            if edge["neighbour_id"] in index_by_id:
                neighbour_keys = (
                    day_keys[rows]
                    + (index_by_id[edge["neighbour_id"]] - idx) * _STATION_STRIDE
                )
                neighbour_rows = np.searchsorted(day_keys, neighbour_keys) % len(
                    day_keys
                )
                is_match = day_keys[neighbour_rows] == neighbour_keys
                daily_edges.append(
                    (
                        rows[is_match],
                        neighbour_rows[is_match],
                        np.full(is_match.sum(), edge["weight"]),
                    )
                )
    receivers, senders, weights = map(np.concatenate, zip(*daily_edges))
    norm_weights = weights / np.bincount(receivers, weights, len(day_keys))[receivers]

    signals = list(_compute_station_signals(day_keys, minima))
    for _ in range(hops):
        messages = (
            norm_weights * signal[senders] for signal in signals[-len(SIGNALS) :]
        )
        signals += [
            np.bincount(receivers, values, len(day_keys)).astype(float)
            for values in messages
        ]
    signal_cols = [name for hop in range(hops + 1) for name in _signal_columns(hop)]
    columns = {
        "station_id": tile["station_id"].take(station_indices),
        "date": pa.array(dates + 1, pa.date32()),
        TARGET: pa.array(
            np.roll(minima, -1), mask=np.roll(day_keys, -1) != day_keys + 1
        ),
        PREVIOUS_MIN: minima,
        "is_next_day": np.diff(station_indices, append=-1) != 0,
    }
    return pa.table(columns | dict(zip(signal_cols, signals))).filter(
        tile["is_own"].take(station_indices)
    )


def propagate_signals(
    minima_df: DataFrame, neighbours_df: DataFrame, hops: int = HOPS, n_days: int = 0
) -> DataFrame:
    """Build next-day forecast features from each station's daily minima.

    ``date`` is the forecast day, and the target is that day's minimum, or null if it is missing.
    ``is_next_day`` marks each station's last row. Propagated signals are 0 where no neighbour
    reported. ``n_days`` is the approximate row count of ``minima_df``, used to size partitions.
    """
    observation = struct(unix_date("date").alias("date"), TARGET)
    series_df = minima_df.groupBy("station_id").agg(
        collect_list(observation).alias("days")
    )
    edge = struct("neighbour_id", inverse_square_weight("distance_km").alias("weight"))
    edges_df = neighbours_df.groupBy("station_id").agg(
        collect_list(edge).alias("edges")
    )
    members_df = materialize(
        _assign_tiles(neighbours_df, hops).join(edges_df, "station_id", "left")
    )

    isolated_defaults = {"tile": xxhash64("station_id"), "is_own": lit(True)}
    tiled_df = series_df.join(members_df.hint("shuffle_hash"), "station_id", "left")
    tiled_df = tiled_df.withColumns(
        {name: coalesce(name, value) for name, value in isolated_defaults.items()}
    )
    signal_cols = [name for hop in range(hops + 1) for name in _signal_columns(hop)]
    schema = (
        f"station_id string, date date, {TARGET} double, {PREVIOUS_MIN} double,"
        f" is_next_day boolean, {', '.join(f'{name} double' for name in signal_cols)}"
    )
    tiles = repartition_by_size(tiled_df, ["tile"], n_days).groupBy("tile")
    return materialize(
        tiles.applyInArrow(lambda tile: _propagate_in_tile(tile, hops), schema)
    )


def fit_readout(train_df: DataFrame, hops: int = HOPS) -> PipelineModel:
    """Regress the daily change in the minimum on signals up to ``hops`` away; 0 ignores the graph.

    Uses ridge regression on standardised columns, with all moments computed in one aggregation.
    """
    feature_cols = [name for hop in range(hops + 1) for name in _signal_columns(hop)]
    columns = [*feature_cols, "change"]
    df = train_df.withColumn("change", _clip_signal(col(TARGET) - col(PREVIOUS_MIN)))
    products = [array([avg(col(a) * col(b)) for b in columns]) for a in columns]
    moments = count("*"), array(*map(avg, columns)), array(products)
    n_rows, means, mean_products = df.agg(*moments).first()
    if n_rows == 0:
        raise SplitError("there are no rows to fit a model on")

    covariances = np.array(mean_products) - np.outer(means, means)
    has_variance = np.diag(covariances) > _MIN_VARIANCE
    coefs = np.zeros(len(feature_cols))
    if has_variance[-1]:
        active_indices = np.flatnonzero(has_variance[:-1])
        feature_cov = covariances[np.ix_(active_indices, active_indices)]
        penalty = (
            _RIDGE_PENALTY
            / np.sqrt(covariances[-1, -1])
            * np.diag(np.diag(feature_cov))
        )
        coefs[active_indices] = np.linalg.solve(
            feature_cov + penalty, covariances[active_indices, -1]
        )
    terms = [f"{coef:.17e} * {name}" for coef, name in zip(coefs, feature_cols)]
    step_expr = " + ".join([*terms, f"{means[-1] - coefs @ means[:-1]:.17e}"])
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {step_expr} AS step FROM __THIS__")]
    )


def score(
    readout: PipelineModel, df: DataFrame, output_col: str = "prediction"
) -> DataFrame:
    """Add the forecast minimum as ``output_col``."""
    forecast = (col(PREVIOUS_MIN) + col("step")).alias(output_col)
    return readout.transform(df).select(*df.columns, forecast)
