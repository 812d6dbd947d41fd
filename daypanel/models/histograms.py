"""Distributed histogram-based gradient boosting over packed blocks of rows.

Each Spark job grows a tree by one level. Every task aggregates its rows' weights and residuals by
node and bin, and only these histograms are sent to the driver. Four optimizations keep jobs short:

* Run-length encoding: features that rarely change, such as station location, are stored per run.
* Feature bundling: the bins of several features share one code, so a row needs few additions.
* Histogram subtraction: only the smaller child is aggregated; its sibling is the parent minus it.
* Shared jobs: ensembles trained on the same rows are grown together.

A "slot" is a feature's position in the feature vector, as in MLlib.
"""

from __future__ import annotations

import gc
import math
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.types import ArrayType

from daypanel.columns import TARGET

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BINS = 1024

# Maximum number of bin combinations (codes) in a feature bundle.
_MAX_CODES = 2048

# Maximum histogram entries per bundle across all nodes. Deep levels use smaller bundles to fit.
_MAX_COLUMN_SUMS = 60_000

# Arrow batches per block: enough to amortize the fixed overhead of each array operation.
BATCHES_PER_BLOCK = 10

# Minimum average run length, in rows, for features to be run-length encoded.
_MIN_RUN_ROWS = 128

# Up to _MOST_COMPARED_DEPTH, evaluating every split on all rows is faster than per-row node
# lookups. Deeper trees are evaluated that way only for the top _COMPARED_TOP levels.
_MOST_COMPARED_DEPTH, _COMPARED_TOP = 6, 5

# A categorical split that needs more comparisons than this uses a lookup table instead.
_MAX_COMPARISONS = 8

# Trees between checkpoints of the blocks. Every task is serialized with all trees since the last.
_CHECKPOINT_INTERVAL = 20

# With more tasks than this, histograms are partially merged on the executors first.
_MAX_DIRECT_SUMS = 64

# A worker with more GC-tracked objects than this has loaded libraries since its last gc.freeze().
_MAX_TRACKED_OBJECTS = 20_000

# Relative tolerance for tied gains. The first tied split is chosen, so rounding does not decide.
_TIE_TOLERANCE = 1e-9

# Mask of run-length encoded (RLE) features, dense bins per row, RLE bins per run, and run lengths.
Bins = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

# Binned features, row weights, and residuals indexed by ensemble and row.
Block = tuple[Bins, np.ndarray, np.ndarray]

# Tree depth and, per node: the split feature, both children, and a bitmask of the bins that go
# right. A leaf's children point to the leaf itself.
CompactTree = tuple[int, np.ndarray, np.ndarray, np.ndarray]

# A fitted tree and each node's contribution to the prediction.
BoostingStep = tuple[CompactTree, np.ndarray]


class FeatureBins(NamedTuple):
    """The bins of one feature: intervals between thresholds if numeric, else one per category."""

    n_bins: int
    thresholds: np.ndarray | None = None


def feature_array(df: DataFrame, col_name: str = "features") -> Column:
    """Return the column as an array, converting from MLlib vectors if necessary."""
    is_array = isinstance(df.schema[col_name].dataType, ArrayType)
    return df[col_name] if is_array else vector_to_array(col_name)


def _bin_features(slots: Sequence[FeatureBins], features: pa.Array) -> np.ndarray:
    """Return the bin index of each value, with shape (features, rows)."""
    values = features.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(slots)).T
    if np.isnan(values).any():
        raise ValueError("a model's inputs must not be null or NaN")
    bins = np.empty(values.shape, _bin_dtype(slots))
    for slot, (_, thresholds) in enumerate(slots):
        bins[slot] = (
            values[slot]
            if thresholds is None
            else thresholds.searchsorted(values[slot])
        )
    return bins


def _bin_dtype(slots: Sequence[FeatureBins]) -> np.dtype:
    return np.min_scalar_type(max(slot.n_bins for slot in slots))


def _run_length_encode(bins: np.ndarray) -> Bins:
    """Run-length encode the features that change least often, using shared run boundaries."""
    n_rows = bins.shape[1]
    changes = bins[:, 1:] != bins[:, :-1]
    is_rle = np.zeros(len(bins), bool)
    boundaries = np.zeros(n_rows - 1, bool)
    for slot in np.argsort([np.count_nonzero(row) for row in changes], kind="stable"):
        if (
            np.count_nonzero(merged := boundaries | changes[slot]) * _MIN_RUN_ROWS
            > n_rows
        ):
            break
        is_rle[slot], boundaries = True, merged
    starts = np.append(0, np.flatnonzero(boundaries) + 1)
    return (
        is_rle,
        bins[~is_rle],
        bins[:, starts][is_rle],
        np.diff(starts, append=n_rows),
    )


def _pack_batches(
    slots: Sequence[FeatureBins], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        weights = batch["weight"].to_numpy()
        targets = batch[TARGET].to_numpy()
        values = batch["features"].flatten().to_numpy(zero_copy_only=False)
        if not (np.isfinite(values).all() and np.isfinite(targets).all()):
            raise ValueError("the inputs and targets of a fit must be finite")
        arrays = _bin_features(slots, batch["features"]), weights, targets
        yield pa.record_batch(
            [[array.tobytes()] for array in arrays], ["bins", "weights", "targets"]
        )


def _to_blocks(
    slots: Sequence[FeatureBins], n_ensembles: int, packed: Iterator[Row]
) -> Iterator[Block]:
    while rows := list(islice(packed, BATCHES_PER_BLOCK)):
        bins = [
            np.frombuffer(row.bins, _bin_dtype(slots)).reshape(len(slots), -1)
            for row in rows
        ]
        weights = np.concatenate([np.frombuffer(row.weights) for row in rows])
        targets = np.concatenate([np.frombuffer(row.targets) for row in rows])
        counts = weights.astype(np.min_scalar_type(int(weights.max())))
        yield _run_length_encode(np.hstack(bins)), counts, np.tile(
            targets, (n_ensembles, 1)
        )


def to_compact_tree(
    depth: int, split_features: np.ndarray, children: np.ndarray, goes_right: np.ndarray
) -> CompactTree:
    """Pack a tree into the compact form sent to tasks. Negative ``children`` mark a leaf."""
    children = np.where(
        children[:, :1] < 0, np.arange(len(split_features))[:, None], children
    )
    bits = np.pad(goes_right, ((0, 0), (0, -goes_right.shape[1] % 8)), "edge")
    node_dtype = np.min_scalar_type(len(split_features) - 1)
    return (
        depth,
        split_features.astype(np.int32),
        children.astype(node_dtype),
        np.packbits(bits, axis=1),
    )


def _make_tree_traverser(tree: CompactTree) -> Callable[[Bins], np.ndarray]:
    """Return a function that maps each row to the leaf it reaches."""
    depth, split_features, children, bits = tree
    goes_right = np.unpackbits(bits, axis=1)
    top_levels = depth if depth <= _MOST_COMPARED_DEPTH else _COMPARED_TOP
    child_lookup = (
        np.take_along_axis(children, goes_right, 1) if top_levels < depth else None
    )
    splits, stack = [], [(0, 0)]
    while stack:
        node, level = stack.pop()
        base_child, alt_child = children[node, :: -1 if goes_right[node, 0] else 1]
        if level < top_levels and base_child != node:
            alt_bins = goes_right[node] != goes_right[node, 0]
            boundaries = np.flatnonzero(alt_bins[1:] != alt_bins[:-1]).tolist()
            splits.append(
                (
                    node,
                    int(split_features[node]),
                    alt_bins,
                    boundaries,
                    base_child,
                    alt_child,
                )
            )
            stack += [(int(base_child), level + 1), (int(alt_child), level + 1)]

    def traverse(bins: Bins) -> np.ndarray:
        is_rle, dense_bins, rle_bins, run_lengths = bins
        n_rows = dense_bins.shape[1]
        order = is_rle.argsort(kind="stable")
        bins_by_slot = dict(zip(order.tolist(), [*dense_bins, *rle_bins]))

        # Evaluate bottom-up: for each row, a split selects the result of one of its two subtrees.
        reached = {}
        for node, slot, alt_bins, boundaries, base_child, alt_child in reversed(splits):
            if is_rle[slot]:
                goes_alt = alt_bins.take(bins_by_slot[slot]).repeat(run_lengths)
            elif 0 < len(boundaries) <= _MAX_COMPARISONS:
                goes_alt = reduce(
                    np.not_equal,
                    [bins_by_slot[slot] > boundary for boundary in boundaries],
                )
            else:
                goes_alt = alt_bins.take(bins_by_slot[slot])
            base_child = reached.pop(base_child, base_child)
            alt_child = reached.pop(alt_child, alt_child)
            reached[node] = np.multiply(
                base_child ^ alt_child, goes_alt.view(np.uint8), dtype=children.dtype
            )
            reached[node] ^= base_child
        nodes = reached[0] if splits else np.zeros(n_rows, children.dtype)
        if child_lookup is None:
            return nodes

        bin_matrix = np.vstack([dense_bins, rle_bins.repeat(run_lengths, axis=1)])
        offsets = order.argsort()[split_features] * n_rows
        rows = np.arange(n_rows)
        nodes = nodes.astype(int)
        for _ in range(top_levels, depth):
            flat_indices = offsets.take(nodes)
            flat_indices += rows
            nodes *= child_lookup.shape[1]
            nodes += bin_matrix.take(flat_indices)
            nodes[:] = child_lookup.take(nodes)
        return nodes

    return traverse


def bin_batches(slots: Sequence[FeatureBins], batches: Sequence[pa.Array]) -> Bins:
    """Bin batches of feature arrays and combine them into one run-length encoded block."""
    return _run_length_encode(
        np.hstack([_bin_features(slots, features) for features in batches])
    )


def make_staged_predictor(
    steps: Sequence[BoostingStep],
) -> Callable[[Bins], Iterator[np.ndarray]]:
    """Return a function that yields a block's cumulative predictions after each tree."""
    traversers = [(_make_tree_traverser(tree), values) for tree, values in steps]

    def staged_predict(bins: Bins) -> Iterator[np.ndarray]:
        predictions = 0
        for traverse, values in traversers:
            predictions = predictions + values.take(traverse(bins))
            yield predictions

    return staged_predict


def _bundle_features(sizes: dict[int, int], max_codes: int) -> list[tuple[int, ...]]:
    """Group features into bundles whose bins combine into one code, using first-fit decreasing."""
    bundles: list[list[int]] = []
    for slot in sorted(sizes, key=lambda slot: -sizes[slot]):
        eligible = (
            b for b in bundles if math.prod(sizes[s] for s in [*b, slot]) <= max_codes
        )
        if bundle := next(eligible, None):
            bundle.append(slot)
        else:
            bundles.append([slot])
    return list(map(tuple, bundles))


class _Histograms:
    """One task's histograms for selected nodes of a tree, indexed by feature bundle, code and node.

    Sums are complex so that one addition updates both the weight (real part) and the weighted
    residual (imaginary part).
    """

    def __init__(
        self,
        sizes: Sequence[int],
        tree: CompactTree,
        nodes: np.ndarray,
        unused: Sequence[int] = (),
    ):
        self._unused = unused
        self._sizes = sizes
        self._walk = _make_tree_traverser(tree)
        self._n_nodes = len(nodes)
        self._n_codes = min(_MAX_CODES, _MAX_COLUMN_SUMS // len(nodes))
        self._places = np.full(len(tree[1]), -1, np.int16)
        self._places[nodes] = np.arange(len(nodes))
        self._columns: dict[tuple[int, ...], list[tuple[int, ...]]] = {}
        self.totals: dict[tuple[int, ...], np.ndarray] = {}

    def add(self, bins: Bins, weights: np.ndarray, residuals: np.ndarray) -> None:
        """Accumulate a block's rows, pre-aggregating by run for run-length encoded features."""
        is_rle, dense_bins, rle_bins, run_lengths = bins
        rows, node_indices = slice(None), 0
        if len(self._places) > 1:
            node_indices = self._places.take(self._walk(bins))
            rows = np.flatnonzero(node_indices >= 0)
            node_indices = node_indices[rows].view(np.uint16)
            run_lengths = np.diff(rows.searchsorted(run_lengths.cumsum()), prepend=0)
        stats = weights[rows].astype(complex)
        np.multiply(stats.real, residuals[rows], out=stats.imag)
        self._add_slots(~is_rle, dense_bins, rows, node_indices, stats)

        run_stats = np.zeros(len(run_lengths) * self._n_nodes, complex)
        offsets = np.arange(0, len(run_stats), self._n_nodes)
        np.add.at(run_stats, offsets.repeat(run_lengths) + node_indices, stats)
        non_empty = np.flatnonzero(run_stats.real > 0)
        self._add_slots(
            is_rle, rle_bins, *np.divmod(non_empty, self._n_nodes), run_stats[non_empty]
        )

    def _add_slots(
        self,
        slot_mask: np.ndarray,
        bins: np.ndarray,
        rows: np.ndarray | slice,
        node_indices: np.ndarray | int,
        stats: np.ndarray,
    ) -> None:
        slots = tuple(np.flatnonzero(slot_mask).tolist())
        if slots not in self._columns:
            sizes = {
                slot: self._sizes[slot] for slot in slots if slot not in self._unused
            }
            self._columns[slots] = _bundle_features(sizes, self._n_codes)
        for bundle in self._columns[slots]:
            if bundle not in self.totals:
                n_codes = math.prod(self._sizes[slot] for slot in bundle)
                self.totals[bundle] = np.zeros(n_codes * self._n_nodes, complex)
            histogram = self.totals[bundle]
            code = bins[slots.index(bundle[0])].astype(
                np.min_scalar_type(len(histogram))
            )
            for slot in bundle[1:]:
                code *= self._sizes[slot]
                code += bins[slots.index(slot)]
            np.add.at(
                histogram,
                (code[rows] * self._n_nodes + node_indices).astype(np.intp),
                stats,
            )

    def by_bin(self) -> np.ndarray:
        """Return the sums by node and bin, with the bins of all features concatenated."""
        sums_by_slot = [
            np.zeros((size, self._n_nodes), complex) for size in self._sizes
        ]
        for bundle, sums in self.totals.items():
            for slot in bundle:
                joint_sums = sums.reshape(self._sizes[slot], -1, self._n_nodes)
                sums_by_slot[slot] += joint_sums.sum(axis=1)
                sums = joint_sums.sum(axis=0)
        return np.ascontiguousarray(np.vstack(sums_by_slot).T)


def _freeze_gc() -> None:
    """Exclude loaded libraries from the garbage collection that a worker runs after every task.

    Scanning them takes as long as aggregating half a million rows, and a fit has thousands of tasks.
    """
    if len(gc.get_objects()) > _MAX_TRACKED_OBJECTS:
        gc.collect()
        gc.freeze()


def _sum_blocks(
    sizes: Sequence[int],
    wanted: dict[int, tuple[CompactTree, np.ndarray, Sequence[int]]],
    blocks: Iterator[Block],
) -> Iterator[dict[int, np.ndarray]]:
    """Compute one partition's histograms for the requested nodes of each ensemble."""
    _freeze_gc()
    histograms = {
        ensemble: _Histograms(sizes, *request) for ensemble, request in wanted.items()
    }
    for bins, weights, residuals in blocks:
        for ensemble, histogram in histograms.items():
            histogram.add(bins, weights, residuals[ensemble])
    yield {ensemble: histogram.by_bin() for ensemble, histogram in histograms.items()}


def _merge_histograms(
    one: dict[int, np.ndarray], other: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    return {ensemble: sums + other[ensemble] for ensemble, sums in one.items()}


def _update_residuals(
    steps: dict[int, BoostingStep], blocks: Iterator[Block]
) -> Iterator[Block]:
    traversers = {
        ensemble: _make_tree_traverser(tree) for ensemble, (tree, _) in steps.items()
    }
    for bins, weights, residuals in blocks:
        residuals = residuals.copy()
        for ensemble, (_, values) in steps.items():
            residuals[ensemble] -= values.take(traversers[ensemble](bins))
        yield bins, weights, residuals


class Tree:
    """A regression tree stored as per-node arrays, root first and children after their parent.

    ``left`` is the index of a node's left child, or -1 for a leaf; the right child is ``left + 1``.
    ``goes_right`` holds the direction of each bin of the split feature (``tested``), padded with
    the last bin's direction. Features in ``unused`` get no histograms, so they are never split on.
    """

    def __init__(
        self, slots: Sequence[FeatureBins], max_depth: int, unused: Sequence[int] = ()
    ):
        self._slots = slots
        self._max_depth = max_depth
        self._depth = 0
        self._sizes = np.array([slot.n_bins for slot in slots])
        self._firsts = self._sizes.cumsum() - self._sizes
        used_slot = next(slot for slot in range(len(slots)) if slot not in unused)
        self._one_slot = slice(
            self._firsts[used_slot], self._firsts[used_slot] + self._sizes[used_slot]
        )
        self.unused = unused
        self._parents: np.ndarray | None = None
        self._siblings = np.zeros(0, int)
        self.wanted = np.zeros(1, int)
        self.left = np.full(1, -1)
        self.tested = np.zeros(1, int)
        self.gains = np.full(1, -1.0)
        self.goes_right = np.zeros((1, self._sizes.max()), bool)
        self.sums = np.zeros(1, complex)

    @property
    def routes(self) -> CompactTree:
        return to_compact_tree(
            self._depth, self.tested, self.left[:, None] + [0, 1], self.goes_right
        )

    @property
    def means(self) -> np.ndarray:
        """The mean residual of each node."""
        return self.sums.imag / self.sums.real

    def step(self, number: int, step_size: float) -> BoostingStep:
        """Return this tree as the boosting step at zero-based position ``number`` in an ensemble.

        The first tree fits the target and has weight 1. Later trees fit the residuals and are
        scaled by twice the step size, since the gradient of squared error is twice the residual.
        """
        return self.routes, self.means * (2 * step_size if number else 1)

    def _bin_order(self, sums: np.ndarray) -> np.ndarray:
        """Order each node's bins for split finding. Categories sort by mean, with empty ones last."""
        order = np.tile(np.arange(sums.shape[1]), (len(sums), 1))
        non_empty = sums.real > 0
        means = np.divide(
            sums.imag, sums.real, out=np.full(sums.shape, np.inf), where=non_empty
        )
        for offset, slot in zip(self._firsts, self._slots):
            if slot.thresholds is None:
                bin_range = slice(offset, offset + slot.n_bins)
                order[:, bin_range] = offset + means[:, bin_range].argsort(
                    axis=1, kind="stable"
                )
        return order

    def deepen(self, sums: np.ndarray) -> None:
        """Split the deepest nodes by maximum variance reduction, given the ``wanted`` histograms."""
        nodes = np.concatenate([self.wanted, self._siblings])
        if self._parents is not None:
            sums = np.vstack([sums, self._parents - sums])
            sums[sums.real == 0] = 0
        self.sums[nodes] = sums[:, self._one_slot].sum(axis=1)

        order = self._bin_order(sums)
        prefix_sums = np.pad(
            np.take_along_axis(sums, order, 1).cumsum(axis=1), ((0, 0), (1, 0))
        )
        left_sums = prefix_sums[:, 1:] - prefix_sums[:, self._firsts].repeat(
            self._sizes, axis=1
        )
        node_sums = self.sums[nodes, None]
        weight_product = left_sums.real * (node_sums.real - left_sums.real)
        deviation = left_sums.imag - left_sums.real * (node_sums.imag / node_sums.real)
        gains = np.divide(
            deviation**2,
            weight_product,
            out=np.zeros(sums.shape),
            where=weight_product > 0,
        )
        best_gains = gains.max(axis=1)
        to_split = np.flatnonzero((best_gains > 0) & (self._depth < self._max_depth))
        split_points = (
            gains[to_split] >= best_gains[to_split, None] * (1 - _TIE_TOLERANCE)
        ).argmax(axis=1)

        split_features = self._firsts.searchsorted(split_points, side="right") - 1
        offsets = self._firsts[split_features, None]
        last_bins = self._sizes[split_features, None] - 1
        positions = offsets + np.minimum(np.arange(self._sizes.max()), last_bins)
        parents = nodes[to_split]
        children = len(self.left) + np.arange(2 * len(to_split))
        left, right = children[::2], children[1::2]
        bins = order[to_split[:, None], positions] - offsets
        self.goes_right[parents[:, None], bins] = positions > split_points[:, None]
        self.goes_right[parents] = self.goes_right[
            parents[:, None], positions - offsets
        ]
        self.left[parents], self.tested[parents] = left, split_features
        self.gains[parents] = gains[to_split, split_points]
        best_left_sums = left_sums[to_split, split_points]
        self._add_leaves(
            children,
            np.column_stack(
                [best_left_sums, self.sums[parents] - best_left_sums]
            ).ravel(),
        )

        self._depth += 1
        if self._depth < self._max_depth:
            self.wanted = np.where(
                self.sums[left].real <= self.sums[right].real, left, right
            )
            self._parents, self._siblings = sums[to_split], left + right - self.wanted
        else:
            self._parents, self.wanted = None, np.zeros(0, int)

    def _add_leaves(self, nodes: np.ndarray, sums: np.ndarray) -> None:
        self.sums = np.append(self.sums, sums)
        self.left = np.append(self.left, np.full(len(nodes), -1))
        self.gains = np.append(self.gains, np.full(len(nodes), -1.0))
        self.tested = np.append(self.tested, np.zeros(len(nodes), int))
        self.goes_right = np.pad(self.goes_right, ((0, len(nodes)), (0, 0)))


def _grow_trees(blocks: RDD, sizes: Sequence[int], trees: dict[int, Tree]) -> None:
    """Grow one tree per ensemble, running one shared Spark job per level."""
    reduce_depth = 1 if blocks.getNumPartitions() <= _MAX_DIRECT_SUMS else 2
    while requests := {
        i: (t.routes, t.wanted, t.unused) for i, t in trees.items() if len(t.wanted)
    }:
        partial_histograms = blocks.mapPartitions(partial(_sum_blocks, sizes, requests))
        for ensemble, sums in partial_histograms.treeReduce(
            _merge_histograms, reduce_depth
        ).items():
            trees[ensemble].deepen(sums)


def boost(
    training: DataFrame,
    slots: Sequence[FeatureBins],
    candidates: Sequence[tuple[int, int, float]],
    n_tasks: int,
    unused: Sequence[Sequence[int]] = (),
) -> list[list[Tree]]:
    """Train one ensemble per (tree count, depth, step size) candidate. Weights must be row counts.

    ``unused`` optionally lists the feature indices to exclude from each ensemble.
    """
    unused = unused or [()] * len(candidates)
    sizes = [slot.n_bins for slot in slots]
    input_df = training.select(
        feature_array(training).alias("features"),
        "weight",
        training[TARGET].cast("double"),
    )
    packed_df = input_df.mapInArrow(
        partial(_pack_batches, slots), "bins binary, weights binary, targets binary"
    )
    unpack = partial(_to_blocks, slots, len(candidates))
    blocks = packed_df.repartition(n_tasks).rdd.mapPartitions(unpack)
    n_trees, depths, step_sizes = zip(*candidates)
    ensembles: list[list[Tree]] = [[] for _ in candidates]
    cached_rdds: list[RDD] = []
    try:
        for iteration in range(max(n_trees)):
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
                blocks.checkpoint()
            active_ensembles = [i for i, size in enumerate(n_trees) if iteration < size]
            trees = {i: Tree(slots, depths[i], unused[i]) for i in active_ensembles}
            _grow_trees(blocks, sizes, trees)
            if iteration:
                cached_rdds.pop(0).unpersist()
            for i, tree in trees.items():
                ensembles[i].append(tree)
            steps = {
                i: tree.step(iteration, step_sizes[i]) for i, tree in trees.items()
            }
            blocks = blocks.mapPartitions(partial(_update_residuals, steps))
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return ensembles
