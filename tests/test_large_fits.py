"""Tests for the optimizations used to train on large datasets, including parity with a naive implementation."""

import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest

from daypanel.models import histograms
from daypanel.models.histograms import FeatureBins

SLOTS = [
    FeatureBins(32, np.arange(31.0)),
    FeatureBins(40),
    *[FeatureBins(32, np.arange(31.0))] * 3,
    FeatureBins(40),
    FeatureBins(5),
]
SIZES = [slot.n_bins for slot in SLOTS]


def make_station_bins():
    """Return bins and targets for 30 stations with 400 days each. Two features are constant per station."""
    rng = np.random.default_rng(0)
    bins = np.array([rng.integers(0, size, 12_000) for size in SIZES], np.uint8)
    bins[:2] = bins[:2, :30].repeat(400, axis=1)
    return bins, bins.sum(axis=0) / 20 + np.sin(bins[5] * 1.0) + rng.normal(size=12_000)


def test_worker_excludes_library_objects_from_garbage_collection():
    script = (
        "import gc; from daypanel.models import histograms;"
        "list(histograms._sum_blocks([2], {}, iter([]))); print(len(gc.get_objects()))"
    )
    n_tracked = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1]
    )
    assert int(n_tracked) < 1000


@pytest.mark.parametrize("in_order", [True, False])
def test_run_length_encoded_histograms_match_per_row_histograms(in_order):
    bins, targets = make_station_bins()
    if not in_order:
        bins = bins[:, targets.argsort()]
        targets = np.sort(targets)
    block = histograms._run_length_encode(bins)
    assert list(np.flatnonzero(block[0])) == ([0, 1] if in_order else [])

    tree = histograms.Tree(SLOTS, 10)
    node_ids = np.zeros(12_000, int)
    row_indices = np.arange(12_000)
    while len(tree.wanted):
        actual = histograms._Histograms(SIZES, tree.routes, tree.wanted)
        actual.add(block, np.full(12_000, 2, np.uint8), targets)
        expected = np.zeros((len(tree.left), sum(SIZES)), complex)
        for offset, feature_bins in zip(np.cumsum([0, *SIZES]), bins):
            np.add.at(
                expected,
                (node_ids, offset + feature_bins.astype(int)),
                2 + 2j * targets,
            )
        np.testing.assert_allclose(actual.by_bin(), expected[tree.wanted], atol=1e-9)
        tree.deepen(actual.by_bin())
        child_ids = (
            tree.left[node_ids]
            + tree.goes_right[node_ids, bins[tree.tested[node_ids], row_indices]]
        )
        node_ids = np.where(tree.left[node_ids] < 0, node_ids, child_ids)
    assert len(tree.left) > 1000


def test_histogram_memory_is_bounded_at_deep_tree_levels():
    bins, targets = make_station_bins()
    tree = histograms.Tree(SLOTS, 10)
    while len(tree.wanted):
        level_histograms = histograms._Histograms(SIZES, tree.routes, tree.wanted)
        level_histograms.add(
            histograms._run_length_encode(bins),
            np.ones(len(targets), np.uint8),
            targets,
        )
        assert max(total.nbytes for total in level_histograms.totals.values()) < 2**20
        tree.deepen(level_histograms.by_bin())
