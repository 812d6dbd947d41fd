"""Build a sequence packing plan from a length histogram using non-negative least squares (NNLS).

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
A *strategy* is a combination of a few length bins that fills the context window. NNLS finds the
repeat count for each strategy that best reproduces the histogram. The counts are rounded, and any
remaining pieces are packed with best-fit decreasing.

Sequences with the same layout are tracked as a single id range, so time and memory depend on the
window size rather than the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class SlotAssignment(NamedTuple):
    """Placement of the pieces of one length with ranks in ``[first_rank, end_rank)``.

    Consecutive sequences, starting at ``first_sequence``, each receive ``per_sequence`` pieces
    beginning at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    per_sequence: int
    first_sequence: int
    first_offset: int


class _OpenSequences(NamedTuple):
    """A range of ``count`` sequences starting at id ``first``, each with ``room`` free tokens."""

    room: int
    first: int
    count: int


def _enumerate_strategies(
    total: int, max_bin: int, depth: int, nonempty_bins: set[int]
) -> Iterator[tuple[int, ...]]:
    """Yield non-increasing tuples of non-empty bins summing to ``total``, zero-padded to ``depth``."""
    if total == 0:
        yield (0,) * depth
    elif depth:
        for first in range(-(-total // depth), min(total, max_bin) + 1):
            if first in nonempty_bins:
                for rest in _enumerate_strategies(
                    total - first, first, depth - 1, nonempty_bins
                ):
                    yield first, *rest


def solve_repeat_counts(
    strategies: np.ndarray, bin_counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the non-negative repeat counts that best fit ``bin_counts`` by weighted least squares.

    Uses the Lawson-Hanson active-set method. The solution has no more strategies than there are
    bins, so little is lost by rounding it.
    """
    target = weights * bin_counts
    active = np.empty(0, int)
    design_matrix = np.empty((len(bin_counts), 0))
    repeats = np.empty(0)
    for _ in range(3 * len(bin_counts)):
        gains = (weights * (target - design_matrix @ repeats))[strategies].sum(axis=1)
        gains[active] = 0
        if gains.max(initial=0) <= 1e-8 * target.max():
            break
        active = np.append(active, gains.argmax())
        repeats = np.append(repeats, 0)
        bin_usage = np.bincount(strategies[active[-1]], minlength=len(bin_counts))
        design_matrix = np.column_stack([design_matrix, weights * bin_usage])
        while (
            solution := np.linalg.solve(
                design_matrix.T @ design_matrix, design_matrix.T @ target
            )
        ).min() < 0:
            negative = np.flatnonzero(solution < 0)
            step_sizes = repeats[negative] / (repeats[negative] - solution[negative])
            repeats = np.maximum(repeats + step_sizes.min() * (solution - repeats), 0)
            keep_mask = np.arange(len(active)) != negative[step_sizes.argmin()]
            active = active[keep_mask]
            design_matrix = design_matrix[:, keep_mask]
            repeats = repeats[keep_mask]
        repeats = solution
    return np.bincount(active, repeats, len(strategies))


class _PackingPlan:
    """Assigns the pieces in a length histogram to sequences and records the slot assignments."""

    def __init__(self, histogram: Mapping[int, int], window: int):
        self.slots: list[SlotAssignment] = []
        self.left = dict(histogram)
        self._histogram, self._window = histogram, window
        self._n_sequences = 0
        self._open: list[_OpenSequences] = []

    def _start(self, count: int) -> _OpenSequences:
        self._n_sequences += count
        return _OpenSequences(self._window, self._n_sequences - count, count)

    def _put(
        self, sequences: _OpenSequences, length: int, per_sequence: int
    ) -> tuple[_OpenSequences, _OpenSequences]:
        """Add ``per_sequence`` pieces to as many sequences as possible.

        Returns the range of sequences that received pieces and the range that did not.
        """
        count = min(sequences.count, self.left[length] // per_sequence)
        rank = self._histogram[length] - self.left[length]
        offset = self._window - sequences.room
        self.slots.append(
            SlotAssignment(
                length,
                rank,
                rank + count * per_sequence,
                per_sequence,
                sequences.first,
                offset,
            )
        )
        self.left[length] -= count * per_sequence
        filled = _OpenSequences(
            sequences.room - per_sequence * length, sequences.first, count
        )
        return filled, _OpenSequences(
            sequences.room, sequences.first + count, sequences.count - count
        )

    def repeat(self, bins: list[list[int]], count: int) -> None:
        """Open ``count`` sequences with one piece from each bin (a list of ascending lengths)."""
        ranges = [self._start(count)]
        for lengths in bins:
            pending, ranges = ranges, []
            for sequences in pending:
                while sequences.count:
                    longest = next(
                        length for length in reversed(lengths) if self.left[length]
                    )
                    filled, sequences = self._put(sequences, longest, 1)
                    ranges.append(filled)
        for sequences in ranges:
            insort(self._open, sequences)

    def best_fit(self, length: int) -> None:
        """Assign all remaining pieces of ``length`` to the fullest sequences that can hold them."""
        while self.left[length]:
            index = bisect_left(self._open, (length,))
            if index < len(self._open):
                sequences = self._open.pop(index)
            else:
                sequences = self._start(
                    max(1, self.left[length] // (self._window // length))
                )
            per_sequence = min(sequences.room // length, self.left[length])
            for subrange in self._put(sequences, length, per_sequence):
                if subrange.room and subrange.count:
                    insort(self._open, subrange)


def plan_packing(
    histogram: Mapping[int, int], window: int, depth: int, n_bins: int
) -> list[SlotAssignment]:
    """Return slot assignments for every piece in ``histogram``, a mapping of length to count.

    Each strategy holds up to ``depth`` pieces, with lengths rounded up to one of ``n_bins`` bins.
    """
    n_bins = min(n_bins, window)
    lengths_by_bin: list[list[int]] = [[] for _ in range(n_bins + 1)]
    for length in sorted(histogram):
        lengths_by_bin[-(-length * n_bins // window)].append(length)
    bin_counts = np.array(
        [sum(histogram[length] for length in lengths) for lengths in lengths_by_bin]
    )

    nonempty_bins = set(np.flatnonzero(bin_counts).tolist())
    strategies = np.array(
        list(_enumerate_strategies(n_bins, n_bins, depth, nonempty_bins)), int
    ).reshape(-1, depth)
    # Weight residuals by token length, since short leftover pieces are easy to place later.
    repeats = np.rint(
        solve_repeat_counts(strategies, bin_counts, np.arange(n_bins + 1) / n_bins)
    )

    plan = _PackingPlan(histogram, window)
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        strategy = strategies[index][strategies[index] > 0]
        bins, bin_usage = np.unique(strategy, return_counts=True)
        if count := int(min(repeats[index], *(bin_counts[bins] // bin_usage))):
            bin_counts[bins] -= count * bin_usage
            plan.repeat([lengths_by_bin[bin_index] for bin_index in strategy], count)
    for length in sorted(histogram, reverse=True):
        plan.best_fit(length)
    return plan.slots
