"""HyperMinHash sketches of word-shingle sets (Yu and Weber, 2017).

The top bits of a shingle's hash select a bucket. Each bucket's minimum hash is compressed into a
16-bit register that stores the leading-zero count and the ten bits after the first set bit, using a
quarter of the space of plain MinHash. Registers of unrelated sets can therefore collide, and the
Jaccard similarity estimate corrects for the expected number of collisions.
"""

from __future__ import annotations

import math
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daypanel.llm.batches import (
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    run_start_mask,
)
from daypanel.llm.hashing import GOLDEN_RATIO_64, mix64, hash_words

BUCKET_BITS = 8
N_BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10
_FLOAT_BITS = 53

# Row b is the fixed pseudorandom probe sequence used to fill bucket b when it is empty.
_DENSIFICATION_ORDER = mix64(
    np.arange(1, N_BUCKETS**2 + 1, dtype=np.uint64) * GOLDEN_RATIO_64
)
_DENSIFICATION_ORDER = _DENSIFICATION_ORDER.reshape(N_BUCKETS, N_BUCKETS).argsort(
    axis=1
)


def choose_band_width(similarity: float, max_miss_rate: float = 2e-6) -> int:
    """Return the largest LSH band width that meets ``max_miss_rate`` at ``similarity``, or 1."""
    widths = range(1, N_BUCKETS + 1)
    return max(
        (w for w in widths if (1 - similarity**w) ** (N_BUCKETS // w) <= max_miss_rate),
        default=1,
    )


def similarity_lower_bound(similarity: float) -> float:
    """Return a five-sigma lower bound on the estimate for sets with the given true similarity."""
    return (
        similarity
        - 5 * math.sqrt(similarity * (1 - similarity) / N_BUCKETS)
        - 1 / N_BUCKETS
    )


def _combine_hashes(columns: list[np.ndarray]) -> np.ndarray:
    """Combine the arrays element-wise into an order-dependent hash."""
    combined = columns[0].astype(np.uint64)
    for column in columns[1:]:
        combined *= GOLDEN_RATIO_64
        combined += column
    return mix64(combined)


class ShingleSets:
    """Word-shingle sets for a batch of texts, stored as sorted 64-bit hashes, and their sketches.

    Only ASCII letters are lowercased. A text with fewer words than a shingle yields one shingle,
    and a text with no words yields an empty set. ``hashes`` holds the concatenated sets, and
    ``owners`` holds the text index of each hash.
    """

    def __init__(self, texts: pa.Array, shingle_words: int):
        word_hashes, n_words = hash_words(pc.ascii_lower(texts))
        padding = shingle_words - 1
        padded = np.zeros(len(word_hashes) + padding * (len(texts) + 1), np.uint64)
        padded[np.arange(len(word_hashes)) + padding * segment_ids(n_words)] = (
            word_hashes
        )
        window_hashes = _combine_hashes(
            [
                padded[offset : len(padded) - padding + offset]
                for offset in range(shingle_words)
            ]
        )

        n_shingles = np.maximum(n_words - padding, np.minimum(n_words, 1))
        hashes = window_hashes[
            np.repeat(lengths_to_offsets(n_words + padding)[:-1], n_shingles)
            + segment_positions(n_shingles)
        ]
        for text_hashes in np.split(hashes, lengths_to_offsets(n_shingles)[1:-1]):
            text_hashes.sort()
        text_indices = segment_ids(n_shingles)
        is_distinct = run_start_mask(hashes) | run_start_mask(text_indices)
        self.hashes = hashes[is_distinct]
        self.owners = text_indices[is_distinct]
        self.sizes = np.bincount(self.owners, minlength=len(texts))
        self._offsets = lengths_to_offsets(self.sizes)

    def __getitem__(self, text: int) -> np.ndarray:
        return self.hashes[self._offsets[text] : self._offsets[text + 1]]

    def identities(self) -> np.ndarray:
        """Return a 128-bit fingerprint for each set. Equal sets have equal fingerprints."""
        prefix_sums = np.zeros((2, len(self.hashes) + 1), np.uint64)
        np.cumsum([self.hashes, mix64(self.hashes)], axis=1, out=prefix_sums[:, 1:])
        return np.diff(prefix_sums[:, self._offsets]).T

    def jaccard(self, left_idx: int, right_idx: int) -> float:
        """Compute the exact Jaccard similarity of two sets. At least one must be non-empty."""
        merged = np.concatenate([self[left_idx], self[right_idx]])
        merged.sort()
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return intersection_size / (len(merged) - intersection_size)

    @cached_property
    def registers(self) -> np.ndarray:
        """The ``N_BUCKETS`` registers of each set, where 0 marks an empty bucket."""
        register_idx = self.owners * N_BUCKETS + (
            self.hashes >> (64 - BUCKET_BITS)
        ).view(np.int64)
        is_bucket_min = run_start_mask(register_idx)
        remaining_bits = (
            self.hashes[is_bucket_min] << BUCKET_BITS >> (64 - _FLOAT_BITS) | 1
        )
        fraction, exponent = np.frexp(remaining_bits.astype(np.float64))
        mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.uint16)
        leading_zeros = (_FLOAT_BITS - exponent).astype(np.uint16)
        registers = np.zeros(len(self.sizes) * N_BUCKETS, np.uint16)
        registers[register_idx[is_bucket_min]] = (
            leading_zeros + 1
        ) << MANTISSA_BITS | mantissa
        return registers.reshape(-1, N_BUCKETS)

    def bands(self, width: int) -> np.ndarray:
        """Return one LSH band key for every ``width`` registers of each set.

        Empty buckets are filled from non-empty ones (Shrivastava, "Optimal Densification", 2017).
        Otherwise, bands of short texts would collide just because the same buckets are empty.
        """
        is_filled = self.registers.ravel() > 0
        tagged_registers = (
            self.registers | np.arange(N_BUCKETS, dtype=np.uint64) << 16
        ).ravel()
        empty_idx = np.flatnonzero(~is_filled & np.repeat(self.sizes > 0, N_BUCKETS))
        for probe_buckets in _DENSIFICATION_ORDER.T:
            if not len(empty_idx):
                break
            buckets = empty_idx & (N_BUCKETS - 1)
            probe_idx = empty_idx - buckets + probe_buckets[buckets]
            is_hit = is_filled[probe_idx]
            tagged_registers[empty_idx[is_hit]] = tagged_registers[probe_idx[is_hit]]
            empty_idx = empty_idx[~is_hit]

        n_bands = N_BUCKETS // width
        banded = tagged_registers.reshape(-1, N_BUCKETS)[:, : n_bands * width].reshape(
            -1, n_bands, width
        )
        return _combine_hashes(
            [*np.moveaxis(banded, 2, 0), np.arange(n_bands, dtype=np.uint64)]
        )

    @cached_property
    def _zero_chances(self) -> np.ndarray:
        """The probability of each leading-zero count in a single register, for each set."""
        tail_probs = 0.5 ** np.arange(_FLOAT_BITS) / N_BUCKETS
        return np.diff(np.exp(self.sizes[:, None] * np.log1p(-tail_probs)))

    def estimates(self, query_idx: int, candidate_indices: np.ndarray) -> np.ndarray:
        """Estimate one set's Jaccard similarity to each candidate, correcting for register collisions."""
        query_registers = self.registers[query_idx]
        candidate_registers = self.registers[candidate_indices]
        n_nonempty = np.count_nonzero(candidate_registers | query_registers, axis=1)
        n_equal = n_nonempty - np.count_nonzero(
            candidate_registers != query_registers, axis=1
        )
        zero_count_match_prob = (
            self._zero_chances[candidate_indices] @ self._zero_chances[query_idx]
        )
        return (
            n_equal - N_BUCKETS * zero_count_match_prob / 2**MANTISSA_BITS
        ) / np.maximum(n_nonempty, 1)
