"""Vectorized 64-bit word hashing for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daypanel.llm.batches import concat_bytes, lengths_to_offsets, segment_positions
from daypanel.llm.expressions import WHITESPACE_CHARS

# Lookup tables of UTF-8 word bytes: anything but whitespace, or ASCII alphanumerics plus non-ASCII.
NON_WHITESPACE = np.array([chr(byte) not in WHITESPACE_CHARS for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def overlapping_view(data: np.ndarray, dtype: str, filler: int = 0) -> np.ndarray:
    """Return the ``dtype`` value at each byte offset of ``data``, padding the end with ``filler``."""
    padded = np.concatenate([data, np.full(np.dtype(dtype).itemsize, filler, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def hash_words(
    texts: pa.Array, is_word_byte: np.ndarray = NON_WHITESPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in ``texts``, in order, and the word count of each text."""
    terminated_texts = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    data = concat_bytes(terminated_texts)
    boundaries = np.flatnonzero(np.diff(is_word_byte.take(data), prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    n_words = np.diff(
        np.searchsorted(
            starts, lengths_to_offsets(pc.binary_length(terminated_texts).to_numpy())
        )
    )

    n_blocks = (lengths + 7) >> 3
    block_offsets = 8 * segment_positions(n_blocks)
    remaining_bytes = np.repeat(lengths, n_blocks) - block_offsets
    blocks = overlapping_view(data, "<u8")[np.repeat(starts, n_blocks) + block_offsets]
    blocks &= _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip")
    block_hashes = mix64(blocks + remaining_bytes.astype(np.uint64) * GOLDEN_RATIO_64)
    return np.add.reduceat(block_hashes, lengths_to_offsets(n_blocks)[:-1]), n_words
