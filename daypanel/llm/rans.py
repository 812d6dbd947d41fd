"""Static range asymmetric numeral systems (rANS; Duda, 2013), interleaved as in Giesen (2014).

Symbols are split into independent blocks that share one frequency table. Within a block,
``N_LANES`` coders process symbols round-robin and write to a single stream of 32-bit words. Each
block's checkpoint stores the coder states, the location of its words and a checksum, so the block
can be decoded on its own. Each coding step is vectorised across all lanes and blocks.
"""

from __future__ import annotations

import zlib

import numpy as np

from daypanel.errors import StageError
from daypanel.llm.batches import lengths_to_offsets

N_LANES = 32
STEPS_PER_BLOCK = 1024
BLOCK_SYMBOLS = N_LANES * STEPS_PER_BLOCK

TABLE_ENTRY_DTYPE = np.dtype([("symbol", "<u4"), ("frequency", "<u4")])
CHECKPOINT_DTYPE = np.dtype(
    [
        ("first_word", "<i8"),
        ("n_words", "<u4"),
        ("n_symbols", "<u4"),
        ("crc32", "<u4"),
        ("states", "<u8", N_LANES),
    ]
)

# States stay in [2^31, 2^63) between symbols, so renormalisation reads or writes at most one word.
_STATE_LOWER_BOUND = 2**31
_STATE_BITS = 63


def build_frequency_table(symbols: np.ndarray) -> np.ndarray:
    """Return the distinct symbols with quantised frequencies (>= 1) that sum to a power of two."""
    counts = np.bincount(symbols)
    alphabet = np.flatnonzero(counts)
    total = 2 ** (len(alphabet).bit_length() + 5)
    scaled_cum_counts = (
        lengths_to_offsets(counts[alphabet]) * (total - len(alphabet)) // len(symbols)
    )
    return np.rec.fromarrays(
        [alphabet, 1 + np.diff(scaled_cum_counts)], dtype=TABLE_ENTRY_DTYPE
    )


def _symbol_ranges(table: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each entry's frequency and cumulative frequency, and the number of scale bits.

    An extra entry spanning all slots is appended to pad the last block. Encoding it leaves the
    state unchanged.
    """
    cum_freqs = lengths_to_offsets(table["frequency"])
    total = int(cum_freqs[-1])
    freqs = np.append(table["frequency"], total)
    return (
        freqs.astype(np.uint64),
        (cum_freqs % total).astype(np.uint64),
        total.bit_length() - 1,
    )


def _block_checksums(symbols: np.ndarray, block_sizes: np.ndarray) -> list[int]:
    return [
        zlib.crc32(block)
        for block in np.split(symbols, lengths_to_offsets(block_sizes)[1:-1])
    ]


def encode(symbols: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode a non-empty array of uint32 symbols, all in ``table``, into checkpoints and words."""
    freqs, cum_freqs, scale_bits = _symbol_ranges(table)
    n_blocks = -(-len(symbols) // BLOCK_SYMBOLS)
    symbol_to_entry = np.zeros(int(table["symbol"][-1]) + 1, np.uint32)
    symbol_to_entry[table["symbol"]] = np.arange(len(table))
    entries = np.full(n_blocks * BLOCK_SYMBOLS, len(table), np.uint32)
    entries[: len(symbols)] = symbol_to_entry[symbols]
    entries = entries.reshape(n_blocks, STEPS_PER_BLOCK, N_LANES)

    states = np.full((n_blocks, N_LANES), _STATE_LOWER_BOUND, np.uint64)
    words = np.empty(entries.shape, "<u4")
    emit_mask = np.empty(entries.shape, bool)
    for step in reversed(range(STEPS_PER_BLOCK)):
        entry = entries[:, step].astype(np.intp)
        freq = freqs[entry]
        emit_mask[:, step] = needs_renorm = states >= freq << (_STATE_BITS - scale_bits)
        words[:, step] = states
        quotient, remainder = np.divmod(
            np.where(needs_renorm, states >> 32, states), freq
        )
        states = (quotient << scale_bits) + remainder + cum_freqs[entry]

    checkpoints = np.zeros(n_blocks, CHECKPOINT_DTYPE)
    checkpoints["n_words"] = emit_mask.sum(axis=(1, 2))
    checkpoints["first_word"] = lengths_to_offsets(checkpoints["n_words"])[:-1]
    checkpoints["n_symbols"] = np.diff(
        [*range(0, len(symbols), BLOCK_SYMBOLS), len(symbols)]
    )
    checkpoints["crc32"] = _block_checksums(symbols, checkpoints["n_symbols"])
    checkpoints["states"] = states
    return checkpoints, words[emit_mask]


def decode(checkpoints: np.ndarray, words: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Decode consecutive blocks given only their words. Raises ``StageError`` on a bad checksum."""
    freqs, cum_freqs, scale_bits = _symbol_ranges(table)
    slot_to_entry = np.repeat(np.arange(len(table), dtype=np.int32), table["frequency"])
    words = np.append(words, np.zeros(1, words.dtype))
    states = checkpoints["states"].copy()
    cursors = (checkpoints["first_word"] - checkpoints["first_word"][0] - 1)[:, None]

    entries = np.empty((len(checkpoints), STEPS_PER_BLOCK, N_LANES), np.int32)
    for step in range(STEPS_PER_BLOCK):
        slots = states & (2**scale_bits - 1)
        entries[:, step] = entry = slot_to_entry.take(slots.view(np.int64))
        states = (
            freqs.take(entry) * (states >> scale_bits) + slots - cum_freqs.take(entry)
        )
        needs_renorm = states < _STATE_LOWER_BOUND
        cursors = cursors[:, -1:] + np.cumsum(needs_renorm, axis=1)
        states = np.where(
            needs_renorm, states << 32 | words.take(cursors, mode="clip"), states
        )

    symbols = table["symbol"][entries.ravel()[: checkpoints["n_symbols"].sum()]]
    if (
        _block_checksums(symbols, checkpoints["n_symbols"])
        != checkpoints["crc32"].tolist()
    ):
        raise StageError("a block of token ids does not match its checksum")
    return symbols
