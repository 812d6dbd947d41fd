"""Utilities for running NumPy code on size-bounded Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet
from zipfile import ZIP_DEFLATED, ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from daypanel.sources.storage import new_scratch_path, qualify_path, write_bytes

Batches = Iterator[pa.RecordBatch]

# Multi-pass operations are fastest when their input fits in the CPU cache.
SLICE_BYTES = 2**19

# Fixed size added to each row's text length, so slices of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 64

# Each batch sent to Python has several off-heap copies. Spark's default limit is 64 MiB per batch.
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 * 2**20

# Smallest values whose varint encoding takes 2, 3, ..., 10 bytes, at 7 payload bits per byte.
_VARINT_THRESHOLDS = np.array([2**bits for bits in range(7, 64, 7)], np.uint64)

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def _distribute_library(spark: SparkSession) -> None:
    """Make this library importable on executors where it is not installed."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w", ZIP_DEFLATED) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    zip_path = f"{new_scratch_path(spark, 'library')}.zip"
    write_bytes(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(qualify_path(spark, zip_path))
    _contexts_with_library.add(spark.sparkContext)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and cap the Arrow batch size, unless already configured."""
    _distribute_library(spark)
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after making this library available on executors."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def _slice_bounds(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    row_bytes = pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(row_bytes)[:-1] // max_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split ``texts`` into contiguous slices. Only a slice's last text can push it past ``max_bytes``."""
    return (texts[bounds] for bounds in _slice_bounds(texts, max_bytes))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches by ``text`` size as in :func:`slice_texts`, coalescing small batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        slices = [
            combined[bounds] for bounds in _slice_bounds(combined["text"], max_bytes)
        ]
        yield from slices[:-1]
        pending = slices[-1:]
    yield from pending


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, given the lengths of contiguous segments."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Split the raw bytes of ``values`` into a binary array. ``lengths`` counts elements, not bytes."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def concat_bytes(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the concatenated bytes of a string or binary array."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    if not len(values) or data is None:
        return np.empty(0, np.uint8)
    start, end = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data, np.uint8)[start:end]


def encode_varints(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Encode integers as varints (7 bits per byte), grouped as in :func:`to_binary_array`."""
    values = values.astype(np.uint64)
    offsets = lengths_to_offsets(
        1 + np.searchsorted(_VARINT_THRESHOLDS, values, "right")
    )
    data = np.empty(offsets[-1], np.uint8)
    write_pos = offsets[:-1]
    while len(write_pos):
        has_more = values > 127
        data[write_pos] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        write_pos = write_pos[has_more] + 1
        values = values[has_more] >> 7
    return to_binary_array(data, np.diff(offsets[lengths_to_offsets(lengths)]))


def decode_varints(blobs: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the output of :func:`encode_varints` into a flat integer array."""
    data = concat_bytes(blobs)
    ends = np.flatnonzero(data < 128)
    sizes = np.diff(ends, prepend=-1)
    values = data[ends].astype(np.int64)
    for offset_from_end in range(1, sizes.max(initial=0)):
        pending_idx = np.flatnonzero(sizes > offset_from_end)
        values[pending_idx] = (
            values[pending_idx] << 7 | data[ends[pending_idx] - offset_from_end] & 127
        )
    return values
