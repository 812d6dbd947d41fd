"""Store token IDs in entropy-coded binary shards, sorted by document ID.

The output directory contains ``shards/*.rans`` and a Parquet table, ``index``, with one row per
shard. Only shards listed in the index are read. The index is written last and only from successful
tasks, so a failed or duplicate task attempt leaves at most an orphaned file.

Shard file layout (all little-endian):

===========  ================================================================================
header       ``DPRANS01``; table entry, document and block counts; CRC-32 of next 3 sections
table        symbol and frequency, shared by all blocks in the shard
documents    ``doc_id`` (minimum int64 for null) and token count
checkpoints  per block: word offset, token count, CRC-32 of the token IDs, coder states
words        the encoded blocks; see :mod:`daypanel.llm.rans`
===========  ================================================================================
"""

from __future__ import annotations

import struct
import zlib
from functools import partial
from itertools import accumulate
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64

from daypanel.errors import StageError
from daypanel.llm import rans
from daypanel.llm.batches import (
    Batches,
    to_binary_array,
    map_batches,
    lengths_to_offsets,
    rebatch_by_bytes,
)
from daypanel.llm.expressions import select_id_and_text
from daypanel.llm.tokenizer import ENCODE_BYTES, shared_encoder, resolve_vocabulary_path
from daypanel.operators.skew import get_shuffle_partitions
from daypanel.sources.storage import exists, qualify_path, materialize, create_small_df

_MAGIC = b"DPRANS01"
_HEADER = struct.Struct("<8sIIII")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8")])
_SECTION_DTYPES = (rans.TABLE_ENTRY_DTYPE, _DOCUMENT_DTYPE, rans.CHECKPOINT_DTYPE)
_NO_ID, _LAST_ID = -(2**63), 2**63 - 1

_INDEX_SCHEMA = (
    "file string, first_id long, last_id long, n_docs long, n_tokens long, start long"
)
_ROW_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def _serialize_shard(documents: np.ndarray, token_ids: np.ndarray) -> bytes:
    freq_table = rans.build_frequency_table(token_ids)
    checkpoints, words = rans.encode(token_ids, freq_table)
    sections = (freq_table, documents, checkpoints)
    metadata = b"".join(section.tobytes() for section in sections)
    header = _HEADER.pack(_MAGIC, *map(len, sections), zlib.crc32(metadata))
    return header + metadata + words.tobytes()


def _read_sections(file: pa.NativeFile) -> list[np.ndarray]:
    magic, *counts, checksum = _HEADER.unpack(
        file.read(_HEADER.size).ljust(_HEADER.size)
    )
    offsets = lengths_to_offsets(
        [count * dtype.itemsize for count, dtype in zip(counts, _SECTION_DTYPES)]
    )
    metadata = file.read(min(offsets[-1], file.size()))
    if magic != _MAGIC or zlib.crc32(metadata) != checksum:
        raise StageError("the head of a token shard does not match its checksum")
    return [
        np.frombuffer(metadata, *layout)
        for layout in zip(_SECTION_DTYPES, counts, offsets)
    ]


def _write_shards(
    batches: Batches, uri: str, vocabulary: str, end_id: int, shard_bytes: int
) -> Batches:
    fs, shard_dir = FileSystem.from_uri(uri)
    fs.create_dir(shard_dir)
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for shard_idx, batch in enumerate(rebatch_by_bytes(batches, shard_bytes)):
        token_ids, lengths = shared_encoder(vocabulary).encode_documents(
            batch["text"], end_id
        )
        doc_ids = batch["doc_id"].fill_null(_NO_ID).to_numpy()
        filename = f"{partition_id:06d}-{shard_idx:05d}-{uuid4().hex[:12]}.rans"
        with fs.open_output_stream(f"{shard_dir}/{filename}") as file:
            file.write(
                _serialize_shard(
                    np.rec.fromarrays([doc_ids, lengths], dtype=_DOCUMENT_DTYPE),
                    token_ids,
                )
            )
        entry = {
            "file": filename,
            "first_id": doc_ids[0],
            "last_id": doc_ids[-1],
            "n_docs": len(doc_ids),
            "n_tokens": len(token_ids),
            "start": token_offset,
            "task": partition_id,
        }
        yield pa.RecordBatch.from_pylist([entry])
        token_offset += len(token_ids)


def _read_shard(
    file: pa.NativeFile, shard_offset: int, first_id: int, last_id: int
) -> Batches:
    """Yield the documents in an ID range, reading and decoding only the blocks they overlap."""
    freq_table, documents, checkpoints = _read_sections(file)
    in_range = (documents["doc_id"] >= first_id) & (documents["doc_id"] <= last_id)
    if not in_range.any():
        return
    doc_offsets = lengths_to_offsets(documents["n_tokens"])[:-1][in_range]
    doc_ids = documents["doc_id"][in_range]
    lengths = documents["n_tokens"][in_range]
    first_block, offset_in_block = divmod(doc_offsets[0], rans.BLOCK_SYMBOLS)
    blocks = checkpoints[
        first_block : (doc_offsets[-1] + lengths[-1] - 1) // rans.BLOCK_SYMBOLS + 1
    ]

    file.seek(4 * blocks["first_word"][0], 1)
    payload = file.read(4 * int(blocks["n_words"].sum()))
    token_ids = rans.decode(
        blocks, np.frombuffer(payload, "<u4", len(payload) // 4), freq_table
    )
    yield pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, mask=doc_ids == _NO_ID),
            "start": shard_offset + doc_offsets,
            "n_tokens": lengths,
            "ids": to_binary_array(token_ids[offset_in_block:], lengths),
        }
    )


def _read_shards(batches: Batches, uri: str, first_id: int, last_id: int) -> Batches:
    fs, shard_dir = FileSystem.from_uri(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_file(f"{shard_dir}/{entry['file']}") as file:
            try:
                yield from _read_shard(file, entry["start"], first_id, last_id)
            except StageError as exc:
                raise StageError(f"{entry['file']}: {exc}") from exc


def write_token_shards(
    docs: DataFrame,
    path: str,
    end_id: int,
    vocabulary: str | None = None,
    shard_bytes: int = ENCODE_BYTES,
) -> None:
    """Tokenize each text, append ``end_id``, and write the tokens to ``path`` in ``doc_id`` order.

    Each shard covers about ``shard_bytes`` of text, which bounds task memory. ``path`` must not
    already contain an index, and must be on a filesystem that Arrow supports: a shared disk, HDFS,
    S3 or GCS.

    A null or empty text produces only ``end_id``. A long text is never split across shards. Null
    IDs sort first. Rows with duplicate IDs are all written, ordered by text hash. Other columns are
    ignored, and empty input produces an empty index.
    """
    spark = docs.sparkSession
    if exists(spark, f"{path}/index"):
        raise StageError(f"{path} already holds token shards")
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(
        _write_shards,
        uri=qualify_path(spark, f"{path}/shards"),
        vocabulary=resolve_vocabulary_path(vocabulary),
        end_id=end_id,
        shard_bytes=shard_bytes,
    )
    shards_df = materialize(
        map_batches(sorted_df, write_partition, f"{_INDEX_SCHEMA}, task long")
    )

    # Safe to collect: one row per task, bounded by the number of shuffle partitions.
    tokens_per_task = dict(sorted(shards_df.groupBy("task").sum("n_tokens").collect()))
    task_offsets = zip(tokens_per_task, accumulate(tokens_per_task.values(), initial=0))
    index_df = shards_df.join(
        broadcast(create_small_df(spark, task_offsets, "task long, before long")),
        "task",
    )
    index_df = index_df.withColumn("start", col("before") + col("start")).drop(
        "task", "before"
    )
    index_df.write.parquet(f"{path}/index")


def read_token_shards(
    spark: SparkSession, path: str, first_id: int = _NO_ID, last_id: int = _LAST_ID
) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` per document.

    Token IDs are little-endian unsigned 32-bit integers. Shards are decoded in parallel, and a
    corrupt shard fails the job. Passing a ``doc_id`` range prunes the shards and blocks outside it.
    """
    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    pruned_df = index_df.filter(
        (col("last_id") >= first_id) & (col("first_id") <= last_id)
    )
    uri = qualify_path(spark, f"{path}/shards")
    read_partition = partial(_read_shards, uri=uri, first_id=first_id, last_id=last_id)
    return map_batches(
        pruned_df.repartition(get_shuffle_partitions(spark)),
        read_partition,
        _ROW_SCHEMA,
    )
