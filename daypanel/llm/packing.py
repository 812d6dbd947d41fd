"""Pack tokenised documents into fixed-length training sequences with little padding.

A document is split only if it exceeds the context window. Spark computes a histogram of piece
lengths, :mod:`daypanel.llm.pack_plan` builds a plan from it, and each piece is then assigned a slot
based on its rank among pieces of the same length.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from daypanel.llm.batches import (
    Batches,
    to_binary_array,
    map_batches,
    segment_ids,
    segment_positions,
    rebatch_by_bytes,
)
from daypanel.llm.expressions import select_id_and_text
from daypanel.llm.pack_plan import SlotAssignment, plan_packing
from daypanel.llm.tokenizer import ENCODE_BYTES, shared_encoder, resolve_vocabulary_path
from daypanel.operators.skew import fits_broadcast
from daypanel.sources.storage import materialize, create_small_df

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_ID_BYTES = 4


def _split_into_pieces(
    batches: Batches, vocabulary: str, end_id: int, window: int
) -> Batches:
    for batch in rebatch_by_bytes(batches, ENCODE_BYTES):
        ids, doc_tokens = shared_encoder(vocabulary).encode_documents(
            batch["text"], end_id
        )
        n_pieces = -(-doc_tokens // window)
        doc_indices = segment_ids(n_pieces)
        starts = segment_positions(n_pieces) * window
        lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": to_binary_array(ids, lengths),
            }
        )


def _rank_pieces(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each length that does not depend on input partitioning.

    To limit skew, the n pieces of each length are salted into about sqrt(n) groups, so no window
    partition exceeds about sqrt(n) rows. The broadcast table has one row per length, so its row
    count is bounded by the context window size.
    """
    groups_per_length = (
        (length, math.isqrt(count)) for length, count in histogram.items()
    )
    n_groups = create_small_df(
        pieces.sparkSession, groups_per_length, "length long, n_groups long"
    )
    salted = pieces.join(broadcast(n_groups), "length")
    salted = salted.withColumn("group", pmod(xxhash64("doc_id", "start"), "n_groups"))

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("group"))
    group_sizes = salted.groupBy("length", "group").count()
    group_offsets = group_sizes.select(
        "length", "group", (running_total - col("count")).alias("before")
    )
    group_window = Window.partitionBy("length", "group").orderBy(
        "doc_id", "start", xxhash64("ids")
    )
    numbered = salted.withColumn("number", row_number().over(group_window) - 1)
    joined = numbered.join(group_offsets, ["length", "group"])
    return joined.select(*pieces.columns, (col("before") + col("number")).alias("rank"))


def pack_documents(
    docs: DataFrame,
    end_id: int,
    window: int = 4096,
    vocabulary: str | None = None,
    depth: int = 3,
    n_bins: int = 256,
) -> DataFrame:
    """Return one row per document piece, with its assigned sequence and offset.

    Columns: ``doc_id``, the piece's ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, its ``ids`` as little-endian unsigned 32-bit integers, ``sequence_id`` and ``offset``.
    Sequences are numbered from 0 and filled contiguously. ``depth`` and ``n_bins`` control the size
    of the least-squares problem.

    Every document ends with ``end_id``; a null or empty text produces only that token. Long
    documents are split into full windows plus a remainder. Pieces of equal length are placed by a
    hash of their id, so the result is deterministic. Rows with a null or duplicate id are packed
    individually, extra columns are ignored, and empty input returns no rows.
    """
    split_fn = partial(
        _split_into_pieces,
        vocabulary=resolve_vocabulary_path(vocabulary),
        end_id=end_id,
        window=window,
    )
    pieces = materialize(
        map_batches(select_id_and_text(docs), split_fn, _PIECES_SCHEMA),
        compression="zstd",
    )
    histogram = dict(pieces.groupBy("length").count().collect())

    schema = ", ".join(f"{name} long" for name in SlotAssignment._fields)
    slots = create_small_df(
        docs.sparkSession, plan_packing(histogram, window, depth, n_bins), schema
    )
    slots = broadcast(slots) if fits_broadcast(slots) else slots
    joined = _rank_pieces(pieces, histogram).join(slots, "length")
    return joined.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        *pieces.columns,
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 4096) -> DataFrame:
    """Aggregate the output of :func:`pack_documents` into one row per training sequence.

    ``ids`` is padded to ``window`` tokens. ``offsets`` and ``doc_ids`` can be used to mask attention
    across documents, and ``n_tokens`` marks where the padding starts.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts")
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("offsets"),
        col("parts.doc_id").alias("doc_ids"),
        rpad(concatenated_ids, window * _ID_BYTES, padding).alias("ids"),
    )
