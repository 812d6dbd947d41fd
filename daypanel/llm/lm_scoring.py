"""Rank documents by cross-entropy difference (Moore and Lewis, 2010).

One n-gram model is trained on the target documents and a background model on the whole corpus. A
document is similar to the target if the target model predicts it better than the background model.
To keep the models comparable, they use the same vocabulary, order and smoothing, the background
counts are scaled to the size of the target, and each document's own counts are subtracted from both
before it is scored (leave-one-out).

Both models stay distributed. Documents are packed into chunks, and each chunk sends the counts of
its distinct n-grams to the shards that own them. Each shard aggregates the counts and returns the
totals, so an n-gram costs one entry per chunk regardless of its frequency. The vocabulary grows
with the target, so it is sharded too: an earlier exchange of the same kind assigns the word ids.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from daypanel.errors import SettingsError
from daypanel.functions.nulls import total
from daypanel.llm.batches import (
    Batches,
    to_binary_array,
    to_list_array,
    encode_varints,
    concat_bytes,
    decode_varints,
    map_batches,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    rebatch_by_bytes,
)
from daypanel.llm.expressions import select_id_and_text
from daypanel.llm.hashing import mix64, hash_words
from daypanel.operators.skew import join_lookup, get_shuffle_partitions
from daypanel.sources.storage import materialize, temporary_folder

# Reserved token ids. 0 is the key of an n-gram that would start before its document.
_START, _UNKNOWN, _FIRST_WORD = 1, 2, 3

# Minimum count in the target for a word to enter the vocabulary, regardless of the target's size.
_MIN_COUNT = 2

# Up to this order, n-grams whose ids do not fit into one key are hashed to 64 bits, as words are.
_MAX_HASHED_ORDER = 8

_DOCUMENTS_SCHEMA = (
    "chunk long, doc_id array<long>, is_target array<boolean>, n_words array<long>, tokens binary, "
    "n_all long, n_target long"
)
_PACKED_SCHEMA = f"{_DOCUMENTS_SCHEMA}, numbers binary, words binary, in_target binary"
_CHUNKS_SCHEMA = f"{_DOCUMENTS_SCHEMA}, ids binary"
_ID_REQUEST_SCHEMA = (
    "chunk long, shard long, words binary, in_target binary, n_keys long"
)
_ID_RESPONSE_SCHEMA = "chunk long, shard long, ids binary, n_known long"
_COUNT_RESPONSE_SCHEMA = "chunk long, shard long, in_all binary, in_target binary"
_SCORES_SCHEMA = (
    "doc_id long, is_target boolean, n_tokens long, target_loss double, background_loss double, "
    "score double, token_differences array<float>"
)


def _iter_rows(batches: Batches) -> Batches:
    return (batch[i : i + 1] for batch in batches for i in range(len(batch)))


def _pack_chunks(batches: Batches, chunk_bytes: int) -> Batches:
    """Yield one row per chunk, with ``tokens`` dictionary-encoded in order of first appearance.

    ``words`` holds the sorted distinct word hashes, ``numbers`` their dictionary codes, and
    ``in_target`` their counts in target documents.
    """
    for chunk_index, batch in enumerate(rebatch_by_bytes(batches, chunk_bytes)):
        hashes, n_words = hash_words(batch["text"])
        tokens, words = pd.factorize(hashes)
        codes = np.argsort(words)
        is_target = np.repeat(
            batch["is_target"].to_numpy(zero_copy_only=False), n_words
        )
        target_counts = np.bincount(tokens[is_target], minlength=len(words))
        yield pa.record_batch(
            {
                "chunk": [TaskContext.get().partitionId() << 32 | chunk_index],
                "doc_id": to_list_array(batch["doc_id"], [len(batch)]),
                "is_target": to_list_array(batch["is_target"], [len(batch)]),
                "n_words": to_list_array(n_words, [len(batch)]),
                "tokens": encode_varints(tokens, [len(tokens)]),
                "n_all": [len(tokens)],
                "n_target": [is_target.sum()],
                "numbers": encode_varints(codes, [len(words)]),
                "words": to_binary_array(words[codes], [len(words)]),
                "in_target": encode_varints(target_counts[codes], [len(words)]),
            }
        )


def _request_word_ids(batches: Batches, n_shards: int) -> Batches:
    """Range-partition each chunk's word hashes. They are sorted, so already in shard order."""
    for row in _iter_rows(batches):
        words = concat_bytes(row["words"]).view(np.uint64)
        shards, sizes = np.unique((words >> 32) * n_shards >> 32, return_counts=True)
        yield pa.record_batch(
            {
                "chunk": pa.repeat(row["chunk"][0], len(shards)),
                "shard": shards.view(np.int64),
                "words": to_binary_array(words, sizes),
                "in_target": encode_varints(decode_varints(row["in_target"]), sizes),
                "n_keys": sizes,
            }
        )


def _assign_word_ids(requests: pa.Table, n_shards: int) -> pa.Table:
    """Assign ids to the words that each chunk sent to a shard. Ids are interleaved across shards."""
    codes = pd.factorize(concat_bytes(requests["words"]).view(np.int64), sort=True)[0]
    in_vocabulary = (
        np.bincount(codes, decode_varints(requests["in_target"])) >= _MIN_COUNT
    )
    vocabulary_ids = (
        _FIRST_WORD
        + requests["shard"][0].as_py()
        + (np.cumsum(in_vocabulary) - 1) * n_shards
    )
    ids = np.where(in_vocabulary, vocabulary_ids, _UNKNOWN)[codes]
    return (
        requests.select(["chunk", "shard"])
        .append_column("ids", encode_varints(ids, requests["n_keys"].to_numpy()))
        .append_column("n_known", pa.repeat(int(in_vocabulary.sum()), len(requests)))
    )


def _attach_word_ids(row: pa.Table, answers: pa.Table) -> pa.Table:
    """Add the ``ids`` column, which maps the codes in a chunk's ``tokens`` to global word ids."""
    codes = decode_varints(row["numbers"])
    ids = np.empty_like(codes)
    ids[codes] = decode_varints(answers.sort_by("shard")["ids"])
    return row.drop_columns("numbers").append_column(
        "ids", encode_varints(ids, [len(ids)])
    )


def _build_vocabulary(
    packed: DataFrame, n_shards: int, scratch_dir: str
) -> tuple[DataFrame, int, int]:
    """Return materialized chunks with word ids, the vocabulary size and an exclusive id bound."""

    def assign_ids(requests: pa.Table) -> pa.Table:
        return _assign_word_ids(requests, n_shards)

    words = packed.select("chunk", "words", "in_target")
    id_requests = map_batches(
        words, partial(_request_word_ids, n_shards=n_shards), _ID_REQUEST_SCHEMA
    )
    id_responses = materialize(
        id_requests.groupBy("shard").applyInArrow(assign_ids, _ID_RESPONSE_SCHEMA),
        scratch_dir,
    )
    shard_sizes = id_responses.select("shard", "n_known").distinct()
    n_known, max_shard_size = shard_sizes.agg(
        total("n_known"), zeroifnull(F.max("n_known"))
    ).first()
    cogrouped = (
        packed.drop("words", "in_target")
        .groupBy("chunk")
        .cogroup(id_responses.groupBy("chunk"))
    )
    chunks = materialize(
        cogrouped.applyInArrow(_attach_word_ids, _CHUNKS_SCHEMA), compression="zstd"
    )
    return chunks, n_known, _FIRST_WORD + max_shard_size * n_shards


@dataclass(frozen=True)
class _ModelParams:
    """Parameters of the two models that every task needs. The n-gram counts stay in the shards."""

    order: int
    smoothing: float
    n_known: int
    n_ids: int
    n_all: int
    n_target: int
    n_shards: int


class _Chunk:
    """A chunk's documents, each prefixed with the start id, and its distinct n-grams by shard."""

    def __init__(self, row: pa.Table | pa.RecordBatch, models: _ModelParams):
        self.doc_ids = row["doc_id"][0].values
        self.is_target = row["is_target"][0].values.to_numpy(zero_copy_only=False)
        self.n_words = row["n_words"][0].values.to_numpy()
        self.docs, self.positions = segment_ids(self.n_words + 1), segment_positions(
            self.n_words + 1
        )

        keys = np.empty((models.order, len(self.docs)), np.int64)
        ids = decode_varints(row["ids"])[decode_varints(row["tokens"])]
        keys[0] = np.insert(ids, lengths_to_offsets(self.n_words)[:-1], _START)
        for n in range(1, models.order):
            contexts = np.roll(keys[n - 1], 1)
            if models.n_ids ** (n + 1) < 2**63:
                contexts *= models.n_ids
            else:
                contexts = mix64(contexts.view(np.uint64)).view(np.int64)
            keys[n] = (contexts + keys[0]) * (self.positions >= n)
        codes, unique_keys = pd.factorize(keys.ravel())

        key_order = np.argsort(unique_keys)
        shards = mix64(unique_keys[key_order].view(np.uint64)) % models.n_shards
        shards = shards.astype(np.min_scalar_type(models.n_shards))
        shard_order = key_order[np.argsort(shards, kind="stable")]
        inverse_order = np.empty_like(shard_order)
        inverse_order[shard_order] = np.arange(len(shard_order))
        self.keys = unique_keys[shard_order]
        self.per_shard = np.bincount(shards)
        self.grams = inverse_order[codes].reshape(keys.shape)

    def counts(self, token_selector: np.ndarray | slice) -> np.ndarray:
        """Count the occurrences of each n-gram that end at one of the selected tokens."""
        return np.bincount(
            self.grams[:, token_selector].ravel(), minlength=len(self.keys)
        )

    def own_counts(self) -> np.ndarray:
        """Return the within-document counts of the n-grams that end at each token."""
        doc_ngram_codes = pd.factorize(
            (self.docs * len(self.keys) + self.grams).ravel()
        )[0]
        return np.bincount(doc_ngram_codes)[doc_ngram_codes].reshape(self.grams.shape)


def _delta_encode(keys: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Encode each segment as its first key followed by deltas, which make shorter varints."""
    deltas = np.diff(keys, prepend=0)
    starts = lengths_to_offsets(sizes)[:-1]
    deltas[starts] = keys[starts]
    return encode_varints(deltas, sizes)


def _delta_decode(deltas: pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    prefix_sums = lengths_to_offsets(decode_varints(deltas))
    return prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(sizes)[:-1]], sizes
    )


def _request_ngram_counts(batches: Batches, models: _ModelParams) -> Batches:
    for row in _iter_rows(batches):
        chunk = _Chunk(row, models)
        shards = np.flatnonzero(chunk.per_shard)
        sizes = chunk.per_shard[shards]
        yield pa.record_batch(
            {
                "chunk": pa.repeat(row["chunk"][0], len(shards)),
                "shard": shards,
                "in_all": encode_varints(chunk.counts(slice(None)), sizes),
                "in_target": encode_varints(
                    chunk.counts(chunk.is_target[chunk.docs]), sizes
                ),
                "keys": _delta_encode(chunk.keys, sizes),
                "n_keys": sizes,
            }
        )


def _aggregate_ngram_counts(requests: pa.Table) -> pa.Table:
    """Replace the counts that each chunk sent to a shard with their totals over all chunks."""
    sizes = requests["n_keys"].to_numpy()
    ngram_codes = pd.factorize(_delta_decode(requests["keys"], sizes))[0]
    responses = requests.select(["chunk", "shard"])
    for name in ("in_all", "in_target"):
        totals = np.bincount(ngram_codes, decode_varints(requests[name]))
        responses = responses.append_column(
            name, encode_varints(totals.astype(np.int64)[ngram_codes], sizes)
        )
    return responses


def _compute_token_losses(
    counts: np.ndarray, n_tokens: np.ndarray, chunk: _Chunk, models: _ModelParams
) -> np.ndarray:
    """Return each token's loss in bits. Each order uses the next lower one as a Dirichlet prior."""
    probs = (counts[0] + 1) / (n_tokens + models.n_known + 1)
    for n in range(1, models.order):
        context_counts = np.roll(counts[n - 1], 1)
        smoothed = (counts[n] + models.smoothing * probs) / (
            context_counts + models.smoothing
        )
        probs = np.where(chunk.positions >= n, smoothed, probs)
    return -np.log2(probs[chunk.positions > 0])


def _score_chunk(
    row: pa.Table, answers: pa.Table, models: _ModelParams, by_token: bool
) -> pa.Table:
    chunk, answers = _Chunk(row, models), answers.sort_by("shard")
    doc_counts = chunk.own_counts()
    doc_lengths = chunk.n_words[chunk.docs]
    is_target = chunk.is_target[chunk.docs]
    corpus_counts, target_counts = (
        decode_varints(answers[name])[chunk.grams] for name in ("in_all", "in_target")
    )
    n_tokens = models.n_target - doc_lengths * is_target
    scale = n_tokens / np.maximum(models.n_all - doc_lengths, 1)
    target_losses = _compute_token_losses(
        target_counts - doc_counts * is_target, n_tokens, chunk, models
    )
    background_losses = _compute_token_losses(
        (corpus_counts - doc_counts) * scale, n_tokens, chunk, models
    )

    def average_per_doc(losses: np.ndarray) -> pa.Array:
        sums = np.bincount(segment_ids(chunk.n_words), losses, len(chunk.n_words))
        return pa.array(sums / np.maximum(chunk.n_words, 1), mask=chunk.n_words == 0)

    differences = target_losses - background_losses
    return pa.table(
        {
            "doc_id": chunk.doc_ids,
            "is_target": chunk.is_target,
            "n_tokens": chunk.n_words,
            "target_loss": average_per_doc(target_losses),
            "background_loss": average_per_doc(background_losses),
            "score": average_per_doc(differences),
            "token_differences": to_list_array(
                differences.astype(np.float32), chunk.n_words * by_token
            ),
        }
    )


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    order: int = 2,
    smoothing: float = 1000.0,
    by_token: bool = False,
    chunk_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Return ``doc_id``, ``is_target``, ``n_tokens``, both losses and their difference ``score``.

    The target is the set of documents whose ``doc_id`` is in ``target_ids``. Losses are mean bits
    per word, and a lower score means more similar to the target. ``by_token`` adds the per-word
    ``token_differences``. Words are split on whitespace. Those that occur less than twice in the
    target map to a single unknown token in both models. ``chunk_bytes`` bounds per-task memory.

    A null or wordless text has null losses and a null score. Long texts are not truncated. Every row
    is counted and scored, even with a null or duplicate id, and identical rows get identical scores.
    If the target is empty, all scores are 0. Other columns are ignored, and empty input produces
    empty output.
    """
    spark = docs.sparkSession
    target_flags = target_ids.select(
        col("doc_id").cast("long"), lit(True).alias("is_target")
    )
    flagged_docs = join_lookup(
        select_id_and_text(docs),
        materialize(target_flags.distinct()),
        ["doc_id"],
        "left",
    )
    pack = partial(_pack_chunks, chunk_bytes=chunk_bytes)
    with temporary_folder(spark) as scratch_dir:
        packed = map_batches(
            flagged_docs.fillna({"is_target": False}), pack, _PACKED_SCHEMA
        )
        packed = materialize(packed, scratch_dir, "zstd")
        n_all, n_target = packed.agg(total("n_all"), total("n_target")).first()
        n_shards = max(
            get_shuffle_partitions(spark), math.ceil(order * n_all / chunk_bytes)
        )
        chunks, n_known, n_ids = _build_vocabulary(packed, n_shards, scratch_dir)
    if order < 1 or (order > _MAX_HASHED_ORDER and n_ids**order >= 2**63):
        raise SettingsError(f"order {order} is out of range for {n_known} words")
    models = _ModelParams(order, smoothing, n_known, n_ids, n_all, n_target, n_shards)

    def score_chunk(row: pa.Table, answers: pa.Table) -> pa.Table:
        return _score_chunk(row, answers, models, by_token)

    count_requests = map_batches(
        chunks,
        partial(_request_ngram_counts, models=models),
        f"{_COUNT_RESPONSE_SCHEMA}, keys binary, n_keys long",
    )
    count_responses = count_requests.groupBy("shard").applyInArrow(
        _aggregate_ngram_counts, _COUNT_RESPONSE_SCHEMA
    )
    scores = (
        chunks.groupBy("chunk")
        .cogroup(count_responses.groupBy("chunk"))
        .applyInArrow(score_chunk, _SCORES_SCHEMA)
    )
    return scores if by_token else scores.drop("token_differences")
