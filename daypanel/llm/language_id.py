"""Language identification with a string kernel.

Text similarity is the fraction of byte n-grams, of lengths 1 to 4, that two texts share: the
blended-spectrum presence kernel (Ionescu et al., 2016). One-versus-rest kernel ridge regression is
solved on a few Nyström landmarks. The kernel is an inner product of presence vectors, so the model
reduces to a single weight matrix, and scoring takes one matrix multiplication per block.

Presence features saturate on very long texts, which contain nearly every n-gram. Texts are
therefore split into windows, and the window outputs are averaged, weighted by window length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, nullif

from daypanel.llm.batches import (
    concat_bytes,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    prepare_workers,
    slice_texts,
)
from daypanel.llm.expressions import select_id_and_text
from daypanel.llm.hashing import overlapping_view
from daypanel.llm.sampling import sample_labelled_texts

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_HASH_BITS = 15
_WINDOW_BYTES = 4096
_BLOCK_WINDOWS = 32

# Odd multipliers for hashing n-grams of 1 to 4 bytes into buckets.
_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)

# Map non-letter ASCII characters to spaces, since they carry no language signal.
_LETTER_TRANSLATION_TABLE = np.array(
    [b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint8
)

# For a text of typical length, the ridge output of the correct language leads the others by about 1.
# This scale keeps the softmax probabilities confident even for texts of only a few words.
_SOFTMAX_SCALE = 25


def _iter_presence_blocks(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of windows as (text indices, fractions of the text, unit presence vectors)."""
    text_offset = 0
    for text_slice in slice_texts(texts):
        padded = pc.binary_join_element_wise(
            "   ", pc.utf8_lower(text_slice).cast("string"), "   ", ""
        )
        ngrams = overlapping_view(
            _LETTER_TRANSLATION_TABLE.take(concat_bytes(padded)), "<u4", filler=32
        )
        n_bytes = pc.binary_length(padded).to_numpy().astype(np.int64)
        n_windows = -(-n_bytes // _WINDOW_BYTES)
        text_indices = segment_ids(n_windows)
        lengths = (n_bytes[text_indices] + segment_positions(n_windows)) // n_windows[
            text_indices
        ]
        starts = lengths_to_offsets(lengths)

        for block_start in range(0, len(text_indices), _BLOCK_WINDOWS):
            block = slice(
                block_start, min(block_start + _BLOCK_WINDOWS, len(text_indices))
            )
            four_grams = ngrams[starts[block.start] : starts[block.stop]].copy()
            row_offsets = segment_ids(lengths[block]) << _HASH_BITS
            presence = np.zeros((block.stop - block_start, 2**_HASH_BITS), bool)
            for size, multiplier in enumerate(_MULTIPLIERS, 1):
                buckets = (four_grams & (256**size - 1)) * np.uint32(multiplier) >> (
                    32 - _HASH_BITS
                )
                presence.ravel()[row_offsets + buckets] = True
            scales = np.array(
                [[np.count_nonzero(row) ** -0.5] for row in presence], np.float32
            )
            yield text_offset + text_indices[block], lengths[block] / n_bytes[
                text_indices[block]
            ], presence * scales
        text_offset += len(text_slice)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: sorted language labels and one column of n-gram weights per label."""

    languages: list[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_rows: int = 3000,
        max_bytes: int = 32 * 2**20,
        n_landmarks: int = 256,
        ridge: float = 1e-3,
    ) -> LanguageModel:
        """Train on the ``text`` and ``lang`` of a sample that is roughly balanced by language.

        The sample is limited to ``max_rows`` untruncated texts and ``max_bytes`` in total. Rows with
        no id, no language or no letters are ignored. Use at least ten landmarks per language.
        """
        labels = docs.select("doc_id", nullif("lang", lit(UNDETERMINED)).alias("label"))
        valid_docs = docs.filter(col("text").rlike(_LETTER))
        sample = sample_labelled_texts(valid_docs, labels, max_rows, max_bytes)
        if not len(sample):
            return cls([], np.zeros((2**_HASH_BITS, 0), np.float32))
        texts = sample["text"].combine_chunks()
        languages, classes = np.unique(sample["label"].to_numpy(), return_inverse=True)
        targets = np.eye(len(languages))[classes] - 1 / len(languages)

        landmark_by_text = {}
        for text_indices, _, vectors in _iter_presence_blocks(texts[:n_landmarks]):
            landmark_by_text.update(zip(text_indices, map(np.copy, vectors)))
        landmarks = np.array(list(landmark_by_text.values()))

        lhs = (
            ridge
            * len(texts)
            * (landmarks @ landmarks.T + 1e-4 * np.eye(len(landmarks)))
        )
        rhs = np.zeros((len(landmarks), len(languages)))
        for text_indices, window_weights, vectors in _iter_presence_blocks(texts):
            kernel = (vectors @ landmarks.T).astype(np.float64)
            lhs += kernel.T * window_weights @ kernel
            rhs += kernel.T * window_weights @ targets[text_indices]
        dual_coef = np.linalg.solve(lhs, rhs)
        return cls(languages.tolist(), landmarks.T @ dual_coef.astype(np.float32))

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and its probability ``score`` for an array of non-null texts."""
        classes = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            outputs = np.zeros((len(texts), len(self.languages)))
            for text_indices, window_weights, vectors in _iter_presence_blocks(texts):
                np.add.at(
                    outputs,
                    text_indices,
                    window_weights[:, None] * (vectors @ self.weights),
                )
            odds = np.exp(
                _SOFTMAX_SCALE * (outputs - outputs.max(axis=1, keepdims=True))
            )
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            classes[has_letter], scores[has_letter] = (
                outputs.argmax(axis=1)[has_letter],
                1 / odds.sum(axis=1)[has_letter],
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(classes)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    def predict(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Apply :meth:`classify` to a column. The broadcast weights take 128 KiB per language."""
        prepare_workers(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf("struct<lang_pred: string, score: double>")
        def predict_language(texts: pa.Array) -> pa.Array:
            return broadcast_model.value.classify(texts.fill_null(""))

        return predict_language(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its probability ``score`` per row, using only the text.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. A long text gets its dominant language. Ties resolve to the first language in
    sorted order. Rows with a null or duplicate id are scored individually, other columns are
    ignored, and empty input produces empty output.
    """
    prediction = model.predict(docs.sparkSession).alias("found")
    return (
        select_id_and_text(docs)
        .select("doc_id", prediction)
        .select("doc_id", "found.*")
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose identified language scores at least ``min_score``, preserving all columns."""
    prediction = model.predict(docs.sparkSession)
    return docs.filter(
        (prediction.lang_pred != UNDETERMINED) & (prediction.score >= min_score)
    )
