"""Toxicity scoring with a convolutional classifier and per-language thresholds.

The classifier detects toxicity better in some languages than in others, so a single threshold
would be too strict for the former and too lenient for the latter. Thresholds are therefore
calibrated per language, on all labelled rows that were not used for training. The score itself
depends only on the text.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    rint,
    sha2,
    when,
)

from daypanel.llm.batches import prepare_workers, slice_texts
from daypanel.llm.expressions import text_or_empty
from daypanel.llm.sampling import sample_labelled_texts
from daypanel.llm.text_cnn import TextCnn, hash_texts, sigmoid
from daypanel.operators.skew import join_lookup
from daypanel.sources.storage import materialize, create_small_df

# Hold out every Nth sampled text, so that even a small label set leaves data for calibration.
_CALIBRATION_STRIDE = 5

# Scores are rounded to multiples of 1 / _SCORE_BINS before rows are counted.
_SCORE_BINS = 10_000

# Minimum number of rows in each class (toxic and clean) needed to calibrate a threshold.
_MIN_PER_CLASS = 10
_DEFAULT_THRESHOLD = 0.7


def find_best_threshold(
    scores: np.ndarray,
    labels: np.ndarray,
    fallback: float,
    counts: np.ndarray | None = None,
    class_sizes: np.ndarray | None = None,
) -> float:
    """Return the score midpoint that maximizes F1, or ``fallback`` if there is too little data.

    ``counts`` gives the number of rows each entry represents. If ``class_sizes`` is given, entries
    are reweighted to match a population with those numbers of clean and toxic rows.
    """
    weights = np.ones(len(scores)) if counts is None else counts
    unique_scores, score_indices = np.unique(scores, return_inverse=True)
    class_counts = np.bincount(labels, weights, minlength=2)
    if len(unique_scores) < 2 or class_counts.min() < _MIN_PER_CLASS:
        return fallback
    if class_sizes is not None:
        weights = weights * (class_sizes / class_counts)[labels]
    toxic_weights = weights * labels
    n_flagged = weights.sum() - np.cumsum(np.bincount(score_indices, weights))[:-1]
    n_true_positives = (
        toxic_weights.sum() - np.cumsum(np.bincount(score_indices, toxic_weights))[:-1]
    )
    best_idx = np.argmax(n_true_positives / (n_flagged + toxic_weights.sum()))
    return float(unique_scores[best_idx : best_idx + 2].mean())


def _predict_scores(network: TextCnn, hashed_texts: list[np.ndarray]) -> np.ndarray:
    return sigmoid(
        np.array(
            [network.logit(word_hashes) for word_hashes in hashed_texts], np.float64
        )
    )


def _toxicity_column(spark: SparkSession, network: TextCnn, text: Column) -> Column:
    prepare_workers(spark)
    network_bc = spark.sparkContext.broadcast(network)

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        chunks = (hash_texts(chunk) for chunk in slice_texts(texts.fill_null("")))
        return pa.array(
            np.concatenate(
                [[], *(_predict_scores(network_bc.value, chunk) for chunk in chunks)]
            )
        )

    return toxicity(text)


def _count_by_score(
    docs: DataFrame,
    labels_df: DataFrame,
    network: TextCnn,
    train_texts: pa.ChunkedArray,
) -> pd.DataFrame:
    """Count labelled rows by ``lang``, ``label`` and rounded ``score``.

    Rows whose text is in ``train_texts``, including duplicates, are counted with a null score.
    """
    spark = docs.sparkSession
    digests = {sha256(text.as_buffer()).hexdigest() for text in train_texts}
    train_digests_df = create_small_df(
        spark, [(d, True) for d in digests], "digest string, trained boolean"
    )
    labels_df = labels_df.groupBy(col("doc_id").cast("long").alias("doc_id"))
    labels_df = materialize(labels_df.agg(F.max("label").alias("label")))
    df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"), "lang")
    df = join_lookup(df, labels_df, ["doc_id"]).withColumn("digest", sha2("text", 256))

    is_held_out = col("trained").isNull()
    score_bin = rint(
        _toxicity_column(spark, network, when(is_held_out, col("text"))) * _SCORE_BINS
    )
    scored_df = df.join(broadcast(train_digests_df), "digest", "left").select(
        "lang", "label", when(is_held_out, score_bin / _SCORE_BINS).alias("score")
    )
    counts = scored_df.groupBy("lang", "label", "score").count().toArrow()
    return counts.sort_by(
        [(name, "ascending") for name in scored_df.columns]
    ).to_pandas()


def _calibrate_threshold(counts: pd.DataFrame, fallback: float) -> float:
    """Return the best threshold on the held-out rows, reweighted to the overall class balance.

    Reweighting is needed because the training set samples the two classes at different rates.
    """
    class_sizes = np.bincount(counts["label"], counts["count"], minlength=2)
    held_out = counts.dropna(subset="score")
    scores, labels, row_counts = (
        held_out[name].to_numpy() for name in ("score", "label", "count")
    )
    return find_best_threshold(scores, labels, fallback, row_counts, class_sizes)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier with per-language thresholds and a default for other languages."""

    network: TextCnn
    thresholds: dict[str, float]
    default_threshold: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 12_000,
        max_bytes: int = 48 * 2**20,
    ) -> ToxicityModel:
        """Fit on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

        The network trains on at most ``max_rows`` untruncated texts totalling at most
        ``max_bytes``, up to half of them toxic. Thresholds are calibrated on every labelled row
        whose text was not used for training. With no labelled text, the model flags nothing.
        """
        labels_df = labels.select("doc_id", col("toxic").cast("int").alias("label"))
        labels_df = labels_df.where("label IN (0, 1)").distinct()
        matched_labels_df = labels_df.join(docs.select("doc_id"), "doc_id")
        sample = sample_labelled_texts(docs, matched_labels_df, max_rows, max_bytes)
        hashed_texts = hash_texts(sample["text"].combine_chunks())
        targets = sample["label"].to_numpy()

        is_held_out = np.arange(len(hashed_texts)) % _CALIBRATION_STRIDE == 0
        if np.bincount(targets[is_held_out], minlength=2).min() < _MIN_PER_CLASS:
            is_held_out[:] = False
        network = TextCnn.fit(
            [hashed_texts[i] for i in np.flatnonzero(~is_held_out)],
            targets[~is_held_out],
        )

        counts = _count_by_score(
            docs, labels_df, network, sample["text"].filter(pa.array(~is_held_out))
        )
        default = _calibrate_threshold(counts, _DEFAULT_THRESHOLD)
        thresholds = {
            lang: _calibrate_threshold(group, default)
            for lang, group in counts.groupby("lang")
        }
        return cls(network, thresholds, default)

    def threshold(self, language: Column) -> Column:
        """Return the minimum score at which a text in ``language`` is flagged."""
        cases = (
            when(language == lang, value)
            for lang, value in sorted(self.thresholds.items())
        )
        return coalesce(*cases, lit(self.default_threshold))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), the language's ``threshold`` and ``flagged`` per row.

    ``docs`` must have a ``lang`` column, either provided or predicted. A null or unknown language
    uses the default threshold, and a score equal to the threshold is flagged. The broadcast network
    has a fixed size of 32 MiB.

    Null text is scored as an empty string, and long text is not truncated. Rows with null or
    duplicate IDs are each scored, other columns are ignored, and empty input returns no rows.
    """
    scored_df = docs.select(
        col("doc_id").cast("long"),
        _toxicity_column(docs.sparkSession, model.network, col("text")).alias("score"),
        model.threshold(col("lang")).alias("threshold"),
    )
    return scored_df.withColumn("flagged", col("score") >= col("threshold"))
