"""Tests for the built-in jobs on the sample tables: output columns, holdout folds and accuracy."""

import zlib
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest

from daypanel.llm import jobs
from daypanel.llm.__main__ import main


@pytest.fixture(scope="module")
def given(sample_dir):
    docs, labels = (
        pd.read_parquet(f"{sample_dir}/{n}.parquet") for n in ("documents", "labels")
    )
    return docs.merge(labels, how="left").set_index("doc_id").sort_index()


def to_indexed_pandas(df):
    return df.toPandas().set_index("doc_id").sort_index()


def fold(doc_ids, n_folds):
    return np.array([zlib.crc32(str(doc_id).encode()) % n_folds for doc_id in doc_ids])


def test_predicts_held_out_languages_without_label_leakage(
    spark, given, sample_dir, tmp_path
):
    result = to_indexed_pandas(jobs.predicted_languages(spark, sample_dir))
    assert list(result.held_out) == list(fold(given.index, 4) == 2)
    assert (result.lang_pred == given.lang)[result.held_out].mean() > 0.95

    masked = given.assign(lang=given.lang.mask(result.held_out, "xx"))
    masked.reset_index().to_parquet(tmp_path / "documents.parquet")
    masked_result = to_indexed_pandas(jobs.predicted_languages(spark, str(tmp_path)))
    pd.testing.assert_frame_equal(masked_result, result)


def test_toxicity_scores_are_independent_of_held_out_labels_and_language(
    spark, given, sample_dir, tmp_path
):
    result = to_indexed_pandas(jobs.toxicity_scores(spark, sample_dir))
    assert list(result.held_out) == list(fold(given.index, 3) == 1)
    assert list(result.predicted) == list(result.score >= 0.7)

    masked = given.assign(
        lang="xx", toxic=given.toxic.mask(result.held_out, 1)
    ).reset_index()
    for table in ("documents", "labels"):
        masked.to_parquet(tmp_path / f"{table}.parquet")
    assert list(
        to_indexed_pandas(jobs.toxicity_scores(spark, str(tmp_path))).score
    ) == list(result.score)


def test_quality_predictions_agree_with_unseen_labels(spark, given, sample_dir):
    scored = (
        to_indexed_pandas(jobs.quality_verdicts(spark, sample_dir))
        .join(given)
        .dropna(subset="quality")
    )
    assert (scored.kept == scored.quality)[~scored.base_failed].mean() > 0.9


def test_cli_writes_token_files_with_checksums(
    spark, given, sample_dir, plain_ids, tmp_path
):
    assert (
        main(["token_files", "--data", str(tmp_path), "--output", str(tmp_path)]) == 1
    )
    assert main(["token_files", "--data", sample_dir, "--output", str(tmp_path)]) == 0
    result = to_indexed_pandas(spark.read.parquet(f"{tmp_path}/result"))
    token_ids = [
        np.array([*plain_ids(text), jobs.SHARD_END_ID], "<u4") for text in given.text
    ]
    assert list(result.ids_crc32) == list(map(zlib.crc32, token_ids))
    assert list(result.start) == [0, *accumulate(map(len, token_ids[:-1]))]
    assert list(tmp_path.glob("tokens/shards/*.rans"))
