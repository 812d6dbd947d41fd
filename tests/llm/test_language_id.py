"""Tests for language identification on held-out texts and for training data sampling."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from daypanel.llm.language_id import (
    LanguageModel,
    identify_languages,
    filter_by_language_score,
)
from daypanel.llm.sampling import sample_labelled_texts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_by_id,
    documents,
    in_order,
    generate_text,
)

LANGUAGES = list(SYLLABLES)
TRAIN_ROWS = [
    (n, generate_text(n, 10 + n, lang), lang)
    for n, lang in enumerate(["aa"] * 200 + LANGUAGES * 20)
]


@pytest.fixture(scope="module")
def model(spark):
    uninformative_rows = [
        (800, None, "zz"),
        (801, "12 34", "zz"),
        (802, generate_text(1, 50), "und"),
    ]
    return LanguageModel.fit(
        documents(spark, TRAIN_ROWS + uninformative_rows + EDGE_CASE_ROWS),
        n_landmarks=40,
    )


def test_identifies_held_out_texts_with_at_least_four_words(spark, model):
    rows = [
        (n, generate_text(n, 4 + n % 97, LANGUAGES[n % 3]), "wrong")
        for n in range(1000, 1300)
    ]
    predictions = collect_by_id(identify_languages(documents(spark, rows), model))
    assert model.languages == LANGUAGES
    assert all(
        row.lang_pred == LANGUAGES[n % 3] and 0.5 < row.score <= 1
        for n, row in predictions.items()
    )


def test_long_text_is_classified_by_majority_language_not_prefix(model):
    text = f"{generate_text(1, 3000, 'aa')}\n{generate_text(2, 9000, 'bb')}"
    assert model.classify(pa.array([text])).field("lang_pred").to_pylist() == ["bb"]


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = [generate_text(n, 1, LANGUAGES[n % 3]) for n in range(40)]
    single_scores = [
        model.classify(pa.array([text]))[0]["score"].as_py() for text in texts
    ]
    batch_scores = model.classify(pa.array(texts)).field("score").to_pylist()
    assert batch_scores == pytest.approx(single_scores, rel=1e-5)


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    predictions = identify_languages(docs_df, model).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert in_order(row for row in predictions if row.lang_pred == "und") == in_order(
        (doc_id, "und", 0.0) for doc_id in (9001, 9002, 9003, 9007, None)
    )
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert Counter(r.doc_id for r in filtered_df.collect()) == Counter(
        r.doc_id for r in predictions if r.score >= 0.5
    )


def test_model_fitted_without_labels_predicts_undetermined(spark):
    model = LanguageModel.fit(documents(spark, []))
    assert identify_languages(documents(spark, [(1, "word")]), model).collect() == [
        (1, "und", 0)
    ]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_tie_resolves_to_first_language(model):
    zero_model = LanguageModel(model.languages, np.zeros_like(model.weights))
    assert zero_model.classify(pa.array(["word"])).to_pylist() == [
        {"lang_pred": "aa", "score": 1 / 3}
    ]


def test_sample_is_bounded_balanced_deduplicated_and_deterministic(spark):
    rows = TRAIN_ROWS + [(n, TRAIN_ROWS[0][1], "aa") for n in range(2000, 2050)]

    def draw_sample(rows, max_bytes):
        docs_df = documents(spark, rows)
        return sample_labelled_texts(
            docs_df, docs_df.selectExpr("doc_id", "lang label"), 45, max_bytes
        )

    sample = draw_sample(rows, 10**9)
    assert len(set(sample["text"].to_pylist())) == len(sample) == 45
    assert min(Counter(sample["label"].to_pylist()).values()) >= 8
    assert draw_sample(rows[::-1], 10**9) == sample
    assert (
        0
        < sum(
            len(text.encode()) for text in draw_sample(rows, 9000)["text"].to_pylist()
        )
        <= 9000
    )
