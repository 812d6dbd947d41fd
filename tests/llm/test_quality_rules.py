"""Tests for text statistics against a Python reference, and the label model on known accuracies."""

import random
from collections import Counter

import pytest

from daypanel.llm.quality_rules import RULES, LabelModel, Rule, score_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    in_order,
    generate_text,
    split_words,
)
from tests.support import get_physical_plan

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_quality_stats(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def build_mixed_corpus():
    """Return clean rows (IDs below 300) plus synthetic low-quality rows corrupted in three ways."""
    corruptions = [
        lambda text: text.replace(" ", "### ").replace(".", ""),
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", " | "),
    ]
    clean_rows = [(doc_id, generate_text(doc_id, 60 + doc_id)) for doc_id in range(300)]
    return clean_rows + [
        (n, corruptions[n % 3](generate_text(n, n - 200))) for n in range(300, 360)
    ]


def test_base_stats_match_reference_on_edge_cases(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "a ", "b\t", "\n", "<#> ", "\r\n", "😀 "]
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(120)
    ]
    scored_df = score_quality(documents(spark, rows))
    assert in_order(
        scored_df.select(*BASE_COLUMNS, "base_failed").collect()
    ) == in_order(reference_quality_stats(*row) for row in rows)
    assert scored_df.filter(
        "base_failed AND kept OR quality_probability IS NULL"
    ).isEmpty()


def test_base_filter_repetition_and_word_count_thresholds_are_inclusive(spark):
    def make_text(n_unique):
        return " ".join(map(str, [*range(12), *range(100, 100 + n_unique), *range(12)]))

    rows = [
        (1, make_text(56)),
        (2, make_text(55)),
        (3, generate_text(1, 20)),
        (4, generate_text(1, 19)),
    ]
    rows_by_id = collect_by_id(score_quality(documents(spark, rows)))
    assert [rows_by_id[n].base_failed for n in (1, 2, 3, 4)] == [
        False,
        True,
        False,
        True,
    ]


def test_rejects_only_low_quality_documents_despite_noisy_rule(spark, saved_plans):
    noisy_rule = Rule("coin", "word_chars % 2 = 0", "true")
    scored_df = score_quality(
        documents(spark, build_mixed_corpus()), [*RULES, noisy_rule]
    )
    rows_by_id = collect_by_id(scored_df)
    assert {doc_id for doc_id, row in rows_by_id.items() if row.kept} == set(range(300))
    assert sum(row.kept and row.votes.coin == -1 for row in rows_by_id.values()) > 100
    assert not any(
        "Python" in plan for plan in [*saved_plans, get_physical_plan(scored_df)]
    )


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(2)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.5]

    def sample_votes():
        true_label = 1 if rng.random() < 0.7 else -1
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        return tuple(vote * (rng.random() < 0.8) for vote in votes)

    pattern_counts = Counter(sample_votes() for _ in range(30_000))
    model = LabelModel.fit(pattern_counts, len(accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert list(map(model.accuracy, range(5))) == pytest.approx(accuracies, abs=0.02)

    scaled_model = LabelModel.fit(
        {key: 1000 * n for key, n in pattern_counts.items()}, len(accuracies)
    )
    assert scaled_model.good_share == pytest.approx(model.good_share)


def test_empty_input_returns_no_rows(spark):
    assert score_quality(documents(spark, [])).collect() == []
