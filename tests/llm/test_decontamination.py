"""Tests for benchmark decontamination against a brute-force containment check."""

import random
import re

import pytest

from daypanel.llm.decontamination import drop_contaminated, find_contamination
from daypanel.sources.storage import create_small_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    in_order,
    generate_text,
    build_shingles,
)
from tests.support import get_physical_plan

BENCHMARK_ITEMS = [
    (n, generate_text(5000 + n, size))
    for n, size in enumerate([5, 6, 8, 12, 13, 20, 21, 37, 68, 300])
]


def benchmark(spark, items):
    return create_small_df(spark, items, "item_id long, text string")


def brute_force_contamination(rows, items, threshold):
    def get_shingles(text, width=5):
        return build_shingles(re.findall(r"[^\W_]+", (text or "").lower()), width)

    item_shingles = [
        (item_id, get_shingles(text))
        for item_id, text in set(items)
        if get_shingles(text)
    ]
    for doc_id, text in rows:
        doc_shingles = set().union(
            *(get_shingles(text, width) for width in range(1, 6))
        )
        scores = [
            (len(doc_shingles & item) / len(item), item_id)
            for item_id, item in item_shingles
        ]
        matches = sorted(
            (score for score in scores if score[0] >= threshold), reverse=True
        )
        yield doc_id, bool(matches), [item_id for _, item_id in matches], [
            score for score, _ in matches
        ]


@pytest.mark.parametrize("threshold", [0.75, 0.3])
def test_contamination_matches_brute_force(spark, as_if_huge, saved_plans, threshold):
    rng = random.Random(4)

    def make_injected_text(seed):
        words = rng.choice(BENCHMARK_ITEMS)[1].split()
        excerpt = words[: round(len(words) * rng.uniform(0.4, 1.2))]
        if seed % 3 == 0:
            excerpt[rng.randrange(len(excerpt))] = "changed"
        formatted = " | ".join(excerpt).upper() if seed % 5 == 0 else " ".join(excerpt)
        return f"{generate_text(seed, rng.choice([0, 3, 400]))} {formatted} {generate_text(-seed, seed % 30)}"

    rows = [
        (n, make_injected_text(n) + make_injected_text(n + 1000) * (n % 2))
        for n in range(300)
    ]
    rows += [(n, BENCHMARK_ITEMS[4][1]) for n in range(300, 500)]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS), 5, threshold
    )
    expected = in_order(brute_force_contamination(rows, BENCHMARK_ITEMS, threshold))
    assert in_order(result_df.collect()) == expected
    assert 250 < sum(contaminated for _, contaminated, *_ in expected) < 490
    assert not any(
        "Python" in plan for plan in [*saved_plans, get_physical_plan(result_df)]
    )


def test_handles_edge_cases_in_both_tables_and_match_at_end_of_long_text(spark):
    items = [
        *BENCHMARK_ITEMS,
        BENCHMARK_ITEMS[0],
        (20, None),
        (21, "?!"),
        (22, "One"),
        (None, generate_text(10_004, 24)),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{LONG_TEXT} {BENCHMARK_ITEMS[0][1]}"),
        (2, "one more"),
    ]
    docs_df = documents(spark, rows)
    expected = list(brute_force_contamination(rows, items, 0.75))
    assert in_order(
        find_contamination(docs_df, benchmark(spark, items)).collect()
    ) == in_order(expected)
    assert [doc_id for doc_id, contaminated, *_ in expected if contaminated] == [
        9004,
        9005,
        None,
        1,
        2,
    ]

    clean_df = drop_contaminated(docs_df, benchmark(spark, items))
    assert clean_df.columns == docs_df.columns
    assert in_order(clean_df.select("doc_id", "text").collect()) == in_order(
        row for row, result in zip(rows, expected) if not result[1]
    )


def test_detects_items_shorter_than_shingle_width(spark):
    items = [(1, "a"), (2, "b c"), (3, "d e f"), (4, "g h i j"), (5, "k l m n o")]
    rows = [
        (n, f"{generate_text(n, 30)} {text.upper()}, {generate_text(-n, n % 2 * 30)}")
        for n, text in items
    ]
    rows += [(6, "b c d"), (7, "c b d e x f g h i k l m n")]
    result_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert in_order(result_df.collect()) == in_order(
        [
            *((n, True, [n], [1.0]) for n, _ in items),
            (6, True, [2], [1.0]),
            (7, False, [], []),
        ]
    )


def test_handles_empty_benchmark_or_documents(spark):
    result_df = find_contamination(
        documents(spark, [(1, "text")]), benchmark(spark, [])
    )
    assert result_df.collect() == [(1, False, [], [])]
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
