"""Tests for winnowing-based line deduplication against a brute-force scan of all line runs."""

import random

import pytest

from daypanel.llm.expressions import WHITESPACE_CHARS
from daypanel.llm.line_dedup import remove_repeated_runs
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    in_order,
    generate_text,
    split_words,
)
from tests.support import get_physical_plan


def reference_line_dedup(rows, min_lines, min_words):
    seen, cleaned = set(), {}
    for doc_id, text in sorted(rows):
        raw_lines = text.split("\n")
        lines = [
            (n, line.strip(WHITESPACE_CHARS))
            for n, line in enumerate(raw_lines)
            if split_words(line)
        ]
        removed = set()
        for first in range(len(lines)):
            for last in range(first, len(lines)):
                run = tuple(content for _, content in lines[first : last + 1])
                if (
                    len(run) >= min_lines
                    or len(split_words(" ".join(run))) >= min_words
                ):
                    if run in seen:
                        removed.update(range(lines[first][0], lines[last][0] + 1))
                    seen.add(run)
        cleaned[doc_id] = (
            "\n".join(line for n, line in enumerate(raw_lines) if n not in removed),
            removed,
        )
    return cleaned


@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 50), (5, 20), (1, 50)])
@pytest.mark.side_by_side
def test_removes_only_later_occurrences_of_repeated_runs(
    spark, as_if_huge, min_lines, min_words
):
    rng = random.Random(min_lines)
    line_pool = [
        generate_text(n, size, per_line=99)
        for n, size in enumerate([2, 3, 4, 6, 8, 26, 30, 60])
    ]
    line_pool += ["", " \r", f"  {line_pool[0]}\r", *[line_pool[1]] * 4]

    def sample_line():
        return (
            rng.choice(line_pool)
            if rng.random() < 0.8
            else generate_text(rng.random(), 5)
        )

    rows = [
        (n, "\n".join(sample_line() for _ in range(rng.randint(1, 14))))
        for n in range(300)
    ]
    rows += [(n, rows[7][1]) for n in range(300, 500)]
    expected = reference_line_dedup(rows, min_lines, min_words)
    for row in remove_repeated_runs(
        documents(spark, rows), min_lines, min_words
    ).collect():
        removed = {
            n for first, last in row.removed_runs for n in range(first, last + 1)
        }
        assert (row.text, removed) == expected.pop(row.doc_id)
        assert row.n_removed_lines == len(removed)
    assert not expected


def test_extends_match_in_both_directions_and_keeps_short_repeats(spark, saved_plans):
    rows = [(1, "a\nb\nc\nd\ne\nf"), (2, "x\nb\nc\n\nd\ne\ny\na"), (3, "a\nb\nz")]
    deduped_df = remove_repeated_runs(documents(spark, rows))
    rows_by_id = collect_by_id(deduped_df)
    assert [rows_by_id[n].text for n in (1, 2, 3)] == [
        rows[0][1],
        "x\ny\na",
        rows[2][1],
    ]
    assert rows_by_id[2].removed_runs == [(1, 5)]
    assert not any(
        "Python" in plan for plan in [*saved_plans, get_physical_plan(deduped_df)]
    )


def test_edge_case_rows_and_extra_columns_pass_through(spark):
    duplicates = [(9500, LONG_TEXT), (9500, LONG_TEXT), (None, LONG_TEXT)]
    docs_df = documents(spark, EDGE_CASE_ROWS + duplicates)
    deduped_df = remove_repeated_runs(docs_df)
    expected = EDGE_CASE_ROWS + [(9500, ""), (9500, ""), (None, LONG_TEXT)]
    assert in_order(
        deduped_df.select("doc_id", "text", "row", "removed").collect()
    ) == in_order((*row, "extra", "extra") for row in expected)
    assert sorted(deduped_df.columns) == sorted([*docs_df.columns, "removed_runs"])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_runs(documents(spark, [])).collect() == []
