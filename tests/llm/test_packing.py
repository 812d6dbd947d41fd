"""Tests that sequence packing preserves every token, leaves no gaps and needs little padding."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daypanel.llm.pack_plan import plan_packing, solve_repeat_counts
from daypanel.llm.packing import assemble_sequences, pack_documents
from daypanel.sources.storage import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, in_order, generate_text, unpack

CONTEXT_LENGTH = 512
ROWS = (
    EDGE_CASE_ROWS
    + [(n, generate_text(n, n % 230)) for n in range(400)]
    + [(n, "copy") for n in range(400, 600)]
)


def check_sequence_lengths(placements, window):
    """Assert (sequence, offset, length) placements are contiguous and return tokens per sequence."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert (
        sorted(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values(), default=0) <= window
    )
    return list(token_counts.values())


def expand_placements(plan):
    return [
        (
            s.first_sequence + k // s.per_sequence,
            s.first_offset + k % s.per_sequence * s.length,
            s.length,
        )
        for s in plan
        for k in range(s.end_rank - s.first_rank)
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.dictionaries(st.integers(1, 100), st.integers(1, 60)),
    st.integers(1, 4),
    st.integers(1, 50),
)
def test_plan_places_each_chunk_exactly_once(histogram, depth, n_bins):
    plan = plan_packing(histogram, 100, depth, n_bins)
    ranks = sorted(
        (s.length, rank) for s in plan for rank in range(s.first_rank, s.end_rank)
    )
    assert ranks == sorted(
        (length, rank) for length, n in histogram.items() for rank in range(n)
    )
    check_sequence_lengths(expand_placements(plan), 100)


def test_repeat_counts_satisfy_kkt_conditions():
    rng = np.random.default_rng(0)
    strategies = rng.integers(0, 30, (40, 3))
    target_counts = rng.integers(0, 99, 30)
    weights = rng.random(30)
    repeat_counts = solve_repeat_counts(strategies, target_counts, weights)
    packing_matrix = np.array(
        [np.bincount(strategy, minlength=30) for strategy in strategies]
    )
    gradient = packing_matrix @ (
        weights**2 * (repeat_counts @ packing_matrix - target_counts)
    )
    assert repeat_counts.min() == 0 and gradient.min() > -1e-5
    assert gradient[repeat_counts > 0] == pytest.approx(0, abs=1e-6)


def test_least_squares_packs_tighter_than_best_fit_alone():
    histogram = {40: 600, 30: 1200}
    assert (
        check_sequence_lengths(
            expand_placements(plan_packing(histogram, 100, 3, 100)), 100
        )
        == [100] * 600
    )
    assert (
        len(
            check_sequence_lengths(
                expand_placements(plan_packing(histogram, 100, 1, 100)), 100
            )
        )
        == 700
    )


def test_plan_size_does_not_scale_with_chunk_count():
    histogram = {length: 10**12 // (length + 50) for length in range(1, 513)}
    assert len(plan_packing(histogram, 512, 3, 64)) < 10 * len(histogram)


@pytest.fixture(scope="module")
def pieces(spark, plain_ids):
    return materialize(
        pack_documents(documents(spark, ROWS), end_id=2, window=CONTEXT_LENGTH)
    )


def test_packs_each_token_exactly_once_with_little_padding(pieces, plain_ids):
    chunks = pieces.collect()
    encoded = [(doc_id, [*plain_ids(text), 2]) for doc_id, text in ROWS]
    assert in_order(
        (r.doc_id, r.start, r.doc_tokens, unpack(r.ids)) for r in chunks
    ) == in_order(
        (doc_id, start, len(token_ids), token_ids[start : start + CONTEXT_LENGTH])
        for doc_id, token_ids in encoded
        for start in range(0, len(token_ids), CONTEXT_LENGTH)
    )
    lengths = check_sequence_lengths(
        [(row.sequence_id, row.offset, len(row.ids) // 4) for row in chunks],
        CONTEXT_LENGTH,
    )
    assert (
        sum(lengths)
        == sum(row.length for row in chunks)
        > 0.99 * CONTEXT_LENGTH * len(lengths)
    )


def test_packing_is_independent_of_row_order(spark, pieces):
    repacked_df = pack_documents(
        documents(spark, ROWS[::-1]).coalesce(1), end_id=2, window=CONTEXT_LENGTH
    )
    assert Counter(repacked_df.collect()) == Counter(pieces.collect())


def test_sequences_contain_chunks_followed_by_padding(pieces):
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces, 7, CONTEXT_LENGTH).collect()
    }
    for chunk in pieces.collect():
        sequence = sequences[chunk.sequence_id]
        assert unpack(sequence.ids)[chunk.offset :][: chunk.length] == unpack(chunk.ids)
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id
    for sequence in sequences.values():
        assert unpack(sequence.ids)[sequence.n_tokens :] == [7] * (
            CONTEXT_LENGTH - sequence.n_tokens
        )


def test_empty_input_returns_no_rows(spark, plain_ids):
    assert pack_documents(documents(spark, []), end_id=2).collect() == []
