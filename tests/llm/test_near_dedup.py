"""Tests for near-duplicate groups against brute force, and HyperMinHash against exact Jaccard."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from daypanel.llm import near_dedup
from daypanel.llm.hyperminhash import (
    ShingleSets,
    choose_band_width,
    similarity_lower_bound,
)
from daypanel.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    in_order,
    generate_text,
    build_shingles,
    split_words,
)


def brute_force_near_dedup(rows):
    def lowercase_ascii(text):
        return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")

    shingle_sets = [
        (doc_id, build_shingles(split_words(lowercase_ascii(text))))
        for doc_id, text in rows
    ]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (a, set_a), (b, set_b) in combinations(
        [s for s in shingle_sets if s[0] is not None and s[1]], 2
    ):
        n_shared = len(set_a & set_b)
        if (
            100 * n_shared >= 75 * (len(set_a) + len(set_b) - n_shared)
            and b not in groups[a]
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (n, len(shingles), min(groups[n]), n == min(groups[n]))
        for n, shingles in shingle_sets
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def numbers(start, stop):
    return " ".join(map(str, range(start, stop)))


@pytest.mark.parametrize("block_bytes", [2**20, 150_000])
@pytest.mark.side_by_side
def test_groups_match_brute_force(spark, as_if_huge, block_bytes):
    rng = random.Random(5)
    texts = [generate_text(1, 80)] * 200 + [generate_text(1, 80).upper()]
    texts += [
        apply_random_edits(generate_text(2, 120), rng.randint(1, 7), rng)
        for _ in range(200)
    ]
    texts += [
        f"{generate_text(3, 60)} {generate_text(n, rng.randint(5, 40))}"
        for n in range(100, 180)
    ]
    texts += [numbers(10 * step, 10 * step + 100) for step in range(30)]
    texts += [
        numbers(5000, 5007),
        numbers(5000, 5008),
        numbers(6000, 6006),
        numbers(6000, 6007),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), block_bytes=block_bytes
    )
    assert in_order(groups_df.collect()) == in_order(brute_force_near_dedup(rows))


def test_edge_case_rows_get_expected_groups(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (9500, f"{LONG_TEXT} end"),
        (9501, generate_text(10_003, 61)),
        (None, "one"),
    ]
    docs_df = documents(spark, rows)
    expected = brute_force_near_dedup(rows)
    assert in_order(find_near_duplicate_groups(docs_df).collect()) == in_order(expected)
    assert {doc_id for doc_id, *_, is_kept in expected if not is_kept} == {
        9005,
        9500,
        9501,
    }


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    deduped_df = drop_near_duplicates(docs_df)
    assert (deduped_df.columns, deduped_df.collect()) == (docs_df.columns, [])


def test_large_single_hub_component_splits_into_small_tiles_with_linear_row_count(
    spark,
):
    members_df = spark.range(20_000).selectExpr(
        "id doc_id", "id component", "0L hub", "10000L weight", "id = 0 is_probe"
    )
    tiles_df = near_dedup._SimilaritySearch(5, 0.75, 2**20).tiles(members_df)
    tile_sizes_df = tiles_df.groupBy("left_block", "right_block").count()
    n_rows, max_tile_size = tile_sizes_df.agg(F.sum("count"), F.max("count")).first()
    assert n_rows < 21_000 and max_tile_size < 200


def test_documents_sharing_only_a_passage_are_pruned_without_comparisons(spark):
    rows = [
        (n, f"{generate_text(1, 60)} {numbers(100 * n, 100 * n + 40)}")
        for n in range(10, 3000)
    ]
    rows += [
        (1, numbers(0, 7)),
        (2, numbers(0, 8)),
        (3, numbers(20, 26)),
        (4, numbers(20, 27)),
    ]
    texts_df = documents(spark, rows).select("doc_id", "text")
    candidates_df = near_dedup._SimilaritySearch(5, 0.75, 2**20).without_loners(
        texts_df, weight=30_000_000
    )
    assert {row.doc_id for row in candidates_df.collect()} == {1, 2, 3}


@pytest.mark.parametrize("n_shingles", [4, 40, 4000])
def test_pairs_at_threshold_share_lsh_band_and_meet_similarity_lower_bound(n_shingles):
    starts = range(0, 200 * 5000, 5000)
    texts = [
        numbers(start, start + 4 + n_shingles * size // 4)
        for start in starts
        for size in (3, 4)
    ]
    shingle_sets = ShingleSets(pa.array(texts), 5)
    bands = shingle_sets.bands(choose_band_width(0.75))
    left_indices = range(0, len(texts), 2)
    estimates = [shingle_sets.estimates(i, np.array([i + 1]))[0] for i in left_indices]
    assert {shingle_sets.jaccard(i, i + 1) for i in left_indices} == {0.75}
    assert (bands[::2] == bands[1::2]).any(axis=1).all()
    assert min(estimates) >= similarity_lower_bound(0.75)
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)


def test_estimates_correct_for_random_register_collisions():
    shingle_sets = ShingleSets(
        pa.array([numbers(start, start + 2000) for start in range(0, 600_000, 2000)]), 5
    )
    right_indices = [np.arange(i + 1, 300) for i in range(299)]
    corrected = np.concatenate(
        [shingle_sets.estimates(i, others) for i, others in enumerate(right_indices)]
    )
    collisions = np.concatenate(
        [
            shingle_sets.registers[i] == shingle_sets.registers[others]
            for i, others in enumerate(right_indices)
        ]
    )
    assert abs(corrected.mean()) < 0.15 * collisions.mean()
