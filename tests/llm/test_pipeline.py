"""Tests for each corpus pipeline stage, using injected cases and edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from daypanel.sources.storage import materialize, create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
    unpack,
)

PASSAGE = generate_text(7001, 60)
ITEM = generate_text(7002, 30)
CLEAN_ROWS = [
    (n, generate_text(n, 100 + n, lang), lang)
    for n, lang in enumerate(list(SYLLABLES) * 20)
]
INJECTED_ROWS = [
    (101, CLEAN_ROWS[0][1], "aa"),
    (102, f"{generate_text(102, 48)}\n{PASSAGE}", "aa"),
    (103, f"{PASSAGE}\n{generate_text(103, 48)}", None),
    (104, CLEAN_ROWS[3][1].replace("\n", " ") + " tail", "aa"),
    (105, f"{generate_text(105, 200)} {ITEM}", "aa"),
]
SELECTED_EDGE_CASE_ROWS = [
    row for row in EDGE_CASE_ROWS if row[0] not in (9004, 9005, 9006, 9009)
]


def write_data_dir(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_small_df(spark, [(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def tables(spark, plain_ids, tmp_path_factory):
    """Return the input DataFrame followed by the output of each stage."""
    data_dir = write_data_dir(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_ROWS + INJECTED_ROWS + SELECTED_EDGE_CASE_ROWS,
    )
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    return stage_dfs


def test_each_stage_drops_only_expected_documents(tables):
    id_counts = [Counter(row.doc_id for row in df.collect()) for df in tables[:-1]]
    dropped_ids = [
        set(before - after) for before, after in zip(id_counts, id_counts[1:])
    ]
    assert dropped_ids == [{9001, 9002, 9003, 9007, None}, {101}, {104}, {105}]
    assert all(df.dtypes == tables[0].dtypes for df in tables[:-1])


def test_keeps_only_first_occurrence_of_repeated_passage(tables):
    rows_by_id = collect_by_id(tables[-2])
    assert rows_by_id[102].text == INJECTED_ROWS[1][1]
    assert (rows_by_id[103].text, rows_by_id[103].n_chars) == (
        generate_text(103, 48),
        len(generate_text(103, 48)),
    )
    assert rows_by_id[103].row == rows_by_id[103].n_removed_lines == "extra"


def test_packed_tokens_match_retained_documents(tables, plain_ids):
    packed_tokens = Counter(
        (r.doc_id, token) for r in tables[-1].collect() for token in unpack(r.ids)
    )
    retained_rows = tables[-2].collect()
    assert packed_tokens == Counter(
        (r.doc_id, token) for r in retained_rows for token in [*plain_ids(r.text), 2]
    )


@pytest.mark.parametrize("name", ["line_dedup", "near_dedup", "decontamination"])
def test_downstream_stages_preserve_null_and_empty_texts(spark, tmp_path, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = documents(spark, SELECTED_EDGE_CASE_ROWS)
    assert Counter(
        stage(spark, docs_df, write_data_dir(spark, tmp_path, [])).collect()
    ) == Counter(docs_df.collect())


def test_empty_corpus_returns_no_sequences(spark, plain_ids, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).collect() == []
    )
