"""Tests that token IDs round-trip through rANS and shard files, and that corruption is detected."""

import os
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from daypanel.errors import StageError
from daypanel.llm import rans, tokenizer
from daypanel.llm.token_shards import read_token_shards, write_token_shards
from tests.llm.corpus import EDGE_CASE_ROWS, documents, in_order, generate_text, unpack

ROWS = EDGE_CASE_ROWS + [(n * 7 % 200, generate_text(n, 5 * n)) for n in range(200)]
EDGE_CASE_CHARS = " \t\n\x0b\x1c\x85'saAÉßÿΣİ1.,!#\u0301<|>"


def generate_zipf_tokens(count):
    return np.minimum(np.random.default_rng(count).zipf(1.3, count), 70_000).astype(
        "<u4"
    )


@pytest.mark.parametrize(
    "symbols",
    [
        generate_zipf_tokens(1),
        generate_zipf_tokens(33),
        generate_zipf_tokens(rans.BLOCK_SYMBOLS),
        generate_zipf_tokens(100_001),
        np.full(40_000, 5, "<u4"),
    ],
    ids=len,
)
def test_rans_round_trip_is_lossless(symbols):
    freq_table = rans.build_frequency_table(symbols)
    assert np.array_equal(
        rans.decode(*rans.encode(symbols, freq_table), freq_table), symbols
    )


def test_block_decodes_independently_and_encoded_size_is_near_entropy():
    symbols = generate_zipf_tokens(5 * rans.BLOCK_SYMBOLS)
    freq_table = rans.build_frequency_table(symbols)
    checkpoints, words = rans.encode(symbols, freq_table)
    block_words = words[checkpoints["first_word"][3] :][: checkpoints["n_words"][3]]
    assert np.array_equal(
        rans.decode(checkpoints[3:4], block_words, freq_table), np.split(symbols, 5)[3]
    )

    counts = np.unique(symbols, return_counts=True)[1]
    assert 32 * len(words) < 1.01 * -(counts * np.log2(counts / len(symbols))).sum()


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text(st.sampled_from(EDGE_CASE_CHARS) | st.characters(codec="utf-8")))
)
def test_per_word_encoding_matches_full_text_encoding(plain_ids, texts):
    encoder = tokenizer.shared_encoder(tokenizer.resolve_vocabulary_path())
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(plain_ids, texts)
    )


def test_word_cache_eviction_does_not_change_token_ids(plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_BYTES", 2000)
    encoder = tokenizer.Encoder(tokenizer.resolve_vocabulary_path())
    for text in (generate_text(seed, 300) for seed in range(4)):
        assert encoder.encode(pa.array([text])).to_pylist() == [plain_ids(text)]


def test_whitespace_preserving_vocabulary_encodes_full_texts(plain_ids):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    expected = (
        Tokenizer.from_file(path).encode("a  b\n c", add_special_tokens=False).ids
    )
    assert tokenizer.Encoder(path).encode(pa.array(["a  b\n c", ""])).to_pylist() == [
        expected,
        [],
    ]


@pytest.fixture(scope="module")
def folder(spark, plain_ids, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("token shards"))
    write_token_shards(documents(spark, ROWS), path, end_id=1, shard_bytes=200_000)
    return path


def test_shards_contain_all_documents_sorted_by_doc_id(spark, folder, plain_ids):
    rows = read_token_shards(spark, folder).orderBy("start").collect()
    assert in_order((row.doc_id, unpack(row.ids)) for row in rows) == in_order(
        (doc_id, [*plain_ids(text), 1]) for doc_id, text in ROWS
    )
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert len(os.listdir(f"{folder}/shards")) > 3


def test_doc_id_range_read_matches_filtered_full_scan(spark, folder):
    expected_df = read_token_shards(spark, folder).filter("doc_id BETWEEN 40 AND 140")
    assert in_order(read_token_shards(spark, folder, 40, 140).collect()) == in_order(
        expected_df.collect()
    )


def test_refuses_to_overwrite_completed_output(spark, folder):
    with pytest.raises(StageError, match="already holds"):
        write_token_shards(documents(spark, ROWS), folder, end_id=1)


@pytest.mark.parametrize(
    ("place", "complaint"), [(40, "head of a token shard"), (-400, "a block")]
)
def test_reading_corrupted_shard_raises(spark, plain_ids, tmp_path, place, complaint):
    write_token_shards(
        documents(spark, [(1, generate_text(1, 2000))]), str(tmp_path), end_id=1
    )
    (shard,) = (tmp_path / "shards").iterdir()
    # Simulate corruption by flipping a single bit.
    content = bytearray(shard.read_bytes())
    content[place] ^= 1
    shard.write_bytes(content)
    with pytest.raises(PySparkException, match=complaint):
        read_token_shards(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_rows_and_orphaned_shard_is_ignored(
    spark, plain_ids, tmp_path
):
    write_token_shards(documents(spark, []), str(tmp_path), end_id=1)
    (tmp_path / "shards").mkdir(exist_ok=True)
    (tmp_path / "shards" / "000000-00000-lost.rans").write_bytes(b"half a file")
    assert read_token_shards(spark, str(tmp_path)).collect() == []
