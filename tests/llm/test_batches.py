"""Tests for the size limits on Arrow batches processed by Python workers."""

import pyarrow as pa
import pytest

from daypanel.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONF_KEY,
    map_batches,
    prepare_workers,
    rebatch_by_bytes,
)
from tests.support import settings


@pytest.mark.parametrize("batch_rows", [1, 7, 100])
def test_rebatch_output_is_independent_of_input_batch_size(batch_rows):
    rows = pa.record_batch({"doc_id": range(95), "text": ["x" * 936] * 95})
    batches = [
        rows[:0],
        *(rows[i : i + batch_rows] for i in range(0, 95, batch_rows)),
        rows[:0],
    ]
    rebatched = list(rebatch_by_bytes(batches, max_bytes=10_000))
    assert list(map(len, rebatched)) == [10] * 9 + [5]
    assert pa.concat_batches(rebatched) == rows


def test_map_batches_limits_batch_size_for_long_texts(spark):
    def count_rows(batches):
        return (pa.record_batch({"n_rows": [len(batch)]}) for batch in batches)

    texts_df = spark.range(0, 40, 1, 1).selectExpr(
        f"rpad(string(id), {BATCH_BYTES // 10}, 'x') text"
    )
    batch_sizes = [
        row.n_rows for row in map_batches(texts_df, count_rows, "n_rows long").collect()
    ]
    assert sum(batch_sizes) == 40 and max(batch_sizes) <= 11


def test_prepare_workers_preserves_configured_batch_size(spark):
    with settings(spark, {BATCH_BYTES_CONF_KEY: 12345}):
        prepare_workers(spark)
        assert spark.conf.get(BATCH_BYTES_CONF_KEY) == "12345"
