import os

import pytest
from pyspark.sql.readwriter import DataFrameWriter
from tokenizers import Tokenizer

from daypanel.llm.tokenizer import resolve_vocabulary_path
from tests.support import get_physical_plan


@pytest.fixture(scope="session")
def plain_ids():
    """A reference encoder that gets token IDs directly from the ``tokenizers`` library."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of vocabulary files")
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def saved_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans
