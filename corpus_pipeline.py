"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the schema of ``docs``, including extra columns. Empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, length, lit, struct, when

from daypanel.llm.decontamination import drop_contaminated
from daypanel.llm.expressions import WHITESPACE_CHARS
from daypanel.llm.jobs import PACKING_END_ID, read_documents, read_table, add_checksums
from daypanel.llm.language_id import LanguageModel, filter_by_language_score
from daypanel.llm.line_dedup import remove_repeated_runs
from daypanel.llm.near_dedup import drop_near_duplicates
from daypanel.llm.packing import pack_documents
from daypanel.sources.storage import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose top predicted language is more probable than all others combined.

    The model is trained on rows with a ``lang`` label. Texts that are null or contain no letters
    are dropped; all other rows are classified by their text alone.
    """
    return filter_by_language_score(docs, LanguageModel.fit(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines after their first occurrence and drop documents left blank.

    ``n_chars`` is recomputed from the new text. Rows with no lines removed, including null and
    empty texts, pass through unchanged.
    """
    deduped_df = remove_repeated_runs(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    is_unchanged = col("n_removed_lines") == 0
    updated_row = col("row").withField("text", col("text"))
    updated_row = updated_row.withField(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
    filtered_df = deduped_df.filter(
        is_unchanged | (btrim("text", lit(WHITESPACE_CHARS)) != "")
    )
    return filtered_df.select(
        when(is_unchanged, col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, plus all rows with no id or no words."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into chunks and pack them into 4,096-token sequences."""
    return add_checksums(pack_documents(docs, PACKING_END_ID))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
