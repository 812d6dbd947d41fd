"""Predefined jobs, each applying one operator to the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32

from daypanel.llm.decontamination import find_contamination
from daypanel.llm.expressions import in_fold
from daypanel.llm.language_id import LanguageModel, identify_languages
from daypanel.llm.line_dedup import remove_repeated_runs
from daypanel.llm.lm_scoring import cross_entropy_difference
from daypanel.llm.near_dedup import find_near_duplicate_groups
from daypanel.llm.packing import pack_documents
from daypanel.llm.quality_rules import score_quality
from daypanel.llm.token_shards import read_token_shards, write_token_shards
from daypanel.llm.toxicity import ToxicityModel, score_toxicity
from daypanel.sources.storage import new_scratch_path, get_size_bytes
from daypanel.sources.tables import require_paths_exist

SHARD_END_ID = 1
PACKING_END_ID = 2
TOXICITY_THRESHOLD = 0.7

# Spark's minimum input split size, which applies however expensive the rows are to process.
_MIN_SPLIT_BYTES = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a data directory."""
    path = f"{data_dir}/{name}.parquet"
    require_paths_exist(spark, path)
    return spark.read.parquet(path)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning it if it is too small to be split across all cores."""
    docs = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    n_bytes = get_size_bytes(spark, f"{data_dir}/documents.parquet")
    return docs.repartition(n_cores) if n_bytes < n_cores * _MIN_SPLIT_BYTES else docs


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, rule votes and predicted quality."""
    scored = score_quality(read_documents(spark, data_dir))
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    columns += ["base_failed", "kept", "quality_probability"]
    return scored.select(*columns, array("votes.*").alias("votes"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines seen earlier in the corpus; return each document and its removed runs."""
    return remove_repeated_runs(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def token_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all token ids to ``tokens``, then read back each document's offset and checksum."""
    tokens_dir = f"{output}/tokens" if output else new_scratch_path(spark, "tokens")
    write_token_shards(
        read_table(spark, data_dir, "documents"), tokens_dir, SHARD_END_ID
    )
    stored = read_token_shards(spark, tokens_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's representative."""
    return find_near_duplicate_groups(read_documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter is ``held_out`` of training for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4).alias("held_out")
    predictions = identify_languages(docs, LanguageModel.fit(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def add_checksums(pieces: DataFrame) -> DataFrame:
    """Add the CRC-32 of each packed piece's token ids so that readers can verify their copy."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece when packed into 4,096-token sequences."""
    return add_checksums(
        pack_documents(read_documents(spark, data_dir), PACKING_END_ID)
    ).drop("ids")


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled good, using cross-entropy difference."""
    target_ids = read_table(spark, data_dir, "labels").filter("quality = 1")
    return cross_entropy_difference(read_documents(spark, data_dir), target_ids)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A third is ``held_out`` of training for evaluation.

    ``predicted`` uses a fixed global threshold, while ``flagged`` uses a per-language threshold.
    """
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 3).alias("held_out")
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out, "score", predicted, "threshold", "flagged")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that each document contains."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark)
