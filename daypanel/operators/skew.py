"""Detection of heavy (skewed) keys, and skew-resistant joins.

Three session settings tune the query plans. None of them affects results.

``spark.daypanel.heavyKeyRows``
    Minimum row count for a heavy key, regardless of its share. Smaller keys are not worth splitting.
``spark.daypanel.broadcastBytes``
    Maximum measured size, in bytes, at which a lookup table is broadcast.
``spark.daypanel.taskRows``
    Target number of rows per task when sorting or aggregating a large table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from daypanel.functions.nulls import total
from daypanel.sources.storage import materialize

HEAVY_KEY_ROWS = "spark.daypanel.heavyKeyRows"
BROADCAST_BYTES = "spark.daypanel.broadcastBytes"
TASK_ROWS = "spark.daypanel.taskRows"
_DEFAULTS = {HEAVY_KEY_ROWS: 10_000, BROADCAST_BYTES: 32 * 2**20, TASK_ROWS: 1_000_000}

# A key is heavy if its row count exceeds the average rows per task divided by this value.
_SALT_BUCKETS_PER_TASK = 4

# Expected sample size for a key at the heavy-key threshold. A key of twice that size is then
# missed less than once in ten million runs.
_ROWS_PER_ESTIMATE = 50

# The Bloom filter is stored as rows of 64-bit words, and each key sets a few bits in a single word.
_BLOOM_WORDS_PER_ROW = 16
_BLOOM_ROW_BYTES = 48 + 8 * _BLOOM_WORDS_PER_ROW
_BLOOM_KEYS_PER_WORD = 4
_BLOOM_BITS_PER_KEY = 4


def _get_int_conf(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or the default parallelism if higher."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    n_partitions = int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    return max(n_partitions, spark.sparkContext.defaultParallelism)


def repartition_by_size(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with ``n_rows`` to bound the rows per task.

    Spark sizes tasks by compressed bytes and never exceeds the session's partition count.
    Readings compress about 10x, so by default tasks would grow with the table until they spill.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows / (n_cores * _get_int_conf(spark, TASK_ROWS)))
    if n_waves <= 1:
        return df.repartition(*keys)
    return df.repartition(max(n_waves * n_cores, get_shuffle_partitions(spark)), *keys)


@dataclass(frozen=True)
class HeavyKeys:
    """The heavy values of ``key``, each mapped to the number of buckets needed to remove its skew."""

    key: Column
    parts: dict[Any, int]

    def __bool__(self) -> bool:
        return bool(self.parts)

    @property
    def matches(self) -> Column:
        """Null-safe predicate that selects the rows of heavy keys. Supports Parquet predicate pushdown."""
        is_heavy = self.key.isin([value for value in self.parts if value is not None])
        return (
            is_heavy | self.key.isNull()
            if None in self.parts
            else is_heavy & self.key.isNotNull()
        )


def find_heavy_keys(df: DataFrame, key: Column, n_rows: int = 0) -> HeavyKeys:
    """Find heavy keys by sampling only the key column. Null is treated as a regular key value.

    Few keys can each hold a large share of the rows, so the result is bounded by the partition
    count rather than the data size. It affects only the query plan, never which rows are used.
    Before calling :func:`repartition_by_size`, pass the same ``n_rows`` here so that the threshold
    reflects its smaller tasks.
    """
    spark = df.sparkSession
    min_rows = _get_int_conf(spark, HEAVY_KEY_ROWS)
    n_buckets = _SALT_BUCKETS_PER_TASK * max(
        get_shuffle_partitions(spark), n_rows // _get_int_conf(spark, TASK_ROWS)
    )
    fraction = _ROWS_PER_ESTIMATE / max(min_rows, _ROWS_PER_ESTIMATE)
    top_counts = (
        df.select(key.alias("key"))
        .sample(fraction, seed=0)
        .rollup("key")
        .agg(expr("count(*) AS size"), expr("grouping(key) AS is_total"))
        .filter(f"size > {min_rows * fraction}")
        .orderBy("is_total", "size", ascending=False)
        .take(1 + n_buckets)
    )
    if not top_counts:
        return HeavyKeys(key, {})
    grand_total, *key_counts = top_counts
    threshold = max(min_rows * fraction, grand_total.size / n_buckets)
    return HeavyKeys(
        key,
        {
            row.key: math.ceil(row.size / threshold)
            for row in key_counts
            if row.size > threshold
        },
    )


def add_row_position(df: DataFrame, order_by: Sequence[Column | str] = ()) -> DataFrame:
    """Add a ``_position`` ID that is unique even across duplicate rows.

    Each partition is first sorted by ``order_by`` and then by all columns, so a task retried after
    executor loss assigns the same IDs regardless of the order in which its rows arrive.
    """
    sorted_df = df.sortWithinPartitions(*order_by, *df.columns)
    return sorted_df.withColumn("_position", monotonically_increasing_id())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated in-memory size of ``df`` is within the broadcast limit."""
    row_bytes = lit(16 + 8 * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            row_bytes += zeroifnull(octet_length(to_json(field.name)))
        elif isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += zeroifnull(octet_length(field.name))
    return df.agg(total(row_bytes)).first()[0] <= _get_int_conf(
        df.sparkSession, BROADCAST_BYTES
    )


def salted_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with the heavy keys of ``left_df`` salted. Supports 'inner', 'left', 'semi' and 'anti'.

    Rows of a heavy key are assigned to salt buckets round-robin, and only the ``right_df`` rows
    with a heavy key are replicated. The join keys must have the same types on both sides.
    """
    heavy_keys = find_heavy_keys(left_df, xxhash64(*keys))
    if not heavy_keys:
        return left_df.join(right_df, list(keys), how)

    salt_counts = map_from_arrays(
        lit(list(heavy_keys.parts)), lit(list(heavy_keys.parts.values()))
    )
    n_salts = coalesce(salt_counts[heavy_keys.key], lit(1))
    skewed_df = add_row_position(left_df.filter(heavy_keys.matches))
    skewed_df = skewed_df.select(
        *left_df.columns, (col("_position") % n_salts).cast("int").alias("_salt")
    )
    salted_df = (
        left_df.filter(~heavy_keys.matches).withColumn("_salt", lit(0)).union(skewed_df)
    )
    replicated_df = right_df.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast ``lookup`` to avoid shuffling ``df``, or use :func:`salted_join` if it is too large."""
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how)


def _split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``lookup`` and rows that cannot.

    The Bloom filter is capped at the broadcast limit, which may raise its false positive rate.
    """
    n_target_blocks = math.ceil(
        lookup.count() / (_BLOOM_WORDS_PER_ROW * _BLOOM_KEYS_PER_WORD)
    )
    max_blocks = _get_int_conf(df.sparkSession, BROADCAST_BYTES) // _BLOOM_ROW_BYTES
    digest = col("_digest")
    block_index = pmod(shiftright(digest, 32), max(1, min(n_target_blocks, max_blocks)))
    word_index = pmod(
        shiftright(digest, 6 * _BLOOM_BITS_PER_KEY), _BLOOM_WORDS_PER_ROW
    ).cast("int")
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(_digest, {6 * n}) & 63))"
        for n in range(_BLOOM_BITS_PER_KEY)
    )
    mask = expr(" | ".join(bit_exprs))
    key_hash = xxhash64(*(col(name).cast(df.schema[name].dataType) for name in keys))

    lookup_hashes_df = (
        lookup.select(key_hash.alias("_digest"))
        .withColumn("_line", block_index)
        .repartition("_line")
    )
    words = [
        bit_or(when(word_index == n, mask).otherwise(0))
        for n in range(_BLOOM_WORDS_PER_ROW)
    ]
    bloom_df = materialize(
        lookup_hashes_df.groupBy("_line").agg(array(words).alias("_words"))
    )
    probe_df = df.withColumn("_digest", key_hash).withColumn("_line", block_index)
    probe_df = probe_df.join(broadcast(bloom_df), "_line", "left")
    may_match = col("_words")[word_index].bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        probe_df.filter(predicate).select(df.columns)
        for predicate in (may_match, ~may_match)
    )


def bloom_filter_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like :func:`join_lookup`, but shuffle only the rows of ``df`` that pass a Bloom filter.

    Intended for joins in which few rows match. Both inputs are scanned several times.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    candidates_df, unmatched_df = _split_by_bloom_filter(df, lookup, keys)
    joined_df = salted_join(candidates_df, lookup.hint("merge"), keys, how)
    if how in ("inner", "semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)
