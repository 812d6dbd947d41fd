"""Skew-resistant ordered windows that split heavy keys across tasks.

Non-skewed keys use a regular window. Rows of heavy keys are range partitioned into consecutive
blocks, and each block receives only the overlap rows or row offset it needs from preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_set,
    desc,
    explode,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from daypanel.operators.skew import (
    HeavyKeys,
    find_heavy_keys,
    get_shuffle_partitions,
    add_row_position,
)
from daypanel.sources.storage import materialize


def range_partition_heavy_keys(
    df: DataFrame, heavy_keys: HeavyKeys, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the rows of heavy keys with a ``_block`` ID that is non-decreasing in ``order_by``.

    Large runs of identical rows are split too. Range boundaries are non-deterministic, so the
    result is materialized to ensure that all downstream steps see the same blocks.
    """
    indexed_df = add_row_position(df.filter(heavy_keys.matches), order_by)
    partitioned_df = indexed_df.repartitionByRange(
        sum(heavy_keys.parts.values()), *order_by, "_position"
    )
    return materialize(
        partitioned_df.drop("_position").withColumn("_block", spark_partition_id())
    )


def _build_block_overlap(
    blocks_df: DataFrame, keys: Sequence[str], order_by: Sequence[str], lookback: int
) -> DataFrame:
    """Copy into each block the ``lookback`` rows that precede it, which may span several blocks."""
    descending_window = Window.partitionBy(*keys, "_block").orderBy(
        *map(desc, order_by)
    )
    tail_df = blocks_df.withColumn("_from_end", F.row_number().over(descending_window))
    tail_df = tail_df.filter(col("_from_end") <= lookback)
    following_window = (
        Window.partitionBy(*keys)
        .orderBy("_block", desc("_from_end"))
        .rowsBetween(1, lookback)
    )
    return (
        tail_df.withColumn("_readers", collect_set("_block").over(following_window))
        .withColumn("_block", explode(array_remove("_readers", col("_block"))))
        .select(*blocks_df.columns)
    )


def apply_trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookback: int,
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
) -> DataFrame:
    """Apply ``transform(df, window)``, partitioning by ``keys`` and sorting ascending by ``order_by``.

    ``transform`` may read at most ``lookback`` preceding rows and no following rows. For results
    independent of input order, ``order_by`` must include every column read from other rows.
    """
    heavy_keys = find_heavy_keys(df, col(keys[0]))
    if not heavy_keys:
        return transform(df, Window.partitionBy(*keys).orderBy(*order_by))

    blocks_df = range_partition_heavy_keys(df, heavy_keys, [*keys, *order_by])
    base_df = blocks_df.unionByName(
        df.filter(~heavy_keys.matches).withColumn("_block", lit(0))
    )
    overlap_df = _build_block_overlap(blocks_df, keys, order_by, lookback).withColumn(
        "_own", lit(False)
    )
    padded_df = base_df.withColumn("_own", lit(True)).unionByName(overlap_df)
    # Set the partition count explicitly: similar rows compress so well that AQE would coalesce the blocks.
    padded_df = padded_df.repartition(
        get_shuffle_partitions(df.sparkSession), *keys, "_block"
    )
    window = Window.partitionBy(*keys, "_block").orderBy("_own", *order_by)
    return transform(padded_df, window).filter("_own").drop("_block", "_own")


def add_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per key, sorted by ``order_by``. With no keys, number rows globally.

    ``df`` is materialized once, so the result is safe to reuse.
    """
    group_keys = ["_group", *keys]
    df = materialize(df.withColumn("_group", xxhash64(lit(0), *keys)))
    heavy_keys = find_heavy_keys(df, col("_group"))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*group_keys).orderBy(*order_by))
        .cast("long")
    )
    if not heavy_keys:
        return df.withColumn(output_col, row_number).drop("_group")

    blocks_df = range_partition_heavy_keys(
        df, heavy_keys, [*group_keys, *order_by]
    ).withColumn("_group", struct(*group_keys))
    block_keys = ["_group", "_block"]
    running_count = F.sum("count").over(Window.partitionBy("_group").orderBy("_block"))
    offsets_df = (
        blocks_df.groupBy(block_keys)
        .count()
        .select(*block_keys, (running_count - col("count")).alias(output_col))
    )
    block_row_number = F.row_number().over(
        Window.partitionBy(block_keys).orderBy(*order_by)
    )
    skewed_df = blocks_df.join(offsets_df, block_keys).withColumn(
        output_col, col(output_col) + block_row_number
    )
    non_skewed_df = df.filter(~heavy_keys.matches).withColumn(output_col, row_number)
    return non_skewed_df.drop("_group").unionByName(skewed_df.drop(*block_keys))
