"""Tests that skew handling distributes heavy keys across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, rand, repeat, row_number

from daypanel.operators import ordered, skew
from daypanel.sources.storage import materialize
from tests.support import (
    assert_same_rows,
    max_partition_fraction,
    get_physical_plan,
    settings,
)

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.fixture(scope="module", params=[1, 8], ids=["one file", "eight files"])
def rows(spark, request):
    """Return skewed data: half the rows are identical, a sixth have a null key, the rest have low-frequency keys."""
    return materialize(
        spark.range(0, 6000, numPartitions=request.param).selectExpr(
            "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 > 0 THEN string(id % 101) END AS key",
            "if(id % 2 = 0, 5, id * 7 % 1000) AS value",
        )
    )


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.sql(
        "VALUES ('hot', 1), ('hot', 2), ('7', 3), (NULL, 4), ('no', 5) AS t(key, tag)"
    )


def test_finds_heavy_keys_including_null(rows):
    heavy_keys = skew.find_heavy_keys(rows, col("key"))
    assert set(heavy_keys.parts) == {"hot", None}
    assert (
        rows.filter(heavy_keys.matches).count(),
        rows.filter(~heavy_keys.matches).count(),
    ) == (4000, 2000)


def test_uniformly_distributed_keys_are_not_heavy(spark):
    assert not skew.find_heavy_keys(spark.range(100_000), col("id") % 200)


def test_row_positions_are_independent_of_input_order(rows):
    reordered_dfs = (
        materialize(rows.coalesce(1).sortWithinPartitions(rand(seed)))
        for seed in (1, 2)
    )
    assert_same_rows(
        *(skew.add_row_position(df).repartition("_position") for df in reordered_dfs)
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(rows, lookup, how):
    assert_same_rows(
        skew.salted_join(rows, lookup, ["key"], how), rows.join(lookup, "key", how)
    )


def test_salted_join_spreads_identical_rows_across_partitions(spark, rows, lookup):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert max_partition_fraction(rows.join(lookup, "key")) > 0.9
        assert max_partition_fraction(skew.salted_join(rows, lookup, ["key"])) < 0.5


def test_lookup_is_broadcast_only_within_size_threshold(spark, rows, lookup):
    wide_lookup_df = lookup.withColumn("remark", repeat(lit("x"), 1000))
    with settings(spark, {skew.BROADCAST_BYTES: 1000}):
        assert "BroadcastHashJoin" in get_physical_plan(
            skew.join_lookup(rows, lookup, ["key"])
        )
        assert "Broadcast" not in get_physical_plan(
            skew.join_lookup(rows, wide_lookup_df, ["key"])
        )


def test_range_partitioning_splits_identical_rows_across_blocks(rows):
    heavy_keys = skew.find_heavy_keys(rows, col("key"))
    block_sizes_df = (
        ordered.range_partition_heavy_keys(rows, heavy_keys, ["key", "value"])
        .groupBy("_block")
        .count()
    )
    assert block_sizes_df.agg(F.sum("count")).first()[0] == 4000
    assert block_sizes_df.agg(F.max("count")).first()[0] <= 750


@pytest.mark.parametrize("reach", [1, 30, 900])
def test_trailing_window_matches_regular_window_across_multiple_blocks(rows, reach):
    def add_window_aggregates(df, window):
        frame = window.rowsBetween(-reach, -1)
        return df.withColumns(
            {"sum": F.sum("value").over(frame), "n": count("*").over(frame)}
        )

    assert_same_rows(
        ordered.apply_trailing_window(
            rows, ["key"], ["value"], reach, add_window_aggregates
        ),
        add_window_aggregates(rows, Window.partitionBy("key").orderBy("value")),
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_add_row_number_matches_builtin_row_number(rows, keys):
    order_by = [desc("value"), "key"]
    expected_rank = (
        row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("long")
    )
    assert_same_rows(
        ordered.add_row_number(rows, keys, order_by, "rank"),
        rows.withColumn("rank", expected_rank),
    )
