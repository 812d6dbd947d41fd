"""Time-based train/test splits, so that a model is evaluated only on dates after its training data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from daypanel.columns import READING_KEY, SERIES_KEY, TARGET, TEST, TRAIN
from daypanel.errors import SplitError
from daypanel.functions.dates import SPLIT_YEAR, is_train
from daypanel.functions.nulls import total

UNDATED = "undated"


def split_by_year(
    df: DataFrame, split_year: int = SPLIT_YEAR
) -> tuple[DataFrame, DataFrame]:
    """Split into train (before ``split_year``) and test (from it onward). Null dates are dropped."""
    in_train = is_train(split_year)
    return df.filter(in_train), df.filter(~in_train)


def compute_split_stats(train_df: DataFrame, test_df: DataFrame) -> list[Row]:
    """Compute the row count and date range of both splits in a single job."""
    stats_dfs = [
        df.agg(
            lit(name).alias("side"),
            count("*").alias("n_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        for name, df in ((TRAIN, train_df), (TEST, test_df))
    ]
    return stats_dfs[0].union(stats_dfs[1]).collect()


def find_empty_splits(split_stats: Iterable[Row]) -> list[str]:
    """Return the names of empty splits. Raises ``SplitError`` if both have rows and overlap in time."""
    non_empty = {stats.side: stats for stats in split_stats if stats.n_rows}
    empty_splits = [name for name in (TRAIN, TEST) if name not in non_empty]
    if not empty_splits and non_empty[TRAIN].last_date >= non_empty[TEST].first_date:
        raise SplitError(
            f"the sides overlap: train runs to {non_empty[TRAIN].last_date}, "
            f"test starts at {non_empty[TEST].first_date}"
        )
    return empty_splits


def check_split(train_df: DataFrame, test_df: DataFrame) -> dict[str, dict]:
    """Return each split's row count, share and date range. Raises if one is empty or they overlap."""
    split_stats = compute_split_stats(train_df, test_df)
    if empty_splits := find_empty_splits(split_stats):
        raise SplitError(
            f"there are no {' and no '.join(empty_splits)} rows; check the split year"
        )
    n_rows = sum(stats.n_rows for stats in split_stats)
    return {
        stats.side: {
            "n_rows": stats.n_rows,
            "share": stats.n_rows / n_rows,
            "first_date": str(stats.first_date),
            "last_date": str(stats.last_date),
        }
        for stats in split_stats
    }


def build_split_report(readings: DataFrame, split_year: int = SPLIT_YEAR) -> DataFrame:
    """Return one summary row each for the train split, the test split and the undated readings."""
    in_train = is_train(split_year)
    split_predicates = {TRAIN: in_train, TEST: ~in_train, UNDATED: isnull("date")}
    series_stats_df = readings.groupBy(*SERIES_KEY).agg(
        count("*").alias("n_rows"),
        *(
            struct(
                count_if(predicate).alias("n_rows"),
                F.min(when(predicate, col("date"))).alias("first_date"),
                F.max(when(predicate, col("date"))).alias("last_date"),
            ).alias(name)
            for name, predicate in split_predicates.items()
        ),
    )
    n_dated = F.sum(col(f"{TRAIN}.n_rows") + col(f"{TEST}.n_rows"))
    summaries = []
    for name in split_predicates:
        n_rows = col(f"{name}.n_rows")
        summaries.append(
            struct(
                lit(name).alias("side"),
                total(n_rows).alias("n_rows"),
                when(lit(name != UNDATED), try_divide(F.sum(n_rows), n_dated)).alias(
                    "share"
                ),
                F.min(f"{name}.first_date").alias("first_date"),
                F.max(f"{name}.last_date").alias("last_date"),
                count_if(n_rows > 0).alias("n_series"),
                count_if(n_rows == col("n_rows")).alias("n_series_only"),
            )
        )
    return series_stats_df.agg(array(summaries).alias("sides")).select(inline("sides"))


def add_random_fold(
    df: DataFrame, n_folds: int, seed: int, hash_columns: Sequence[str] = ()
) -> DataFrame:
    """Assign a deterministic ``fold`` from a seeded hash of ``hash_columns`` (default: all columns)."""
    row_hash = xxhash64(lit(seed), *(hash_columns or df.columns))
    return df.withColumn("fold", pmod(row_hash, n_folds).cast("int"))


def add_time_fold(df: DataFrame, n_folds: int) -> DataFrame:
    """Assign a ``fold`` by splitting the distinct dates into consecutive ranges of near-equal size."""
    epoch_day = unix_date(col("date").cast("date"))
    distinct_days_df = df.select(epoch_day.alias("day")).distinct()
    sorted_days_df = distinct_days_df.agg(sort_array(collect_list("day")).alias("days"))
    fold_starts = sorted_days_df.select(
        *(
            get("days", ceil(size("days") * fold / n_folds).cast("int"))
            for fold in range(1, n_folds)
        )
    ).first()
    boundary_flags = [
        (epoch_day >= start).cast("int") for start in fold_starts if start is not None
    ]
    return df.withColumn("fold", sum(boundary_flags, lit(0)))


def sample_days_per_series(
    daily_df: DataFrame, sample_size: int = 100, seed: int = 42
) -> DataFrame:
    """Sample up to ``sample_size`` days per series, with an inverse-probability ``weight``.

    Days are selected by a hash of their key, so the sample does not depend on input order.
    """
    window = Window.partitionBy(*SERIES_KEY)
    random_rank = row_number().over(
        window.orderBy(xxhash64(lit(seed), *READING_KEY), "date")
    )
    ranked_df = daily_df.withColumns(
        {"lot": random_rank, "n_available": count("*").over(window)}
    )
    return ranked_df.filter(col("lot") <= sample_size).select(
        *SERIES_KEY,
        row_number().over(window.orderBy("date")).alias("draw_no"),
        "n_available",
        (col("n_available") / least("n_available", lit(sample_size))).alias("weight"),
        "date",
        TARGET,
    )
