"""Distribution statistics across all stations: correlations, drift, quantiles, distinct counts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    rint,
    trunc,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from daypanel.columns import PREVIOUS_MIN, TARGET
from daypanel.functions import scores
from daypanel.functions.dates import SPLIT_YEAR, is_train
from daypanel.functions.numbers import round_to_precision
from daypanel.operators.daily import filter_valid_readings
from daypanel.operators.skew import join_lookup
from daypanel.sources.storage import materialize

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
SKETCH_BITS = 14


def compute_pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's r for every pair of ``columns`` in one pass. They must contain no nulls.

    Each column pair is one group in a narrow aggregation. A single wide aggregation over all pairs
    would be too large for Spark's code generation, and many times slower.
    """
    names = sorted(columns)
    index_pairs_sql = ", ".join(
        f"struct({a} AS a, {b} AS b)" for a, b in combinations(range(len(names)), 2)
    )
    values_df = df.select(
        array([col(name).cast("double") for name in names]).alias("numbers")
    )
    # Aggregates ignore this null row, but it ensures one output row per pair even on empty input.
    null_row_df = df.sparkSession.sql("SELECT CAST(NULL AS ARRAY<DOUBLE>)")
    pairs_df = values_df.union(null_row_df).selectExpr(
        "numbers", f"inline(array({index_pairs_sql}))"
    )
    pairs_df = pairs_df.selectExpr("a", "b", "numbers[a] AS x", "numbers[b] AS y")
    correlations_df = pairs_df.groupBy("a", "b").agg(
        count("x").alias("n_rows"), scores.correlation("x", "y").alias("correlation")
    )
    feature_name_cols = (
        lit(names)[col(index_col)].alias(f"feature_{index_col}") for index_col in "ab"
    )
    return correlations_df.select(*feature_name_cols, "n_rows", "correlation")


def compute_yearly_drift(
    df: DataFrame,
    columns: Sequence[str],
    group_col: str = "continent",
    split_year: int = SPLIT_YEAR,
) -> DataFrame:
    """Compute each test year's mean shift and exact Kolmogorov-Smirnov distance from training data.

    Rows are first reduced to value counts. Cumulative counts are then computed within one-degree
    bins and offset by the totals of lower bins, so no task sorts an entire distribution. Groups
    without training rows have no reference distribution and are omitted.
    """
    test_year = when(~is_train(split_year), year("date")).alias("year")
    long_df = df.unpivot([group_col, test_year], list(columns), "feature", "value")
    group_keys = [group_col, "year", "feature"]
    counts = materialize(
        long_df.groupBy(
            *group_keys, round_to_precision(col("value")).alias("value")
        ).count()
    )

    test_counts = counts.filter(isnotnull("year"))
    test_years = test_counts.groupBy(group_col).agg(collect_set("year").alias("years"))
    train_counts = join_lookup(counts.filter(isnull("year")), test_years, [group_col])
    train_counts = train_counts.withColumn("year", explode("years"))
    count_cols = ("n_train", "n_year")
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    value_counts = (
        train_counts.select(
            *group_keys, "value", col("count").alias("n_train"), lit(0).alias("n_year")
        )
        .union(test_counts.select(*group_keys, "value", lit(0), "count"))
        .withColumn("band", rint("value"))
    )

    bins_df = value_counts.groupBy(*group_keys, "band").agg(*sum_exprs)
    group_window = Window.partitionBy(*group_keys)
    bins_df = bins_df.select(
        *group_keys,
        "band",
        *(F.sum(c).over(group_window).alias(f"{c}_all") for c in count_cols),
        *(
            (F.sum(c).over(group_window.orderBy("band")) - col(c)).alias(f"{c}_below")
            for c in count_cols
        ),
    ).filter("n_train_all > 0")
    bin_window = Window.partitionBy(*group_keys, "band").orderBy("value")

    def empirical_cdf(count_col: str) -> Column:
        return (col(f"{count_col}_below") + F.sum(count_col).over(bin_window)) / col(
            f"{count_col}_all"
        )

    def weighted_mean(count_col: str) -> Column:
        return F.sum(col("value") * col(count_col)) / F.sum(count_col)

    return (
        value_counts.join(bins_df.hint("shuffle_hash"), [*group_keys, "band"])
        .withColumn(
            "distance", F.abs(empirical_cdf("n_year") - empirical_cdf("n_train"))
        )
        .groupBy(*group_keys)
        .agg(
            *sum_exprs,
            (weighted_mean("n_year") - weighted_mean("n_train")).alias("mean_shift"),
            F.max("distance").alias("ks_distance"),
        )
    )


def compute_quantile_boundaries(
    df: DataFrame, columns: Sequence[str], n_bins: int = 32
) -> DataFrame:
    """Compute approximate boundaries of ``n_bins`` equal-frequency bins for each column."""
    probabilities = [i / n_bins for i in range(1, n_bins)]
    quantiles_df = df.agg(
        count("*").alias("n_rows"),
        *(
            percentile_approx(
                col(name).cast("double"), probabilities, QUANTILE_ACCURACY
            ).alias(name)
            for name in columns
        ),
    )
    long_df = quantiles_df.unpivot("n_rows", list(columns), "feature", "cuts")
    long_df = long_df.select("*", posexplode("cuts").alias("slot", "cut_value"))
    return long_df.select(
        "feature", (col("slot") + 1).alias("cut_no"), "n_rows", "cut_value"
    )


def compute_residual_bands(
    df: DataFrame,
    group_cols: Sequence[str],
    prediction_col: str = PREVIOUS_MIN,
    split_year: int = SPLIT_YEAR,
) -> DataFrame:
    """Compute each group's 5th-95th percentile band of training residuals and its test coverage."""
    residual = round_to_precision(col(TARGET) - col(prediction_col)).alias("residual")
    residuals = materialize(
        df.select(*group_cols, is_train(split_year).alias("early"), residual)
    )
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantiles = percentile_approx(
        "residual", list(probabilities.values()), QUANTILE_ACCURACY
    )
    quantile_cols = (quantiles[i].alias(name) for i, name in enumerate(probabilities))
    bands = (
        residuals.filter("early")
        .groupBy(*group_cols)
        .agg(count("*").alias("n_train"), *quantile_cols)
    )
    # Sketches depend on merge order, so materialize to measure coverage on the bounds we return.
    bands = materialize(bands)

    in_band = col("residual").between(col("p05"), col("p95"))
    coverage_df = join_lookup(
        residuals.filter(~col("early")), bands, group_cols
    ).groupBy(*group_cols)
    coverage_df = coverage_df.agg(
        count("*").alias("n_test"), avg(in_band.cast("int")).alias("coverage")
    )
    return bands.join(coverage_df, list(group_cols), "left").select(
        *group_cols,
        "n_train",
        zeroifnull("n_test").alias("n_test"),
        *probabilities,
        "coverage",
    )


def estimate_reporting_stations(readings: DataFrame) -> DataFrame:
    """Estimate distinct stations and station-days reporting a minimum, by month, year and overall.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall counts.
    """
    hashed_keys = {
        "n_stations": xxhash64("station_id"),
        "n_station_days": xxhash64("station_id", "date"),
    }
    valid_df = filter_valid_readings(readings, ["station_id"])
    monthly_sketches = valid_df.groupBy(trunc("date", "month").alias("month")).agg(
        count("*").alias("n_rows"),
        *(
            hll_sketch_agg(key_hash, SKETCH_BITS).alias(name)
            for name, key_hash in hashed_keys.items()
        ),
    )
    periods = array(
        *(date_format("month", fmt) for fmt in ("yyyy-MM", "yyyy")), lit("all")
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in hashed_keys
            ),
        )
    )
