"""Tests comparing column expressions with independently computed results."""

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from daypanel.functions import geo, scores
from daypanel.functions.numbers import round_to_precision
from daypanel.functions.text import normalize_name
from daypanel.sources.storage import create_small_df


def test_metrics_match_mllib(spark):
    df = spark.range(200).selectExpr(
        "9 * sin(id) min_temp_c", "8 * sin(id + 0.2) prediction"
    )
    actual = df.agg(*scores.metrics()).first()
    for metric in scores.METRICS:
        evaluator = RegressionEvaluator(labelCol="min_temp_c", metricName=metric)
        assert actual[metric] == pytest.approx(evaluator.evaluate(df), abs=1e-12)


def test_r2_and_correlation_are_null_for_constant_target(spark):
    df = spark.range(50).selectExpr("0.1d AS min_temp_c", "double(id) AS prediction")
    metrics_df = df.agg(
        scores.r2("prediction"), scores.correlation("prediction", "min_temp_c")
    )
    assert tuple(metrics_df.first()) == (None, None)


def test_round_to_precision_matches_builtin_round_including_ties_and_extremes(spark):
    values = [
        0.1 + 0.2,
        -1e-17,
        0.0078125,
        -0.0078125,
        2.5e-6,
        1.0000005,
        1e15 + 0.25,
        1e305,
        None,
    ]
    df = create_small_df(spark, [(value,) for value in values], "x double")
    df = df.union(spark.range(5000).selectExpr("(id - 2500) / 10d / (1 + id % 30)"))
    assert (
        df.filter(~round_to_precision(col("x")).eqNullSafe(F.round("x", 6))).count()
        == 0
    )


@pytest.mark.parametrize(
    ("ends", "degrees"),
    [((0, 179.5, 0, -179.5), 1), ((89.5, 0, 89.5, 180), 1), ((0, 0, 0, 180), 180)],
)
def test_distance_handles_antimeridian_and_pole(spark, ends, degrees):
    actual = spark.range(1).select(geo.distance_km(*map(lit, ends))).first()[0]
    assert actual == pytest.approx(degrees * 111.194927)


def test_normalize_name_ignores_spaces_case_and_unicode_form_but_keeps_accents(spark):
    names_df = create_small_df(
        spark, [(" Éva ",), ("ÉVA",), ("Eva",), (None,)], "name string"
    )
    actual = [row[0] for row in names_df.select(normalize_name("name")).collect()]
    assert actual == ["éva", "éva", "eva", None]
