"""Tests for the staged forecast pipeline: single stages, full runs, restarts and the CLI."""

import json
from pathlib import Path

import pytest

from daypanel.__main__ import main
from daypanel.errors import SchemaError, SettingsError, StageError
from daypanel.models.boosting import Trees
from daypanel.plans import capitals, catalog, past_runs, sql, staged, studies
from tests import fronts
from tests.support import (
    assert_same_rows,
    query_duckdb,
    make_series,
    write_rows,
    write_tables,
)

SMALL_GRID = {
    "model": {"max_iter_grid": [1, 5], "max_depth_grid": [3], "step_size_grid": [0.3]}
}


@pytest.fixture(scope="module")
def finished(spark, fronts_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("run"))
    return staged.run(
        spark, capitals.configuration(spark, fronts_dir, output_dir, SMALL_GRID)
    )


@pytest.fixture
def document(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **fronts.build_tables())
    return capitals.configuration(spark, data_dir, str(tmp_path / "output"))


def reused(spark, config, stage):
    outcomes = staged.run(spark, config, stage, with_earlier=True).outcomes
    return [name for name, outcome in outcomes.items() if outcome.reused]


def test_stages_report_row_and_null_counts(finished):
    ingest = finished.report("ingest")
    features = finished.report("features")
    assert [member["station_id"] for member in ingest["cohort"]] == ["001", "003"]
    assert (ingest["capital_series"], ingest["rows_loaded"]["cities"]) == (2, 6)
    assert ingest["rows_saved"] == finished.table("ingest").count() == 411
    assert ingest["nulls"] == {"date": 1, "season": 1, "avg_temp_c": 1, "max_temp_c": 1}
    assert (features["rows_incomplete"], features["test"]["n_rows"]) == (4, 160)


def test_best_candidate_is_refitted_and_beats_persistence_baseline(finished):
    best, other = finished.table("train").orderBy("cv_mae").collect()
    assert best.is_best and not other.is_best and best.cv_mae < other.cv_mae
    assert finished.model().stages[-1].getNumTrees == best.max_iter
    for row in (
        capitals.compare_with_baselines(finished).filter("metric = 'mae'").collect()
    ):
        assert row.gbt < 0.8 * row.persistence_min
        assert (row.max_iter, row.max_depth, row.step_size) == best[:3]


def test_evaluation_runs_standalone_from_saved_model(spark, finished, monkeypatch):
    expected = finished.table("evaluate").toArrow()
    monkeypatch.delattr(staged, "tune_and_fit")
    rerun = staged.run(spark, finished.settings, "evaluate", force=True)
    assert list(rerun.outcomes) == ["evaluate"]
    assert_same_rows(rerun.table("evaluate"), expected)


def test_evaluation_job_reuses_tuned_model(spark, fronts_dir, finished, monkeypatch):
    monkeypatch.delattr(staged, "tune_and_fit")
    scored_df = capitals.evaluate_stage(
        spark, fronts_dir, finished.settings.data.output_path
    )
    assert scored_df.count() == finished.table("features").count()


def test_evaluation_preserves_features_and_model_from_different_config(
    spark, fronts_dir, tmp_path
):
    overrides = {
        "features": {"lag_days": 2, "trend_lag": 3},
        "split": {"split_year": 2011},
    }
    capitals.features_stage(spark, fronts_dir, str(tmp_path), overrides)
    with pytest.raises(StageError, match="run stage 'train' first"):
        capitals.evaluate_stage(spark, fronts_dir, str(tmp_path))
    config = capitals.configuration(spark, fronts_dir, str(tmp_path), overrides)
    staged.run(spark, config, "features").fit_untuned(Trees(2, 2, 0.3))

    def get_artifact_mtimes():
        paths = [*tmp_path.glob("features/**/*"), *tmp_path.glob("model/**/*")]
        return {path: path.stat().st_mtime_ns for path in paths}

    mtimes_before = get_artifact_mtimes()
    scored_df = capitals.evaluate_stage(spark, fronts_dir, str(tmp_path))
    assert {row.date.year for row in scored_df.filter("side = 'test'").collect()} == {
        2011
    }
    assert (
        capitals.model_gain_significance(spark, fronts_dir, str(tmp_path))
        .first()
        .n_days
        == 40
    )
    assert get_artifact_mtimes() == mtimes_before


def test_experiment_comparison_uses_per_experiment_config(
    spark, fronts_dir, finished, tmp_path
):
    model_config = {
        "max_iter_grid": [2],
        "max_depth_grid": [2],
        "step_size_grid": [0.2],
        "num_folds": 2,
    }
    experiments = {
        "usual": SMALL_GRID,
        "late": {"split": {"split_year": 2011}, "model": model_config},
    }
    result_df = studies.experiment_comparison(
        spark, fronts_dir, str(tmp_path), experiments
    )
    usual_df = result_df.filter("experiment = 'usual'").drop(
        "experiment", "top_feature"
    )
    assert_same_rows(usual_df, capitals.compare_with_baselines(finished))

    late_row = result_df.filter("experiment = 'late' AND side = 'test'").first()
    assert (
        late_row.n_rows,
        late_row.max_iter,
        late_row.max_depth,
        late_row.step_size,
    ) == (80, 2, 2, 0.2)
    assert spark.read.parquet(f"{tmp_path}/late/train").first().cv_mae > 0
    top_features_df = spark.read.parquet(f"{tmp_path}/leading_features").filter(
        "experiment = 'late'"
    )
    assert top_features_df.count() == 10
    assert (
        top_features_df.filter("feature_rank = 1").first().feature
        == late_row.top_feature
    )


def test_cli_compares_completed_runs(spark, finished, tmp_path, capsys):
    run_dir = finished.settings.data.output_path
    assert main(["compare", run_dir]) == 0
    assert "persistence_min" in capsys.readouterr().out
    assert main(["compare", run_dir, str(tmp_path)]) == 1
    assert past_runs.saved_model_comparison(spark, run_dir).count() == 4
    assert past_runs.saved_top_features(spark, run_dir).count() == 10


def test_cli_passes_config_to_job(spark, fronts_dir, tmp_path):
    (tmp_path / "one.json").write_text(json.dumps({"data": {"top_n_cities": 1}}))
    options = [
        "--data",
        fronts_dir,
        "--output",
        str(tmp_path),
        "--config",
        f"{tmp_path}/one.json",
    ]
    assert main(["run", "features_stage", *options]) == 0
    assert (
        spark.read.parquet(f"{tmp_path}/result").select("city_name").distinct().count()
        == 1
    )
    assert main(["run", "series_gaps", *options]) == 1


def test_csv_handoff_preserves_metrics(spark, fronts_dir, finished):
    csv_metrics_df = capitals.csv_handoff_run(spark, fronts_dir, sections=SMALL_GRID)
    expected_df = capitals.compare_with_baselines(finished).filter("metric = 'mae'")
    assert_same_rows(
        csv_metrics_df.select("side", "n_rows", "mae", "persistence_mae"),
        expected_df.selectExpr(
            "side", "n_rows", "gbt AS mae", "persistence_min AS persistence_mae"
        ),
    )


def test_large_model_gain_is_statistically_significant(spark, fronts_dir):
    rows = capitals.model_gain_significance(
        spark, fronts_dir, sections=SMALL_GRID
    ).collect()
    assert len(rows) == 3
    assert all(
        row.n_days == 80 and row.mean_gain > 0 and row.is_significant for row in rows
    )


def test_restart_reuses_completed_stages_and_reruns_interrupted_stage(
    spark, document, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    assert reused(spark, document, "features") == []
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(staged, "check_split", raise_interrupted)
        staged.run(spark, document | {"features": {"lag_days": 4}}, "features")
    with pytest.raises(StageError, match="run stage 'features' first"):
        staged.run(spark, document, "baselines")

    assert reused(spark, document, "baselines") == ["ingest"]
    data_dir = str(Path(document["data"]["cities_path"]).parent)
    features_df = staged.run(spark, document, "features").table("features")
    assert_same_rows(
        features_df, query_duckdb(data_dir, sql.load_statement("features_stage"))
    )


def test_config_or_input_change_invalidates_stage_and_downstream_stages(
    spark, document
):
    assert reused(spark, document, "baselines") == []
    assert reused(spark, document, "baselines") == ["ingest", "features", "baselines"]
    document["split"] = {"split_year": 2011}
    assert reused(spark, document, "baselines") == ["ingest"]

    new_input_path = Path(document["data"]["raw_weather_path"], "new.parquet")
    write_rows(new_input_path, "daily_weather", make_series([1.0]))
    assert reused(spark, document, "ingest") == []
    with pytest.raises(StageError, match="'features' is older than stage 'ingest'"):
        staged.run(spark, document, "baselines")


@pytest.mark.parametrize("stage", ["features", "train", "evaluate"])
def test_missing_dependency_error_identifies_upstream_stage(spark, document, stage):
    with pytest.raises(
        StageError, match=f"run stage '{staged.STAGE_DEPENDENCIES[stage][0]}' first"
    ):
        staged.run(spark, document, stage)


def test_invalid_stage_or_inputs_fail_before_any_write(spark, document):
    data_config = document["data"]
    with pytest.raises(SettingsError, match="unknown stage"):
        staged.run(spark, document, "deploy")
    with pytest.raises(SettingsError, match="no input at"):
        staged.run(
            spark,
            {
                "data": data_config
                | {"cities_path": f"{data_config['cities_path']}.old"}
            },
        )
    with pytest.raises(SchemaError, match="station_id is missing"):
        staged.run(
            spark,
            {"data": data_config | {"cities_path": data_config["countries_path"]}},
        )
    assert not Path(data_config["output_path"]).exists()


def test_cli_returns_success_and_failure_exit_codes(document, tmp_path):
    (tmp_path / "run.json").write_text(json.dumps(document))
    command = ["forecast", "--config", str(tmp_path / "run.json"), "--stage"]
    assert main([*command, "features"]) == 1
    assert main([*command, "ingest"]) == 0


def test_cli_lists_and_runs_jobs(spark, fronts_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(catalog.jobs())
    assert (
        main(
            [
                "run",
                "reading_validation",
                "--data",
                fronts_dir,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    clean_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("clean", "result")
    )
    assert_same_rows(
        clean_df.union(rejected_df.drop("reasons")),
        query_duckdb(fronts_dir, "FROM daily_weather"),
    )
