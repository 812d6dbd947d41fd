"""Tests for configuration parsing and validation."""

from pathlib import Path

import pytest

from daypanel.errors import SettingsError
from daypanel.models.tuning import build_param_grid
from daypanel.settings import parse_settings, read_settings

PATHS = {
    "raw_weather_path": "data/daily_weather.parquet",
    "cities_path": "data/cities.csv",
    "countries_path": "data/countries.csv",
}


def test_example_config_matches_defaults():
    example_settings = read_settings(
        str(Path(__file__).parents[1] / "configs" / "example.yaml")
    )
    assert example_settings == parse_settings({"data": PATHS})
    assert len(build_param_grid(example_settings.model)) == 12


@pytest.mark.parametrize(
    ("document", "message"),
    [
        ({}, "missing settings in the configuration: data"),
        ({"data": {"cities_path": "c"}}, "raw_weather_path, countries_path"),
        (
            {"data": PATHS, "extras": {}},
            "unknown settings in the configuration: extras",
        ),
        (
            {"data": PATHS, "features": {"lag": 1}},
            "unknown settings in section 'features': lag",
        ),
        ({"data": PATHS, "features": {"lag_days": 0}}, "lag_days must be"),
        ({"data": PATHS, "split": {"split_year": "2010"}}, "split_year must be"),
        ({"data": PATHS, "split": 2010}, "must be a mapping"),
        ({"data": PATHS, "model": {"num_folds": 1}}, "num_folds must be"),
        ({"data": PATHS, "model": {"max_depth_grid": []}}, "max_depth_grid must be"),
        ({"data": PATHS, "model": {"step_size_grid": [1.5]}}, "step_size_grid must be"),
        ({"data": PATHS, "model": {"cv_metric": "luck"}}, "cv_metric must be"),
    ],
)
def test_invalid_config_raises_descriptive_error(document, message):
    with pytest.raises(SettingsError, match=message):
        parse_settings(document)


@pytest.mark.parametrize("name", ["run.json", "run.yaml"])
def test_missing_or_malformed_config_file_raises(tmp_path, name):
    with pytest.raises(SettingsError, match="no configuration file"):
        read_settings(str(tmp_path / name))
    # The malformed content is synthetic test data.
    (tmp_path / name).write_text('{"data": [')
    with pytest.raises(SettingsError, match="not readable"):
        read_settings(str(tmp_path / name))
