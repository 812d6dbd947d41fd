"""Forecast run settings, fully validated before any data is read."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import MISSING, dataclass, fields
from pathlib import Path
from typing import Any

from daypanel.errors import SettingsError

TUNING_METRICS = ("mae", "rmse", "mse", "r2")
FOLD_SCHEMES = ("random", "time")
REGISTER_FORMATS = ("csv", "parquet")


def _require(condition: bool, name: str, expected: str, actual: Any) -> None:
    if not condition:
        raise SettingsError(f"{name} must be {expected}, not {actual!r}")


def _is_int_at_least(value: Any, least: int) -> bool:
    return type(value) is int and value >= least


def _is_valid_rate(value: Any) -> bool:
    return type(value) in (int, float) and 0 < value <= 1


def _require_int_at_least(section: Any, *names: str, least: int = 1) -> None:
    for name in names:
        value = getattr(section, name)
        _require(
            _is_int_at_least(value, least),
            name,
            f"a whole number from {least} up",
            value,
        )


def _require_choice(section: Any, name: str, choices: tuple[str, ...]) -> None:
    value = getattr(section, name)
    _require(value in choices, name, f"one of {', '.join(choices)}", value)


@dataclass(frozen=True)
class DataSettings:
    """Input and output locations, and the number of capital series to select."""

    raw_weather_path: str
    cities_path: str
    countries_path: str
    output_path: str = "results"
    top_n_cities: int = 10
    register_format: str = "csv"

    def __post_init__(self) -> None:
        for name in (
            "raw_weather_path",
            "cities_path",
            "countries_path",
            "output_path",
        ):
            path = getattr(self, name)
            _require(isinstance(path, str) and path != "", name, "a path", path)
        _require_int_at_least(self, "top_n_cities")
        _require_choice(self, "register_format", REGISTER_FORMATS)

    @property
    def input_paths(self) -> tuple[str, str, str]:
        return self.raw_weather_path, self.cities_path, self.countries_path


@dataclass(frozen=True)
class HistorySettings:
    """Lags and rolling window sizes for the history features, measured in rows within a series.

    A rolling mean is null until ``min_periods`` values precede the row, or its window is full.
    """

    lag_days: int = 1
    rolling_window_7d: int = 7
    rolling_window_30d: int = 30
    trend_lag: int = 2
    min_periods: int = 1

    def __post_init__(self) -> None:
        _require_int_at_least(self, *(field.name for field in fields(self)))

    @property
    def widths(self) -> tuple[int, int]:
        return self.rolling_window_7d, self.rolling_window_30d

    @property
    def reach(self) -> int:
        """The maximum lookback, in rows, required by any feature."""
        return max(self.lag_days, self.trend_lag, *self.widths)


@dataclass(frozen=True)
class SplitSettings:
    """Train/test split: train on rows before 1 January of ``split_year`` and test on the rest."""

    split_year: int = 2010

    def __post_init__(self) -> None:
        _require_int_at_least(self, "split_year")


@dataclass(frozen=True)
class TuningSettings:
    """Hyperparameter grid and cross-validation settings. ``parallelism`` limits concurrent fits."""

    max_iter_grid: tuple[int, ...] = (50, 100)
    max_depth_grid: tuple[int, ...] = (5, 7, 10)
    step_size_grid: tuple[float, ...] = (0.05, 0.1)
    num_folds: int = 3
    fold_by: str = "random"
    cv_metric: str = "mae"
    parallelism: int = 9
    seed: int = 42

    def __post_init__(self) -> None:
        rules = {
            "max_iter_grid": (
                "whole numbers from 1 up",
                lambda v: _is_int_at_least(v, 1),
            ),
            "max_depth_grid": (
                "whole numbers from 0 to 30",
                lambda v: _is_int_at_least(v, 0) and v <= 30,
            ),
            "step_size_grid": ("numbers above 0 and up to 1", _is_valid_rate),
        }
        for name, (expected, is_valid) in rules.items():
            grid = getattr(self, name)
            is_nonempty_list = isinstance(grid, (list, tuple)) and len(grid) > 0
            _require(
                is_nonempty_list and all(map(is_valid, grid)),
                name,
                f"a list of {expected}",
                grid,
            )
            object.__setattr__(self, name, tuple(sorted(set(grid))))
        _require_int_at_least(self, "num_folds", least=2)
        _require_int_at_least(self, "parallelism")
        _require_int_at_least(self, "seed", least=0)
        _require_choice(self, "fold_by", FOLD_SCHEMES)
        _require_choice(self, "cv_metric", TUNING_METRICS)


@dataclass(frozen=True)
class Settings:
    """All settings for a run, grouped by configuration section."""

    data: DataSettings
    features: HistorySettings = HistorySettings()
    split: SplitSettings = SplitSettings()
    model: TuningSettings = TuningSettings()


_SECTION_CLASSES = {
    "data": DataSettings,
    "features": HistorySettings,
    "split": SplitSettings,
    "model": TuningSettings,
}


def _validate_fields(
    settings_cls: type, values: Any, location: str
) -> Mapping[str, Any]:
    """Return ``values`` after checking for unknown or missing fields of ``settings_cls``."""
    values = {} if values is None else values
    _require(isinstance(values, Mapping), location, "a mapping", values)
    unknown = sorted(
        map(str, set(values) - {field.name for field in fields(settings_cls)})
    )
    if unknown:
        raise SettingsError(f"unknown settings in {location}: {', '.join(unknown)}")
    missing = [
        f.name
        for f in fields(settings_cls)
        if f.default is MISSING and f.name not in values
    ]
    if missing:
        raise SettingsError(f"missing settings in {location}: {', '.join(missing)}")
    return values


def parse_settings(document: Mapping[str, Any]) -> Settings:
    """Validate a configuration document and apply defaults for omitted settings."""
    sections = {
        name: _SECTION_CLASSES[name](
            **_validate_fields(_SECTION_CLASSES[name], section, f"section '{name}'")
        )
        for name, section in _validate_fields(
            Settings, document, "the configuration"
        ).items()
    }
    return Settings(**sections)


def parse_document(text: str, path: str) -> Any:
    """Parse ``text`` as JSON if ``path`` ends in ``.json``, otherwise as YAML (requires PyYAML)."""
    if path.endswith(".json"):
        parse = json.loads
        syntax_error = json.JSONDecodeError
    else:
        try:
            import yaml
        except ImportError as error:
            raise SettingsError(
                "YAML needs PyYAML; a .json configuration works without"
            ) from error
        parse = yaml.safe_load
        syntax_error = yaml.YAMLError
    try:
        return parse(text)
    except syntax_error as error:
        raise SettingsError(f"{path} is not readable: {error}") from error


def read_sections(path: str) -> dict[str, Mapping[str, Any]]:
    """Read the sections of a local configuration file, which may omit the data paths."""
    if not Path(path).is_file():
        raise SettingsError(f"no configuration file at {path}")
    document = parse_document(Path(path).read_text(encoding="utf-8"), str(path)) or {}
    _require(isinstance(document, Mapping), "the configuration", "a mapping", document)
    for name, section in document.items():
        _require(
            isinstance(section or {}, Mapping),
            f"section '{name}'",
            "a mapping",
            section,
        )
    return {name: section or {} for name, section in document.items()}


def read_settings(path: str) -> Settings:
    """Read and validate a complete local configuration file."""
    return parse_settings(read_sections(path))
