"""Run configuration, loaded from a JSON document with general, fe, training and prediction sections."""

import itertools
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from fillcurve.errors import ConfigError

MINUTES_PER_DAY = 24 * 60
UNIT_MINUTES = {"T": 1, "H": 60}

# Maps each supported scorer name to its metric column.
SCORERS = {
    "neg_mean_squared_error": "mse",
    "neg_mean_absolute_error": "mae",
    "explained_variance": "explained_var",
    "r2": "r2",
}
DEFAULT_SCORING = {
    "mean_mse": "neg_mean_squared_error",
    "mean_mae": "neg_mean_absolute_error",
    "ex_var": "explained_variance",
    "r2": "r2",
}

# Hyperparameter grid for each model type. Ties are broken in favour of the values listed first.
DEFAULT_GRIDS = {
    "RF": {
        "max_depth": (50, 100, 150),
        "max_features": (2, 3, 4),
        "n_trees": (100, 50, 25),
    },
    "GB": {"max_depth": (50, 100, 150), "n_trees": (100, 50, 25)},
    "AB": {
        "learning_rate": (1.0, 0.1, 0.01),
        "loss": ("linear", "square"),
        "n_trees": (100, 50, 25),
    },
    "LR": {},
    "LinearSVR": {
        "c_value": (1.0, 0.1, 0.01),
        "loss": ("epsilon_insensitive", "squared_epsilon_insensitive"),
    },
}

_SECTIONS = {
    "general": ("input_file_minute", "input_file_hour", "symbol", "multiline_csv"),
    "fe": ("vol_set1", "vol_set2", "time_window", "open_policy", "bar_lag_hours"),
    "training": ("models", "cv", "reg_param_scoring", "scoring", "grids", "split_by"),
    "prediction": ("model_scoring", "bundle", "scaler"),
}
# Keys that are accepted in user config files but have no effect.
_IGNORED_KEYS = ("modeltype",)


@dataclass(frozen=True)
class Config:
    """Settings for a run, validated on construction. See the README for a description of each."""

    input_file_minute: str = "minute_book.parquet"
    input_file_hour: str = "hourly_bars.parquet"
    symbol: str = "SECURITY"
    multiline_csv: bool = False

    vol_set1: Sequence[int] = (5_000, 100_000, 10_000)
    vol_set2: Sequence[int] = (100_000, 1_100_000, 100_000)
    time_window: Sequence[str] = ("5", "T")
    open_policy: str = "drop"
    bar_lag_hours: int = 0

    models: Sequence[str] = ("RF", "AB", "LR", "LinearSVR")
    cv: int = 3
    reg_param_scoring: str = "neg_mean_squared_error"
    scoring: Mapping[str, str] = field(default_factory=DEFAULT_SCORING.copy)
    grids: Mapping[str, Mapping[str, Sequence]] = field(default_factory=dict)
    split_by: str = "row"

    model_scoring: str = "mean_mse"
    bundle: str = "live"
    scaler: str = "per_batch"

    def __post_init__(self) -> None:
        _validate_choices("open policy", [self.open_policy], ("drop", "carry"))
        _validate_choices("model kind", [*self.models, *self.grids], DEFAULT_GRIDS)
        _validate_choices(
            "scorer", [self.reg_param_scoring, *self.scoring.values()], SCORERS
        )
        _validate_choices("split", [self.split_by], ("row", "interval", "time"))
        _validate_choices("scaler", [self.scaler], ("per_batch", "saved"))
        if not self.models or not self.scoring or self.cv < 2:
            raise ConfigError(
                "training needs at least one model kind, one metric and two folds"
            )
        if not all(map(self.grid, self.grids)):
            raise ConfigError("every setting in a grid needs at least one value")
        if self.bar_lag_hours < 0:
            raise ConfigError("bar_lag_hours cannot be negative")
        if not self.order_sizes:
            raise ConfigError("vol_set1 and vol_set2 hold no order size")
        if self.interval_minutes == 0 or MINUTES_PER_DAY % self.interval_minutes:
            raise ConfigError(f"time_window {self.time_window!r} does not divide a day")

    @classmethod
    def from_mapping(cls, raw_config: Mapping[str, Mapping[str, Any]]) -> "Config":
        """Build a Config from parsed JSON, using defaults for missing keys and rejecting unknown keys."""
        _validate_choices("section", raw_config, _SECTIONS)
        settings = {}
        for section, values in raw_config.items():
            section_settings = {
                name: value
                for name, value in values.items()
                if name not in _IGNORED_KEYS
            }
            _validate_choices(
                f"{section} setting", section_settings, _SECTIONS[section]
            )
            settings |= section_settings
        return cls(**settings)

    @property
    def order_sizes(self) -> list[int]:
        """Distinct order sizes from both ranges, in their configured order."""
        return list(
            dict.fromkeys(expand_order_size_ranges(self.vol_set1, self.vol_set2))
        )

    @property
    def interval_minutes(self) -> int:
        """Interval length in minutes."""
        match = re.fullmatch(
            r"([0-9]+)([TH])", "".join(map(str, self.time_window or ()))
        )
        if not match:
            raise ConfigError(
                f"time_window must be a count and a unit, T or H, not {self.time_window!r}"
            )
        return int(match[1]) * UNIT_MINUTES[match[2]]

    @property
    def metrics(self) -> dict[str, str]:
        """Mapping from each scoring name, under which a best model is saved, to its metric column."""
        return {name: SCORERS[scorer] for name, scorer in self.scoring.items()}

    @property
    def tuning_metric(self) -> str:
        """Metric column used to compare hyperparameter combinations."""
        return SCORERS[self.reg_param_scoring]

    def grid(self, model_type: str) -> list[dict[str, Any]]:
        """Return all hyperparameter combinations for a model type, in tie-breaking order."""
        param_grid = self.grids.get(model_type, DEFAULT_GRIDS[model_type])
        return [
            dict(zip(param_grid, combination))
            for combination in itertools.product(*param_grid.values())
        ]


def expand_order_size_ranges(*ranges: Sequence[int]) -> list[int]:
    """Expand (start, stop, step) ranges into a list of order sizes. The stop value is exclusive."""
    for bounds in ranges:
        if (
            not bounds
            or len(bounds) != 3
            or not all(isinstance(bound, int) for bound in bounds)
            or bounds[2] <= 0
        ):
            raise ConfigError(
                f"a range of order sizes is a start, a stop and a positive step, not {bounds!r}"
            )
    return [size for bounds in ranges for size in range(*bounds)]


def _validate_choices(
    label: str, values: Iterable[str], allowed: Iterable[str]
) -> None:
    for value in values:
        if value not in allowed:
            raise ConfigError(
                f"unknown {label} {value!r}; choose from {', '.join(allowed)}"
            )


DEFAULT_CONFIG = Config()
ORDER_SIZES = tuple(DEFAULT_CONFIG.order_sizes)
INTERVAL_MINUTES = DEFAULT_CONFIG.interval_minutes
