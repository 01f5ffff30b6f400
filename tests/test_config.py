import json
from pathlib import Path

import pytest

from fillcurve.config import DEFAULT_CONFIG, Config
from fillcurve.errors import ConfigError
from fillcurve.ml.fitting import resolve_settings
from fillcurve.schema import FEATURES


def test_default_order_sizes_interval_and_grid_sizes():
    assert DEFAULT_CONFIG.order_sizes == [
        *range(5_000, 95_001, 10_000),
        *range(100_000, 1_000_001, 100_000),
    ]
    assert DEFAULT_CONFIG.interval_minutes == 5
    assert [
        len(DEFAULT_CONFIG.grid(kind)) for kind in ("RF", "AB", "GB", "LinearSVR", "LR")
    ] == [27, 18, 9, 6, 1]


def test_feature_order():
    assert len(FEATURES) == 38
    assert FEATURES[:2] == ("vol", "l1_bidsize_15t")
    assert FEATURES[18:21] == (
        "level1_spread_perc_1h",
        "onehour_bidask_spread_perc_1h",
        "l1_bidsize_24h",
    )


def test_example_config_matches_defaults():
    example = Config.from_mapping(
        json.loads((Path(__file__).parents[1] / "config.example.json").read_text())
    )
    assert json.dumps(vars(example)) == json.dumps(vars(DEFAULT_CONFIG))


def test_from_mapping_overrides_only_specified_keys():
    feature_settings = {"time_window": ["2", "H"], "vol_set2": [5_000, 5_002, 1]}
    config = Config.from_mapping(
        {"fe": feature_settings, "training": {"modeltype": "Regressor"}}
    )
    assert config.interval_minutes == 120
    assert config.order_sizes[-2:] == [95_000, 5_001]
    assert config.models == DEFAULT_CONFIG.models


@pytest.mark.parametrize(
    ("document", "name"),
    [
        ({"trainig": {}}, "trainig"),
        ({"fe": {"vol_set": []}}, "vol_set"),
        ({"fe": {"cv": 5}}, "cv"),
    ],
)
def test_error_reports_unknown_or_misplaced_key(document, name):
    with pytest.raises(ConfigError, match=f"'{name}'"):
        Config.from_mapping(document)


@pytest.mark.parametrize(
    "settings",
    [
        {"models": ["RF", "KNN"]},
        {"models": []},
        {"cv": 1},
        {"scoring": {"best": "accuracy"}},
        {"time_window": ["two", "H"]},
        {"time_window": ["7", "T"]},
        {"time_window": ["0", "T"]},
        {"time_window": None},
        {"vol_set1": [1, 10, 0]},
        {"vol_set1": None},
        {"vol_set1": [1, 1, 1], "vol_set2": [1, 1, 1]},
        {"open_policy": "keep"},
        {"bar_lag_hours": -1},
        {"grids": {"RF": {"n_trees": []}}},
    ],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ConfigError):
        Config(**settings)


@pytest.mark.parametrize(
    ("kind", "settings"),
    [("RF", {"depth": 3}), ("AB", {"loss": "cubic"}), ("GB", {"n_trees": 0})],
)
def test_rejects_invalid_hyperparameters(kind, settings):
    with pytest.raises(ConfigError, match=kind):
        resolve_settings(kind, settings)
