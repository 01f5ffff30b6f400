"""Fit the five model kinds to feature rows. Each row must have a row_id, finite features and a finite label."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from fillcurve.errors import ConfigError, NoTrainingRowsError
from fillcurve.ml.adaboost import LOSS_POWERS, fit_adaboosters, validate_adaboosters
from fillcurve.ml.ensembles import (
    fit_forests,
    fit_gradient_boosters,
    validate_forests,
    validate_gradient_boosters,
)
from fillcurve.ml.grouped_linear import compute_total_moments
from fillcurve.ml.linear import (
    ABSOLUTE_LOSS,
    SQUARED_LOSS,
    solve_least_squares,
    linear_model,
    solve_squared_loss_svr,
)
from fillcurve.ml.linear_fits import fit_linear_models, validate_linear_models
from fillcurve.ml.model import Model
from fillcurve.ml.training_set import FitSpec, TrainingSet
from fillcurve.ml.trees import MAX_DEPTH
from fillcurve.operators.splits import SEED
from fillcurve.schema import FEATURES, PRICE_LABEL
from fillcurve.sources.models import StoredModel, bundle_to_df, materialize_model_rows

Settings = Mapping[str, Any]

_DEEP_TREE_DEFAULTS = {"n_trees": 50, "max_depth": 100, "seed": SEED}
DEFAULT_SETTINGS = {
    "RF": {**_DEEP_TREE_DEFAULTS, "max_features": 3},
    "GB": {**_DEEP_TREE_DEFAULTS, "max_features": len(FEATURES), "learning_rate": 0.1},
    "AB": {"n_trees": 50, "max_depth": 3, "learning_rate": 1.0, "loss": "linear"},
    "LR": {},
    "LinearSVR": {"c_value": 1.0, "loss": SQUARED_LOSS},
}


class Learner(NamedTuple):
    """Training and validation functions for a model kind. Both accept any number of fits, sorted by group.

    ``fit`` returns model rows whose model_id is the fit's index. ``validate`` returns out-of-fold predictions.
    """

    fit: Callable[[TrainingSet, Sequence[FitSpec]], DataFrame]
    validate: Callable[[TrainingSet, Sequence[FitSpec], Sequence[int]], DataFrame]


LEARNERS = {
    "RF": Learner(fit_forests, validate_forests),
    "GB": Learner(fit_gradient_boosters, validate_gradient_boosters),
    "AB": Learner(fit_adaboosters, validate_adaboosters),
    "LR": Learner(fit_linear_models, validate_linear_models),
    "LinearSVR": Learner(fit_linear_models, validate_linear_models),
}
_SUPPORTED_LOSSES = {
    "AB": tuple(LOSS_POWERS),
    "LinearSVR": (ABSOLUTE_LOSS, SQUARED_LOSS),
}


def resolve_settings(kind: str, settings: Settings) -> dict[str, Any]:
    """Validate ``settings``, merge them over the model kind's defaults and cap max_depth at ``MAX_DEPTH``."""
    if kind not in DEFAULT_SETTINGS:
        raise ConfigError(
            f"unknown model kind {kind!r}; choose from {', '.join(DEFAULT_SETTINGS)}"
        )
    for name, value in settings.items():
        if name not in DEFAULT_SETTINGS[kind]:
            raise ConfigError(f"{kind} has no setting {name!r}")
        if not (
            value in _SUPPORTED_LOSSES[kind]
            if name == "loss"
            else value > 0 or (name, value) == ("seed", 0)
        ):
            raise ConfigError(f"{kind} cannot use {name}={value!r}")
    merged = {**DEFAULT_SETTINGS[kind], **settings}
    return {
        name: min(value, MAX_DEPTH) if name == "max_depth" else value
        for name, value in merged.items()
    }


def fit_and_save(
    training: TrainingSet, kind: str, settings: Settings, path: str | None = None
) -> StoredModel:
    """Fit a standalone model to all rows of a single-group training set and save it, to ``path`` if given."""
    if not training.counts.any():
        raise NoTrainingRowsError(f"there are no rows to fit {kind} to")
    model = StoredModel(
        kind, LEARNERS[kind].fit(training, [FitSpec(resolve_settings(kind, settings))])
    )
    return StoredModel(
        kind, materialize_model_rows(bundle_to_df(training.spark, {None: model}), path)
    )


def fit(
    df: DataFrame,
    kind: str,
    label: str = PRICE_LABEL,
    path: str | None = None,
    **settings: Any,
) -> StoredModel:
    """Fit a model of any kind and save it, to ``path`` if given. See ``DEFAULT_SETTINGS`` for supported settings."""
    return fit_and_save(TrainingSet(df, label), kind, settings, path)


def fit_linear(df: DataFrame, label: str = PRICE_LABEL) -> Model:
    """Fit least squares with an intercept in a single scan."""
    return linear_model("LR", solve_least_squares(compute_total_moments(df, label)))


def fit_linear_svr(
    df: DataFrame,
    label: str = PRICE_LABEL,
    c_value: float = 1.0,
    loss: str = SQUARED_LOSS,
) -> Model:
    """Fit a linear support vector regressor. Squared loss takes one scan; absolute loss takes ten to twenty."""
    if loss == SQUARED_LOSS:
        return linear_model(
            "LinearSVR",
            solve_squared_loss_svr(compute_total_moments(df, label), c_value),
        )
    return fit(df, "LinearSVR", label, c_value=c_value, loss=loss).load()


def fit_random_forest(
    df: DataFrame, label: str = PRICE_LABEL, **settings: Any
) -> StoredModel:
    """Fit a random forest with the squared-error split criterion."""
    return fit(df, "RF", label, **settings)


def fit_gradient_boosting(
    df: DataFrame, label: str = PRICE_LABEL, **settings: Any
) -> StoredModel:
    """Fit gradient-boosted trees with squared loss."""
    return fit(df, "GB", label, **settings)


def fit_adaboost(
    df: DataFrame, label: str = PRICE_LABEL, **settings: Any
) -> StoredModel:
    """Fit AdaBoost.R2 with shallow trees."""
    return fit(df, "AB", label, **settings)
