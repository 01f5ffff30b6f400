"""Model scoring and evaluation. Features are matched by column name."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillcurve.functions.metrics import regression_metrics
from fillcurve.functions.numeric import double_sql
from fillcurve.ml.matrices import feature_array, to_feature_matrix, matrix_to_arrow
from fillcurve.ml.model import Model
from fillcurve.ml.routing import predict_from_table
from fillcurve.schema import FEATURES, PRICE_LABEL, TRAILING_FEATURE_NAMES
from fillcurve.sources.models import StoredModel

_WALKED_AT_ONCE = 50_000


def prediction(model: Model) -> Column:
    """Build the prediction column: a SQL expression for a linear model, or a vectorised Arrow UDF for trees."""
    if not model.trees:
        terms = [
            f"{double_sql(weight)} * {name}"
            for name, weight in zip(FEATURES, model.coefficients)
            if weight
        ]
        return F.expr(" + ".join([double_sql(model.intercept), *terms]))

    def predict_batch(x: pa.Array) -> pa.Array:
        return pa.array(model.predict(to_feature_matrix(x)))

    return F.arrow_udf(predict_batch, "double")(feature_array())


def _build_prediction_by_size(model: Model, vol_by_size: Mapping[int, float]) -> Column:
    """Build a map column of order size to prediction. Rows are expanded by size only inside the UDF, in chunks."""
    order_sizes, vols = zip(*sorted(vol_by_size.items()))
    chunk_size = max(_WALKED_AT_ONCE // len(vols), 1)

    def predict_batch(x: pa.Array) -> pa.Array:
        shared_features = to_feature_matrix(x)
        predictions = np.empty((len(x), len(vols)))
        for start in range(0, len(x), chunk_size):
            rows = np.repeat(
                shared_features[start : start + chunk_size, None], len(vols), axis=1
            )
            rows[:, :, 0] = vols
            predictions[start : start + chunk_size] = model.predict(
                rows.reshape(-1, len(FEATURES))
            ).reshape(-1, len(vols))
        return matrix_to_arrow(predictions)

    predictions = F.arrow_udf(predict_batch, "array<double>")(
        F.array(F.lit(0.0), *TRAILING_FEATURE_NAMES)
    )
    return F.map_from_arrays(
        F.lit(list(order_sizes)).cast("array<bigint>"), predictions
    )


def predict(
    features: DataFrame,
    model: Model | StoredModel,
    vol_by_size: Mapping[int, float] | None = None,
) -> DataFrame:
    """Append the prediction as ``y_pred``. A stored model is broadcast only if it passes the size check.

    If ``vol_by_size`` gives each order size's ``vol``, the model is always loaded and scores intervals instead of
    individual orders. ``y_pred`` is then a map of order size to prediction.
    """
    if isinstance(model, StoredModel):
        if vol_by_size is None and not model.is_small():
            return predict_from_table(features, model.rows).drop("model_kind")
        model = model.load()
    return features.withColumn(
        "y_pred",
        (
            prediction(model)
            if vol_by_size is None
            else _build_prediction_by_size(model, vol_by_size)
        ),
    )


def predict_with_models(
    features: DataFrame, models: Mapping[int, Model], keep: Sequence[str]
) -> DataFrame:
    """Score all models in one pass. Return the ``keep`` columns, model_id, model_kind and y_pred per row and model."""
    predictions = features.select(
        *keep,
        *[prediction(model).alias(f"_{n}") for n, model in enumerate(models.values())],
    )
    structs = [
        F.struct(
            F.lit(model_id).cast("bigint"),
            F.lit(model.kind),
            F.col(f"_{n}").alias("y_pred"),
        )
        for n, (model_id, model) in enumerate(models.items())
    ]
    struct_array = F.array(*structs).cast(
        "array<struct<model_id:bigint,model_kind:string,y_pred:double>>"
    )
    return predictions.select(*keep, F.inline(struct_array))


def evaluate_predictions(
    predictions: DataFrame,
    keys: Sequence[Column | str] = (),
    count: str = "scored_rows",
    label: str = PRICE_LABEL,
) -> DataFrame:
    """Compute the row count and the four regression metrics for ``y_pred``, per key or over all rows."""
    return predictions.groupBy(*keys).agg(
        F.count("*").alias(count), *regression_metrics(label)
    )
