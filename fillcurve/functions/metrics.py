"""Aggregate expressions for regression evaluation metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fillcurve.schema import PRICE_LABEL

ERROR_METRICS = ("mse", "mae")
METRICS = (*ERROR_METRICS, "explained_var", "r2")


def regression_metrics(
    label: Column | str = PRICE_LABEL, prediction: str = "y_pred"
) -> list[Column]:
    """Return mse, mae, explained_var and r2 expressions for a batch or streaming aggregation.

    If the label is constant, explained_var and r2 are 1 for a perfect prediction and 0 otherwise.
    """
    label = F.col(label) if isinstance(label, str) else label
    error = label - F.col(prediction)
    mse = F.avg(error * error)
    label_variance = _variance(label)

    def explained_fraction(unexplained: Column) -> Column:
        return F.coalesce(
            1 - F.try_divide(unexplained, label_variance),
            (unexplained == 0).cast("double"),
        )

    return [
        mse.alias("mse"),
        F.avg(F.abs(error)).alias("mae"),
        explained_fraction(_variance(error)).alias("explained_var"),
        explained_fraction(mse).alias("r2"),
    ]


def _variance(value: Column) -> Column:
    # Merging partial variances can give a constant column a tiny non-zero variance due to floating-point error.
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(F.var_pop(value))
