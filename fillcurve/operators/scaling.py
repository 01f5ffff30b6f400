"""Z-score standardization using the population standard deviation."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillcurve.functions.numeric import double_sql
from fillcurve.operators.lookups import join_lookup
from fillcurve.operators.statistics import compute_weighted_moments

# A standard deviation this small relative to the mean is floating-point error, so the column is treated as constant.
_CONSTANT_RATIO = 1e-13


class ColumnStats(NamedTuple):
    """A column's mean and population standard deviation. The deviation is 0 for a constant column."""

    mean: float
    deviation: float


Scaler = Mapping[str, ColumnStats]


def _compute_moments(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    weight: str,
    constant_ratio: float,
) -> DataFrame:
    """Compute moments per key and column ``position``. Long format keeps the aggregate small enough for codegen."""
    values = df.select(
        *keys,
        F.expr(f"{weight} AS weight"),
        F.posexplode(F.array(*columns)).alias("position", "value"),
    )
    return (
        compute_weighted_moments(values, [*keys, "position"])
        .withColumn("deviation", F.sqrt(F.try_divide("squares", "count")))
        .selectExpr(
            *keys,
            "position",
            "mean",
            f"if(deviation > {constant_ratio} * abs(mean), deviation, 0) deviation",
        )
    )


def fit_scaler(df: DataFrame, columns: Sequence[str], weight: str = "1") -> Scaler:
    """Fit a scaler in one pass, weighting rows by ``weight``. A column with no values is treated as constant 0."""
    moments = (
        _compute_moments(df, columns, (), weight, _CONSTANT_RATIO)
        .filter("mean IS NOT NULL")
        .collect()
    )
    return dict.fromkeys(columns, ColumnStats(0.0, 0.0)) | {
        columns[position]: ColumnStats(*stats) for position, *stats in moments
    }


def centre_constant_columns(scaler: Scaler) -> Scaler:
    """Return a scaler for new data that mean-centres previously constant columns instead of zeroing them."""
    return {
        name: ColumnStats(mean, deviation or 1.0)
        for name, (mean, deviation) in scaler.items()
    }


def standardize(
    df: DataFrame, columns: Sequence[str], scaler: Scaler | None = None
) -> DataFrame:
    """Standardize the columns with ``scaler``, fitting one on ``df`` if omitted. Constant columns become 0."""
    scaler = scaler or fit_scaler(df, columns)
    return df.withColumns(
        {
            name: F.expr(_z_score_sql(name, *map(double_sql, scaler[name])))
            for name in columns
        }
    )


def fit_scalers_by_key(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    weight: str = "1",
    constant_ratio: float = _CONSTANT_RATIO,
) -> DataFrame:
    """Return one row per key with ``<column>_mean`` and ``<column>_deviation``, weighting rows by ``weight``."""
    column_stats = F.sort_array(
        F.collect_list(F.struct("position", "mean", "deviation"))
    ).alias("spreads")
    return (
        _compute_moments(df, columns, keys, weight, constant_ratio)
        .groupBy(*keys)
        .agg(column_stats)
        .selectExpr(
            *keys,
            *[
                f"spreads[{i}].{field} AS {name}_{field}"
                for i, name in enumerate(columns)
                for field in ColumnStats._fields
            ],
        )
    )


def standardize_by_key(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    salt_columns: Sequence[str] = ("row_id",),
    scalers: DataFrame | None = None,
) -> DataFrame:
    """Standardize per key with ``scalers``, fitted on ``df`` if omitted. ``salt_columns`` should vary within a key."""
    scalers = fit_scalers_by_key(df, columns, keys) if scalers is None else scalers
    z_scores = {
        name: F.expr(_z_score_sql(name, f"{name}_mean", f"{name}_deviation"))
        for name in columns
    }
    return (
        join_lookup(df, scalers, keys, salt_columns)
        .withColumns(z_scores)
        .selectExpr(*df.columns)
    )


def _z_score_sql(name: str, mean: str, deviation: str) -> str:
    return f"if({deviation} = 0, 0D, ({name} - {mean}) / {deviation})"
