"""Readers and writers for run outputs: features, predictions, metrics and scalers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillcurve.config import DEFAULT_CONFIG, Config
from fillcurve.functions.metrics import METRICS
from fillcurve.operators.scaling import Scaler, ColumnStats
from fillcurve.schema import (
    FEATURE_TYPES,
    LABELS,
    SLIPPAGE_LABEL,
    TRAILING_FEATURE_NAMES,
)
from fillcurve.session import create_small_df
from fillcurve.sources.files import (
    conform_to_schema,
    read_csv_header,
    infer_format,
    add_row_id,
    read_csv,
    write_table,
)
from fillcurve.sources.outputs import create_overwrite_writer

FORMATTED_COLUMN = "printed"

_SCALER_SCHEMA = "feature string, mean double, deviation double"


def with_formatted_features(intervals: DataFrame) -> DataFrame:
    """Add a ``printed`` struct of the trailing features cast to strings, used instead of the numbers in CSV output.

    Number formatting is a large part of the cost of writing CSV, so shared values are formatted once per interval.
    """
    cast_exprs = ", ".join(
        f"string({name}) AS {name}" for name in TRAILING_FEATURE_NAMES
    )
    return intervals.withColumn(FORMATTED_COLUMN, F.expr(f"struct({cast_exprs})"))


def write_features(
    features: DataFrame, path: str, time_header: str = "time_interval"
) -> None:
    """Overwrite ``path`` with the features, interval time first. Write Parquet for a Parquet extension, otherwise CSV.

    CSV files are gzip-compressed because rows in the same interval are nearly identical.
    """
    other_columns = [
        name
        for name in features.columns
        if name not in ("time_interval", FORMATTED_COLUMN)
    ]
    if FORMATTED_COLUMN in features.columns and infer_format(path) == "csv":
        features = features.withColumns(
            {
                name: F.col(f"{FORMATTED_COLUMN}.{name}")
                for name in TRAILING_FEATURE_NAMES
            }
        )
    output_df = features.selectExpr("time_interval", *other_columns).toDF(
        time_header, *other_columns
    )
    write_table(output_df, path, infer_format(path), gzip_csv=True)


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the features, any labels and ``y_pred``, using the feature table layout."""
    write_features(predictions, path)


def read_features(
    spark: SparkSession,
    path: str,
    labelled: bool = False,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Read a feature table. In CSV, an unnamed first column is treated as the interval time.

    The time and all 38 features are required, as is the selling price if ``labelled`` is set. Missing row ID, symbol
    and unscaled order size columns default to line numbers, the configured symbol and null, respectively.
    """
    if infer_format(path) == "parquet":
        features = spark.read.parquet(path)
    else:
        header = read_csv_header(spark, path, config.multiline_csv)
        features = read_csv(
            spark,
            path,
            header,
            {**FEATURE_TYPES, "": "timestamp_ntz"},
            config.multiline_csv,
        )
        if "time_interval" not in header:
            features = features.withColumnRenamed("", "time_interval")
    existing_columns = [name.lower() for name in features.columns]
    if "row_id" not in existing_columns:
        features = add_row_id(features, "row_id")
    defaults = {"symbol": F.lit(config.symbol), "order_size": F.lit(None)}
    features = features.withColumns(
        {
            name: value
            for name, value in defaults.items()
            if name not in existing_columns
        }
    )
    return conform_to_schema(
        features, FEATURE_TYPES, path, optional=[SLIPPAGE_LABEL] if labelled else LABELS
    ).fillna("", "symbol")


def write_metrics(metrics: DataFrame, path: str) -> None:
    """Overwrite the ``path`` directory with a single file containing the four metrics as one JSON object."""
    create_overwrite_writer(metrics.select(*METRICS).coalesce(1), path).save(
        format="json", ignoreNullFields=False
    )


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read the metrics row written by ``write_metrics``."""
    return spark.read.schema(", ".join(f"{name} double" for name in METRICS)).json(path)


def save_scaler(spark: SparkSession, scaler: Scaler, path: str) -> None:
    """Save each feature's mean and standard deviation."""
    rows = [(name, *stats) for name, stats in scaler.items()]
    write_table(create_small_df(spark, rows, _SCALER_SCHEMA).coalesce(1), path)


def load_scaler(spark: SparkSession, path: str) -> Scaler:
    """Load a scaler written by ``save_scaler``."""
    rows = spark.read.schema(_SCALER_SCHEMA).parquet(path).collect()
    return {name: ColumnStats(mean, stddev) for name, mean, stddev in rows}
