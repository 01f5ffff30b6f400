"""Snapshot measures, rolling windows and the feature tables built from them."""

from pyspark.sql import DataFrame, SparkSession

from fillcurve.config import DEFAULT_CONFIG, Config
from fillcurve.jobs.extraction import build_feature_table
from fillcurve.operators import features, scenarios
from fillcurve.operators.cleaning import nullify_non_finite, filter_scorable_rows
from fillcurve.operators.histories import extract_history_features
from fillcurve.operators.rolling import compute_row_windows
from fillcurve.operators.scaling import (
    centre_constant_columns,
    fit_scaler,
    standardize,
    standardize_by_key,
)
from fillcurve.operators.splits import is_in_latest_dates
from fillcurve.schema import (
    BOOK_MEASURES,
    FEATURES,
    INTERVAL_KEY,
    LABELS,
    TRAILING_FEATURE_NAMES,
    build_trailing_features,
)
from fillcurve.session import materialize, make_work_dir_path
from fillcurve.sources import deliveries, tables
from fillcurve.sources.results import load_scaler, save_scaler, write_features

ROW_FEATURES = build_trailing_features(BOOK_MEASURES, {"15r": 15, "60r": 60})


def book_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread, depth and level 1 share of depth for each valid snapshot."""
    return features.prepare_snapshots(tables.minute_book(spark, data_dir)).select(
        "snapshot_id",
        "symbol",
        "minute_ts",
        "level1_spread",
        "level1_spread_perc",
        "tot_bidsize",
        "tot_asksize",
        "l1_bidsize_perc",
        "l1_asksize_perc",
        "level1_spread_weighted",
    )


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 37 trailing depth, imbalance and spread features for each quoted minute."""
    return features.compute_rolling_features(*tables.load_feeds(spark, data_dir))


def rolling_row_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing features over the previous 15 and 60 snapshots, regardless of elapsed time."""
    rolling_df = compute_row_windows(
        features.prepare_snapshots(tables.minute_book(spark, data_dir)), ROW_FEATURES
    )
    return rolling_df.select(
        "snapshot_id",
        "symbol",
        "minute_ts",
        *[feature.name for feature in ROW_FEATURES]
    )


def rolling_session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute short-window features, extending the lookback into the previous session just after market open."""
    return features.compute_session_features(*tables.load_feeds(spark, data_dir))


def interval_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unscaled trailing features at each interval start, excluding the warm-up, opening hour and gaps."""
    return features.compute_interval_features(*tables.load_feeds(spark, data_dir))


def interval_features_with_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interval features including the opening hour by extending short windows into the previous session."""
    return features.compute_interval_features(
        *tables.load_feeds(spark, data_dir), Config(open_policy="carry")
    )


def lagged_bar_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly spread from completed bars only and measure the default feature's look-ahead bias."""
    return features.compare_bar_lookahead(*tables.load_feeds(spark, data_dir))


def feature_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining per symbol at each stage from the raw feed to the training table."""
    return features.count_rows_by_stage(*tables.load_feeds(spark, data_dir))


def extract_features_labelled(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Build the scaled, labelled feature table for training and evaluation, and write it as CSV."""
    return build_feature_table(
        spark,
        data_dir,
        output or make_work_dir_path(spark, "features"),
        config,
        labels=True,
    )


def extract_features_unlabelled(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Build the scaled feature table for prediction and write it as CSV."""
    return build_feature_table(
        spark,
        data_dir,
        output or make_work_dir_path(spark, "features"),
        config,
        labels=False,
    )


def extract_features_from_files(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Build labelled features from vendor files at full book depth, scale them per symbol and write them as CSV."""
    files = tables.vendor_files(spark, data_dir)
    features_df = extract_history_features(
        deliveries.parse_history_snapshots(files),
        deliveries.parse_history_bars(files),
        config,
    )
    write_features(features_df, output or make_work_dir_path(spark, "features"))
    return features_df


def extract_features_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled features for each valid run config, to compare interval lengths and order sizes."""
    configs_df = scenarios.validate_configs(tables.run_configs(spark, data_dir))
    return scenarios.extract_features_per_config(
        *tables.load_feeds(spark, data_dir), configs_df
    )


def standardize_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize stored features per symbol, matching the scaling of a single-symbol run."""
    scorable_df = filter_scorable_rows(tables.stored_features(spark, data_dir)).drop(
        "time_interval", "order_size"
    )
    return standardize_by_key(
        nullify_non_finite(scorable_df, LABELS), FEATURES, ["symbol"]
    )


def scale_with_training_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a scaler on the pre-holdout dates only, save and reload it, then apply it to all interval features."""
    intervals_df = materialize(interval_features(spark, data_dir))
    intervals_df = intervals_df.select(
        *INTERVAL_KEY,
        is_in_latest_dates(intervals_df).alias("is_holdout"),
        *TRAILING_FEATURE_NAMES
    )
    scaler_path = output or make_work_dir_path(spark, "scaler")
    save_scaler(
        spark,
        centre_constant_columns(
            fit_scaler(intervals_df.filter("NOT is_holdout"), TRAILING_FEATURE_NAMES)
        ),
        scaler_path,
    )
    return standardize(
        intervals_df, TRAILING_FEATURE_NAMES, load_scaler(spark, scaler_path)
    )
