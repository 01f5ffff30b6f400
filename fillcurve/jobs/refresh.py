"""Incrementally refresh the unscaled feature table as new feed rows arrive."""

import math
import operator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillcurve.config import DEFAULT_CONFIG, MINUTES_PER_DAY, Config
from fillcurve.errors import ConfigError
from fillcurve.functions.times import to_epoch_minutes, from_epoch_minutes
from fillcurve.operators.cleaning import BAR_PRECEDENCE, get_latest_valid_bars
from fillcurve.operators.features import (
    WARMUP_MINUTES,
    build_feature_slots,
    find_first_anchors,
    compute_anchor_features,
    filter_usable_intervals,
)
from fillcurve.operators.lookups import broadcast_if_small
from fillcurve.schema import HORIZONS, HOUR_KEY
from fillcurve.session import run_in_parallel, materialize
from fillcurve.sources.stored_table import StoredTable, open_daily_table

_MAX_HORIZON_MINUTES = max(HORIZONS.values())
_DAY_KEY = ["symbol", "trade_date"]


class AffectedPartitions(NamedTuple):
    """The (symbol, trade_date) pairs whose features a load may have changed, and their distinct dates."""

    scope: DataFrame
    dates: list[str]


class FeatureStore:
    """Interval feature table under ``path``, maintained incrementally from three state tables.

    The state tables hold per-slot aggregates, the latest bars and each symbol's warm-up start. Each table tracks
    its committed loads, so reapplying a load runs only the unfinished steps. A partially applied load must be
    retried before the next load is applied.
    """

    def __init__(
        self, spark: SparkSession, path: str, config: Config = DEFAULT_CONFIG
    ) -> None:
        if config.open_policy != "drop":
            raise ConfigError(
                "windows carried over the open reach back without limit and cannot be refreshed in part"
            )
        self.config = config
        self.features = open_daily_table(spark, f"{path}/features", "trade_date")
        self._slots = open_daily_table(
            spark, f"{path}/slots", from_epoch_minutes("slot")
        )
        self._bars = open_daily_table(spark, f"{path}/bars", "hour_start")
        self._starts = StoredTable(spark, f"{path}/starts")

    def read(self) -> DataFrame:
        """Return the features for all usable intervals loaded so far."""
        return self.features.read().drop("trade_date")

    def apply(
        self, load_id: str, book: DataFrame, bars: DataFrame
    ) -> AffectedPartitions:
        """Merge one load of both raw feeds and recompute the affected (symbol, trade_date) pairs."""
        slots, bars = materialize(
            build_feature_slots(book, self.config)
        ), get_latest_valid_bars(bars)
        merge_tasks = [
            lambda: self._slots.accumulate(load_id, slots, ["symbol", "slot"]),
            lambda: self._bars.upsert(load_id, bars, HOUR_KEY, BAR_PRECEDENCE),
            lambda: self._starts.overwrite(
                load_id, find_first_anchors(slots, self.config), _merge_earliest_starts
            ),
        ]
        run_in_parallel(self.features.spark, operator.call, merge_tasks)

        scope = materialize(self._affected_days(slots, bars))
        affected = AffectedPartitions(scope, self.features.partitions_of(scope))
        self.features.replace(load_id, self._recompute(affected), scope)
        return affected

    def _affected_days(self, slots: DataFrame, bars: DataFrame) -> DataFrame:
        # A bar joins to one hour of snapshots, and each of those affects the rolling windows of the following hour.
        bar_start = to_epoch_minutes("hour_start") + 60 * self.config.bar_lag_hours
        changed_starts = self._starts.read().filter("first_slot < previous_first_slot")
        date_ranges = (
            _to_date_range(slots, F.col("slot"), F.col("slot") + _MAX_HORIZON_MINUTES)
            .union(_to_date_range(bars, bar_start, bar_start + 60 + HORIZONS["1h"]))
            .union(
                _to_date_range(
                    changed_starts,
                    F.col("previous_first_slot"),
                    F.col("previous_first_slot") + WARMUP_MINUTES,
                )
            )
        )
        return date_ranges.selectExpr(
            "symbol", "explode(sequence(first_date, last_date)) AS trade_date"
        ).distinct()

    def _recompute(self, affected: AffectedPartitions) -> DataFrame:
        lookback_minutes = max(
            _MAX_HORIZON_MINUTES, 60 * self.config.bar_lag_hours + HORIZONS["1h"]
        )
        lookback_expr = f"explode(sequence(trade_date - {math.ceil(lookback_minutes / MINUTES_PER_DAY)}, trade_date)) AS trade_date"
        lookback_keys = affected.scope.selectExpr("symbol", lookback_expr)
        dates = self.features.partitions_of(lookback_keys)
        slots = self._slots.read(dates).withColumn(
            "trade_date", F.to_date(from_epoch_minutes("slot"))
        )
        slots = slots.join(
            broadcast_if_small(lookback_keys.distinct()), _DAY_KEY, "left_semi"
        )
        bars = self._bars.read(dates)
        features = filter_usable_intervals(
            compute_anchor_features(slots, bars, self.config),
            self._starts.read(),
            self.config,
        )
        dated_features = features.withColumn("trade_date", F.to_date("time_interval"))
        return dated_features.join(
            broadcast_if_small(affected.scope), _DAY_KEY, "left_semi"
        )


def _merge_earliest_starts(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Return each symbol's earliest anchor slot, along with its value before this load."""
    previous_starts = stored.selectExpr("symbol", "first_slot AS previous_first_slot")
    return new.join(previous_starts, "symbol", "full").withColumn(
        "first_slot", F.least("first_slot", "previous_first_slot")
    )


def _to_date_range(
    df: DataFrame, first_minute: Column, last_minute: Column
) -> DataFrame:
    return df.select(
        "symbol",
        F.to_date(from_epoch_minutes(first_minute)).alias("first_date"),
        F.to_date(from_epoch_minutes(last_minute)).alias("last_date"),
    )
