"""Training data and fit specifications shared by the learners.

Rows belong to numbered groups, such as securities, and each fit trains on one group. All fits share each data pass.
"""

import math
import threading
from collections.abc import Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillcurve.functions.segments import (
    concat_ranges,
    find_run_offsets,
    lengths_to_segment_ids,
)
from fillcurve.ml.blocks import (
    BLOCK_ROWS,
    GROUP_BLOCK_SCHEMA,
    Rows,
    coalesce_tables,
    serialize_blocks_by_key,
    to_run_length_column,
)
from fillcurve.ml.matrices import feature_array, to_feature_matrix
from fillcurve.operators.ordering import with_row_number
from fillcurve.schema import FEATURES, PRICE_LABEL, TRAILING_FEATURE_NAMES
from fillcurve.session import materialize

BINS = 32
# Pad each row of bin indices to a whole number of 64-bit words.
PADDED_WIDTH = -(-len(FEATURES) // 8) * 8
NO_FOLD = -1
MIN_PARTITION_ROWS = 5_000
MAX_PARTITION_ROWS = 500_000

# One validation prediction per held-out row, fit and ensemble size; n_trees is 0 for linear fits.
OUT_OF_FOLD_SCHEMA = "fit long, n_trees long, label double, y_pred double"


class FitSpec(NamedTuple):
    """One model to fit: its hyperparameters, its group, and the fold held out from training."""

    settings: dict[str, Any]
    group: int = 0
    fold: int = NO_FOLD


class LabelScale(NamedTuple):
    """Label minimum and range per group. Trees train on labels min-max scaled to [0, 1]."""

    low: np.ndarray
    span: np.ndarray

    def targets(self, rows: Rows) -> np.ndarray:
        """Return each row's label, min-max scaled within its group."""
        groups = rows["group"].to_numpy()
        return (rows["label"].to_numpy() - self.low.take(groups)) / np.where(
            self.span > 0, self.span, 1
        ).take(groups)


class BinnedDataset(NamedTuple):
    """Blocks of rows per group, with ``x`` replaced by the output of ``build_bin_columns``.

    ``edges[group, feature]`` holds the upper edge of each bin.
    """

    rows: DataFrame
    edges: np.ndarray


class TrainingSet:
    """Training ``rows`` with group, row_id, fold, label and x, sorted by group and materialized at most once.

    A row's fold is its row_id modulo ``folds``. The caller must bound the number of groups.
    """

    def __init__(
        self,
        df: DataFrame,
        label: str = PRICE_LABEL,
        folds: int = 1,
        group: Column | int = 0,
    ) -> None:
        self.spark, self.folds = df.sparkSession, folds
        group = F.lit(group).cast("long").alias("group")
        fold = F.pmod("row_id", F.lit(folds)).alias("fold")
        fold_stats = (
            df.groupBy(group, fold)
            .agg(F.count("*"), F.min(label), F.max(label))
            .collect()
        )
        self.counts = np.zeros(
            (max((row.group + 1 for row in fold_stats), default=0), folds), np.int64
        )
        low, high = np.full((2, len(self.counts)), np.nan)
        for group_id, fold_id, count, min_label, max_label in fold_stats:
            self.counts[group_id, fold_id] = count
            low[group_id], high[group_id] = np.fmin(low[group_id], min_label), np.fmax(
                high[group_id], max_label
            )
        self.scale = LabelScale(low, high - low)

        parallelism = min(
            self.spark.sparkContext.defaultParallelism,
            self.counts.sum() // MIN_PARTITION_ROWS,
        )
        partitions = max(
            2, int(parallelism), math.ceil(self.counts.sum() / MAX_PARTITION_ROWS)
        )
        # Keep each interval's rows contiguous so that the trees can count their shared features once.
        sort_keys = ["group", "interval", F.col("x")[0], "row_id"]
        interval = F.xxhash64(*TRAILING_FEATURE_NAMES).alias("interval")
        rows = df.select(
            group,
            interval,
            "row_id",
            fold,
            F.col(label).alias("label"),
            feature_array(),
        )
        self._unsorted = rows
        self._sorted = (
            rows.repartitionByRange(partitions, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .drop("interval")
        )
        self._rows: DataFrame | None = None
        self._binned: BinnedDataset | None = None
        self._storing = threading.Lock()
        self._binning = threading.Lock()

    @property
    def rows(self) -> DataFrame:
        """The rows with unbinned features, materialized lazily because trees need only the much smaller bins."""
        with self._storing:
            if self._rows is None:
                self._rows = materialize(self._sorted)
            return self._rows

    def sizes(self, fits: Sequence[FitSpec]) -> np.ndarray:
        """Return the row count of each fit's group, including held-out rows."""
        return self.counts.sum(axis=1)[get_fit_groups(fits)]

    def binned(self) -> BinnedDataset:
        """Return the binned dataset for tree training, built once and shared by all learners."""
        with self._binning:
            if self._binned is None:
                edges = _compute_bin_edges(self._unsorted, len(self.counts))
                self._binned = BinnedDataset(
                    materialize(_build_binned_blocks(self._sorted, edges, self.folds)),
                    edges,
                )
            return self._binned


def get_fit_groups(fits: Sequence[FitSpec]) -> np.ndarray:
    """Return the group ID of each fit."""
    return np.array([fit.group for fit in fits], np.int64)


def get_fit_folds(fits: Sequence[FitSpec]) -> np.ndarray:
    """Return the held-out fold of each fit."""
    return np.array([fit.fold for fit in fits], np.int64)


def get_fit_param_values(fits: Sequence[FitSpec], name: str) -> np.ndarray:
    """Return the value of hyperparameter ``name`` for each fit."""
    return np.array([fit.settings[name] for fit in fits])


def get_group_rows(rows: Rows, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated row indices of the given groups and, for each row, its index into ``groups``."""
    row_groups = rows["group"].to_numpy()
    if len(groups) == 1:
        row_indices = np.flatnonzero(row_groups == groups[0])
        return row_indices, np.zeros_like(row_indices)
    order = np.argsort(row_groups, kind="stable")
    starts, ends = (
        np.searchsorted(row_groups, groups, side, order) for side in ("left", "right")
    )
    return order[concat_ranges(starts, ends - starts)], lengths_to_segment_ids(
        ends - starts
    )


def _compute_bin_edges(rows: DataFrame, num_groups: int) -> np.ndarray:
    """Compute quantile bin edges over each feature's distinct values, so rare values can be split from common ones.

    Each edge is the midpoint between adjacent bins, so rounding error does not move a known value to another bin.
    """
    feature_keys = ["group", "feature"]
    distinct_values = rows.select(
        "group", F.posexplode("x").alias("feature", "value")
    ).distinct()
    bin_ranges = (
        with_row_number(
            distinct_values, feature_keys, ["value"], "place", total="values"
        )
        .groupBy(*feature_keys, F.expr(f"(place - 1) * {BINS} DIV values AS bin"))
        .agg(F.min("value"), F.max("value"))
        .toArrow()
    )
    *indices, lows, highs = map(np.asarray, bin_ranges.columns)
    mins = np.full((num_groups, len(FEATURES), BINS + 1), np.inf)
    maxs = np.full((num_groups, len(FEATURES), BINS), -np.inf)
    mins[*indices], maxs[*indices] = lows, highs
    lower = np.maximum.accumulate(maxs, axis=2)
    upper = np.minimum.accumulate(mins[..., :0:-1], axis=2)[..., ::-1]
    midpoints = lower / 2 + upper / 2
    return np.where(midpoints < upper, midpoints, lower)


def build_bin_columns(bins: np.ndarray) -> dict[str, pa.Array]:
    """Build the ``first`` column from the first feature's bins, and run-length encode the rest as ``shared``."""
    is_boundary = np.ones(len(bins) + 1, bool)
    is_boundary[1:-1] = (bins[1:, 1:] != bins[:-1, 1:]).any(axis=1)
    offsets = np.flatnonzero(is_boundary)
    shared = np.zeros((len(offsets) - 1, PADDED_WIDTH), np.int8)
    shared[:, 1 : len(FEATURES)] = bins[offsets[:-1], 1:]
    values = pa.Array.from_buffers(
        pa.binary(PADDED_WIDTH), len(shared), [None, pa.py_buffer(shared)]
    )
    return {
        "first": pa.array(bins[:, 0]),
        "shared": to_run_length_column(values, offsets),
    }


def _build_binned_blocks(rows: DataFrame, edges: np.ndarray, folds: int) -> DataFrame:
    def bin_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_tables(batches, BLOCK_ROWS * 3 // 4):
            groups = chunk["group"].to_numpy()
            x = to_feature_matrix(chunk["x"])
            bins = np.empty(x.shape, np.int8)
            offsets = find_run_offsets(groups)
            for start, end in zip(offsets[:-1], offsets[1:]):
                for feature, feature_edges in enumerate(edges[groups[start]]):
                    bins[start:end, feature] = np.searchsorted(
                        feature_edges, x[start:end, feature]
                    )
            columns = {name: chunk[name] for name in ("group", "row_id", "label")}
            columns["fold"] = (
                chunk["fold"].to_numpy().astype(np.min_scalar_type(-folds))
            )
            yield serialize_blocks_by_key(
                pa.table(columns | build_bin_columns(bins)), "group", groups
            )

    return rows.mapInArrow(bin_partition, GROUP_BLOCK_SCHEMA)
