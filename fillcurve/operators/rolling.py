"""Trailing sums and means over time-based and row-based windows.

No window is partitioned by security alone. History is split into chunks of bounded length, and the lookback rows
preceding each chunk are replicated into it.

Spark recomputes a sliding frame for every row, which is fine for short windows but takes thousands of additions for
120 hours. For a long window, time is split into blocks of the window's length. The window is then a suffix of one block
plus a prefix of the next, both of which are running sums. Values are never subtracted, so an outlier quote affects only
the windows that contain it. Only counts, which are exact integers, are computed as differences of running totals.
"""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillcurve.config import MINUTES_PER_DAY
from fillcurve.functions.times import to_epoch_minutes
from fillcurve.operators.ordering import with_row_number
from fillcurve.schema import SYMBOL_KEY, TrailingFeature

CHUNK_MINUTES = 60 * MINUTES_PER_DAY
CHUNK_ROWS = 4_000
MIN_TASK_ROWS, MAX_TASK_ROWS = 5_000, 100_000
MAX_SLIDING_FRAME = 64
SESSION_OPEN_MINUTE = 8 * 60


def aggregate_slot_totals(
    df: DataFrame,
    measures: Iterable[str],
    slot_minutes: int,
    keys: Sequence[str] = SYMBOL_KEY,
    also_sum: Iterable[str] = (),
) -> DataFrame:
    """Aggregate snapshots by key and ``slot``, the starting epoch minute of a ``slot_minutes``-minute time bucket.

    All aggregates are additive: ``snapshots``, ``anchors`` (snapshots timestamped exactly at the slot's start),
    each measure's ``<measure>_sum`` and ``<measure>_count``, and the columns in ``also_sum``.
    """
    agg_exprs = ["count(*) AS snapshots", "count_if(_minute = slot) AS anchors"]
    agg_exprs += [
        f"{agg}({measure}) AS {measure}_{agg}"
        for measure in measures
        for agg in ("sum", "count")
    ]
    agg_exprs += [f"sum({name}) AS {name}" for name in also_sum]
    return (
        df.withColumn("_minute", to_epoch_minutes("minute_ts"))
        .withColumn("slot", F.expr(f"_minute - pmod(_minute, {slot_minutes})"))
        .groupBy(*keys, "slot")
        .agg(*map(F.expr, agg_exprs))
    )


def build_feature_sql(
    feature: TrailingFeature, total: str, count: str, min_count: int = 1
) -> str:
    """Build a feature's SQL expression from its sum and count. It is null with fewer than ``min_count`` values."""
    value_sql = f"({total}) / ({count})" if feature.aggregate == "mean" else total
    return f"if({count} >= {min_count}, {value_sql}, null) AS {feature.name}"


def compute_time_windows(
    slots: DataFrame,
    features: Sequence[TrailingFeature],
    keys: Sequence[str] = SYMBOL_KEY,
    chunk_minutes: int = CHUNK_MINUTES,
    rows: int | None = None,
    hourly: DataFrame | None = None,
) -> DataFrame:
    """Compute each feature over [slot - length, slot), or null if empty. The slot size must divide every length.

    ``rows`` is an approximate slot count used to size partitions. Pass it, if known, to avoid counting ``slots``.
    ``hourly`` holds additional measures shared by all snapshots in an hour, with one row per key and ``hour_start``.
    """
    rows = slots.count() if rows is None else rows
    replicated_slots = _replicate_to_chunks(
        slots, "slot", chunk_minutes, _get_max_lookback(features)
    )
    if hourly is None:
        chunks = _repartition_by_chunk(replicated_slots, keys, rows)
    else:
        hours = (
            hourly.dropna(subset=list(keys))
            .withColumn("slot", to_epoch_minutes("hour_start"))
            .drop("hour_start")
        )
        # Extend the lookback so each hourly row reaches every chunk that needs the hour's last minute.
        replicated_hours = _replicate_to_chunks(
            hours, "slot", chunk_minutes, _get_max_lookback(features) + 59
        )
        chunks = _repartition_with_hourly_totals(
            replicated_slots, replicated_hours, keys, rows + hours.count()
        )
    return _compute_trailing_features(
        chunks,
        features,
        keys,
        "slot",
        chunk_minutes,
        keep=["slot", "anchors"],
        need_all=False,
    )


def compute_row_windows(
    df: DataFrame,
    features: Sequence[TrailingFeature],
    keys: Sequence[str] = SYMBOL_KEY,
    order_by: Sequence[str] = ("minute_ts", "snapshot_id"),
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Compute each feature over the preceding ``length`` rows, regardless of age; null unless all have a value."""
    measures = _get_distinct_measures(features)
    numbered = with_row_number(
        df.select(*keys, *order_by, *measures), keys, order_by, "_position"
    )
    totals = numbered.selectExpr(
        "*",
        *[f"{name} AS {name}_sum" for name in measures],
        *[f"int({name} IS NOT NULL) AS {name}_count" for name in measures],
    )
    chunks = _repartition_by_chunk(
        _replicate_to_chunks(
            totals, "_position", chunk_rows, _get_max_lookback(features)
        ),
        keys,
        numbered.count(),
    )
    return _compute_trailing_features(
        chunks, features, keys, "_position", chunk_rows, keep=order_by, need_all=True
    )


def _get_distinct_measures(features: Sequence[TrailingFeature]) -> list[str]:
    return list(dict.fromkeys(feature.measure for feature in features))


def _get_max_lookback(features: Sequence[TrailingFeature]) -> int:
    return max(feature.length for feature in features)


def _replicate_to_chunks(
    df: DataFrame, position: str, chunk_length: int, lookback: int
) -> DataFrame:
    """Replicate each row to its own ``_chunk`` and to every later chunk that starts within ``lookback`` of it."""
    first_chunk, last_chunk = (
        f"floor(({position} + {offset}) / {chunk_length})" for offset in (0, lookback)
    )
    return df.selectExpr(
        "*", f"explode(sequence({first_chunk}, {last_chunk})) AS _chunk"
    )


def _repartition_by_chunk(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    # Size partitions by row count: shuffle size understates memory, as a task holds widening rows in several sorts at once.
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism, rows // MIN_TASK_ROWS
    )
    return df.repartition(
        max(2, parallelism, math.ceil(rows / MAX_TASK_ROWS)), *keys, "_chunk"
    )


def _repartition_with_hourly_totals(
    slots: DataFrame, hours: DataFrame, keys: Sequence[str], rows: int
) -> DataFrame:
    """Repartition by chunk and add the sum and count of each hourly measure to the slots in that hour.

    A union lets slots and hours share one shuffle. A join would reshuffle all slots if ``hours`` is too big to broadcast.
    """
    measures = [name for name in hours.columns if name not in slots.columns]
    hour_partition = f"PARTITION BY {', '.join([*keys, '_chunk', '_hour'])}"
    return (
        _repartition_by_chunk(
            slots.unionByName(hours, allowMissingColumns=True), keys, rows
        )
        .withColumn("_hour", F.expr("slot - pmod(slot, 60)"))
        .selectExpr(
            *slots.columns,
            *[f"max({name}) OVER ({hour_partition}) AS _{name}" for name in measures],
        )
        .filter("snapshots IS NOT NULL")
        .selectExpr(
            *slots.columns,
            *[f"_{name} * snapshots AS {name}_sum" for name in measures],
            *[
                f"if(_{name} IS NULL, 0, snapshots) AS {name}_count"
                for name in measures
            ],
        )
    )


def _compute_trailing_features(
    chunks: DataFrame,
    features: Sequence[TrailingFeature],
    keys: Sequence[str],
    position: str,
    chunk_length: int,
    keep: Sequence[str],
    need_all: bool,
) -> DataFrame:
    """Compute features over [position - length, position) from chunk-partitioned totals with distinct positions."""
    chunk_partition = f"PARTITION BY {', '.join([*keys, '_chunk'])}"
    long_features = [
        feature for feature in features if feature.length > MAX_SLIDING_FRAME
    ]

    def block_running_sum_sql(
        feature: TrailingFeature, direction: str, end: str
    ) -> str:
        frame = f"ORDER BY {position} {direction} ROWS BETWEEN UNBOUNDED PRECEDING AND {end}"
        return f"sum({feature.measure}_sum) OVER ({chunk_partition}, _block_{feature.length} {frame})"

    def desc_window_sql(aggregate: str, start: str, end: str) -> str:
        return f"{aggregate} OVER ({chunk_partition} ORDER BY {position} DESC RANGE BETWEEN {start} AND {end})"

    def build_window_exprs(feature: TrailingFeature) -> list[str]:
        name = feature.name
        measure = feature.measure
        length = feature.length
        # In descending order, the last row of this frame is the earliest row of the trailing window.
        frame = "UNBOUNDED PRECEDING", f"{length} FOLLOWING"
        count_exprs = [
            f"{desc_window_sql(f'sum({measure}_count)', *frame)} AS _since_{name}",
            f"{desc_window_sql(f'sum({measure}_count)', 'UNBOUNDED PRECEDING', 'CURRENT ROW')} AS _from_{measure}",
        ]
        if feature not in long_features:
            return [
                f"{desc_window_sql(f'sum({measure}_sum)', '1 FOLLOWING', frame[1])} AS _sum_{name}",
                *count_exprs,
            ]
        return [
            f"{desc_window_sql(f'last(_block_{length})', *frame)} AS _first_{length}",
            f"{desc_window_sql(f'last(_rest_{name})', *frame)} AS _end_{name}",
            *count_exprs,
        ]

    def build_output_expr(feature: TrailingFeature) -> str:
        name, length = feature.name, feature.length
        total = f"_sum_{name}"
        count = f"_since_{name} - _from_{feature.measure}"
        if feature in long_features:
            total = f"coalesce(if(_first_{length} < _block_{length}, _end_{name}, 0), 0) + coalesce(_start_{name}, 0)"
        return build_feature_sql(feature, total, count, length if need_all else 1)

    return (
        chunks.selectExpr(
            "*",
            *dict.fromkeys(
                f"floor({position} / {f.length}) AS _block_{f.length}"
                for f in long_features
            ),
        )
        .selectExpr(
            "*",
            *[
                f"{block_running_sum_sql(feature, 'ASC', '1 PRECEDING')} AS _start_{feature.name}"
                for feature in long_features
            ],
            *[
                f"{block_running_sum_sql(feature, 'DESC', 'CURRENT ROW')} AS _rest_{feature.name}"
                for feature in long_features
            ],
        )
        .selectExpr(
            "*",
            *dict.fromkeys(
                expr for feature in features for expr in build_window_exprs(feature)
            ),
        )
        .filter(f"_chunk = floor({position} / {chunk_length})")
        .selectExpr(*keys, *keep, *map(build_output_expr, features))
    )


def is_session_open(window_minutes: int) -> Column:
    """Return true for slots in the session's first ``window_minutes`` minutes or at any earlier time of day."""
    return F.expr(
        f"pmod(slot, {MINUTES_PER_DAY}) < {SESSION_OPEN_MINUTE + window_minutes}"
    )


def flag_session_open(slots: DataFrame, spans: Mapping[str, int]) -> DataFrame:
    """Add an ``open_<suffix>`` flag per span, true if a window of that length would start before the session opens."""
    return slots.withColumns(
        {f"open_{suffix}": is_session_open(span) for suffix, span in spans.items()}
    )


def apply_session_windows(
    time_windows: DataFrame,
    snapshots: DataFrame,
    features: Sequence[TrailingFeature],
    keys: Sequence[str] = SYMBOL_KEY,
) -> DataFrame:
    """Replace the windows truncated by the overnight gap in the output of ``compute_time_windows``.

    Just after the open, an n-minute feature uses the last n snapshots instead, extending into the previous session.
    """
    row_windows = compute_row_windows(snapshots, features, keys).withColumn(
        "slot", to_epoch_minutes("minute_ts")
    )
    # Use each minute's first snapshot, whose window contains only rows from before that minute.
    opening_windows = (
        row_windows.filter(is_session_open(max(feature.length for feature in features)))
        .groupBy(*keys, "slot")
        .agg(
            *[
                F.expr(f"min_by({feature.name}, snapshot_id) AS _{feature.name}")
                for feature in features
            ]
        )
    )
    feature_exprs = {
        feature.name: F.when(
            is_session_open(feature.length), F.col(f"_{feature.name}")
        ).otherwise(F.col(feature.name))
        for feature in features
    }
    return (
        time_windows.join(opening_windows, [*keys, "slot"], "left")
        .withColumns(feature_exprs)
        .selectExpr(*time_windows.columns)
    )
