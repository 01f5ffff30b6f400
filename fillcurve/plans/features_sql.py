"""DuckDB SQL queries for snapshot measures, rolling windows and feature tables."""

from collections.abc import Sequence

from fillcurve import schema
from fillcurve.plans.pricing_sql import COST_CURVES_BY_CONFIG, build_level_curves_ctes
from fillcurve.plans.shared_sql import (
    BARS_CTE,
    COST_CURVE_CTES,
    FINITE_OR_NULL_TEMPLATE,
    HISTORY_CTES,
    SNAPSHOTS_CTE,
    STORED_FEATURE_CTES,
    expand_template,
)
from fillcurve.schema import (
    FEATURES,
    LABELS,
    TRAILING_FEATURES,
    TRAILING_FEATURE_NAMES,
    TrailingFeature,
    build_trailing_features,
)

_SHORT_FEATURES = [feature for feature in TRAILING_FEATURES if feature.length <= 60]
_ROW_FEATURES = build_trailing_features(schema.BOOK_MEASURES, {"15r": 15, "60r": 60})


def _time_window_clause(window_minutes: int) -> str:
    frame = f"RANGE BETWEEN INTERVAL {window_minutes} MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING"
    return f"OVER (PARTITION BY symbol ORDER BY minute_ts {frame})"


def _time_window_feature_sql(feature: TrailingFeature) -> str:
    return (
        f"{feature.aggregate}({feature.measure}) {_time_window_clause(feature.length)}"
    )


def _row_window_feature_sql(feature: TrailingFeature) -> str:
    frame = f"ROWS BETWEEN {feature.length} PRECEDING AND 1 PRECEDING"
    measure_over_window = f"({feature.measure}) OVER (PARTITION BY symbol ORDER BY minute_ts, snapshot_id {frame})"
    return f"CASE WHEN count{measure_over_window} = {feature.length} THEN {feature.aggregate}{measure_over_window} END"


def _session_window_feature_sql(feature: TrailingFeature) -> str:
    if feature not in _SHORT_FEATURES:
        return _time_window_feature_sql(feature)
    return f"CASE WHEN open_{feature.suffix} THEN {_row_window_feature_sql(feature)} ELSE {_time_window_feature_sql(feature)} END"


def _usable_intervals_sql(source: str, condition: str) -> str:
    return f"""
    SELECT symbol, minute_ts AS time_interval, {expand_template("#", TRAILING_FEATURE_NAMES)}
    FROM (FROM {source} WHERE minute(minute_ts) % 5 = 0
          QUALIFY minute_ts >= min(minute_ts) OVER (PARTITION BY symbol) + INTERVAL 144 HOUR)
    WHERE {condition} AND {expand_template("# IS NOT NULL", TRAILING_FEATURE_NAMES, " AND ")}"""


def moments_sql(columns: Sequence[str]) -> str:
    """Build SQL aggregates for each column's mean and population standard deviation (null for a constant column)."""
    return expand_template(
        "avg(#) AS #_mean, CASE WHEN min(#) < max(#) THEN stddev_pop(#) END AS #_deviation",
        columns,
    )


Z_SCORE_COLUMNS = expand_template(
    "coalesce((# - #_mean) / #_deviation, 0) AS #", FEATURES
)

FEATURE_CTES = f"""{SNAPSHOTS_CTE}, {BARS_CTE}, {COST_CURVE_CTES},
enriched AS (
    SELECT snapshots.*, bar_id, onehour_bidask_spread_perc,
           minute_ts::TIME <= TIME '08:14' AS open_15t, minute_ts::TIME <= TIME '08:59' AS open_1h
    FROM snapshots LEFT JOIN current_bars USING (symbol, hour_start)),
rolling AS (
    SELECT symbol, minute_ts, {", ".join(f"{_time_window_feature_sql(feature)} AS {feature.name}" for feature in TRAILING_FEATURES)}
    FROM enriched QUALIFY snapshot_id = min(snapshot_id) OVER (PARTITION BY symbol, minute_ts)),
sessions AS (
    SELECT symbol, minute_ts, open_15t, open_1h,
           {", ".join(f"{_session_window_feature_sql(feature)} AS {feature.name}" for feature in TRAILING_FEATURES)}
    FROM enriched QUALIFY snapshot_id = min(snapshot_id) OVER (PARTITION BY symbol, minute_ts)),
usable AS ({_usable_intervals_sql("rolling", "hour(minute_ts) >= 9")}),
raw_unlabelled AS (SELECT *, order_size::DOUBLE AS vol FROM usable, sizes),
raw_labelled AS (
    FROM raw_unlabelled JOIN curves USING (symbol, time_interval, order_size) WHERE selling_cost_label IS NOT NULL),
unlabelled_scaler AS (SELECT {moments_sql(FEATURES)} FROM raw_unlabelled),
unlabelled_features AS (SELECT symbol, time_interval, order_size, {Z_SCORE_COLUMNS} FROM raw_unlabelled, unlabelled_scaler),
labelled_features AS (
    SELECT symbol, time_interval, order_size, {Z_SCORE_COLUMNS}, selling_cost_label, slippage
    FROM raw_labelled, (SELECT {moments_sql(FEATURES)} FROM raw_labelled))"""

BOOK_MEASURES = f"""WITH {SNAPSHOTS_CTE}
SELECT snapshot_id, symbol, minute_ts, level1_spread, level1_spread_perc, tot_bidsize, tot_asksize,
       l1_bidsize_perc, l1_asksize_perc,
       (l1_askprice * l1_asksize - l1_bidprice * l1_bidsize) / nullif(l1_bidsize + l1_asksize, 0)
           AS level1_spread_weighted
FROM snapshots"""

ROLLING_FEATURES = f"WITH {FEATURE_CTES} FROM rolling"

ROLLING_ROW_WINDOWS = f"""WITH {SNAPSHOTS_CTE}
SELECT snapshot_id, symbol, minute_ts,
       {", ".join(f"{_row_window_feature_sql(feature)} AS {feature.name}" for feature in _ROW_FEATURES)}
FROM snapshots"""

ROLLING_SESSION_WINDOWS = f"""WITH {FEATURE_CTES}
SELECT symbol, minute_ts, open_15t, open_1h, {", ".join(feature.name for feature in _SHORT_FEATURES)} FROM sessions"""

INTERVAL_FEATURES = f"WITH {FEATURE_CTES} FROM usable"

INTERVAL_FEATURES_WITH_OPEN = (
    f"WITH {FEATURE_CTES} {_usable_intervals_sql('sessions', 'true')}"
)

EXTRACT_FEATURES_LABELLED = f"WITH {FEATURE_CTES} FROM labelled_features"

EXTRACT_FEATURES_UNLABELLED = f"WITH {FEATURE_CTES} FROM unlabelled_features"

EXTRACT_FEATURES_FROM_FILES = f"""WITH {HISTORY_CTES}, {build_level_curves_ctes("symbol")},
measured AS (
    SELECT *, {expand_template("l1_#size / nullif(tot_#size, 0) AS l1_#size_perc", ["bid", "ask"])},
           l1_askprice - l1_bidprice AS level1_spread, level1_spread / nullif(l1_askprice, 0) AS level1_spread_perc,
           avg_bid_ask_spread / nullif(vwap, 0) AS onehour_bidask_spread_perc
    FROM history),
rolling AS (
    SELECT symbol, minute_ts, {", ".join(f"{_time_window_feature_sql(feature)} AS {feature.name}" for feature in TRAILING_FEATURES)}
    FROM measured QUALIFY row_number() OVER (PARTITION BY symbol, minute_ts) = 1),
complete AS (
    SELECT *, order_size::DOUBLE AS vol
    FROM ({_usable_intervals_sql("rolling", "hour(minute_ts) >= 9")}) JOIN level_curves USING (symbol, time_interval)
    WHERE selling_cost_label IS NOT NULL)
SELECT symbol, time_interval, order_size,
       {expand_template("CASE WHEN #_deviation > 1e-9 * abs(#_mean) THEN (# - #_mean) / #_deviation ELSE 0 END AS #", FEATURES)},
       selling_cost_label, slippage
FROM complete JOIN (SELECT symbol, {moments_sql(FEATURES)} FROM complete GROUP BY ALL) USING (symbol)"""

EXTRACT_FEATURES_BY_CONFIG = f"""WITH config_curves AS MATERIALIZED ({COST_CURVES_BY_CONFIG}), {FEATURE_CTES},
warm AS (
    SELECT *, order_size::DOUBLE AS vol
    FROM config_curves JOIN (SELECT *, minute_ts AS time_interval FROM rolling) USING (symbol, time_interval)
    QUALIFY time_interval >= min(time_interval) OVER (PARTITION BY config_id, symbol) + INTERVAL 144 HOUR),
complete AS (
    FROM warm WHERE hour(time_interval) >= 9 AND {expand_template("# IS NOT NULL", [*TRAILING_FEATURE_NAMES, *LABELS], " AND ")})
SELECT config_id, size_position, symbol, time_interval, order_size, {Z_SCORE_COLUMNS}, selling_cost_label, slippage
FROM complete JOIN (SELECT config_id, {moments_sql(FEATURES)} FROM complete GROUP BY ALL) USING (config_id)"""

LAGGED_BAR_SPREAD = f"""WITH {FEATURE_CTES},
finished AS (
    SELECT symbol, hour_start + INTERVAL 1 HOUR AS hour_start, onehour_bidask_spread_perc AS lagged FROM current_bars)
SELECT symbol, time_interval, avg(onehour_bidask_spread_perc) {_time_window_clause(60)} AS own_hour_spread,
       avg(lagged) {_time_window_clause(60)} AS lagged_spread, own_hour_spread - lagged_spread AS look_ahead
FROM enriched LEFT JOIN finished USING (symbol, hour_start)
QUALIFY snapshot_id = min(snapshot_id) OVER (PARTITION BY symbol, minute_ts) AND minute_ts = time_interval"""

_FUNNEL_STAGES = "valid_rows rows_with_bar intervals anchored after_warmup after_open complete_intervals labelled_rows".split()

FEATURE_ROW_FUNNEL = f"""WITH {FEATURE_CTES},
marked AS (
    SELECT *, CASE WHEN minute_ts = time_interval THEN minute_ts END AS anchor,
           anchor >= min(anchor) OVER (PARTITION BY symbol) + INTERVAL 144 HOUR AS warm
    FROM enriched)
SELECT symbol, raw_rows, {expand_template("coalesce(#, 0) AS #", _FUNNEL_STAGES)}
FROM (SELECT symbol, count(*) AS raw_rows FROM minute_book WHERE symbol IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT symbol, count(*) AS valid_rows, count(bar_id) AS rows_with_bar,
                  count(DISTINCT time_interval) AS intervals, count(DISTINCT anchor) AS anchored,
                  count(DISTINCT anchor) FILTER (warm) AS after_warmup,
                  count(DISTINCT anchor) FILTER (warm AND NOT open_1h) AS after_open
           FROM marked GROUP BY ALL) USING (symbol)
LEFT JOIN (SELECT symbol, count(*) AS complete_intervals FROM usable GROUP BY ALL) USING (symbol)
LEFT JOIN (SELECT symbol, count(*) AS labelled_rows FROM raw_labelled GROUP BY ALL) USING (symbol)"""

STANDARDIZE_PER_SYMBOL = f"""WITH {STORED_FEATURE_CTES}
SELECT row_id, symbol, {Z_SCORE_COLUMNS}, {expand_template(FINITE_OR_NULL_TEMPLATE, LABELS)}
FROM scorable JOIN (SELECT symbol, {moments_sql(FEATURES)} FROM scorable GROUP BY ALL) USING (symbol)"""

SCALE_WITH_TRAINING_STATS = f"""WITH {FEATURE_CTES},
flagged AS (
    SELECT *, dense_rank() OVER (ORDER BY time_interval::DATE DESC)
              <= count(DISTINCT time_interval::DATE) OVER () // 4 AS is_holdout
    FROM usable)
SELECT symbol, time_interval, is_holdout, {expand_template("(# - #_mean) / coalesce(#_deviation, 1) AS #", TRAILING_FEATURE_NAMES)}
FROM flagged, (SELECT {moments_sql(TRAILING_FEATURE_NAMES)} FROM flagged WHERE NOT is_holdout)"""
