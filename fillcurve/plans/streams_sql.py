"""DuckDB SQL for the expected output of each streaming job once all input has been processed."""

from fillcurve.plans.scoring_sql import (
    ERRORS_SUBQUERY,
    METRIC_AGGREGATES,
    saved_model_sql,
    build_scoring_ctes,
)
from fillcurve.plans.shared_sql import (
    BARS_CTE,
    COST_CURVE_CTES,
    QUOTE_COLUMNS,
    ORDER_SIZES_CTE,
    SNAPSHOTS_CTE,
    STORED_FEATURE_CTES,
    expand_template,
    parse_minute_time_sql,
    sweep_bids_sql,
)
from fillcurve.schema import BOOK_MEASURES, build_trailing_features

STREAM_INGEST_BOOK = f"""
SELECT snapshot_id, symbol, {parse_minute_time_sql("time_minute")} AS minute_ts,
       CASE WHEN symbol IS NULL OR time_minute IS NULL OR ({expand_template("isfinite(#)", QUOTE_COLUMNS, " AND ")}) IS NOT TRUE
                THEN 'incomplete'
            WHEN minute_ts IS NULL THEN 'bad_time'
            WHEN received_at > time_bucket(INTERVAL 5 MINUTE, minute_ts) + INTERVAL 10 MINUTE THEN 'late'
            ELSE 'on_time' END AS status
FROM minute_book"""

STREAM_ENRICH_BOOK = f"""WITH {SNAPSHOTS_CTE}, {BARS_CTE}
SELECT snapshot_id, symbol, minute_ts, bar_id, vwap, avg_bid_ask_spread, onehour_bidask_spread_perc
FROM snapshots LEFT JOIN current_bars USING (symbol, hour_start)"""

STREAM_COST_CURVES = f"""WITH {SNAPSHOTS_CTE}, {COST_CURVE_CTES}
SELECT symbol, time_interval, order_size, snapshots, selling_cost_label, slippage FROM curves"""

_LIQUIDITY_AGGREGATES = ", ".join(
    f"{feature.aggregate}({feature.measure}) FILTER (age <= {feature.length}) AS {feature.name}"
    for feature in build_trailing_features(BOOK_MEASURES, {"15t": 15, "1h": 60})
)

STREAM_TRAILING_LIQUIDITY = f"""WITH {SNAPSHOTS_CTE}
SELECT symbol, minute_ts + to_minutes(age) AS window_end, count(*) FILTER (age <= 15) AS snapshots_15t,
       count(*) AS snapshots_1h, {_LIQUIDITY_AGGREGATES}
FROM snapshots, range(1, 61) AS ages(age) WHERE minute(window_end) % 5 = 0 GROUP BY ALL"""

STREAM_LATEST_QUOTE = f"""WITH {SNAPSHOTS_CTE}, {ORDER_SIZES_CTE},
newest AS (
    FROM snapshots
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY minute_ts DESC, received_at DESC, snapshot_id DESC) = 1)
SELECT symbol, order_size, snapshot_id, minute_ts, selling_cost_label, slippage FROM {sweep_bids_sql("newest, sizes")}"""

STREAM_SCORE_FEATURES = f"""{build_scoring_ctes(STORED_FEATURE_CTES, "scorable", saved_model_sql("live", "mean_mae"))}
SELECT row_id, symbol, time_interval, order_size, y_pred FROM scored"""

STREAM_MODEL_ERROR = f"""{build_scoring_ctes(STORED_FEATURE_CTES, "labelled", saved_model_sql("live"))}
SELECT time_interval::DATE AS trade_date, count(*) AS scored_rows, {METRIC_AGGREGATES} FROM {ERRORS_SUBQUERY} GROUP BY 1"""
