"""DuckDB SQL queries that reproduce the results of the ingestion and upsert jobs."""

from fillcurve.plans.shared_sql import (
    BARS_CTE,
    FILE_LINE_CTES,
    FINITE_OR_NULL_TEMPLATE,
    HISTORY_CTES,
    QUOTE_COLUMNS,
    SNAPSHOTS_CTE,
    STORED_FEATURE_CTES,
    expand_template,
)
from fillcurve.schema import BAR_VALUE_COLUMNS, FEATURES, LABELS, level_columns

INGEST_MINUTE_BOOK = f"""WITH {SNAPSHOTS_CTE}
SELECT snapshot_id, symbol, minute_ts, trade_date, hour_of_day, {expand_template("#", QUOTE_COLUMNS)}, received_at FROM snapshots"""

INGEST_HOURLY_BARS = f"""WITH {BARS_CTE}
SELECT bar_id, symbol, time_hour_clean, time_hour_clean::DATE AS trade_date, hour(time_hour_clean)::INT AS hour_of_day,
       {expand_template("#", BAR_VALUE_COLUMNS)}, received_at
FROM bars"""

ENRICH_BOOK = f"""WITH {SNAPSHOTS_CTE}, {BARS_CTE}
SELECT snapshot_id, bar_id, symbol, minute_ts, {expand_template("#", [*level_columns(1), *BAR_VALUE_COLUMNS])}, onehour_bidask_spread_perc
FROM snapshots LEFT JOIN bars USING (symbol, hour_start)"""

READ_BOOK_FILES = f"WITH {FILE_LINE_CTES} FROM file_levels"

READ_BAR_FILES = f"""WITH {FILE_LINE_CTES}
SELECT file_id, line_no, symbol, line_time AS time_hour_clean,
       numbers[1] AS vwap, numbers[2] AS twap, numbers[3] AS avg_bid_ask_spread, numbers[4] AS low, numbers[5] AS volume
FROM good_lines WHERE feed = 'hour'"""

VALIDATE_FEED_FILES = f"""WITH {FILE_LINE_CTES}
SELECT file_id, symbol, feed, deliveries, status,
       CASE WHEN status = 'ok' AND feed = 'minute' THEN depth::INT END AS book_levels,
       coalesce(len([line FOR line IN lines[2:] IF line != '']), 0) AS data_lines,
       (SELECT count(*) FROM good_lines WHERE good_lines.file_id = files.file_id) AS good_lines
FROM files"""

LOAD_VENDOR_FILES = f"WITH {HISTORY_CTES} FROM history"

UPSERT_HOURLY_BARS = f"""WITH {BARS_CTE}
SELECT symbol, hour_start, bar_id, {expand_template("#", BAR_VALUE_COLUMNS)}, received_at FROM current_bars"""

UPSERT_MINUTE_BOOK = f"""WITH {SNAPSHOTS_CTE}
SELECT symbol, minute_ts, snapshot_id, {expand_template("#", QUOTE_COLUMNS)}, received_at FROM snapshots
QUALIFY row_number() OVER (PARTITION BY symbol, minute_ts ORDER BY received_at DESC, snapshot_id DESC) = 1"""

UPSERT_FEATURE_STORE = f"""WITH {STORED_FEATURE_CTES}
FROM (SELECT symbol, time_interval, order_size, row_id, {expand_template("#", FEATURES)}, {expand_template(FINITE_OR_NULL_TEMPLATE, LABELS)} FROM scorable)
QUALIFY row_number() OVER (
    PARTITION BY symbol, time_interval, order_size ORDER BY selling_cost_label IS NULL, row_id DESC) = 1"""
