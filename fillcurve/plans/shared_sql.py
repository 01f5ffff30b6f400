"""Shared DuckDB CTEs used to build the queries in the other ``*_sql`` modules.

They favour simplicity over scalability and share no logic with the Spark implementation.
"""

from collections.abc import Iterable

from fillcurve.schema import (
    BAR_VALUE_COLUMNS,
    FEATURES,
    IMBALANCE_COLUMN,
    level_columns,
)

LEVELS = range(1, 6)
QUOTE_COLUMNS = [*level_columns(5), IMBALANCE_COLUMN]


def expand_template(template: str, values: Iterable, separator: str = ", ") -> str:
    """Substitute each value for ``#`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("#", str(value)) for value in values)


def parse_minute_time_sql(column: str) -> str:
    """Build an expression that parses a day-first timestamp string, returning null if it is invalid."""
    pattern = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN try_strptime({column}, '%d/%m/%Y %H:%M') END"


def parse_hour_time_sql(column: str) -> str:
    """Build an expression that parses the first 16 characters as a year-first timestamp, returning null if invalid."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}"
    prefix_expr = f"left({column}, 16)"
    return f"CASE WHEN regexp_full_match({prefix_expr}, '{pattern}') THEN try_strptime({prefix_expr}, '%Y-%m-%d %H:%M') END"


def sweep_bids_sql(orders_relation: str) -> str:
    """Build a subquery that adds each order's fills at five bid levels and its price and slippage labels."""
    fill_exprs = ", ".join(
        f"CASE WHEN left_{level - 1} > 0 THEN least(l{level}_bidsize, left_{level - 1}) ELSE 0 END AS fill_{level}, "
        f"left_{level - 1} - fill_{level} AS left_{level}"
        for level in LEVELS
    )
    return f"""(
        SELECT *, {expand_template("fill_#", LEVELS, " + ")} AS filled_size,
               ({expand_template("fill_# * l#_bidprice", LEVELS, " + ")}) / nullif(filled_size, 0) AS selling_cost_label,
               CASE WHEN order_size > 0 THEN left_5 / order_size ELSE 0 END AS slippage
        FROM (SELECT *, order_size::DOUBLE AS left_0, {fill_exprs} FROM {orders_relation}))"""


FINITE_OR_NULL_TEMPLATE = "CASE WHEN isfinite(#) THEN # END AS #"

SNAPSHOTS_CTE = f"""snapshots AS (
    SELECT *, minute_ts::DATE AS trade_date, hour(minute_ts)::INT AS hour_of_day,
           date_trunc('hour', minute_ts) AS hour_start, time_bucket(INTERVAL 5 MINUTE, minute_ts) AS time_interval,
           l1_askprice - l1_bidprice AS level1_spread,
           level1_spread / nullif(l1_askprice, 0) AS level1_spread_perc,
           {expand_template("l#_bidsize", LEVELS, " + ")} AS tot_bidsize, {expand_template("l#_asksize", LEVELS, " + ")} AS tot_asksize,
           l1_bidsize / nullif(tot_bidsize, 0) AS l1_bidsize_perc,
           l1_asksize / nullif(tot_asksize, 0) AS l1_asksize_perc
    FROM (SELECT *, {parse_minute_time_sql("time_minute")} AS minute_ts FROM minute_book)
    WHERE symbol IS NOT NULL AND minute_ts IS NOT NULL AND {expand_template("isfinite(#)", QUOTE_COLUMNS, " AND ")})"""

BARS_CTE = f"""bars AS (
    SELECT *, date_trunc('hour', time_hour_clean) AS hour_start,
           avg_bid_ask_spread / nullif(vwap, 0) AS onehour_bidask_spread_perc
    FROM (SELECT *, {parse_hour_time_sql("time_hour")} AS time_hour_clean FROM hourly_bars)
    WHERE {expand_template("# IS NOT NULL", ["symbol", "time_hour_clean", "mintimehour", "maxtimehour"], " AND ")}
      AND {expand_template("isfinite(#)", BAR_VALUE_COLUMNS, " AND ")}),
current_bars AS (
    FROM bars QUALIFY row_number() OVER (PARTITION BY symbol, hour_start ORDER BY received_at DESC, bar_id DESC) = 1)"""

ORDER_SIZES_CTE = "sizes AS (SELECT unnest(range(5000, 100000, 10000) || range(100000, 1100000, 100000)) AS order_size)"

BID_LEVEL_AGGREGATES = expand_template(
    "avg(l#_bidprice) AS l#_bidprice, sum(l#_bidsize) AS l#_bidsize", LEVELS
)

COST_CURVE_CTES = f"""{ORDER_SIZES_CTE},
books AS (SELECT symbol, time_interval, count(*) AS snapshots, {BID_LEVEL_AGGREGATES} FROM snapshots GROUP BY ALL),
curves AS (FROM {sweep_bids_sql("books, sizes")})"""

STORED_FEATURE_CTES = f"""scorable AS (FROM stored_features WHERE {expand_template("isfinite(#)", FEATURES, " AND ")}),
labelled AS (FROM scorable WHERE isfinite(selling_cost_label))"""

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def build_file_line_ctes(
    table: str, minute_value_columns: list[str], hour_value_columns: list[str]
) -> str:
    """Build CTEs for a table's CSV files, valid lines and book levels, given each feed's extra required columns."""
    return f"""file_texts AS (
    SELECT file_id, symbol, feed, csv_text, count(*) AS deliveries,
           string_split(replace(csv_text, chr(13) || chr(10), chr(10)), chr(10)) AS lines
    FROM {table} GROUP BY ALL),
file_headers AS (
    SELECT *, list_min([k FOR k IN range(1, len(header) + 2) IF NOT list_has_all(
               header, [{expand_template("'L' || k || '_#'", ["BidPrice", "BidSize", "AskPrice", "AskSize"])}])]) - 1 AS depth
    FROM (SELECT *, string_split(lines[1], ',') AS header FROM file_texts)),
file_columns AS (
    SELECT *, CASE WHEN feed = 'minute' THEN 'Time_Minute' ELSE 'Time_Hour' END AS time_name,
           CASE WHEN feed = 'minute'
                THEN flatten([[{expand_template("'L' || k || '_#'", ["BidPrice", "BidSize", "AskPrice", "AskSize"])}]
                              FOR k IN range(1, depth + 1)]) || {minute_value_columns}
                ELSE {hour_value_columns} END AS wanted
    FROM file_headers),
files AS (
    SELECT *,
           CASE WHEN feed NOT IN ('minute', 'hour') THEN 'unknown_feed'
                WHEN coalesce(csv_text, '') = '' THEN 'empty'
                WHEN (feed = 'hour' OR depth > 0) AND time_name IN header AND list_has_all(header, wanted) THEN 'ok'
                ELSE 'missing_columns' END AS status
    FROM file_columns),
file_fields AS (
    SELECT *, fields[list_position(header, time_name)] AS time_text,
           [fields[list_position(header, name)] FOR name IN wanted] AS texts
    FROM (SELECT file_id, symbol, feed, depth, header, time_name, wanted,
                 generate_subscripts(lines, 1)::INT AS line_no, string_split(unnest(lines), ',') AS fields
          FROM files WHERE status = 'ok')
    WHERE line_no > 1 AND len(fields) = len(header) AND NOT list_has_any(fields, ['', 'NA', 'NaN', 'null'])),
good_lines AS (
    SELECT file_id, symbol, feed, depth, line_no, [TRY_CAST(text AS DOUBLE) FOR text IN texts] AS numbers,
           CASE WHEN feed = 'minute' THEN {parse_minute_time_sql("time_text")} ELSE {parse_hour_time_sql("time_text")} END AS line_time
    FROM file_fields
    WHERE line_time IS NOT NULL AND len(texts) = len(
        [text FOR text IN texts IF regexp_full_match(text, '{_NUMBER_PATTERN}') AND isfinite(TRY_CAST(text AS DOUBLE))])),
file_levels AS (
    SELECT file_id, line_no, k::INT AS book_level, symbol, line_time AS minute_ts, numbers[4 * k - 3] AS bid_price,
           numbers[4 * k - 2] AS bid_size, numbers[4 * k - 1] AS ask_price, numbers[4 * k] AS ask_size
    FROM (SELECT *, unnest(range(1, depth + 1)) AS k FROM good_lines WHERE feed = 'minute'))"""


FILE_LINE_CTES = build_file_line_ctes(
    "feed_files", [], ["VWAP", "TWAP", "Avg_Bid_Ask_Spread", "Low", "Volume"]
)

HISTORY_CTES = f"""{build_file_line_ctes("vendor_files", ["Normalised_Order_Book_Imbalance"], ["VWAP", "Avg_Bid_Ask_Spread"])},
hourly_lines AS MATERIALIZED (SELECT *, date_trunc('hour', line_time) AS hour_start FROM good_lines),
history_bars AS (
    SELECT symbol, hour_start, file_id AS bar_file_id, numbers[1] AS vwap, numbers[2] AS avg_bid_ask_spread
    FROM hourly_lines JOIN (SELECT DISTINCT file_id, received_at FROM vendor_files) USING (file_id) WHERE feed = 'hour'
    QUALIFY rank() OVER (PARTITION BY symbol, hour_start ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1),
history AS (
    SELECT file_id, line_no, symbol, line_time AS minute_ts, depth::INT AS book_levels, numbers[1] AS l1_bidprice,
           numbers[2] AS l1_bidsize, numbers[3] AS l1_askprice, numbers[4] AS l1_asksize,
           list_sum(numbers[2:-2:4]) AS tot_bidsize, list_sum(numbers[4:-2:4]) AS tot_asksize,
           numbers[-1] AS {IMBALANCE_COLUMN}, bar_file_id, vwap, avg_bid_ask_spread
    FROM hourly_lines LEFT JOIN history_bars USING (symbol, hour_start) WHERE feed = 'minute')"""
