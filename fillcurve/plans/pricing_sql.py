"""DuckDB SQL queries for cost curves and order pricing."""

from fillcurve.plans.shared_sql import (
    BID_LEVEL_AGGREGATES,
    COST_CURVE_CTES,
    FILE_LINE_CTES,
    LEVELS,
    ORDER_SIZES_CTE,
    SNAPSHOTS_CTE,
    expand_template,
    sweep_bids_sql,
)

_WITH_COST_CURVES = f"WITH {SNAPSHOTS_CTE}, {COST_CURVE_CTES}"

ORDERS_CTE = """orders AS (
    SELECT DISTINCT *, time_bucket(INTERVAL 5 MINUTE, placed_at) AS time_interval FROM sell_orders)"""

RESAMPLE_BOOK = f"{_WITH_COST_CURVES} FROM books"

SELLING_COST_CURVES = f"""{_WITH_COST_CURVES}
SELECT symbol, time_interval, order_size, selling_cost_label, slippage FROM curves"""

DISCOUNTS = f"""{_WITH_COST_CURVES}
SELECT symbol, order_size, hour(time_interval)::INT AS hour_of_day, slippage,
       10000 * (1 - selling_cost_label / l1_bidprice) AS discount
FROM curves WHERE selling_cost_label IS NOT NULL AND l1_bidprice > 0"""


def build_level_curves_ctes(group_keys: str) -> str:
    """Build CTEs ending in ``level_curves``, which holds cost curves from ``file_levels`` by ``group_keys`` and interval."""
    level_window = (
        f"OVER (PARTITION BY {group_keys}, time_interval ORDER BY book_level)"
    )
    return f"""{ORDER_SIZES_CTE},
levels AS (
    SELECT {group_keys}, time_bucket(INTERVAL 5 MINUTE, minute_ts) AS time_interval, book_level,
           avg(bid_price) AS price, sum(bid_size) AS size
    FROM file_levels GROUP BY ALL),
stacked AS (
    SELECT *, max(above) {level_window} AS most_above
    FROM (SELECT *, sum(size) {level_window} - size AS above FROM levels)),
fills AS (
    SELECT *, CASE WHEN order_size > most_above THEN least(size, order_size - above) ELSE 0 END AS fill
    FROM stacked, sizes),
level_curves AS (
    SELECT {group_keys}, time_interval, order_size, max(book_level) AS book_levels,
           sum(fill * price) / nullif(sum(fill), 0) AS selling_cost_label, 1 - sum(fill) / order_size AS slippage
    FROM fills GROUP BY {group_keys}, time_interval, order_size)"""


COST_CURVES_FROM_FILES = f"WITH {FILE_LINE_CTES}, {build_level_curves_ctes('file_id, symbol')} FROM level_curves"

COST_CURVES_BY_CONFIG = f"""WITH {SNAPSHOTS_CTE},
usable AS MATERIALIZED (
    SELECT *, CASE time_window[2] WHEN 'T' THEN 1 WHEN 'H' THEN 60 END
              * TRY_CAST(time_window[1] AS INT)::BIGINT AS minutes
    FROM run_configs
    WHERE {expand_template("len(#) = 3 AND list_count(#) = 3 AND #[3] > 0", ["vol_set1", "vol_set2"], " AND ")}
      AND len(time_window) = 2 AND regexp_full_match(time_window[1], '[0-9]+') AND 1440 % nullif(minutes, 0) = 0),
sizes AS (
    SELECT config_id, unnest(grid) AS order_size, generate_subscripts(grid, 1)::INT AS size_position
    FROM (SELECT *, {expand_template("range(#[1], #[2], #[3])", ["vol_set1", "vol_set2"], " || ")} AS grid FROM usable)),
books AS (
    SELECT config_id, symbol, time_bucket(to_minutes(minutes), minute_ts) AS time_interval, {BID_LEVEL_AGGREGATES}
    FROM snapshots, usable GROUP BY 1, 2, 3)
SELECT config_id, size_position, symbol, time_interval, order_size, order_size / 2 AS vol_interval,
       selling_cost_label, slippage
FROM {sweep_bids_sql("books JOIN sizes USING (config_id)")}"""

PRICE_SELL_ORDERS = f"""{_WITH_COST_CURVES}, {ORDERS_CTE}
SELECT order_id, symbol, time_interval, order_size,
       CASE WHEN symbol IS NULL OR placed_at IS NULL OR order_size IS NULL THEN 'incomplete'
            WHEN snapshots IS NULL THEN 'no_book' ELSE 'priced' END AS status,
       {expand_template("CASE WHEN status = 'priced' THEN # END AS #", ["filled_size", "selling_cost_label", "slippage"])}
FROM {sweep_bids_sql("orders LEFT JOIN books USING (symbol, time_interval)")}"""

_LEVEL_FILLS_TEMPLATE = (
    "SELECT order_id, # AS book_level, snapshot_id, fill_# AS fill_size, l#_bidprice AS fill_price, "
    "left_# AS remaining_size FROM fills WHERE fill_# > 0"
)

ORDER_FILLS_AT_LAST_SNAPSHOT = f"""WITH {SNAPSHOTS_CTE}, {ORDERS_CTE},
quoted AS (
    SELECT order_id, order_size, snapshot_id, {expand_template("l#_bidprice, greatest(l#_bidsize, 0) AS l#_bidsize", LEVELS)}
    FROM orders JOIN snapshots
      ON orders.symbol = snapshots.symbol AND placed_at::DATE = trade_date AND minute_ts <= placed_at
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY minute_ts DESC, received_at DESC, snapshot_id DESC) = 1),
fills AS (FROM {sweep_bids_sql("quoted")})
{expand_template(_LEVEL_FILLS_TEMPLATE, LEVELS, " UNION ALL ")}"""

_BID_LEVEL_TEMPLATE = "SELECT symbol, time_interval, # AS book_level, l#_bidprice AS price, l#_bidsize AS size FROM books"

LIQUIDATE_SELL_ORDERS = f"""{_WITH_COST_CURVES}, {ORDERS_CTE},
offered AS (
    SELECT order_id, rungs.time_interval, price,
           least(size, order_size + size - sum(size) OVER (
               PARTITION BY order_id ORDER BY rungs.time_interval, book_level)) AS fill
    FROM orders JOIN ({expand_template(_BID_LEVEL_TEMPLATE, LEVELS, " UNION ALL ")}) AS rungs
      ON rungs.symbol = orders.symbol AND rungs.time_interval::DATE = placed_at::DATE
     AND rungs.time_interval >= orders.time_interval AND size > 0)
SELECT order_id, symbol, order_size, coalesce(sum(fill), 0) AS filled_size, sum(fill * price) / sum(fill) AS mean_price,
       1 - filled_size / order_size AS slippage, count(DISTINCT sold.time_interval)::INT AS intervals_used,
       max(sold.time_interval) AS last_interval
FROM orders LEFT JOIN (FROM offered WHERE fill > 0) AS sold USING (order_id)
WHERE symbol IS NOT NULL AND placed_at IS NOT NULL AND order_size > 0 GROUP BY 1, 2, 3"""

BEST_HOURS_TO_SELL = f"""
SELECT symbol, order_size,
       row_number() OVER (PARTITION BY symbol, order_size
                          ORDER BY round(mean_slippage, 6), round(mean_discount_bp, 6), hour_of_day)::INT AS hour_rank,
       hour_of_day, intervals, mean_slippage, mean_discount_bp
FROM (SELECT symbol, order_size, hour_of_day, count(*) AS intervals, avg(slippage) AS mean_slippage,
             avg(discount) AS mean_discount_bp
      FROM ({DISCOUNTS}) GROUP BY ALL)
QUALIFY hour_rank <= 3"""

SELLABLE_SIZE = f"""{_WITH_COST_CURVES}
SELECT symbol, time_interval, l1_bidprice AS best_bid, {expand_template("l#_bidsize", LEVELS, " + ")} AS bid_depth,
       coalesce(max(order_size) FILTER (slippage = 0), 0) AS largest_filled,
       coalesce(max(order_size) FILTER (slippage = 0 AND selling_cost_label >= 0.9995 * l1_bidprice - 1e-9), 0)
           AS largest_near_bid
FROM curves GROUP BY ALL"""

_AVERAGED_BOOKS = f"(SELECT * REPLACE ({expand_template('l#_bidsize / snapshots AS l#_bidsize', LEVELS)}) FROM books), sizes"

DEPTH_OVERSTATEMENT = f"""{_WITH_COST_CURVES}
SELECT symbol, time_interval::DATE AS trade_date, order_size, count(*) AS intervals,
       avg(curves.slippage) AS slippage_summed, avg(averaged.slippage) AS slippage_averaged,
       avg(curves.selling_cost_label) AS price_summed, avg(averaged.selling_cost_label) AS price_averaged
FROM curves JOIN {sweep_bids_sql(_AVERAGED_BOOKS)} AS averaged USING (symbol, time_interval, order_size)
GROUP BY ALL"""
