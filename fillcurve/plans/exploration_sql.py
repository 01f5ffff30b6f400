"""DuckDB SQL queries for data profiling and data quality reports."""

from collections.abc import Mapping

from fillcurve.plans.shared_sql import (
    BARS_CTE,
    FINITE_OR_NULL_TEMPLATE,
    LEVELS,
    QUOTE_COLUMNS,
    SNAPSHOTS_CTE,
    expand_template,
    parse_hour_time_sql,
    parse_minute_time_sql,
)
from fillcurve.schema import (
    BAR_VALUE_COLUMNS,
    FEATURES,
    HOURLY_BAR_TYPES,
    LABELS,
    level_columns,
    minute_book_types,
)

_PRICE_COLUMNS = level_columns(5, "bidprice", "askprice")
_SIZE_COLUMNS = level_columns(5, "bidsize", "asksize")

_WITH_HOURLY_CTES = f"""WITH timed AS (
    SELECT snapshot_id, symbol, {parse_minute_time_sql("time_minute")} AS minute_ts, date_trunc('hour', minute_ts) AS hour_start,
           {expand_template(FINITE_OR_NULL_TEMPLATE, QUOTE_COLUMNS)}
    FROM minute_book),
last_bars AS (
    SELECT bar_id, symbol, date_trunc('hour', {parse_hour_time_sql("time_hour")}) AS hour_start, {expand_template(FINITE_OR_NULL_TEMPLATE, BAR_VALUE_COLUMNS)}
    FROM hourly_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, hour_start ORDER BY received_at DESC, bar_id DESC) = 1),
hours AS (
    SELECT *, list_avg([{expand_template("#", _PRICE_COLUMNS)}]) AS book_price, {expand_template("l#_bidsize", LEVELS, " + ")} AS bid_size,
           {expand_template("l#_asksize", LEVELS, " + ")} AS ask_size, bid_size + ask_size AS quoted_size
    FROM (SELECT symbol, hour_start, count(*) AS snapshots, avg(l1_askprice - l1_bidprice) AS spread,
                 {expand_template("avg(#) AS #", _PRICE_COLUMNS)}, {expand_template("coalesce(sum(#), 0) AS #", _SIZE_COLUMNS)}
          FROM timed GROUP BY ALL)),
matched AS (FROM hours JOIN last_bars USING (symbol, hour_start))"""

_SUMMARY_AGGREGATES = """avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
    max(value) AS max_value"""

MATCH_BOOK = f"""{_WITH_HOURLY_CTES}
SELECT snapshot_id, bar_id, symbol, minute_ts, {expand_template("#", [*QUOTE_COLUMNS, *BAR_VALUE_COLUMNS])},
       avg_bid_ask_spread / nullif(vwap, 0) AS onehour_bidask_spread_perc
FROM timed JOIN last_bars USING (symbol, hour_start)"""

COMPARE_FEEDS = f"""{_WITH_HOURLY_CTES}
SELECT symbol, hour_start, snapshots, book_price, twap, bid_size, ask_size, quoted_size, volume, avg_bid_ask_spread,
       avg_bid_ask_spread / nullif(vwap, 0) AS liquidity_proxy
FROM matched"""

HOURLY_BOOK_PRICE = (
    f"{_WITH_HOURLY_CTES} SELECT symbol, hour_start, book_price FROM matched"
)

HOURLY_DEPTH = f"{_WITH_HOURLY_CTES} SELECT symbol, hour_start, bid_size, ask_size, quoted_size FROM matched"

HOURLY_LEVEL_SIZES = f"{_WITH_HOURLY_CTES} SELECT symbol, hour_start, {expand_template('#', _SIZE_COLUMNS)} FROM matched"

HOURLY_LEVEL_PRICES = f"{_WITH_HOURLY_CTES} SELECT symbol, hour_start, {expand_template('#', _PRICE_COLUMNS)} FROM matched"

HOURLY_LEVEL_PROFILE = _WITH_HOURLY_CTES + " UNION ALL ".join(
    f"SELECT symbol, hour_start, '{side}' AS side, {level} AS book_level, l{level}_{side}size AS total_size, "
    f"l{level}_{side}price AS mean_price FROM matched"
    for side in ("bid", "ask")
    for level in LEVELS
)

HOURLY_SPREAD_PROFILE = f"""{_WITH_HOURLY_CTES}
SELECT symbol, count(*) AS hour_count, {_SUMMARY_AGGREGATES}
FROM (SELECT symbol, spread AS value FROM matched WHERE spread IS NOT NULL) GROUP BY ALL"""

PROFILE_BOOK_COLUMNS = f"""
SELECT column_name, count(value) AS value_count, {_SUMMARY_AGGREGATES}
FROM (SELECT unnest([{expand_template("'#'", [*QUOTE_COLUMNS, *BAR_VALUE_COLUMNS])}]) AS column_name)
LEFT JOIN (FROM ({MATCH_BOOK}) UNPIVOT (value FOR column_name IN ({expand_template("#", [*QUOTE_COLUMNS, *BAR_VALUE_COLUMNS])})))
USING (column_name) GROUP BY ALL"""

PROFILE_PRICES_BY_SYMBOL = f"""
SELECT symbol, column_name, count(value) AS value_count, {_SUMMARY_AGGREGATES}
FROM (SELECT symbol, {expand_template(FINITE_OR_NULL_TEMPLATE, _PRICE_COLUMNS)} FROM minute_book WHERE symbol IS NOT NULL)
UNPIVOT INCLUDE NULLS (value FOR column_name IN ({expand_template("#", _PRICE_COLUMNS)})) GROUP BY ALL"""

SCREEN_LOW_BARS = f"SELECT bar_id, symbol, time_hour, {expand_template('#', BAR_VALUE_COLUMNS)} FROM hourly_bars WHERE low < 10"

SCREEN_LOW_ASKS = f"""
SELECT snapshot_id, symbol, time_minute, {expand_template("#", level_columns(1))} FROM minute_book WHERE l1_askprice < 10"""

FEATURE_CORRELATIONS = f"""WITH names AS (SELECT unnest([{expand_template("'#'", [*FEATURES, *LABELS])}]) AS name),
cells AS (
    SELECT row_id, name, value FROM stored_features UNPIVOT (value FOR name IN ({expand_template("#", [*FEATURES, *LABELS])}))
    WHERE isfinite(value)),
pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS pair_count,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END
               AS correlation
    FROM cells a JOIN cells b USING (row_id) GROUP BY ALL)
SELECT column_a, column_b, coalesce(pair_count, 0) AS pair_count, correlation
FROM (SELECT a.name AS column_a, b.name AS column_b FROM names a, names b) LEFT JOIN pairs USING (column_a, column_b)"""

FEED_TIME_ALIGNMENT = f"""{_WITH_HOURLY_CTES},
placed AS (
    SELECT symbol, twap, time_field, date_trunc('hour', {parse_hour_time_sql("stamp")}) AS hour_start
    FROM hourly_bars UNPIVOT (stamp FOR time_field IN (time_hour, mintimehour, maxtimehour)) WHERE isfinite(twap))
SELECT symbol, time_field, count(*) AS pair_count, avg(abs(twap - book_price)) AS mean_abs_gap,
       CASE WHEN {expand_template("max(#) - min(#) >= 1e-9", ["twap", "book_price"], " AND ")} THEN corr(twap, book_price) END
           AS correlation
FROM placed JOIN hours USING (symbol, hour_start) WHERE book_price IS NOT NULL GROUP BY ALL"""

DAILY_LIQUIDITY_RANKING = f"""WITH {SNAPSHOTS_CTE}, {BARS_CTE}
SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY round(mean_spread_perc, 10) NULLS LAST, symbol)::INT
              AS spread_rank
FROM (SELECT trade_date, symbol, count(*) AS snapshots, avg(level1_spread_perc) AS mean_spread_perc,
             avg(tot_bidsize) AS mean_bid_depth, avg(tot_asksize) AS mean_ask_depth,
             avg(normalised_order_book_imbalance) AS mean_imbalance
      FROM snapshots GROUP BY ALL)
LEFT JOIN (SELECT hour_start::DATE AS trade_date, symbol, sum(volume) AS traded_volume FROM current_bars GROUP BY ALL)
USING (trade_date, symbol)"""


def _missing_values_sql(
    table: str, column_types: Mapping[str, str], time_column: str, timestamp_expr: str
) -> str:
    validity_checks = {
        name: f"isfinite({name})" if dtype == "double" else f"{name} IS NOT NULL"
        for name, dtype in column_types.items()
    }
    validity_checks[time_column] = f"{timestamp_expr} IS NOT NULL"
    invalid_count_expr = " + ".join(
        f"(({check}) IS NOT TRUE)::INT" for check in validity_checks.values()
    )
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS total_rows,
                   count(*) - count({name}) AS null_rows, count({name}) FILTER (NOT ({check})) AS bad_rows,
                   count(*) FILTER (({check}) IS NOT TRUE AND {invalid_count_expr} = 1) AS sole_cause_rows
            FROM {table}"""
        for name, check in validity_checks.items()
    )


MISSING_VALUE_REPORT = f"""
{_missing_values_sql("minute_book", minute_book_types(5), "time_minute", parse_minute_time_sql("time_minute"))}
UNION ALL {_missing_values_sql("hourly_bars", HOURLY_BAR_TYPES, "time_hour", parse_hour_time_sql("time_hour"))}"""

BOOK_SANITY_REPORT = f"""WITH {SNAPSHOTS_CTE}
SELECT symbol, trade_date, count(*) AS snapshots,
       count(*) FILTER (l1_askprice > 0 AND level1_spread < 0) AS crossed,
       count(*) FILTER (l1_askprice > 0 AND level1_spread = 0) AS locked,
       count(*) FILTER (bids != list_reverse_sort(bids)) AS bids_unordered,
       count(*) FILTER (asks != list_sort(asks)) AS asks_unordered,
       count(*) FILTER ({expand_template("l#_bidsize = 0", LEVELS, " AND ")}) AS no_bids,
       count(*) FILTER ({expand_template("l#_asksize = 0", LEVELS, " AND ")}) AS no_asks,
       count(*) FILTER (l1_askprice < 10) AS low_asks, count(*) - count(DISTINCT minute_ts) AS extra_in_minute
FROM (SELECT *, [{expand_template("l#_bidprice", LEVELS)}] AS bids, [{expand_template("l#_askprice", LEVELS)}] AS asks FROM snapshots)
GROUP BY ALL"""

FEED_COVERAGE = f"""WITH {SNAPSHOTS_CTE}, {BARS_CTE}
SELECT symbol, hour_start, 'no_bar' AS problem, count(*) AS snapshots, 0::BIGINT AS bars
FROM snapshots ANTI JOIN bars USING (symbol, hour_start) GROUP BY symbol, hour_start
UNION ALL
SELECT symbol, hour_start, 'no_book', 0, count(*)
FROM bars ANTI JOIN snapshots USING (symbol, hour_start) GROUP BY symbol, hour_start"""

FEED_GAPS = f"""WITH {SNAPSHOTS_CTE}
SELECT symbol, missing[1] AS gap_start, missing[-1] AS gap_end, len(missing)::INT AS missing_minutes,
       len([t FOR t IN missing IF minute(t) % 5 = 0])::INT AS lost_interval_starts
FROM (SELECT symbol, range(lag(minute_ts) OVER (PARTITION BY symbol, trade_date ORDER BY minute_ts) + INTERVAL 1 MINUTE,
                           minute_ts, INTERVAL 1 MINUTE) AS missing
      FROM snapshots)
WHERE len(missing) > 0"""
