"""Test that every query expressible in SQL matches its reference SQL on typical and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from fillcurve.plans import (
    exploration,
    exploration_sql,
    features,
    features_sql,
    loading,
    loading_sql,
    pricing,
    pricing_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, run_sql

SQL_BY_QUERY = {
    loading.ingest_minute_book: loading_sql.INGEST_MINUTE_BOOK,
    loading.ingest_hourly_bars: loading_sql.INGEST_HOURLY_BARS,
    loading.enrich_book: loading_sql.ENRICH_BOOK,
    loading.read_book_files: loading_sql.READ_BOOK_FILES,
    loading.read_bar_files: loading_sql.READ_BAR_FILES,
    loading.validate_feed_files: loading_sql.VALIDATE_FEED_FILES,
    loading.load_vendor_files: loading_sql.LOAD_VENDOR_FILES,
    loading.upsert_hourly_bars: loading_sql.UPSERT_HOURLY_BARS,
    loading.upsert_minute_book: loading_sql.UPSERT_MINUTE_BOOK,
    loading.upsert_feature_store: loading_sql.UPSERT_FEATURE_STORE,
    loading.incremental_feature_refresh: features_sql.INTERVAL_FEATURES,
    pricing.resample_book: pricing_sql.RESAMPLE_BOOK,
    pricing.selling_cost_curves: pricing_sql.SELLING_COST_CURVES,
    pricing.cost_curves_from_files: pricing_sql.COST_CURVES_FROM_FILES,
    pricing.cost_curves_by_config: pricing_sql.COST_CURVES_BY_CONFIG,
    pricing.price_sell_orders: pricing_sql.PRICE_SELL_ORDERS,
    pricing.order_fills_at_last_snapshot: pricing_sql.ORDER_FILLS_AT_LAST_SNAPSHOT,
    pricing.liquidate_sell_orders: pricing_sql.LIQUIDATE_SELL_ORDERS,
    pricing.best_hours_to_sell: pricing_sql.BEST_HOURS_TO_SELL,
    pricing.sellable_size: pricing_sql.SELLABLE_SIZE,
    pricing.depth_overstatement: pricing_sql.DEPTH_OVERSTATEMENT,
    features.book_measures: features_sql.BOOK_MEASURES,
    features.rolling_features: features_sql.ROLLING_FEATURES,
    features.rolling_row_windows: features_sql.ROLLING_ROW_WINDOWS,
    features.rolling_session_windows: features_sql.ROLLING_SESSION_WINDOWS,
    features.interval_features: features_sql.INTERVAL_FEATURES,
    features.interval_features_with_open: features_sql.INTERVAL_FEATURES_WITH_OPEN,
    features.lagged_bar_spread: features_sql.LAGGED_BAR_SPREAD,
    features.feature_row_funnel: features_sql.FEATURE_ROW_FUNNEL,
    features.extract_features_labelled: features_sql.EXTRACT_FEATURES_LABELLED,
    features.extract_features_unlabelled: features_sql.EXTRACT_FEATURES_UNLABELLED,
    features.extract_features_from_files: features_sql.EXTRACT_FEATURES_FROM_FILES,
    features.extract_features_by_config: features_sql.EXTRACT_FEATURES_BY_CONFIG,
    features.standardize_per_symbol: features_sql.STANDARDIZE_PER_SYMBOL,
    features.scale_with_training_stats: features_sql.SCALE_WITH_TRAINING_STATS,
    exploration.match_book: exploration_sql.MATCH_BOOK,
    exploration.compare_feeds: exploration_sql.COMPARE_FEEDS,
    exploration.hourly_book_price: exploration_sql.HOURLY_BOOK_PRICE,
    exploration.hourly_depth: exploration_sql.HOURLY_DEPTH,
    exploration.hourly_level_sizes: exploration_sql.HOURLY_LEVEL_SIZES,
    exploration.hourly_level_prices: exploration_sql.HOURLY_LEVEL_PRICES,
    exploration.hourly_level_profile: exploration_sql.HOURLY_LEVEL_PROFILE,
    exploration.hourly_spread_profile: exploration_sql.HOURLY_SPREAD_PROFILE,
    exploration.profile_book_columns: exploration_sql.PROFILE_BOOK_COLUMNS,
    exploration.profile_prices_by_symbol: exploration_sql.PROFILE_PRICES_BY_SYMBOL,
    exploration.screen_low_bars: exploration_sql.SCREEN_LOW_BARS,
    exploration.screen_low_asks: exploration_sql.SCREEN_LOW_ASKS,
    exploration.feature_correlations: exploration_sql.FEATURE_CORRELATIONS,
    exploration.feed_time_alignment: exploration_sql.FEED_TIME_ALIGNMENT,
    exploration.daily_liquidity_ranking: exploration_sql.DAILY_LIQUIDITY_RANKING,
    exploration.missing_value_report: exploration_sql.MISSING_VALUE_REPORT,
    exploration.book_sanity_report: exploration_sql.BOOK_SANITY_REPORT,
    exploration.feed_coverage: exploration_sql.FEED_COVERAGE,
    exploration.feed_gaps: exploration_sql.FEED_GAPS,
    scoring.predict_from_ticks: scoring_sql.PREDICT_FROM_TICKS,
    scoring.evaluate_from_ticks: scoring_sql.EVALUATE_FROM_TICKS,
    scoring.predict_from_features: scoring_sql.PREDICT_FROM_FEATURES,
    scoring.evaluate_from_features: scoring_sql.EVALUATE_FROM_FEATURES,
    scoring.predict_order_costs: scoring_sql.PREDICT_ORDER_COSTS,
    scoring.score_saved_models: scoring_sql.SCORE_SAVED_MODELS,
    scoring.select_best_models: scoring_sql.SELECT_BEST_MODELS,
    scoring.error_by_size_and_hour: scoring_sql.ERROR_BY_SIZE_AND_HOUR,
    scoring.price_impact_audit: scoring_sql.PRICE_IMPACT_AUDIT,
    streams.stream_ingest_book: streams_sql.STREAM_INGEST_BOOK,
    streams.stream_enrich_book: streams_sql.STREAM_ENRICH_BOOK,
    streams.stream_cost_curves: streams_sql.STREAM_COST_CURVES,
    streams.stream_trailing_liquidity: streams_sql.STREAM_TRAILING_LIQUIDITY,
    streams.stream_latest_quote: streams_sql.STREAM_LATEST_QUOTE,
    streams.stream_predict_from_ticks: scoring_sql.PREDICT_FROM_TICKS,
    streams.stream_score_features: streams_sql.STREAM_SCORE_FEATURES,
    streams.stream_model_error: streams_sql.STREAM_MODEL_ERROR,
}


def assert_matches_sql(result, query, data_dir):
    expected = run_sql(SQL_BY_QUERY[query], data_dir)
    assert len(expected) > 0
    assert_same_rows(result, expected)


@pytest.fixture(scope="module")
def running():
    """Yield a dict of query futures keyed by test node ID, and the thread pool that runs them."""
    with ThreadPoolExecutor(4) as pool:
        yield {}, pool
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result_on(spark, request, running):
    """Return a function that fetches the current test case's query result.

    All selected cases of a test are submitted together because a single query leaves most cores idle.
    """
    futures, pool = running

    def get_result(data_dir):
        for item in request.session.items:
            if item.function is request.function and item.nodeid not in futures:
                run_query = inheritable_thread_target(spark)(
                    lambda query: query(spark, data_dir).toArrow()
                )
                futures[item.nodeid] = pool.submit(
                    run_query, item.callspec.params["query"]
                )
        return futures[request.node.nodeid].result()

    return get_result


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql_on_edge_case_data(result_on, awkward_dir, query):
    assert_matches_sql(result_on(awkward_dir), query, awkward_dir)


# Skip streaming queries: the streaming tests already check them on this dataset, including a mid-stream restart.
@pytest.mark.parametrize(
    "query", [query for query in SQL_BY_QUERY if query.__module__ != streams.__name__]
)
def test_matches_sql_on_typical_data(result_on, small_dir, query):
    assert_matches_sql(result_on(small_dir), query, small_dir)


@pytest.mark.parametrize(
    "query", [loading.validate_feed_files, pricing.cost_curves_by_config]
)
def test_handles_null_arrays_with_ansi_mode_disabled(spark, awkward_dir, query):
    non_ansi_spark = spark.newSession()
    non_ansi_spark.conf.set("spark.sql.ansi.enabled", "false")
    assert_matches_sql(query(non_ansi_spark, awkward_dir), query, awkward_dir)
