"""Test report queries against hand-calculated results on small feeds."""

import datetime as dt
import math

import pytest

from fillcurve.plans import exploration, features, pricing
from fillcurve.schema import HOURLY_BAR_TYPES, level_columns
from tests.support import BOOK_TYPES, at, bar, snapshot, write_parquet

DAY = dt.date(2024, 4, 2)


def time(time_of_day, days=0):
    return at(f"{DAY} {time_of_day}") + dt.timedelta(days=days)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on snapshots and bars given as (symbol, timestamp, overrides) tuples."""

    def run_report(query, snapshots, bars=()):
        for table_name, row_specs, make_row, column_types in [
            ("minute_book", snapshots, snapshot, BOOK_TYPES),
            ("hourly_bars", bars, bar, HOURLY_BAR_TYPES),
        ]:
            rows = [
                make_row(row_id, symbol, ts, **overrides)
                for row_id, (symbol, ts, overrides) in enumerate(row_specs)
            ]
            write_parquet(tmp_path / f"{table_name}.parquet", rows, column_types)
        return query(spark, str(tmp_path))

    return run_report


def assert_rows(df, *expected):
    def approx_if_float(value):
        return pytest.approx(value) if isinstance(value, float) else value

    assert sorted(map(tuple, df.collect())) == [
        tuple(map(approx_if_float, row)) for row in expected
    ]


def test_hours_rank_by_unsold_share_then_discount_then_time(report):
    sizes = {"09:00": 100.0, "10:00": 2_500.0, "11:00": 5_000.0, "12:00": 9_000.0}
    ranking_df = report(
        pricing.best_hours_to_sell,
        [("A", time(hour), {"size": size}) for hour, size in sizes.items()],
    )
    assert_rows(
        ranking_df.filter("order_size = 5000").drop("symbol", "order_size"),
        (1, 11, 1, 0.0, 0.0),
        (2, 12, 1, 0.0, 0.0),
        (3, 10, 1, 0.0, 10_000 * 0.0625 / 99.875),
    )


def test_two_snapshots_in_one_interval_double_the_depth(report):
    report_df = report(
        pricing.depth_overstatement,
        [("A", time(minute), {"size": 200.0}) for minute in ("09:00", "09:04")],
    )
    summed_depth_price = (
        100 - (400 * 1 + 800 * 2 + 1_200 * 3 + 1_600 * 4 + 1_000 * 5) / 8 / 5_000
    )
    assert_rows(
        report_df.filter("order_size = 5000"),
        ("A", DAY, 5_000, 1, 0.0, 0.4, summed_depth_price, 100 - 55 / 15 / 8),
    )


def test_feed_gaps_are_intraday_and_treat_incomplete_rows_as_missing(report):
    snapshots = [
        ("A", time(minute), {})
        for minute in ("09:03", "09:04", "09:04", "09:11", "09:13")
    ]
    snapshots += [
        ("A", time("09:12"), {"l5_asksize": None}),
        ("A", time("09:00", 1), {}),
        ("a", time("09:07"), {}),
    ]
    assert_rows(
        report(exploration.feed_gaps, snapshots),
        ("A", time("09:05"), time("09:10"), 6, 2),
        ("A", time("09:12"), time("09:12"), 1, 0),
    )


def test_feed_coverage_reports_hours_present_in_only_one_feed(report):
    snapshots = [("A", time(minute), {}) for minute in ("09:59", "10:00", "10:00")]
    bars = [
        ("A", time("09:03"), {}),
        ("A", time("10:00"), {"low": math.nan}),
        ("A ", time("10:00"), {}),
    ]
    assert_rows(
        report(exploration.feed_coverage, snapshots, bars),
        ("A", time("10:00"), "no_bar", 2, 0),
        ("A ", time("10:00"), "no_book", 0, 1),
    )


def test_time_alignment_compares_prices_for_each_timestamp_column(report):
    snapshots = [
        ("A", time(f"{hour}:30"), {"price": 10.0 * hour}) for hour in (10, 11, 12)
    ]
    bars = [
        (
            "A",
            time(f"{hour}:00"),
            {
                "twap": 10.0 * hour,
                "mintimehour": f"{DAY} {22 - hour}:15",
                "maxtimehour": "?",
            },
        )
        for hour in (10, 11)
    ]
    assert_rows(
        report(exploration.feed_time_alignment, snapshots, bars),
        ("A", "mintimehour", 2, 10.0, -1.0),
        ("A", "time_hour", 2, 0.0, 1.0),
    )


def test_securities_rank_by_spread_then_symbol_with_nulls_last(report):
    overrides = {"a": {}, "B": {}, "C": {"price": 200.0}, "A": {"l1_askprice": 0.0}}
    bars = [
        ("B", time("07:00"), {"volume": 1.0}),
        ("B", time("07:00"), {"volume": 2.0}),
        ("B", time("09:00"), {}),
    ]
    ranking_df = report(
        exploration.daily_liquidity_ranking,
        [(symbol, time("09:00"), fields) for symbol, fields in overrides.items()],
        bars,
    )
    assert_rows(
        ranking_df.select(
            "spread_rank",
            "symbol",
            "mean_spread_perc",
            "mean_bid_depth",
            "traded_volume",
        ),
        (1, "C", 0.25 / 200.125, 150_000.0, None),
        (2, "B", 0.25 / 100.125, 150_000.0, 5_002.0),
        (3, "a", 0.25 / 100.125, 150_000.0, None),
        (4, "A", None, 150_000.0, None),
    )


def test_column_counts_as_sole_cause_only_when_no_other_column_is_missing(report):
    overrides = [
        {},
        {"l1_bidsize": None},
        {"l1_bidsize": math.inf},
        {"l1_bidsize": None, "time_minute": "30/2/2024 9:00"},
    ]
    report_df = report(
        exploration.missing_value_report,
        [("", time("09:00"), fields) for fields in overrides],
    )
    assert report_df.count() == len(BOOK_TYPES) + len(HOURLY_BAR_TYPES)
    assert_rows(
        report_df.filter("null_rows + bad_rows > 0"),
        ("minute_book", "l1_bidsize", 4, 2, 1, 2),
        ("minute_book", "time_minute", 4, 0, 1, 0),
    )


def test_book_sanity_report_counts_each_anomaly_type(report):
    anomalies = [{"l1_askprice": 99.0}] * 2 + [
        {"l1_askprice": 99.875},
        {"l1_askprice": 0.0},
        {"l3_bidprice": 99.8},
    ]
    anomalies += [{"l5_askprice": 100.0}] * 3 + [
        dict.fromkeys(level_columns(5, "bidsize"), 0.0)
    ]
    report_df = report(
        exploration.book_sanity_report,
        [("A", time(f"09:0{n % 4}"), anomaly) for n, anomaly in enumerate(anomalies)],
    )
    assert_rows(report_df, ("A", DAY, 9, 2, 1, 1, 3, 1, 0, 1, 5))


def test_feature_funnel_reports_row_counts_at_each_stage(report):
    last_day_times = ["08:20", "08:50", "08:55", "09:00", "09:07", "10:00"]
    snapshots = [
        ("A", time("08:30"), {}),
        *[("A", time(minute, 6), {}) for minute in last_day_times],
    ]
    snapshots += [
        ("A", time("09:00"), {"time_minute": ""}),
        ("B", time("09:00"), {"l1_bidsize": None}),
    ]
    assert_rows(
        report(
            features.feature_row_funnel, snapshots, [("A", time("08:00", 6), {})] * 2
        ),
        ("A", 8, 7, 3, 7, 6, 4, 2, 1, 20),
        ("B", 1, 0, 0, 0, 0, 0, 0, 0, 0),
    )


def test_lagged_spread_uses_only_the_previous_hour(report):
    snapshots = [
        ("A", time(minute), {})
        for minute in ("09:31", "10:01", "10:02", "10:30", "12:01", "12:05")
    ]
    bars = [
        ("A", time(f"{hour:02}:00"), {"avg_bid_ask_spread": float(hour)})
        for hour in (9, 10, 12)
    ]
    assert_rows(
        report(features.lagged_bar_spread, snapshots, bars),
        ("A", time("10:30"), 0.29 / 3, 0.09, 0.02 / 3),
        ("A", time("12:05"), 0.12, None, None),
    )
