import datetime as dt
import math

import numpy as np
import pytest

from fillcurve.config import Config
from fillcurve.operators import rolling
from fillcurve.operators.features import extract_features, compute_interval_features
from fillcurve.operators.rolling import (
    compute_row_windows,
    compute_time_windows,
    aggregate_slot_totals,
)
from fillcurve.schema import FEATURES, TrailingFeature
from fillcurve.session import create_small_df
from tests.support import at, bar, make_bars_df, make_book_df, snapshot

SERIES_SCHEMA = "snapshot_id bigint, symbol string, minute_ts timestamp_ntz, x double"
START = at("2024-01-01 08:00")


def approx(value):
    return pytest.approx(value, rel=1e-12, abs=1e-12)


def test_windows_exclude_current_minute_and_row_windows_span_days(spark):
    times = ["01 16:28", "01 16:29", "02 08:00", "02 08:01", "02 08:15", "02 08:16"]
    series_df = create_small_df(
        spark,
        [(n, "A", at(f"2024-01-{time}"), 2.0**n) for n, time in enumerate(times)],
        SERIES_SCHEMA,
    )
    features = [
        TrailingFeature("x", "sum", 15, "15t"),
        TrailingFeature("x", "sum", 1_440, "24h"),
    ]
    time_windows = (
        compute_time_windows(aggregate_slot_totals(series_df, ["x"], 1), features)
        .orderBy("slot")
        .collect()
    )
    row_windows = (
        compute_row_windows(series_df, [TrailingFeature("x", "sum", 2, "2r")])
        .orderBy("minute_ts")
        .collect()
    )
    assert [row.x_15t for row in time_windows] == [None, 1, None, 4, 12, 24]
    assert [row.x_24h for row in time_windows] == [None, 1, 3, 7, 15, 31]
    assert [row.x_2r for row in row_windows] == [None, None, 3, 6, 12, 24]


@pytest.fixture(scope="module")
def ragged_series():
    """Return rows for two symbols with duplicate timestamps, gaps, nulls and one extreme outlier."""
    rng = np.random.default_rng(3)
    minutes = np.cumsum(rng.choice([0, 1, 1, 2, 40], 500)).tolist()
    values = [None if rng.random() < 0.05 else rng.normal() for _ in minutes]
    values[100] = 9.2e18
    return [
        (n, "AB"[n % 7 == 0], START + dt.timedelta(minutes=m), x)
        for n, (m, x) in enumerate(zip(minutes, values))
    ]


@pytest.mark.parametrize("chunk_minutes", [50, 100_000])
def test_time_windows_match_naive_means_for_any_chunk_size(
    spark, ragged_series, chunk_minutes
):
    slots_df = aggregate_slot_totals(
        create_small_df(spark, ragged_series, SERIES_SCHEMA), ["x"], 1
    )
    windows = compute_time_windows(
        slots_df, [TrailingFeature("x", "mean", 120, "2h")], chunk_minutes=chunk_minutes
    ).collect()
    assert len(windows) == len({row[1:3] for row in ragged_series})
    for row in windows:
        end = dt.datetime.min + dt.timedelta(minutes=row.slot)
        window_values = [
            x
            for _, s, t, x in ragged_series
            if s == row.symbol and end - dt.timedelta(hours=2) <= t < end and x
        ]
        assert row.x_2h == (
            approx(math.fsum(window_values) / len(window_values))
            if window_values
            else None
        )


@pytest.mark.parametrize("chunk_rows", [4, 100_000])
def test_row_windows_match_naive_sums_for_any_chunk_size(
    spark, ragged_series, chunk_rows
):
    series_df = create_small_df(spark, ragged_series[::-1], SERIES_SCHEMA)
    windows = compute_row_windows(
        series_df, [TrailingFeature("x", "sum", 6, "6r")], chunk_rows=chunk_rows
    ).collect()
    assert len(windows) == len(ragged_series)
    for row in windows:
        window_values = [
            x for n, s, _, x in ragged_series if s == row.symbol and n < row.snapshot_id
        ][-6:]
        assert row.x_6r == (
            approx(math.fsum(window_values))
            if len(window_values) == 6 and None not in window_values
            else None
        )


@pytest.mark.parametrize("wild", [(3.4e38, 1e30), (1.7e308, 1.7e308)])
@pytest.mark.parametrize("length", [15, 70])
def test_outliers_only_affect_windows_that_contain_them(spark, wild, length):
    def compute_window_sums(values):
        rows = [
            (n, "A", START + dt.timedelta(minutes=n), x) for n, x in enumerate(values)
        ]
        series_df = create_small_df(spark, rows, SERIES_SCHEMA)
        features = [TrailingFeature("x", "sum", length, "past")]
        time_windows_df = compute_time_windows(
            aggregate_slot_totals(series_df, ["x"], 1), features
        ).orderBy("slot")
        row_windows_df = compute_row_windows(series_df, features).orderBy("minute_ts")
        return [
            (time_window.x_past, row_window.x_past)
            for time_window, row_window in zip(
                time_windows_df.collect(), row_windows_df.collect()
            )
        ]

    normal_values = np.random.default_rng(1).uniform(1, 2, 200).tolist()
    baseline_sums = compute_window_sums(normal_values)
    outlier_sums = compute_window_sums(
        [*normal_values[:80], *wild, *normal_values[82:]]
    )
    assert (
        outlier_sums[:81] + outlier_sums[82 + length :]
        == baseline_sums[:81] + baseline_sums[82 + length :]
    )
    assert all(min(sums) >= 1e30 for sums in outlier_sums[81 : 82 + length])


@pytest.fixture(scope="module")
def steady_feeds(spark):
    """Return eight days of feeds from 08:00 to 10:59, with constant minute quotes and a bar spread that widens hourly."""
    minutes = [
        START + dt.timedelta(days=day, minutes=minute)
        for day in range(8)
        for minute in range(180)
    ]
    hours = [time for time in minutes if time.minute == 0]
    return (
        make_book_df(spark, [snapshot(n, "A", time) for n, time in enumerate(minutes)]),
        make_bars_df(
            spark,
            [
                bar(n, "A", time, avg_bid_ask_spread=float(time.hour))
                for n, time in enumerate(hours)
            ],
        ),
    )


@pytest.mark.parametrize(
    ("policy", "first"), [("drop", "2024-01-07 09:00"), ("carry", "2024-01-07 08:00")]
)
def test_features_start_after_six_day_warmup(steady_feeds, policy, first):
    times = [
        row.time_interval
        for row in compute_interval_features(
            *steady_feeds, Config(open_policy=policy)
        ).collect()
    ]
    assert min(times) == at(first)
    assert min(time.time() for time in times) == at(first).time()


def test_feature_extraction_respects_config(steady_feeds):
    config = Config(
        vol_set1=[10, 11, 1],
        vol_set2=[10, 31, 10],
        time_window=["1", "H"],
        bar_lag_hours=1,
    )
    features_pdf = (
        extract_features(*steady_feeds, config)
        .toPandas()
        .sort_values(["time_interval", "order_size"])
    )
    assert (
        list(features_pdf.time_interval.dt.strftime("%d %H:%M"))
        == ["07 10:00"] * 3 + ["08 10:00"] * 3
    )
    assert list(features_pdf.vol) == pytest.approx(
        [-math.sqrt(1.5), 0, math.sqrt(1.5)] * 2
    )
    assert (features_pdf[list(FEATURES[1:])] == 0).all(axis=None)
    assert set(features_pdf.selling_cost_label) == {99.875}


@pytest.mark.parametrize("count", [1_000, 4_000])
def test_window_partition_size_stays_bounded_as_input_grows(spark, monkeypatch, count):
    monkeypatch.setattr(rolling, "MAX_TASK_ROWS", 250)
    rows = [
        (n, f"S{n // 10}", START + dt.timedelta(minutes=n % 10), 1.0)
        for n in range(count)
    ]
    series_df = create_small_df(spark, rows, SERIES_SCHEMA)
    features = [TrailingFeature("x", "sum", 5, "5")]
    for windows_df in (
        compute_time_windows(aggregate_slot_totals(series_df, ["x"], 1), features),
        compute_row_windows(series_df, features),
    ):
        partition_ids = (
            windows_df.selectExpr("x_5", "spark_partition_id() AS task").toPandas().task
        )
        assert len(partition_ids) == count
        assert partition_ids.value_counts().max() <= 500


@pytest.mark.parametrize("chunk_minutes", [47, 120, rolling.CHUNK_MINUTES])
def test_hourly_value_counts_once_per_snapshot_for_any_chunk_size(spark, chunk_minutes):
    first_hour = dt.datetime(2024, 3, 11, 9)
    minutes = [*range(0, 300, 7), 14, 14, 60, 119]
    hourly_values = {
        ("A", 0): 2.0,
        ("A", 1): -3.0,
        ("A", 2): None,
        ("A", 4): 5.0,
        ("A", 6): 7.0,
        ("B", 1): 11.0,
    }
    quotes = [(symbol, minute) for symbol in ("A", "B", None) for minute in minutes]
    rows = [
        (n, symbol, first_hour + dt.timedelta(minutes=minute), 1.0)
        for n, (symbol, minute) in enumerate(quotes)
    ]
    hourly_rows = [
        (symbol, first_hour + dt.timedelta(hours=hour), value)
        for (symbol, hour), value in hourly_values.items()
    ]
    unmatched_rows = [
        (None, first_hour, 13.0),
        ("C", first_hour, 17.0),
        ("A", None, 19.0),
    ]
    hourly_df = create_small_df(
        spark,
        hourly_rows + unmatched_rows,
        "symbol string, hour_start timestamp_ntz, y double",
    )
    slots_df = aggregate_slot_totals(create_small_df(spark, rows, SERIES_SCHEMA), [], 1)
    features = [TrailingFeature("y", "sum", 70, "70")]
    windows = compute_time_windows(
        slots_df, features, chunk_minutes=chunk_minutes, hourly=hourly_df
    ).collect()
    assert len(windows) == len(set(quotes))
    first_slot = min(row.slot for row in windows)
    for row in windows:
        window_minutes = [
            minute for minute in minutes if 0 < row.slot - first_slot - minute <= 70
        ]
        non_null_values = [
            value
            for minute in window_minutes
            if (value := hourly_values.get((row.symbol, minute // 60))) is not None
        ]
        assert row.y_70 == (sum(non_null_values) if non_null_values else None)
