"""Tests for vendor feeds that report order book imbalance in the hourly bars instead of the snapshots."""

import datetime as dt

import pandas as pd
import pytest

from fillcurve.config import Config
from fillcurve.errors import SchemaError
from fillcurve.operators.features import (
    compute_interval_features,
    compute_rolling_features,
)
from fillcurve.schema import IMBALANCE_COLUMN
from fillcurve.sources.feeds import read_feeds
from tests.support import (
    assert_same_rows,
    at,
    bar,
    make_bars_df,
    make_book_df,
    snapshot,
)

MARKET_OPEN = at("2024-04-01 08:00")


def read_without_minute_imbalance(spark, data_dir, book, bars):
    pd.DataFrame(book).drop(columns=IMBALANCE_COLUMN).to_csv(
        data_dir / "book.csv", index=False
    )
    pd.DataFrame(bars).to_csv(data_dir / "bars.csv", index=False)
    return read_feeds(
        spark,
        str(data_dir),
        Config(input_file_minute="book.csv", input_file_hour="bars.csv"),
    )


@pytest.mark.parametrize("open_policy", ["drop", "carry"])
def test_hourly_and_per_snapshot_imbalance_produce_same_features(
    spark, tmp_path, open_policy
):
    def make_imbalance(time):
        return {IMBALANCE_COLUMN: (time.day - time.hour) / 16}

    hours = [
        MARKET_OPEN + dt.timedelta(days=day, hours=hour)
        for day in range(8)
        for hour in range(3)
    ]
    times = [
        hour + dt.timedelta(minutes=minute)
        for hour in hours
        for minute in (0, 1, 5, 30, 35, 55)
    ]
    book = [
        snapshot(snapshot_id, "A", time, **make_imbalance(time))
        for snapshot_id, time in enumerate(times)
    ]
    bars = [
        bar(bar_id, "A", hour, **make_imbalance(hour))
        for bar_id, hour in enumerate(hours)
    ]

    config = Config(open_policy=open_policy)
    expected = compute_interval_features(
        make_book_df(spark, book), make_bars_df(spark, bars), config
    ).toArrow()
    assert len(expected) > 0
    assert_same_rows(
        compute_interval_features(
            *read_without_minute_imbalance(spark, tmp_path, book, bars), config
        ),
        expected,
    )


def test_snapshot_without_matching_bar_contributes_to_other_features(spark, tmp_path):
    book = [
        snapshot(minute, "A", MARKET_OPEN + dt.timedelta(minutes=minute), size=10.0)
        for minute in (58, 61, 62)
    ]
    feeds = read_without_minute_imbalance(
        spark, tmp_path, book, [bar(1, "A", MARKET_OPEN, **{IMBALANCE_COLUMN: -0.5})]
    )
    latest_row = max(
        compute_rolling_features(*feeds).collect(), key=lambda row: row.minute_ts
    )
    assert (latest_row.l1_bidsize_15t, latest_row[f"{IMBALANCE_COLUMN}_15t"]) == (
        20,
        -0.5,
    )


def test_raises_when_both_feeds_lack_imbalance(spark, tmp_path):
    with pytest.raises(SchemaError, match=IMBALANCE_COLUMN):
        read_without_minute_imbalance(
            spark, tmp_path, [snapshot(1, "A", MARKET_OPEN)], [bar(1, "A", MARKET_OPEN)]
        )
