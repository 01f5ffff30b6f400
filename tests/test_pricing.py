import numpy as np
import pytest
from pyspark.sql import functions as F

from fillcurve.operators.cleaning import filter_valid_snapshots
from fillcurve.operators.enrichment import with_book_measures
from fillcurve.operators.orders import fill_orders
from fillcurve.operators.pricing import (
    compute_cost_curves,
    expand_scenarios,
    resample_book,
    sweep_bid_array,
)
from fillcurve.operators.scenarios import validate_configs
from fillcurve.schema import LABELS, SELL_ORDER_TYPES
from fillcurve.sources import tables
from tests.support import assert_same_rows, at, make_book_df, frame, snapshot


def make_bid_book_df(spark, levels, level_order=None):
    row = {}
    for level in level_order or range(len(levels)):
        row |= dict(
            zip((f"l{level + 1}_bidprice", f"l{level + 1}_bidsize"), levels[level])
        )
    return frame(spark, [row], dict.fromkeys(row, "double"))


def labels(book_df, order_sizes):
    return [
        tuple(row)
        for row in compute_cost_curves(book_df, order_sizes)
        .orderBy("order_size")
        .select(*LABELS)
        .collect()
    ]


def test_orders_sweep_bid_levels_in_sequence(spark):
    book_df = make_bid_book_df(spark, [(10.0, 100.0), (9.5, 200.0), (9.0, 300.0)])
    expected = [
        (None, 0),
        (None, 0),
        (10, 0),
        (10, 0),
        (9.7, 0),
        (28 / 3, 0),
        (28 / 3, 0.4),
    ]
    assert labels(book_df, [-5, 0, 50, 100, 250, 600, 1_000]) == [
        pytest.approx(pair) for pair in expected
    ]


def test_empty_book_leaves_order_unfilled(spark):
    assert labels(make_bid_book_df(spark, [(10.0, 0.0), (9.0, 0.0)]), [50]) == [
        (None, 1)
    ]


def test_null_bid_level_is_skipped(spark):
    assert labels(make_bid_book_df(spark, [(None, None), (9.0, 40.0)]), [50]) == [
        (9, 0.2)
    ]


def test_deep_book_is_swept_in_level_order_for_wide_and_array_schemas(spark):
    rng = np.random.default_rng(1)
    levels = [(100.0 - level, float(rng.integers(-200, 900))) for level in range(40)]
    book_df = make_bid_book_df(spark, levels, rng.permutation(40).tolist())
    order_sizes = range(0, 20_000, 450)
    bids = F.arrays_zip(*[F.lit(list(values)) for values in zip(*levels)])
    bids = bids.cast("array<struct<bid_price:double,bid_size:double>>")
    array_curves_df = sweep_bid_array(
        expand_scenarios(book_df.select(bids.alias("bids")), order_sizes), "bids"
    )
    assert_same_rows(
        compute_cost_curves(book_df, order_sizes).select("order_size", *LABELS),
        array_curves_df.select("order_size", *LABELS),
    )


def test_cost_curve_is_monotonic_in_order_size_for_sorted_book(spark):
    book_df = resample_book(
        filter_valid_snapshots(
            make_book_df(spark, [snapshot(1, "A", at("2024-04-02 09:00"))])
        )
    )
    prices, unsold_fractions = np.array(
        labels(book_df, range(5_000, 400_000, 15_000))
    ).T
    assert (np.diff(prices) <= 0).all()
    assert (np.diff(unsold_fractions) >= 0).all()


def test_resampling_sums_sizes_and_averages_prices(spark):
    quotes = [
        ("08:00", 100.0, 10.0),
        ("08:04", 300.0, 11.0),
        ("08:05", 50.0, 12.0),
        ("08:17", 70.0, 13.0),
    ]
    rows = [
        snapshot(n, "A", at(f"2024-04-02 {time}"), l1_bidsize=size, l1_bidprice=price)
        for n, (time, size, price) in enumerate(quotes)
    ]
    resampled_rows = (
        resample_book(filter_valid_snapshots(make_book_df(spark, rows)))
        .orderBy("time_interval")
        .collect()
    )
    assert [
        (f"{row.time_interval:%H:%M}", row.l1_bidsize, row.l1_bidprice)
        for row in resampled_rows
    ] == [
        ("08:00", 400, 10.5),
        ("08:05", 50, 12),
        ("08:15", 70, 13),
    ]


def test_weighted_spread_can_be_negative(spark):
    top_of_book = {
        "l1_askprice": 11.0,
        "l1_asksize": 100.0,
        "l1_bidprice": 10.0,
        "l1_bidsize": 300.0,
    }
    measures_df = with_book_measures(
        make_book_df(spark, [snapshot(1, "A", at("2024-04-02 09:00"), **top_of_book)])
    )
    assert measures_df.first().level1_spread_weighted == -4.75


def test_orders_join_to_latest_same_day_snapshot(spark):
    book_df = make_book_df(
        spark,
        [
            snapshot(1, "A", at("2024-04-02 09:00")),
            snapshot(2, "A", at("2024-04-02 16:00")),
        ],
    )
    times = [
        "2024-04-02 08:59:59",
        "2024-04-02 15:59:59",
        "2024-04-02 16:00:00",
        "2024-04-03 08:00:00",
    ]
    rows = [
        {"order_id": n, "symbol": "A", "placed_at": at(time), "order_size": 5}
        for n, time in enumerate(times)
    ]
    fills_df = fill_orders(
        frame(spark, rows, SELL_ORDER_TYPES), filter_valid_snapshots(book_df)
    )
    assert dict(fills_df.select("order_id", "snapshot_id").collect()) == {1: 1, 2: 2}


def test_invalid_configs_report_validation_errors(spark, awkward_dir):
    errors = dict(
        validate_configs(tables.run_configs(spark, awkward_dir))
        .select("config_id", "problem")
        .collect()
    )
    assert {config_id for config_id, error in errors.items() if error is None} == {
        0,
        1,
        2,
    }
    assert errors[3].startswith("vol_set1")
    assert errors[13] == "time_window does not divide a day"
