"""Tests for incremental loads into stored tables, including failure recovery."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from fillcurve.errors import InputError
from fillcurve.jobs.refresh import FeatureStore
from fillcurve.jobs.upserts import upsert_bars
from fillcurve.operators.features import compute_interval_features
from fillcurve.session import create_small_df
from fillcurve.sources.stored_table import StoredTable, open_daily_table
from fillcurve.streaming.batches import catch_up
from fillcurve.streaming.book import open_cost_curves_table, maintain_cost_curves
from tests.support import (
    assert_same_rows,
    at,
    bar,
    make_bars_df,
    make_book_df,
    snapshot,
    stopping_before,
)

MONDAY = at("2024-04-01 09:00")
TUESDAY = at("2024-04-02 09:00")


@pytest.fixture
def table(spark, tmp_path):
    return open_daily_table(spark, str(tmp_path / "odd [name]" / "totals"), "time")


def totals(spark, *rows):
    return create_small_df(spark, rows, "time timestamp_ntz, amount bigint")


def test_accumulate_is_idempotent_per_load_id(spark, table):
    for load_id in ("a-1", "1", "a-1", "*", "1", "x/y"):
        table.accumulate(load_id, totals(spark, (MONDAY, 1)), ["time"])
    assert table.read().collect() == [(MONDAY, 4)]


def test_failed_load_leaves_table_unchanged_and_can_be_retried(spark, table):
    table.accumulate("first", totals(spark, (MONDAY, 1)), ["time"])
    with stopping_before("totals", "second"), pytest.raises(OSError, match="stopped"):
        table.accumulate("second", totals(spark, (MONDAY, 10)), ["time"])
    assert table.read().collect() == [(MONDAY, 1)]
    table.accumulate("second", totals(spark, (MONDAY, 10)), ["time"])
    assert table.read().collect() == [(MONDAY, 11)]


def test_replace_preserves_untouched_partitions_and_drops_empty_ones(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), F.to_date("time"), max_layers=2)
    initial_df = totals(spark, (MONDAY, 1), (TUESDAY, 2))
    table.replace("first", initial_df, scope=initial_df.select("time"))
    monday_folders = [
        folder for folder in table.live_folders() if folder.endswith("2024-04-01")
    ]
    for load_id in ("deleting", "compacting"):
        table.replace(
            load_id, totals(spark), scope=totals(spark, (TUESDAY, 0)).select("time")
        )
        assert table.read().collect() == [(MONDAY, 1)]
    assert table.live_folders() == monday_folders


def test_rejects_read_before_first_load_and_merge_strategy_change(spark, table):
    with pytest.raises(InputError, match="no load has finished"):
        table.read()
    table.accumulate("first", totals(spark, (MONDAY, 1)), ["time"])
    with pytest.raises(InputError, match="merges its loads by"):
        table.upsert("second", totals(spark, (MONDAY, 1)), ["time"])


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 2, 2, 0, 1)])
def test_upsert_keeps_latest_valid_bar_regardless_of_load_order(spark, tmp_path, order):
    revision_time = MONDAY + dt.timedelta(days=2)
    loads = [
        bar(9, "A", MONDAY),
        bar(1, "A", MONDAY, received_at=revision_time),
        bar(2, "A", MONDAY, received_at=revision_time),
        bar(3, "A", MONDAY, received_at=revision_time, vwap=None),
    ]
    for load_id, index in enumerate(order):
        bars_table = upsert_bars(
            str(tmp_path), str(load_id), make_bars_df(spark, [loads[index]])
        )
    assert [row.bar_id for row in bars_table.read().collect()] == [2]


def test_incremental_feature_refresh_matches_full_rebuild(spark, tmp_path):
    def make_timestamps(day):
        return [
            MONDAY + dt.timedelta(days=day, minutes=minute) for minute in (0, 5, 10)
        ]

    def make_snapshots(days):
        return [
            snapshot(t.day * 100 + t.minute, "A", t, size=100.0 * t.day)
            for day in days
            for t in make_timestamps(day)
        ]

    loads = [
        (
            make_snapshots(range(3, 25)),
            [bar(day, "A", make_timestamps(day)[0]) for day in range(25)],
        ),
        # The backfill shifts the end of the warm-up period, and a bar without a proxy deletes that day's intervals.
        (make_snapshots([0]), [bar(99, "A", make_timestamps(12)[0], vwap=0.0)]),
    ]
    store = FeatureStore(spark, str(tmp_path))
    book = []
    bars = []
    last_day_folders = []
    for index, (new_book, new_bars) in enumerate(loads):
        load = (
            f"load-{index}",
            make_book_df(spark, new_book),
            make_bars_df(spark, new_bars),
        )
        with stopping_before(
            "starts" if index == 0 else "features", load[0]
        ), pytest.raises(OSError, match="stopped"):
            store.apply(*load)
        store.apply(*load)
        book, bars = book + new_book, bars + new_bars
        assert_same_rows(
            store.read(),
            compute_interval_features(
                make_book_df(spark, book), make_bars_df(spark, bars)
            ),
        )
        last_day_folders.append(
            [
                folder
                for folder in store.features.live_folders()
                if folder.endswith("2024-04-25")
            ]
        )

    days = {row.time_interval.day for row in store.read().collect()}
    assert days == set(range(7, 26)) - {13}
    assert last_day_folders[0] == last_day_folders[1] != []


def test_partition_is_compacted_when_max_layers_is_exceeded(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), F.to_date("time"), max_layers=3)
    folder_counts = []
    for load_id, rows in enumerate(
        [
            [(MONDAY, 1), (TUESDAY, 2)],
            [],
            [(TUESDAY, 3)],
            [(TUESDAY, 4)],
            [(TUESDAY, 5)],
        ]
    ):
        table.accumulate(str(load_id), totals(spark, *rows), ["time"])
        folder_counts.append(len(table.live_folders()))
    assert sorted(table.read().collect()) == [(MONDAY, 1), (TUESDAY, 14)]
    assert folder_counts == [2, 2, 3, 4, 2]


def test_late_row_rewrites_only_its_symbol_and_interval(spark, tmp_path):
    times = [MONDAY + dt.timedelta(minutes=minute) for minute in (0, 5, 10)]
    initial_load = [
        snapshot(n, symbol, time)
        for n, (symbol, time) in enumerate(itertools.product("AB", times))
    ]
    make_book_df(spark, []).write.parquet(f"{tmp_path}/landing")
    stream_df = spark.readStream.schema(make_book_df(spark, []).schema).parquet(
        f"{tmp_path}/landing"
    )
    curves_table = open_cost_curves_table(spark, str(tmp_path))
    folders = []
    for load in (initial_load, [snapshot(9, "A", times[1], price=50.0)]):
        make_book_df(spark, load).write.mode("append").parquet(f"{tmp_path}/landing")
        catch_up(
            maintain_cost_curves(stream_df, str(tmp_path)), f"{tmp_path}/checkpoint"
        )
        folders.append(set(map(str, tmp_path.glob("*/data/*/part=*"))))

    for folder in folders[1] - folders[0]:
        assert spark.read.parquet(folder).select(
            "symbol", "time_interval"
        ).distinct().collect() == [("A", times[1])]
    assert len(folders[1] - folders[0]) == 2
    prices = (
        curves_table.read()
        .filter("order_size = 5000")
        .orderBy("symbol", "time_interval")
        .collect()
    )
    assert [row.selling_cost_label for row in prices] == [
        99.875,
        74.875,
        99.875,
        99.875,
        99.875,
        99.875,
    ]
