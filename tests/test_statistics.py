import math
import re
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest

from fillcurve.config import Config
from fillcurve.operators.correlation import compute_correlation_matrix
from fillcurve.operators.features import (
    fit_batch_scaler,
    materialize_feature_intervals,
    build_feature_rows,
)
from fillcurve.operators.scaling import centre_constant_columns, fit_scaler, standardize
from fillcurve.operators.statistics import PERCENTILES, describe_values, profile_columns
from fillcurve.plans import exploration, pricing, pricing_sql
from fillcurve.schema import FEATURES
from fillcurve.session import create_small_df
from fillcurve.sources import tables
from tests.support import physical_plan, run_sql


def assert_near_rank(estimate, values, quantile, rank_error):
    sorted_values = np.sort(values)
    count = len(values)
    low = sorted_values[max(math.floor((quantile - rank_error) * count), 1) - 1]
    high = sorted_values[min(math.ceil((quantile + rank_error) * count) + 1, count) - 1]
    assert low - 1e-9 <= estimate <= high + 1e-9


def test_quartiles_are_interpolated(spark):
    rows = [
        (1.0, 7.0, None),
        (2.0, math.nan, None),
        (3.0, math.inf, None),
        (4.0, None, None),
    ]
    profile_df = profile_columns(
        create_small_df(spark, rows, "a double, b double, c double"), ["a", "b", "c"]
    )
    stats = {name: values for name, *values in profile_df.collect()}
    assert stats["a"] == pytest.approx([4, 2.5, 1.290994, 1, 1.75, 2.5, 3.25, 4])
    assert stats["b"] == [1, 7, None, 7, 7, 7, 7, 7]
    assert stats["c"] == [0] + [None] * 7


@pytest.mark.usefixtures("as_if_large")
def test_quartiles_are_exact_across_partitions(spark):
    values = np.random.default_rng(5).normal(size=2_002).round(2).clip(min=0)
    row = profile_columns(
        create_small_df(spark, values[:, None].tolist(), "a double"), ["a"]
    ).first()
    assert [row.p25, row.p50, row.p75] == pytest.approx(
        np.quantile(values, [0.25, 0.5, 0.75])
    )
    assert row.std_value == pytest.approx(values.std(ddof=1))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("block_values", [1, 7])
def test_only_blocks_containing_quartiles_are_ranked(spark, block_values):
    values = np.random.default_rng(6).normal(size=402).round(2)
    df = create_small_df(
        spark, [("a", value) for value in values], "key string, value double"
    )
    profile_df = describe_values(df, ["key"], block_values)
    assert profile_df.first()[5:8] == pytest.approx(
        np.quantile(values, [0.25, 0.5, 0.75])
    )
    operators = re.findall(r"^\(\d+\) (\w+)", physical_plan(profile_df), re.MULTILINE)
    assert operators.index("BroadcastHashJoin") < operators.index("Window")


def test_weighted_interval_scaler_matches_row_level_scaler(spark, awkward_dir):
    config = Config(vol_set1=[-5, 20, 5])
    intervals = materialize_feature_intervals(
        *tables.load_feeds(spark, awkward_dir), config
    )
    row_scaler = fit_scaler(
        build_feature_rows(intervals, config, labels=True), FEATURES
    )
    with mock.patch(
        "fillcurve.operators.features.fan_out",
        side_effect=AssertionError("rows were multiplied"),
    ):
        weighted_scaler = fit_batch_scaler(intervals, config, labels=True)
    for name in FEATURES:
        np.testing.assert_allclose(weighted_scaler[name], row_scaler[name], rtol=1e-11)


def test_approx_profile_is_within_rank_error(spark, medium_dir):
    book_pdf = pq.read_table(f"{medium_dir}/minute_book.parquet").to_pandas()
    profile = exploration.approx_book_profile(spark, medium_dir).collect()
    assert len(profile) == 21
    for row in profile:
        values = book_pdf[row.column_name][np.isfinite(book_pdf[row.column_name])]
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, quantile in PERCENTILES.items():
            assert_near_rank(row[name], values, quantile, 0.001)


def test_cost_quantiles_are_within_rank_error(spark, awkward_dir):
    groups = (
        run_sql(pricing_sql.DISCOUNTS, awkward_dir)
        .to_pandas()
        .groupby(["order_size", "hour_of_day"])
    )
    estimates = pricing.approx_cost_quantiles(spark, awkward_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        group = groups.get_group((row.order_size, row.hour_of_day))
        assert row.scenario_count == len(group)
        for name in row.__fields__[3:]:
            measure, percentile = name.split("_p")
            assert_near_rank(row[name], group[measure], int(percentile) / 100, 0.005)


def test_correlation_uses_pairwise_complete_rows(spark):
    rows = [(0.1, float(n), 1e9 + n * n) for n in range(30)] + [(5.0, None, 1e15)]
    matrix = compute_correlation_matrix(
        create_small_df(spark, rows, "a double, b double, c double"), ["a", "b", "c"]
    )
    by_pair = {
        row.column_a + row.column_b: (row.pair_count, row.correlation)
        for row in matrix.collect()
    }
    assert by_pair["ab"] == by_pair["ba"] == (30, None)
    assert by_pair["aa"] == (31, 1)
    assert by_pair["bc"] == (
        30,
        pytest.approx(np.corrcoef(np.arange(30), np.arange(30) ** 2)[0, 1], abs=1e-9),
    )


def test_scaling_uses_population_stddev(spark):
    train_df = create_small_df(
        spark, [(1.0, 0.1), (2.0, 0.1), (3.0, 0.1)], "a double, b double"
    )
    scaled = np.array(standardize(train_df, ["a", "b"]).collect())
    np.testing.assert_allclose(
        scaled, [(-1.224745, 0), (0, 0), (1.224745, 0)], atol=1e-6
    )

    test_df = create_small_df(spark, [(2.0, 1.1)], "a double, b double")
    scaler = fit_scaler(train_df, ["a", "b"])
    assert standardize(test_df, ["a", "b"], scaler).first() == (0, 0)
    assert standardize(
        test_df, ["a", "b"], centre_constant_columns(scaler)
    ).first() == pytest.approx((0, 1))
