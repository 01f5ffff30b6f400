"""Tests for physical plan structure and the storage location of intermediate results."""

from unittest import mock

import pytest

from fillcurve.errors import ConfigError
from fillcurve.operators.cleaning import filter_labelled_rows
from fillcurve.plans import exploration, features, loading, pricing
from fillcurve.schema import FEATURES
from fillcurve.session import CHECKPOINT_DIR_KEY, get_shared_dir
from fillcurve.sources import tables
from tests.support import physical_plan


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (features.book_measures, 0),
        (pricing.selling_cost_curves, 1),
        (pricing.sellable_size, 1),
        (pricing.cost_curves_from_files, 1),
        (loading.read_book_files, 1),
        (exploration.compare_feeds, 2),
        (features.rolling_features, 5),
    ],
)
def test_queries_run_in_jvm_within_shuffle_limit(spark, small_dir, query, shuffles):
    plan = physical_plan(query(spark, small_dir))
    assert plan.count("Arguments: hashpartitioning") <= shuffles
    for forbidden in (
        "Python",
        "InArrow",
        "CartesianProduct",
        "NestedLoop",
        "SinglePartition",
    ):
        assert forbidden not in plan


def test_low_ask_screen_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = physical_plan(exploration.screen_low_asks(spark, small_dir))
    assert "LessThan(l1_askprice,10.0)" in plan
    assert "l2_" not in plan


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        return mock.Mock(
            conf=conf,
            sparkContext=mock.Mock(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        get_shared_dir(make_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(ConfigError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(make_cluster_session({}))


def test_aliasing_filtered_columns_keeps_constraint_propagation_bounded(
    spark, small_dir
):
    labelled_df = filter_labelled_rows(tables.stored_features(spark, small_dir))
    aliased_df = labelled_df.select(
        "*", *[labelled_df[name].alias(f"copy_of_{name}") for name in FEATURES[:12]]
    )
    assert aliased_df._jdf.queryExecution().analyzed().constraints().size() < 200
