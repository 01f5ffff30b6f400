"""Test that skew-handling operators return the same results as their standard Spark equivalents."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fillcurve.operators.lookups import (
    join_lookup,
    merge_rare_copies,
    salted_join,
    split_large_groups,
)
from fillcurve.operators.ordering import with_row_number, with_running_totals
from tests.support import assert_same_rows, physical_plan


@pytest.fixture
def facts(spark):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 = 1 THEN null ELSE id % 17 END AS key"
    )
    return spark.range(3_000).selectExpr("id", key_expr, "id * 7 % 11 AS amount")


@pytest.fixture
def lookup(spark):
    return spark.range(15).selectExpr("id % 12 AS key", "string(id) AS name")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_standard_join(facts, lookup, how):
    salted_df = salted_join(facts, lookup, ["key"], ["id"], how, rows_per_task=120)
    assert_same_rows(salted_df, facts.join(lookup, "key", how))


@pytest.mark.usefixtures("as_if_large")
def test_lookup_is_broadcast_only_within_size_threshold(facts, lookup):
    broadcast_join_df, sort_merge_join_df = (
        join_lookup(facts, lookup, ["key"], ["id"], broadcast_bytes=threshold)
        for threshold in (10_000, 100)
    )
    assert "SortMergeJoin" not in physical_plan(broadcast_join_df)
    assert "SortMergeJoin" in physical_plan(sort_merge_join_df)
    assert_same_rows(sort_merge_join_df, broadcast_join_df)


@pytest.mark.parametrize("filter_words", [1, 4, 2**20])
def test_duplicates_are_merged_for_any_filter_size(spark, filter_words):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 500 = 1 THEN null ELSE id % 2800 END AS key"
    df = spark.range(3_000).selectExpr(key_expr, "concat('text ', key) AS `odd.name`")
    expected_df = (
        df.groupBy("key", "`odd.name`").count().select("key", "count", "`odd.name`")
    )
    deduplicated_df = merge_rare_copies(df, "key", "count", filter_words)
    assert deduplicated_df.columns == expected_df.columns
    assert sorted(deduplicated_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )
    assert merge_rare_copies(df.limit(0), "key", "count", filter_words).isEmpty()


def test_only_skewed_keys_are_split(facts):
    group_sizes = (
        split_large_groups(facts, ["key"], ["id"], 200)
        .groupBy("key", "piece")
        .count()
        .collect()
    )
    assert {row.key for row in group_sizes if row.piece > 0} == {0}
    assert max(row["count"] for row in group_sizes) < 250


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_and_running_totals_continue_across_partitions(facts):
    df = facts.filter("key IS NOT NULL")
    window_spec = Window.partitionBy("key").orderBy(F.desc("amount"), "id")
    order_by = [F.desc("amount"), "id"]
    expected_df = df.withColumn(
        "place", F.row_number().over(window_spec).cast("bigint")
    )
    assert_same_rows(with_row_number(df, ["key"], order_by, "place"), expected_df)

    expected_df = df.select(
        "id",
        (F.sum("amount").over(window_spec) - F.col("amount")).alias("amount_before"),
        F.sum("amount").over(Window.partitionBy("key")).alias("amount_total"),
    )
    assert_same_rows(
        with_running_totals(df, ["key"], order_by, ["amount"]).select(
            expected_df.columns
        ),
        expected_df,
    )
