"""Tests for ingesting vendor CSV files with partial metadata columns, few values, and revisions in later files."""

import os

import pandas as pd
import pytest

from fillcurve.config import Config
from fillcurve.jobs import ingest
from fillcurve.operators.cleaning import get_latest_valid_bars
from fillcurve.plans import features
from fillcurve.schema import FEATURES
from fillcurve.sources import tables
from fillcurve.sources.feeds import read_feeds
from fillcurve.sources.results import read_features
from tests.support import assert_same_rows

VENDOR_CONFIG = Config(
    input_file_minute="minute", input_file_hour="hour", models=["LR"]
)
MINUTE_HEADER = "Symbol,Time_Minute,L1_BidPrice,L1_BidSize,L1_AskPrice,L1_AskSize,Normalised_Order_Book_Imbalance"


@pytest.mark.parametrize(
    ("modified", "vwap"),
    [((1_000, 2_000), 21), ((1_000, 1_000), 21), ((2_000, 1_000), 10)],
)
def test_bar_deduplication_keeps_last_line_of_latest_file(
    spark, tmp_path, modified, vwap
):
    (tmp_path / "minute").write_text(f"{MINUTE_HEADER}\n")
    (tmp_path / "hour").mkdir()
    for filename, prices, mtime in zip(
        ("01.csv", "02.csv"), ([10], [20, 22, 21]), modified
    ):
        lines = "".join(f"2024-04-02 09:00,{price},0.1\n" for price in prices)
        (tmp_path / "hour" / filename).write_text(
            f"Time_Hour,VWAP,Avg_Bid_Ask_Spread\n{lines}"
        )
        os.utime(tmp_path / "hour" / filename, (mtime, mtime))
    assert [
        row.vwap
        for row in get_latest_valid_bars(
            read_feeds(spark, str(tmp_path), VENDOR_CONFIG)[1]
        ).collect()
    ] == [vwap]


def test_generated_row_ids_are_independent_of_input_partitioning(spark, tmp_path):
    for filename, row_ids in {"a.csv": range(1, 40), "b.csv": range(40, 200)}.items():
        lines = "".join(
            f"2024-04-02 09:00:00{f',{row_id}' * len(FEATURES)}\n" for row_id in row_ids
        )
        (tmp_path / filename).write_text(f",{','.join(FEATURES)}\n{lines}")
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    for session in (spark, small_partition_session):
        features_df = read_features(session, str(tmp_path)).select("row_id", "vol")
        assert sorted(features_df.collect()) == [
            (row_id, row_id) for row_id in range(1, 200)
        ]


def test_load_histories_reports_row_counts(spark, awkward_dir):
    result = ingest.load_histories(tables.vendor_files(spark, awkward_dir))
    assert result.snapshots == result.joined == result.rows.count() > result.bars > 0


def test_feature_extraction_from_deep_book_files_respects_config_and_writes_output(
    spark, awkward_dir, tmp_path
):
    config = Config(
        vol_set1=[1, 2, 1], vol_set2=[10**7, 10**7 + 1, 1], time_window=["30", "T"]
    )
    features_df = features.extract_features_from_files(
        spark, awkward_dir, config, str(tmp_path)
    )
    assert_same_rows(
        read_features(spark, str(tmp_path)).drop("row_id"), features_df, tolerance=0
    )
    features_pdf = features_df.toPandas()
    assert set(features_pdf.time_interval.dt.minute) == {0, 30}
    assert list(features_pdf.vol) == pytest.approx(
        list(2 * (features_pdf.order_size > 1) - 1)
    )
