"""Tests for stream recovery from a failure after a micro-batch is written but before Spark commits it."""

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fillcurve.plans import scoring_sql, streams, streams_sql
from fillcurve.schema import FEATURES, PRICE_LABEL
from fillcurve.sources import tables
from fillcurve.sources.models import load_model
from fillcurve.sources.replay import split_into_batches, replay_as_stream
from fillcurve.streaming.batches import catch_up
from fillcurve.streaming.models import score_features
from tests.support import assert_same_rows, read_labelled_features, ridge, run_sql


@pytest.fixture
def batches(monkeypatch):
    """Replay rows out of order, fail once after the second batch and restart. Return the processed batch IDs."""
    batch_ids = []
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_failure(writer, handler):
        def handle_then_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            batch_ids.append(batch_id)
            if batch_ids == [0, 1]:
                raise OSError("stopped")

        return original_foreach_batch(writer, handle_then_fail)

    def catch_up_with_restart(writer, checkpoint):
        with pytest.raises(StreamingQueryException, match="stopped"):
            catch_up(writer, checkpoint)
        catch_up(writer, checkpoint)

    def replay_out_of_order(df, arrival, landing):
        return replay_as_stream(df, F.hash(df.columns[0]), landing)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_failure)
    monkeypatch.setattr(streams, "catch_up", catch_up_with_restart)
    monkeypatch.setattr(streams, "replay_as_stream", replay_out_of_order)
    return batch_ids


SQL_BY_QUERY = {
    streams.stream_ingest_book: streams_sql.STREAM_INGEST_BOOK,
    streams.stream_enrich_book: streams_sql.STREAM_ENRICH_BOOK,
    streams.stream_cost_curves: streams_sql.STREAM_COST_CURVES,
    streams.stream_trailing_liquidity: streams_sql.STREAM_TRAILING_LIQUIDITY,
    streams.stream_latest_quote: streams_sql.STREAM_LATEST_QUOTE,
    streams.stream_predict_from_ticks: scoring_sql.PREDICT_FROM_TICKS,
    streams.stream_model_error: streams_sql.STREAM_MODEL_ERROR,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_restart_does_not_lose_or_duplicate_rows(spark, small_dir, batches, query):
    assert_same_rows(query(spark, small_dir), run_sql(SQL_BY_QUERY[query], small_dir))
    assert batches == [0, 1, 1, 2]


def test_linear_refit_uses_each_row_exactly_once(spark, awkward_dir, batches):
    train_pdf = read_labelled_features(awkward_dir)
    report_pdf = streams.stream_linear_refit(spark, awkward_dir).toPandas()
    coefficients = report_pdf.set_index("factor").loc[[*FEATURES, "intercept"]]
    np.testing.assert_allclose(
        coefficients.weight,
        ridge(train_pdf[list(FEATURES)], train_pdf[PRICE_LABEL]),
        atol=1e-8,
    )
    assert set(coefficients.train_rows) == {len(train_pdf)}
    assert batches == [0, 1, 1, 2]


def test_scoring_resumes_from_checkpoint(spark, small_dir, tmp_path):
    features_df = tables.stored_features(spark, small_dir)
    model = load_model(spark, tables.models_path(small_dir), "mean_mae")
    for batch_df in split_into_batches(features_df, F.col("row_id")):
        batch_df.write.mode("append").parquet(f"{tmp_path}/landing")
        stream_df = spark.readStream.schema(features_df.schema).parquet(
            f"{tmp_path}/landing"
        )
        catch_up(
            score_features(stream_df, model, f"{tmp_path}/scored"),
            f"{tmp_path}/checkpoint",
        )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/scored"),
        run_sql(streams_sql.STREAM_SCORE_FEATURES, small_dir),
    )
