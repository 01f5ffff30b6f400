"""Test helpers for building small inputs and comparing results."""

import contextlib
import datetime as dt
import io
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fillcurve.schema import (
    FEATURES,
    FEATURE_TYPES,
    HOURLY_BAR_TYPES,
    IMBALANCE_COLUMN,
    PRICE_LABEL,
    ddl,
    minute_book_types,
)
from fillcurve.session import create_small_df
from fillcurve.sources.stored_table import StoredTable

BOOK_TYPES = minute_book_types(5)


def at(iso_timestamp):
    return dt.datetime.fromisoformat(iso_timestamp)


def snapshot(number, symbol, time, price=100.0, size=10_000.0, **changes):
    """Build a valid five-level order book snapshot, with optional field overrides."""
    row = {
        "snapshot_id": number,
        "symbol": symbol,
        "time_minute": f"{time:%d/%m/%Y %H:%M}",
        IMBALANCE_COLUMN: 0.25,
    }
    for level in range(1, 6):
        row |= {
            f"l{level}_bidprice": price - level / 8,
            f"l{level}_askprice": price + level / 8,
        }
        row |= {
            f"l{level}_bidsize": size * level,
            f"l{level}_asksize": size * (6 - level),
        }
    return row | {"received_at": time + dt.timedelta(seconds=30)} | changes


def bar(number, symbol, hour, **changes):
    """Build a valid hourly bar, with optional field overrides."""
    times = dict.fromkeys(
        ("time_hour", "mintimehour", "maxtimehour"), f"{hour:%Y-%m-%d %H:%M:%S}"
    )
    values = {
        "vwap": 100.0,
        "twap": 100.5,
        "avg_bid_ask_spread": 0.25,
        "low": 99.0,
        "volume": 5_000.0,
    }
    received_at = hour + dt.timedelta(hours=1)
    return {
        "bar_id": number,
        "symbol": symbol,
        **times,
        **values,
        "received_at": received_at,
    } | changes


def make_feature_rows(x, labels, symbol="AAA", first_id=0):
    """Build feature table rows from a feature matrix and its labels, one row per interval."""
    start = at("2024-01-01 09:00")
    return [
        {
            "row_id": first_id + i,
            "symbol": symbol,
            "time_interval": start + dt.timedelta(hours=i),
            "order_size": 5_000,
        }
        | dict(zip(FEATURES, values))
        | {PRICE_LABEL: label, "slippage": 0.0}
        for i, (values, label) in enumerate(
            zip(np.asarray(x, float).tolist(), np.asarray(labels, float).tolist())
        )
    ]


def frame(spark, rows, column_types):
    return create_small_df(
        spark,
        [[row.get(name) for name in column_types] for row in rows],
        ddl(column_types),
    )


def make_book_df(spark, rows):
    return frame(spark, rows, BOOK_TYPES)


def make_bars_df(spark, rows):
    return frame(spark, rows, HOURLY_BAR_TYPES)


def make_features_df(spark, rows):
    return frame(spark, rows, FEATURE_TYPES)


def write_parquet(path, rows, column_types):
    schema = to_arrow_schema(StructType.fromDDL(ddl(column_types)))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def read_labelled_features(data_dir):
    """Read stored feature rows into pandas, keeping only those with finite features and label."""
    features_pdf = pq.read_table(f"{data_dir}/stored_features.parquet").to_pandas()
    return features_pdf[np.isfinite(features_pdf[[*FEATURES, PRICE_LABEL]]).all(axis=1)]


def run_sql(statement, data_dir):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared within `tolerance`."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert len(actual) == len(expected)
    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.schema.names, key=double_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, _ in sort_keys:
        if name in double_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name],
                expected[name],
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def physical_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def r2(labels, predictions):
    return 1 - np.mean((labels - predictions) ** 2) / np.var(labels)


def ridge(x, labels, c_value=1.0):
    """Solve squared-loss linear SVR as an augmented least-squares problem and return the weights, intercept last."""
    design_matrix = np.column_stack([x, np.ones(len(x))])
    penalty = np.eye(design_matrix.shape[1]) / np.sqrt(2 * c_value)
    return np.linalg.lstsq(
        np.vstack([design_matrix, penalty]), np.append(labels, np.zeros(len(penalty)))
    )[0]


@contextlib.contextmanager
def stopping_before(table_name, load_id):
    """Simulate a load into `table_name` failing after its files are written but before they are committed."""
    original_publish = StoredTable._publish

    def publish_or_fail(table, current_load_id, manifest):
        if table.path.endswith(table_name) and current_load_id == load_id:
            raise OSError("stopped")
        original_publish(table, current_load_id, manifest)

    with mock.patch.object(StoredTable, "_publish", publish_or_fail):
        yield
