"""Helpers for reading and writing CSV and Parquet with explicit schemas."""

import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from fillcurve.operators.lookups import broadcast_if_small
from fillcurve.schema import ddl, quoted, require_columns
from fillcurve.session import materialize
from fillcurve.sources.outputs import create_overwrite_writer

# Gzip files are not splittable, so cap the number of rows that a single task has to read.
GZIP_FILE_ROWS = 100_000

# Spark reads a field as null if it is empty or equals the null marker. A marker that never occurs in the data
# preserves quoted empty strings.
_NULL_SENTINEL = f"null-{uuid.uuid4().hex}"


def infer_format(path: str) -> str:
    """Return 'parquet' if the file or directory name ends in '.parquet', otherwise 'csv'."""
    return "parquet" if path.rstrip("/").endswith(".parquet") else "csv"


def conform_to_schema(
    df: DataFrame, types: Mapping[str, str], source: str, optional: Collection[str] = ()
) -> DataFrame:
    """Select and cast the columns declared in ``types``, in order. Only ``optional`` columns may be missing."""
    actual_types = {name.lower(): data_type for name, data_type in df.dtypes}
    require_columns(
        list(actual_types), [name for name in types if name not in optional], source
    )
    target_types = {
        name: target for name, target in types.items() if name in actual_types
    }
    exprs = [
        name if actual_types[name] == target else f"CAST({name} AS {target})"
        for name, target in target_types.items()
    ]
    return df.selectExpr(*exprs).toDF(*target_types)


def _csv_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    return spark.read.options(header=True, escape='"', multiLine=multiline)


def read_csv_header(
    spark: SparkSession, path: str, multiline: bool = False
) -> list[str]:
    """Return the lowercase column names from the header of one CSV file at ``path``, with '' for unnamed columns."""
    names = _csv_reader(spark, multiline).csv(path).columns
    return [
        "" if name == f"_c{position}" else name.lower()
        for position, name in enumerate(names)
    ]


def read_csv(
    spark: SparkSession,
    path: str,
    header: list[str],
    types: Mapping[str, str],
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files that share ``header``. A file with a different header fails the job instead of being misread.

    Undeclared columns are read as strings, and values that cannot be parsed become null. ``multiline`` allows line
    breaks inside quoted fields, at the cost of reading each file in a single task.
    """
    # An unnamed column, quoted or not, passes header validation only with Spark's default empty null marker.
    null_marker = "" if "" in header else _NULL_SENTINEL
    reader = _csv_reader(spark, multiline).options(
        enforceSchema=False, nullValue=null_marker
    )
    return reader.schema(ddl({name: types.get(name, "string") for name in header})).csv(
        path
    )


def add_row_id(df: DataFrame, id_column: str) -> DataFrame:
    """Add a sequential row ID ordered by file path and position in the file, regardless of input splits.

    ``df`` must come directly from a file scan.
    """
    rows_df = materialize(
        df.selectExpr(
            "*",
            "(_metadata.file_path, _metadata.file_block_start) AS _split",
            "monotonically_increasing_id() AS _row",
        )
    )
    cumulative_window = Window.orderBy("_split").rowsBetween(
        Window.unboundedPreceding, 0
    )
    offsets_df = (
        rows_df.groupBy("_split")
        .agg(F.count("*").alias("rows"), F.max("_row").alias("last_row"))
        .select(
            "_split",
            (F.sum("rows").over(cumulative_window) - F.col("last_row")).alias("_shift"),
        )
    )
    joined_df = rows_df.join(broadcast_if_small(offsets_df), "_split")
    return joined_df.selectExpr(
        *map(quoted, df.columns), f"_row + _shift AS {id_column}"
    )


def write_table(
    df: DataFrame, path: str, file_format: str = "parquet", gzip_csv: bool = False
) -> None:
    """Overwrite ``path`` with ``df`` as a directory of Parquet files or lossless CSV files with headers."""
    if file_format == "parquet":
        create_overwrite_writer(df, path).save(format="parquet")
        return
    # Cast timestamps to strings, because Spark's CSV timestamp format truncates to milliseconds.
    exprs = [
        (
            f"string({quoted(name)}) AS {quoted(name)}"
            if data_type == "timestamp_ntz"
            else quoted(name)
        )
        for name, data_type in df.dtypes
    ]
    compression_options = (
        {"compression": "gzip", "maxRecordsPerFile": GZIP_FILE_ROWS} if gzip_csv else {}
    )
    create_overwrite_writer(df.selectExpr(*exprs), path).options(
        **compression_options
    ).save(
        format="csv",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
