"""Spark session setup and helpers for storing intermediate results in a shared directory."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fillcurve.errors import ConfigError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression slows the planning of wide feature tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

log = logging.getLogger(__name__)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("fillcurve").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temporary directory."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ConfigError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can read and write"
        )
    shared_dir = tempfile.mkdtemp(prefix="fillcurve-")
    spark.sparkContext.setCheckpointDir(shared_dir)
    return shared_dir


def make_work_dir_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    work_dir = f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    log.info("writing to %s", work_dir)
    return work_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_dir(df.sparkSession)
    if urlparse(shared_dir).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions.

    Intended for scanned or materialized DataFrames, ahead of expensive transformations.
    """
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse across actions and unpersist it on exit."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_in_parallel(
    spark: SparkSession, func: Callable, items: Iterable, threads: int = 5
) -> list:
    """Apply ``func`` to each item in a thread pool, so that a series of short jobs does not leave the cluster idle."""
    with ThreadPoolExecutor(threads) as pool:
        # Each thread needs its own copy of the caller's local properties, because Spark mutates them.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows of settings or statistics, using Arrow to avoid launching Python tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
