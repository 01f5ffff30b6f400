"""Sum fixed-length vectors of statistics over all rows of a DataFrame."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fillcurve.llm.corpus import CHUNK_BYTES, iter_chunks

SLICE_LENGTH = 2**14
PARTIALS_PER_TASK = 1_024

_SLICE_SCHEMA = "start long, cells binary"


def sum_over_chunks(
    df: DataFrame,
    count: Callable[[pa.Array], np.ndarray],
    length: int,
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
    dtype: type = np.float64,
) -> np.ndarray:
    """Apply ``count`` to each chunk of a column and sum the resulting vectors.

    Each task computes a partial sum for its partition. Spark then merges the partial sums slice by slice, using
    two-stage aggregation above ``PARTIALS_PER_TASK`` partitions. Only the total is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length, dtype)
        for chunk in iter_chunks(batches, column, chunk_bytes):
            total += count(chunk[column])
        if total.any():
            starts = range(0, length, SLICE_LENGTH)
            buffers = [
                total[start : start + SLICE_LENGTH].tobytes() for start in starts
            ]
            yield pa.record_batch({"start": list(starts), "cells": buffers})

    def sum_slice(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(value.as_buffer(), dtype)
            for batch in batches
            for value in batch["cells"]
        )
        yield pa.record_batch({"start": [key[0].as_py()], "cells": [total.tobytes()]})

    partial_sums = df.select(column).mapInArrow(sum_partition, _SLICE_SCHEMA)
    if df.rdd.getNumPartitions() > PARTIALS_PER_TASK:
        bucketed_sums = partial_sums.selectExpr(
            "*", f"spark_partition_id() DIV {PARTIALS_PER_TASK} AS team"
        )
        partial_sums = bucketed_sums.groupBy("start", "team").applyInArrow(
            sum_slice, _SLICE_SCHEMA
        )
    total = np.zeros(length, dtype)
    for start, buffer in (
        partial_sums.groupBy("start").applyInArrow(sum_slice, _SLICE_SCHEMA).collect()
    ):
        total[start : start + SLICE_LENGTH] = np.frombuffer(buffer, dtype)
    return total
