"""Serialize rows into compressed blocks that Spark stores and shuffles as single binary values.

Tree models scan the same rows hundreds of times and send every row to each tree. Serializing and sorting rows
individually would cost more time and disk space than training the trees.
"""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from fillcurve.functions.segments import find_run_offsets, lengths_to_segment_ids
from fillcurve.ml.matrices import to_contiguous_array

BLOCK_ROWS = 2**15
GROUP_BLOCK_SCHEMA = "group long, block binary"

Rows = pa.RecordBatch | pa.Table


def serialize_block(rows: Rows) -> bytes:
    """Serialize rows into one compressed Arrow IPC block, dropping unused dictionary entries."""
    for col_idx, field in enumerate(rows.schema):
        if pa.types.is_dictionary(field.type):
            column = to_contiguous_array(rows[col_idx])
            offsets = find_run_offsets(indices := column.indices.to_numpy())
            rows = rows.set_column(
                col_idx,
                field,
                to_run_length_column(
                    column.dictionary.take(indices.take(offsets[:-1])), offsets
                ),
            )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write(rows)
    return sink.getvalue().to_pybytes()


def serialize_blocks_by_key(
    rows: Rows, key_col: str, keys: np.ndarray
) -> pa.RecordBatch:
    """Return ``key_col`` and ``block`` columns. Each block holds up to ``BLOCK_ROWS`` consecutive rows sharing a key."""
    key_runs = itertools.pairwise(find_run_offsets(keys).tolist())
    starts = [
        start
        for run_start, run_end in key_runs
        for start in range(run_start, run_end, BLOCK_ROWS)
    ]
    blocks = [
        serialize_block(rows[start:end])
        for start, end in itertools.pairwise([*starts, len(keys)])
    ]
    return pa.record_batch(
        {key_col: keys[starts], "block": pa.array(blocks, pa.binary())}
    )


def deserialize_blocks(blocks: Iterable[pa.Scalar]) -> pa.Table:
    """Deserialize one or more blocks into a single table."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    tables = [
        pa.ipc.open_stream(block.as_buffer(), options=options).read_all()
        for block in blocks
    ]
    return pa.concat_tables(tables).combine_chunks()


def iter_block_tables(batches: Iterable[Rows]) -> Iterator[pa.Table]:
    """Yield one deserialized table per value in the ``block`` column."""
    return (
        deserialize_blocks([block]) for batch in batches for block in batch["block"]
    )


def coalesce_tables(batches: Iterable[Rows], min_rows: int) -> Iterator[pa.Table]:
    """Concatenate consecutive batches into tables of at least ``min_rows`` rows. The last table may be smaller."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(pa.table(batch))
        if (row_count := row_count + len(batch)) >= min_rows:
            yield pa.concat_tables(buffer).combine_chunks()
            buffer, row_count = [], 0
    if row_count:
        yield pa.concat_tables(buffer).combine_chunks()


def to_fixed_size_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a fixed-size list column with one list per row."""
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])


def to_run_length_column(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a dictionary-encoded column that stores one value for each run of rows between consecutive offsets."""
    return pa.DictionaryArray.from_arrays(
        lengths_to_segment_ids(np.diff(offsets)).astype(np.int32), values, safe=False
    )
