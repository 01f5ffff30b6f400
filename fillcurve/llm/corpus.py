"""Shared helpers for corpus operators: document keys, text edits and chunked Arrow processing.

Operators select only the columns they need, so extra input columns cannot cause name collisions. Null text is treated
as empty. Documents are keyed by ID and text hash, so IDs may be null or duplicated.
"""

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fillcurve.operators.lookups import broadcast_if_small

CHUNK_BYTES = 4 * 2**20
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def document_key() -> Column:
    """Return a document's join key. It is a struct because joins treat null struct fields as equal."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(sanitize_text()).alias("text_hash"),
    )


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, sanitized ``text``, ``doc_key`` and any extra columns.

    Also sets ``BATCH_BYTES_CONF_KEY`` to twice ``CHUNK_BYTES`` unless the session already configures it, because the
    JVM and the Python worker each hold several copies of every Arrow batch they exchange.
    """
    if docs.sparkSession.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        docs.sparkSession.conf.set(BATCH_BYTES_CONF_KEY, 2 * CHUNK_BYTES)
    return docs.select(
        F.col("doc_id").cast("long"),
        sanitize_text().alias("text"),
        document_key().alias("doc_key"),
        *extra_columns,
    )


def column_or_null(docs: DataFrame, name: str, data_type: str = "string") -> Column:
    """Return the column cast to ``data_type``, or a typed null if ``docs`` has no such column."""
    return (
        (F.col(name) if name in docs.columns else F.lit(None))
        .cast(data_type)
        .alias(name)
    )


def drop_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_key`` is not in ``keys_df``, preserving all columns."""
    return _join_on_doc_key(docs, keys_df, "left_anti")


def keep_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_key`` is in ``keys_df``, preserving all columns."""
    return _join_on_doc_key(docs, keys_df, "left_semi")


def _join_on_doc_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    join_keys = broadcast_if_small(keys_df.select(F.col("doc_key").alias("listed_key")))
    return docs.join(join_keys, document_key() == join_keys["listed_key"], how)


def apply_text_edits(docs: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` to ``docs`` by ``doc_key``, preserving all columns.

    Each change either marks the document as ``dropped`` or lists sorted, non-overlapping ``edits``. An edit replaces
    the code points from ``start`` to ``end`` with ``replacement``. ``n_chars`` is recomputed for edited documents.
    """
    changes = broadcast_if_small(
        changes.select("doc_key", "dropped", "edits").distinct()
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), document_key().alias("doc_key")
    )
    keyed_docs = keyed_docs.join(changes, "doc_key", "left").where(
        "dropped IS NOT TRUE"
    )
    # Send only texts that have edits to the Python worker.
    edited_text = _apply_edits(
        F.when(F.col("edits").isNotNull(), sanitize_text("row.text")), "edits"
    )
    row = F.col("row").withField("text", F.coalesce("edited", "row.text"))
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        row = row.withField(
            "n_chars", F.coalesce(F.length("edited").cast(n_chars_type), "row.n_chars")
        )
    return (
        keyed_docs.withColumn("edited", edited_text)
        .select(row.alias("row"))
        .select("row.*")
    )


def _apply_edits(texts: Column, edits: Column | str) -> Column:
    def replace_spans(text: str, spans: list[dict]) -> str:
        unedited_starts = [0, *(span["end"] for span in spans)]
        parts = [
            text[start : span["start"]] + span["replacement"]
            for start, span in zip(unedited_starts, spans)
        ]
        return "".join(parts) + text[unedited_starts[-1] :]

    def edit_batch(text_batch: pa.Array, edits_batch: pa.Array) -> pa.Array:
        pairs = zip(text_batch.to_pylist(), edits_batch.to_pylist())
        return pa.array(
            [
                None if text is None else replace_spans(text, spans)
                for text, spans in pairs
            ],
            text_batch.type,
        )

    return F.arrow_udf(edit_batch, "string")(texts, edits)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    result_schema: str | StructType,
    keep: Sequence[str] = ("doc_id",),
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to ``column`` in chunks, returning the ``keep`` columns followed by the computed columns.

    ``func`` receives about ``chunk_bytes`` of data per call, which bounds task memory. Values are never split across
    chunks. It must return a mapping from each column name in ``result_schema`` to its values.
    """
    result_schema = (
        StructType.fromDDL(result_schema)
        if isinstance(result_schema, str)
        else result_schema
    )
    result_fields = list(to_arrow_schema(result_schema))
    output_columns = [*keep, *result_schema.names]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, column, chunk_bytes):
            result = func(chunk[column])
            arrays = [
                _to_arrow_array(result[field.name], field.type)
                for field in result_fields
            ]
            yield pa.RecordBatch.from_arrays(
                [*(chunk[name] for name in keep), *arrays], output_columns
            )

    output_schema = StructType([*(df.schema[name] for name in keep), *result_schema])
    return df.select(*dict.fromkeys([*keep, column])).mapInArrow(
        process_batches, output_schema
    )


def _to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def iter_chunks(
    batches: Iterator[pa.RecordBatch],
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split record batches into non-empty slices, each with about ``chunk_bytes`` of data in ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // chunk_bytes, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()
    # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.system_memory_pool().release_unused()


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a bounded-size object and its code using cloudpickle. Each worker deserializes it only once."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: Any) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
