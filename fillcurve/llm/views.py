"""Two feature views of a document for co-training: bag-of-words content, and metadata with page layout."""

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from fillcurve.functions.segments import (
    to_list_array,
    lengths_to_segment_ids,
    segment_sums,
)
from fillcurve.llm.corpus import map_chunks, column_or_null, select_texts
from fillcurve.llm.words import TokenizedTexts, is_any_of

VIEWS = ("content", "metadata")
WORD_BUCKETS = 2**15
METADATA_BUCKETS = 2**10

# Byte classes whose relative frequencies are used as layout features.
_BYTE_CLASSES = (
    b"\n",
    b"0123456789",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b".",
    b",;:",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    range(0x80, 0x100),
)
_SPARSE_VECTOR_TYPE = 0


def build_feature_views(docs: DataFrame) -> DataFrame:
    """Return ``doc_key`` and the ``content`` and ``metadata`` feature vectors for every row.

    ``content`` holds the square root of each hashed word's relative frequency. ``metadata`` encodes the source,
    language and declared length, any of which may be null or missing, plus layout features: text size, word length
    statistics and character class ratios.
    """
    metadata_cols = ["source", "lang", "n_chars"]
    texts = select_texts(
        docs,
        column_or_null(docs, "source"),
        column_or_null(docs, "lang"),
        column_or_null(docs, "n_chars", "long"),
    )
    feature_schema = (
        StructType().add("content", VectorUDT()).add("layout", ArrayType(DoubleType()))
    )
    features = map_chunks(
        texts, _describe, feature_schema, keep=["doc_key", *metadata_cols]
    ).withColumns(
        {
            "n_chars": F.floor(F.log2("n_chars")).cast("string"),
            "layout": array_to_vector(F.col("layout")),
        }
    )
    features = FeatureHasher(
        numFeatures=METADATA_BUCKETS, inputCols=metadata_cols, outputCol="facts"
    ).transform(features)
    with_size_hint = features.withMetadata(
        "layout",
        {
            "ml_attr": {
                "num_attrs": _compute_layout_features(
                    TokenizedTexts(pa.array([""]))
                ).shape[1]
            }
        },
    )
    assembler = VectorAssembler(inputCols=["facts", "layout"], outputCol="metadata")
    return assembler.transform(with_size_hint).select("doc_key", *VIEWS)


def _describe(texts: pa.Array) -> dict:
    words = TokenizedTexts(texts)
    layout = _compute_layout_features(words)
    return {
        "content": _build_content_vectors(words),
        "layout": to_list_array(layout.ravel(), np.full(len(texts), layout.shape[1])),
    }


def _build_content_vectors(words: TokenizedTexts) -> pa.Array:
    buckets = (words.hashes() % WORD_BUCKETS).view(np.int64)
    keys, term_counts = np.unique(
        lengths_to_segment_ids(words.counts) * WORD_BUCKETS + buckets,
        return_counts=True,
    )
    text_ids, buckets = np.divmod(keys, WORD_BUCKETS)
    nonzero_counts = np.bincount(text_ids, minlength=len(words.counts))
    fields = {
        "type": np.full(len(nonzero_counts), _SPARSE_VECTOR_TYPE, np.int8),
        "size": np.full(len(nonzero_counts), WORD_BUCKETS, np.int32),
        "indices": to_list_array(buckets.astype(np.int32), nonzero_counts),
        "values": to_list_array(
            np.sqrt(term_counts / words.counts[text_ids]), nonzero_counts
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _compute_layout_features(words: TokenizedTexts) -> np.ndarray:
    """Return roughly unit-scale layout features and their squares, so a linear model can favor mid-range values."""
    num_bytes = np.maximum(np.diff(words.text_bounds), 1)
    num_words = np.maximum(words.counts, 1)
    word_lengths = words.ends - words.starts
    mean = segment_sums(word_lengths, words.bounds) / num_words
    stddev = np.sqrt(
        np.maximum(segment_sums(word_lengths**2, words.bounds) / num_words - mean**2, 0)
    )
    ratios = [
        segment_sums(is_any_of(words.data, byte_class), words.text_bounds) / num_bytes
        for byte_class in _BYTE_CLASSES
    ]
    size_features = [
        np.log10(num_bytes) - 3,
        4 / np.sqrt(num_words),
        np.log1p(mean) - 2,
        np.log1p(stddev) - 1,
    ]
    features = np.column_stack([*size_features, *(4 * np.sqrt(ratios))])
    return np.hstack([features, features**2])
