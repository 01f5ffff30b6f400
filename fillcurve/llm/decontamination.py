"""Detect and remove benchmark contamination, using a word-level FM-index over each shard of the corpus."""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillcurve.errors import ConfigError
from fillcurve.functions.segments import (
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    lengths_to_segment_ids,
)
from fillcurve.llm.corpus import (
    CHUNK_BYTES,
    map_chunks,
    apply_text_edits,
    broadcast_with_code,
    select_texts,
    sanitize_text,
)
from fillcurve.llm.fm_index import FMIndex
from fillcurve.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from fillcurve.operators.lookups import broadcast_if_small

BLOCK_BYTES = 8 * 2**20

_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_HITS_SCHEMA = f"n_words long, item_ids array<string>, spans {_SPANS_TYPE}"
_DOCUMENT_END, _FIRST_WORD = 1, 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    percent: int = 5,
    shard_bytes: int = CHUNK_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans``, ``contaminated`` and ``doc_key`` per row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. An n-gram is
    ``ngram_size`` consecutive words of a benchmark item, or the whole item if it is shorter. A word is a hit if it is
    inside any occurrence of an n-gram, and a document with hits in at least ``percent`` percent of its words is
    contaminated. ``spans`` are the merged runs of hits, as zero-based, end-exclusive word and code point offsets.
    ``item_ids`` are distinct and sorted as strings.

    Null texts have no words, in both the corpus and the benchmark. An item with a null id produces hits but is not
    listed. Duplicate documents are preserved. A benchmark larger than ``block_bytes`` is searched block by block.
    """
    if ngram_size < 1:
        raise ConfigError("a window needs at least one word")
    texts = select_texts(docs)
    blocks = (
        broadcast_with_code(docs.sparkSession, _BenchmarkNgrams(items, ngram_size))
        for items in _blocks(benchmark, block_bytes)
    )
    hits, *other_hits = [
        map_chunks(
            texts,
            lambda shard, block=block: block.value.hits(shard),
            _HITS_SCHEMA,
            ["doc_key"],
            "text",
            shard_bytes,
        )
        for block in blocks
    ]
    if other_hits:
        hits = _merge_hits(hits, functools.reduce(DataFrame.union, other_hits))
    return hits.selectExpr(
        "doc_key.doc_id",
        "n_words",
        "aggregate(spans, 0L, (sum, span) -> sum + span.end_word - span.first_word) AS n_hit",
        "sort_array(array_distinct(array_compact(item_ids))) AS item_ids",
        "spans",
        f"n_hit > 0 AND 100 * n_hit >= {percent} * n_words AS contaminated",
        "doc_key",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 13, percent: int = 5
) -> DataFrame:
    """Drop contaminated documents and remove any matched spans from the rest. All columns are preserved."""
    hits = find_contamination(docs, benchmark, ngram_size, percent).filter("n_hit > 0")
    edits_expr = "transform(spans, span -> struct(span.start AS start, span.end AS end, '' AS replacement))"
    return apply_text_edits(
        docs,
        hits.selectExpr("doc_key", "contaminated AS dropped", f"{edits_expr} AS edits"),
    )


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the distinct benchmark items into one or more Arrow tables of about ``block_bytes`` each."""
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    total_bytes = (
        items.selectExpr(
            "sum(octet_length(text) + coalesce(octet_length(item_id), 0) + 8)"
        ).first()[0]
        or 1
    )
    n_blocks = -(-total_bytes // block_bytes)
    for block_id in range(n_blocks):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        ).toArrow()


def _merge_hits(hits: DataFrame, other_hits: DataFrame) -> DataFrame:
    aggregated = (
        other_hits.filter("cardinality(spans) > 0")
        .groupBy("doc_key")
        .agg(
            *[
                F.flatten(F.collect_set(name)).alias(f"more_{name}")
                for name in ("item_ids", "spans")
            ]
        )
    )
    return hits.join(broadcast_if_small(aggregated), "doc_key", "left").select(
        "doc_key",
        "n_words",
        F.expr("concat(item_ids, coalesce(more_item_ids, array())) AS item_ids"),
        _merge_spans(F.expr("concat(spans, coalesce(more_spans, array()))")).alias(
            "spans"
        ),
    )


def _merge_spans(spans: Column) -> Column:
    def add_span(merged: Column, span: Column) -> Column:
        last = F.try_element_at(merged, F.lit(-1))
        ends = [
            F.greatest(last[name], span[name]).alias(name)
            for name in ("end_word", "end")
        ]
        combined_span = F.struct(
            last["first_word"].alias("first_word"),
            ends[0],
            last["start"].alias("start"),
            ends[1],
        )
        extended = F.array_append(F.slice(merged, 1, F.size(merged) - 1), combined_span)
        return F.when(span["first_word"] <= last["end_word"], extended).otherwise(
            F.array_append(merged, span)
        )

    return F.aggregate(F.sort_array(spans), F.array().cast(_SPANS_TYPE), add_span)


class _BenchmarkNgrams:
    """The n-grams of a block of benchmark items, stored as slices of the block's word array."""

    def __init__(self, items: pa.Table, ngram_size: int) -> None:
        words = TokenizedTexts(
            items["text"].combine_chunks(), NOT_ALPHANUMERIC, lower=True
        )
        ngram_counts = np.where(
            words.counts > 0, np.maximum(words.counts - ngram_size + 1, 1), 0
        )
        self._item_ids = items["item_id"].combine_chunks()
        self._vocabulary, self._words = words.encoded()
        self._items = lengths_to_segment_ids(ngram_counts).astype(np.int32)
        self._starts = concat_ranges(words.bounds[:-1], ngram_counts).astype(np.int32)
        self._lengths = np.minimum(words.counts, ngram_size).astype(np.int32)[
            self._items
        ]

    def hits(self, shard: pa.Array) -> dict:
        """Index the texts of one shard and search them for every n-gram."""
        words = TokenizedTexts(shard, NOT_ALPHANUMERIC, lower=True)
        vocabulary, word_ids = words.encoded()
        index = FMIndex(
            np.insert(word_ids + _FIRST_WORD, words.bounds[1:], _DOCUMENT_END)
        )

        symbols = (
            pc.index_in(self._vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[self._words]
            + _FIRST_WORD
        )
        oov_cumsum = lengths_to_offsets(symbols < _FIRST_WORD)
        candidates = np.flatnonzero(
            oov_cumsum[self._starts] == oov_cumsum[self._starts + self._lengths]
        )
        rows, counts = index.search(
            symbols, self._starts[candidates], self._lengths[candidates]
        )

        # Deduplicate n-grams shared by several items so that each distinct phrase is located only once.
        matches = np.stack([rows, counts, self._lengths[candidates]])[:, counts > 0]
        (rows, occurrences, lengths), ngram_to_phrase = np.unique(
            matches, axis=1, return_inverse=True
        )
        phrase_ids = lengths_to_segment_ids(occurrences)
        positions = index.locate(concat_ranges(rows, occurrences))
        text_ids = (
            np.searchsorted(
                words.bounds + np.arange(len(words.bounds)), positions, "right"
            )
            - 1
        )

        phrase_texts = (
            pa.table({"phrase": phrase_ids, "text": text_ids})
            .group_by(["phrase", "text"])
            .aggregate([])
        )
        phrase_items = pa.table(
            {
                "phrase": ngram_to_phrase.ravel(),
                "item": self._items[candidates[counts > 0]],
            }
        )
        text_items = (
            phrase_texts.join(phrase_items, "phrase")
            .group_by(["text", "item"])
            .aggregate([])
            .sort_by("text")
        )
        items_per_text = np.bincount(
            text_items["text"].to_numpy(), minlength=len(shard)
        )
        return {
            "n_words": words.counts,
            "item_ids": to_list_array(
                self._item_ids.take(text_items["item"].combine_chunks()), items_per_text
            ),
            "spans": _matches_to_spans(words, text_ids, positions, lengths[phrase_ids]),
        }


def _matches_to_spans(
    words: TokenizedTexts,
    text_ids: np.ndarray,
    positions: np.ndarray,
    lengths: np.ndarray,
) -> pa.Array:
    """Merge overlapping or adjacent matches into spans. ``positions`` include one separator after each text."""
    order = np.argsort(positions)
    text_ids, positions, max_ends = (
        text_ids[order],
        positions[order],
        np.maximum.accumulate((positions + lengths)[order]),
    )
    is_span_start = positions > np.append(-1, max_ends)[:-1]
    text_ids = text_ids[is_span_start]
    first_word = positions[is_span_start] - text_ids
    end_word = max_ends[np.roll(is_span_start, -1)] - text_ids

    continuation_offsets = np.flatnonzero(np.frombuffer(words.data, np.uint8) >> 6 == 2)
    byte_offsets = np.stack(
        [
            words.text_bounds[text_ids],
            words.starts[first_word],
            words.ends[end_word - 1],
        ]
    )
    text_start, start, end = byte_offsets - np.searchsorted(
        continuation_offsets, byte_offsets
    )
    fields = [
        first_word - words.bounds[text_ids],
        end_word - words.bounds[text_ids],
        start - text_start,
        end - text_start,
    ]
    spans = pa.StructArray.from_arrays(
        fields, ["first_word", "end_word", "start", "end"]
    )
    return to_list_array(spans, np.bincount(text_ids, minlength=len(words.counts)))
