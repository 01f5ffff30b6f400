"""Tests for the FM-index and benchmark contamination search, compared with brute-force scans."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fillcurve.llm import queries
from fillcurve.llm.decontamination import decontaminate, find_contamination
from fillcurve.llm.fm_index import FMIndex, build_suffix_array
from fillcurve.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    lower,
    random_words,
    read_table_rows,
)

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SYMBOL_SEQUENCES = st.lists(
    st.sampled_from([1, 2, 2, 2, 70_000]), min_size=1, max_size=150
)


def make_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id long, text string")


def reference_scan(text, items):
    """Return the word count, the matched word positions and the IDs of the matching benchmark items."""
    words = WORD_PATTERN.findall(lower(text))
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = WORD_PATTERN.findall(lower(item))
        width = min(len(item), 13)
        ngrams = {
            tuple(item[start : start + width])
            for start in range(len(item) - width + 1)
            if width
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                item_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, item_ids - {None}))


@given(SYMBOL_SEQUENCES)
@settings(deadline=None, database=None)
def test_suffixes_are_sorted(text):
    text = [*text, *text, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@given(
    SYMBOL_SEQUENCES,
    st.lists(st.integers(0, 149), min_size=1, max_size=6),
    st.integers(1, 20),
)
@settings(deadline=None, database=None)
def test_fm_index_locates_all_occurrences(text, positions, sample_rate):
    phrase = [text[position % len(text)] for position in positions]
    index = FMIndex(np.array(text), sample_rate)
    (row,), (count,) = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(row, row + count))) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 700, "block_bytes": 300}])
def test_hits_items_and_spans_match_reference_scan(spark, sizes):
    rng = random.Random(3)
    passages = [random_words(rng, length, vocabulary=9) for length in (30, 13, 12, 20)]
    items = [
        (item_id, " ".join(words))
        for item_id, words in zip((10, 9, 100, None), passages)
    ]
    items += [
        (2, items[0][1]),
        items[1],
        (4, "École"),
        (5, "w1, w2!"),
        (6, "..."),
        (7, None),
        (8, "w3 absent"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "w1",
        "w2",
        " ".join(random_words(rng, 40_000, vocabulary=40) + passages[0]),
    ]
    for _ in range(60):
        parts = [rng.choice(passages)[rng.choice([0, 0, 1, 9]) :] for _ in range(2)]
        parts = [part + random_words(rng, rng.choice([0, 400])) for part in parts]
        texts.append(
            "é😀 "
            + "".join(
                word.upper() + rng.choice([" ", ", ", "-\n"]) for word in sum(parts, [])
            )
        )

    rows = collect_by_id(
        find_contamination(
            make_documents_df(spark, texts), make_benchmark_df(spark, items), **sizes
        )
    )
    for doc_id, text in enumerate(texts):
        row, (n_words, hit_positions, item_ids), word_matches = (
            rows[doc_id],
            reference_scan(text, items),
            list(WORD_PATTERN.finditer(lower(text))),
        )
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert row["contaminated"] == (0 < n_words <= 20 * len(hit_positions))
        span_starts, span_ends = (
            sorted(set(hit_positions) - {position + step for position in hit_positions})
            for step in (1, -1)
        )
        expected = [
            (first, last + 1, word_matches[first].start(), word_matches[last].end())
            for first, last in zip(span_starts, span_ends)
        ]
        assert [tuple(span.values()) for span in row["spans"]] == expected


def test_drops_contaminated_documents_and_removes_spans_below_threshold(spark):
    filler = "é " * 57
    texts = [
        f"{filler}the test item",
        f"{filler}The test item, more",
        "clean",
        None,
    ] * 2
    docs_df = make_documents_df(spark, texts, [1, None, 1, 2] * 2)
    decontaminated_df = decontaminate(
        docs_df, make_benchmark_df(spark, [(1, "the test item")])
    )
    assert decontaminated_df.dtypes == docs_df.dtypes
    expected = [
        (None, f"{filler}, more", len(filler) + 6),
        (1, "clean", 5),
        (2, None, 0),
    ] * 2
    assert sorted((row[:3] for row in decontaminated_df.collect()), key=str) == sorted(
        expected, key=str
    )
    assert decontaminate(docs_df, make_benchmark_df(spark, [])).count() == len(texts)


def test_benchmark_overlap_query_matches_reference_scan(spark, small_dir):
    items = [
        (row["item_id"], row["text"]) for row in read_table_rows(small_dir, "benchmark")
    ]
    rows = collect_by_id(queries.benchmark_overlap(spark, small_dir))
    assert any(row["contaminated"] for row in rows.values())
    for doc in read_table_rows(small_dir, "documents"):
        n_words, hit_positions, item_ids = reference_scan(doc["text"], items)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert list(rows[doc["doc_id"]].values())[1:5] == [
            n_words,
            len(hit_positions),
            len(item_ids),
            digest,
        ]
