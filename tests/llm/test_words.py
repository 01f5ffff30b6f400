"""Compare word splitting, hashing and tokenization with reference implementations and tokenizer libraries."""

import functools
import itertools

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from fillcurve.errors import ConfigError
from fillcurve.llm import sums
from fillcurve.llm.corpus import iter_chunks
from fillcurve.llm.vocabularies import (
    BYTE_LEVEL_FILE,
    load_vocabulary,
    read_vocabulary_file,
)
from fillcurve.llm.words import WordCache, TokenizedTexts
from tests.llm.support import lower, split_words

FRAGMENTS = [
    *"aAbB1 \n\t\r.'<é\0\x1c\x85\u00a0\u2003日😀",
    "  ",
    "'s",
    "'ll",
    " | .",
    "<|endoftext|>",
    "long" * 9,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)


@functools.cache
def both_tokenizers():
    return load_vocabulary(BYTE_LEVEL_FILE), tokenizers.Tokenizer.from_buffer(
        read_vocabulary_file(BYTE_LEVEL_FILE)
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_splitting_and_hashing_are_consistent_on_sliced_arrays(texts):
    words = TokenizedTexts(pa.array(["skipped", *texts])[1:], lower=True)
    expected = [word.encode() for text in texts for word in split_words(lower(text))]
    vocabulary, ids = words.encoded()
    assert vocabulary.take(ids).to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@given(TEXTS)
@settings(deadline=None, database=None, max_examples=400)
def test_token_ids_match_tokenizers_library(texts):
    tokenizer, reference_tokenizer = both_tokenizers()
    ids, offsets = tokenizer.encode_texts(pa.array(texts))
    actual = [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    "file", ["word_bpe_49k.json", "byte_bpe_50k.tiktoken", "absent.json"]
)
def test_rejects_unsupported_or_missing_tokenizers(file):
    with pytest.raises(ConfigError):
        load_vocabulary(file)


def test_word_cache_returns_correct_values_after_eviction():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return pa.array(map(len, words), pa.int64())

    cache = WordCache(compute_lengths, max_bytes=300)
    for start in range(1, 40, 3):
        words = [b"always", *(b"x" * length for length in range(start, start + 5))]
        assert cache(pa.array(words, pa.large_binary())).to_pylist() == list(
            map(len, words)
        )
    assert cache_misses.count(b"always") == 1


def test_chunk_size_is_bounded_without_splitting_texts():
    texts = [
        "x" * size for size in np.random.default_rng(0).choice([0, 3, 40, 500], 200)
    ]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks(
            pa.table({"text": texts}).to_batches(70), chunk_bytes=100
        )
    ]
    assert sum(chunks, []) == texts
    assert all(chunk and sum(map(len, chunk[:-1])) < 100 for chunk in chunks)


@pytest.mark.parametrize("partials_per_task", [2, 1_000])
def test_sums_vectors_with_one_or_two_stage_aggregation(
    spark, monkeypatch, partials_per_task
):
    monkeypatch.setattr(sums, "PARTIALS_PER_TASK", partials_per_task)
    texts_df = spark.range(0, 40_000, numPartitions=5).selectExpr(
        "string(id DIV 2) AS text"
    )
    counts = sums.sum_over_chunks(
        texts_df,
        lambda chunk: np.bincount(chunk.cast("int64"), minlength=20_001),
        20_001,
    )
    assert counts.tolist() == [2] * 20_000 + [0]
