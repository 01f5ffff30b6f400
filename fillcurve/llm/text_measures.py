"""Document-level text metrics: repetition and compression under public tokenizers."""

import functools
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from fillcurve.functions.segments import (
    lengths_to_offsets,
    concat_ranges,
    lengths_to_segment_ids,
    segment_sums,
)
from fillcurve.llm.vocabularies import ByteLevelTokenizer, SentencePieces
from fillcurve.llm.words import (
    WHITE_SPACE,
    WordCache,
    TokenizedTexts,
    is_any_of,
    combine_hashes,
    hash_windows,
)

REPEAT_WINDOW_WORDS = 8
MINHASH_WINDOW_WORDS = 4
ENTROPY_WINDOW_TOKENS = 64
SYMBOLS = b"#*$%&|<>"
OTHER_SCRIPT, NO_SCRIPT = "Other", "Common"
# Unicode scripts. The last two cover words in an unlisted script and words with no script-specific letter.
SCRIPTS = (
    *(
        "Latin",
        "Cyrillic",
        "Greek",
        "Arabic",
        "Hebrew",
        "Devanagari",
        "Bengali",
        "Tamil",
        "Thai",
    ),
    *("Han", "Hiragana", "Katakana", "Hangul", OTHER_SCRIPT, NO_SCRIPT),
)

TEXT_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string, fertility"
    " array<struct<vocabulary: string, n_tokens: long, chars_per_token: double, fallback_share: double,"
    " token_entropy: double>>, family long"
)

_NON_WORD_CHAR_BYTES = bytes([*WHITE_SPACE, *range(0x80, 0xC0)])


class TextProfiler:
    """Computes the metrics in ``TEXT_METRICS_SCHEMA``, tokenizing each distinct word once and skipping whitespace."""

    def __init__(
        self, vocabularies: Mapping[str, SentencePieces | ByteLevelTokenizer]
    ) -> None:
        self._vocabularies = vocabularies
        self._is_fallback = {
            name: np.array(tokenizer.fallbacks())
            for name, tokenizer in vocabularies.items()
        }

    @functools.cached_property
    def _describe_cached(self) -> WordCache:
        return WordCache(self._describe)

    def _describe(self, words: Sequence[bytes]) -> pa.Array:
        script_pattern = "|".join(
            rf"(\p{{Script={script}}})" for script in SCRIPTS[:-2]
        )
        find_first_letter = regex.compile(
            script_pattern + r"|([^\P{L}\p{Script=Common}])|(\Z)"
        ).search
        script_ids = pa.array(
            [find_first_letter(word.decode()).lastindex - 1 for word in words],
            pa.int8(),
        )
        hashes = pa.array(map(xxhash.xxh3_64_intdigest, words), pa.uint64())
        tokens = [
            tokenizer.encode_words(words) for tokenizer in self._vocabularies.values()
        ]
        return pa.StructArray.from_arrays(
            [script_ids, hashes, *tokens], ["script", "hash", *self._vocabularies]
        )

    def measure(self, texts: pa.Array) -> dict:
        """Return the metrics for each text, keyed by column name."""
        words = TokenizedTexts(texts)
        vocabulary, word_ids = words.encoded()
        word_features = self._describe_cached(vocabulary)
        word_chars = segment_sums(
            ~is_any_of(words.data, _NON_WORD_CHAR_BYTES), words.text_bounds
        )
        fertility = [
            _compute_fertility(
                name,
                word_features.field(name).take(word_ids),
                words.bounds,
                word_chars,
                is_fallback,
            )
            for name, is_fallback in self._is_fallback.items()
        ]
        return {
            "n_words": words.counts,
            "word_chars": word_chars,
            "n_symbols": segment_sums(
                is_any_of(words.data, SYMBOLS), words.text_bounds
            ),
            "n_dup_lines": _count_duplicate_lines(texts),
            "n_repeat_words": _count_repeated_words(words, word_ids),
            "script": _detect_dominant_scripts(
                words, word_features.field("script").to_numpy()[word_ids]
            ),
            "fertility": [list(by_vocabulary) for by_vocabulary in zip(*fertility)],
            "family": _compute_minhashes(
                words, word_features.field("hash").to_numpy()[word_ids]
            ),
        }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line in the same text."""
    lines = pc.split_pattern(texts, "\n")
    flat_lines = lines.flatten()
    has_word = (
        pc.binary_length(pc.ascii_trim(flat_lines, WHITE_SPACE.decode())).to_numpy() > 0
    )
    keys = (
        pc.list_parent_indices(lines).to_numpy() << 32
        | flat_lines.dictionary_encode().indices.to_numpy()
    )
    keys = np.sort(keys[has_word])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: TokenizedTexts, word_ids: np.ndarray) -> np.ndarray:
    """Count the words covered by an n-gram that occurs more than once in the same text."""
    text_word_keys = (lengths_to_segment_ids(words.counts) << 32 | word_ids).view(
        np.uint64
    )
    starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - REPEAT_WINDOW_WORDS + 1, 0)
    )
    ngram_hashes = hash_windows(
        combine_hashes(text_word_keys, np.uint64(1)), REPEAT_WINDOW_WORDS
    )[starts]
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    duplicate_starts = starts[
        pc.is_in(ngram_hashes, duplicate_hashes).to_numpy(zero_copy_only=False)
    ]
    is_covered = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_covered[duplicate_starts + offset] = True
    return segment_sums(is_covered, words.bounds)


def _compute_minhashes(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    """Return the minimum word n-gram hash of each text, which most of its near-duplicates share."""
    counts = np.maximum(words.counts - MINHASH_WINDOW_WORDS + 1, 0)
    ngram_hashes = hash_windows(hashes, MINHASH_WINDOW_WORDS)[
        concat_ranges(words.bounds[:-1], counts)
    ]
    minhashes = np.zeros(len(counts), np.uint64)
    minhashes[counts > 0] = np.minimum.reduceat(
        ngram_hashes, lengths_to_offsets(counts)[:-1][counts > 0]
    )
    return minhashes.view(np.int64)


def _detect_dominant_scripts(
    words: TokenizedTexts, script_ids: np.ndarray
) -> np.ndarray:
    """Return the script whose words account for the most bytes in each text."""
    keys = lengths_to_segment_ids(words.counts) * len(SCRIPTS) + script_ids
    sizes = np.bincount(
        keys, words.ends - words.starts, len(words.counts) * len(SCRIPTS)
    ).reshape(-1, len(SCRIPTS))
    return np.array(SCRIPTS)[np.where(words.counts > 0, sizes.argmax(axis=1), -1)]


def _compute_fertility(
    name: str,
    word_tokens: pa.Array,
    offsets: np.ndarray,
    word_chars: np.ndarray,
    is_fallback: np.ndarray,
) -> list[tuple]:
    tokens = word_tokens.flatten().to_numpy()
    counts = segment_sums(word_tokens.value_lengths().to_numpy(), offsets)
    fallbacks = segment_sums(is_fallback[tokens], lengths_to_offsets(counts))
    rows = zip(
        counts.tolist(),
        word_chars.tolist(),
        fallbacks.tolist(),
        _compute_token_entropy(tokens, counts).tolist(),
    )
    return [
        (
            (name, count, chars / count, fallback / count, entropy)
            if count
            else (name, 0, None, None, None)
        )
        for count, chars, fallback, entropy in rows
    ]


def _compute_token_entropy(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return each text's token entropy, normalized so that a text with no repeated tokens scores 1.

    Entropy is computed within fixed-size windows covering the whole text, so it does not depend on text length.
    """
    window_counts = -(-counts // ENTROPY_WINDOW_TOKENS)
    text_ids = lengths_to_segment_ids(window_counts)
    lengths = np.minimum(counts, ENTROPY_WINDOW_TOKENS)[text_ids]
    starts = lengths_to_offsets(counts)[text_ids] + np.minimum(
        concat_ranges(0, window_counts) * lengths, counts[text_ids] - lengths
    )

    positions = np.arange(ENTROPY_WINDOW_TOKENS, dtype=np.int8)
    windows = sliding_window_view(np.pad(tokens, (0, len(positions))), len(positions))[
        starts
    ]
    windows = np.sort(np.where(positions < lengths[:, None], windows, ~positions))
    run_starts = np.maximum.accumulate(
        positions[1:] * (windows[:, 1:] != windows[:, :-1]), axis=1
    )
    # Contribution of a token's n-th occurrence to the sum of count * log2(count).
    increments = np.diff(
        [count * np.log2(count) for count in range(1, len(positions) + 1)], prepend=0
    )
    entropy_deficit = np.bincount(
        text_ids, increments[positions[1:] - run_starts].sum(axis=1), len(counts)
    )
    return 1 - entropy_deficit / np.maximum(
        np.bincount(text_ids, lengths * np.log2(lengths), len(counts)), 1
    )
