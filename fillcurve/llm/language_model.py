"""Document scoring with a hidden Markov language model trained on the corpus.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Each state emits a symbol:
either a high-frequency word or a suffix class that groups the remaining words. Within a class, a word's probability is
proportional to its count plus a pseudo-count of 0.5, with another 0.5 reserved for unknown words. This bounds the
broadcast size, while the word count table covers the full vocabulary and stays distributed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillcurve.functions.segments import to_list_array, concat_ranges, segment_sums
from fillcurve.llm.corpus import (
    iter_chunks,
    map_chunks,
    broadcast_with_code,
    select_texts,
)
from fillcurve.llm.hidden_markov import HiddenMarkovModel
from fillcurve.llm.sums import sum_over_chunks
from fillcurve.llm.words import (
    TokenizedTexts,
    to_binary_array,
    lookup_word_indices,
    combine_hashes,
    to_bytes_and_offsets,
)
from fillcurve.operators.lookups import salted_join
from fillcurve.session import materialize

# Words are never empty, so the empty string is a safe end-of-text sentinel.
END_TOKEN = b""
PSEUDO_COUNT = 0.5
NUM_SUFFIX_CLASSES = 1024
MAX_BROADCAST_WORD_BYTES = 32

_SYMBOL_DTYPE = np.dtype("<u2")
_TRAINING_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class LanguageModelSettings:
    """Training settings for the language model.

    The top ``own_symbols`` words get dedicated symbols. Each state's emissions are smoothed with a prior of
    ``prior_tokens`` tokens distributed by corpus frequency.

    Training processes all tokens in segments of ``segment_tokens`` to bound task memory; scoring never splits a text.
    Counts are broadcast for at most ``sent_words`` words and looked up with a join for the rest.
    """

    states: int = 8
    iterations: int = 6
    own_symbols: int = 2**14
    prior_tokens: float = 10_000.0
    segment_tokens: int = 512
    sent_words: int = 2**19
    seed: int = 42


class TokenizedChunk:
    """Dictionary-encoded tokens for a chunk of texts. The end token is the last vocabulary entry."""

    def __init__(self, texts: pa.Array) -> None:
        words = TokenizedTexts(texts, lower=True)
        vocabulary, ids = words.encoded()
        self.vocabulary = pa.concat_arrays(
            [vocabulary, pa.array([END_TOKEN], vocabulary.type)]
        )
        self.ids = np.insert(ids, words.bounds[1:], len(vocabulary))
        self.bounds = words.bounds + np.arange(len(words.bounds))


@dataclass(frozen=True)
class Alphabet:
    """The model's emission symbols: suffix classes first, followed by the words with dedicated symbols."""

    words: pa.Array

    def __len__(self) -> int:
        return NUM_SUFFIX_CLASSES + len(self.words)

    def symbols(self, vocabulary: pa.Array) -> np.ndarray:
        """Map each vocabulary word to its symbol ID."""
        data, offsets = to_bytes_and_offsets(vocabulary)
        padded = np.frombuffer(bytes(2) + data, np.uint8)
        last_byte, prev_byte = (
            padded[offsets[1:] + 2 - n] * (np.diff(offsets) >= n) for n in (1, 2)
        )
        suffix_classes = (
            combine_hashes(prev_byte.astype(np.uint64) << np.uint64(8), last_byte)
            % NUM_SUFFIX_CLASSES
        )
        word_indices = pc.index_in(vocabulary, self.words).fill_null(-1).to_numpy()
        return np.where(
            word_indices < 0, suffix_classes, NUM_SUFFIX_CLASSES + word_indices
        ).astype(_SYMBOL_DTYPE)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model.

    ``counts`` holds each training ``word`` and its ``count``. ``weights`` holds the smoothed count of each symbol.
    """

    chain: HiddenMarkovModel
    alphabet: Alphabet
    weights: np.ndarray
    counts: DataFrame
    frequent: pa.Table
    train_tokens: int
    distinct_tokens: int


def fit_language_model(
    docs: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
) -> LanguageModel:
    """Count tokens and fit the model with Baum-Welch on the full corpus.

    Rows are not deduplicated, and null texts are treated as empty. Empty input gives a near-uniform symbol
    distribution.
    """
    texts = select_texts(docs)
    word_counts = materialize(_count_tokens(texts))
    top_words = _collect_top_words(word_counts, settings.sent_words)
    num_word_symbols = min(
        settings.own_symbols,
        np.iinfo(_SYMBOL_DTYPE).max - NUM_SUFFIX_CLASSES,
        len(top_words),
    )
    alphabet = Alphabet(
        top_words["word"].take(np.arange(num_word_symbols)).combine_chunks()
    )
    n_tokens, n_distinct = _count_symbols(word_counts, alphabet)
    weights = n_tokens + PSEUDO_COUNT * (
        n_distinct + (np.arange(len(alphabet)) < NUM_SUFFIX_CLASSES)
    )
    hmm = _run_baum_welch(texts, alphabet, weights / weights.sum(), settings)
    return LanguageModel(
        hmm,
        alphabet,
        weights,
        word_counts,
        top_words,
        int(n_tokens.sum()),
        int(n_distinct.sum()),
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the log10 probability of the full text under the model. ``base_score`` is the same under a smoothed
    unigram baseline. A null or empty text is scored as just the end token. Duplicate rows are preserved.
    """
    scorer = broadcast_with_code(
        docs.sparkSession,
        _DocumentScorer(model.chain, model.alphabet, model.weights, model.frequent),
    )
    added_schema = "n_tokens long, n_known long, log_counts double, log_rest double, rare array<binary>"
    partial_scores = map_chunks(
        select_texts(docs), lambda texts: scorer.value.score(texts), added_schema
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )

    # Rare words were scored as unknown, so correct the scores of those seen in training.
    rare_words = partial_scores.select("row", F.explode("rare").alias("word"))
    corrections = (
        salted_join(rare_words, model.counts, ["word"], ["row"])
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") / PSEUDO_COUNT + 1)).alias("log_gain"),
        )
    )
    log_counts = F.col("log_counts") + F.coalesce("log_gain", F.lit(0.0))
    log_total = np.log10(
        model.train_tokens + PSEUDO_COUNT * (model.distinct_tokens + 1)
    )
    return (
        partial_scores.drop("rare")
        .join(corrections, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            F.expr("n_known + coalesce(n_rare, 0) AS n_known"),
            (log_counts - F.col("n_tokens") * float(log_total)).alias("base_score"),
            (log_counts + F.col("log_rest")).alias("score"),
        )
        .withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            tokens = TokenizedChunk(chunk["text"])
            yield pa.record_batch(
                {
                    "word": tokens.vocabulary.cast(pa.binary()),
                    "count": np.bincount(tokens.ids),
                }
            )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word binary, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _collect_top_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` short words and their counts, most frequent first, using a histogram for the cutoff."""
    short_words = word_counts.filter(F.length("word") <= MAX_BROADCAST_WORD_BYTES)
    histogram = (
        short_words.groupBy(F.floor(16 * F.log2("count")))
        .agg(F.min("count"), F.count("*"))
        .collect()
    )
    min_count, total_words = None, 0
    for _, bin_min, bin_size in sorted(histogram, reverse=True):
        if (total_words := total_words + bin_size) > limit:
            break
        min_count = bin_min
    table = short_words.filter(F.col("count") >= min_count).toArrow()
    table = table.cast(pa.schema({"word": pa.large_binary(), "count": pa.int64()}))
    return table.sort_by([("count", "descending"), ("word", "ascending")])


def _count_symbols(word_counts: DataFrame, alphabet: Alphabet) -> np.ndarray:
    """Count the training tokens and distinct words for each symbol."""

    def to_symbols(words: pa.Array) -> dict:
        return {"symbol": alphabet.symbols(words.cast(pa.large_binary()))}

    by_symbol = map_chunks(
        word_counts, to_symbols, "symbol int", keep=["count"], column="word"
    ).groupBy("symbol")
    totals = np.zeros((2, len(alphabet)), np.int64)
    for symbol, *sums in by_symbol.agg(F.sum("count"), F.count("*")).collect():
        totals[:, symbol] = sums
    return totals


def _run_baum_welch(
    texts: DataFrame,
    alphabet: Alphabet,
    frequencies: np.ndarray,
    settings: LanguageModelSettings,
) -> HiddenMarkovModel:
    def encode(chunk: pa.Array) -> dict:
        tokens = TokenizedChunk(chunk)
        symbols = alphabet.symbols(tokens.vocabulary)[tokens.ids]
        return {
            "symbols": to_binary_array(symbols, _SYMBOL_DTYPE.itemsize * tokens.bounds)
        }

    encoded = materialize(map_chunks(texts, encode, "symbols binary", keep=[]))
    hmm = HiddenMarkovModel.initial(frequencies, settings.states, settings.seed)
    for _ in range(settings.iterations):
        hmm_bc = broadcast_with_code(texts.sparkSession, hmm)
        expected_counts = _compute_expected_counts(
            encoded, hmm_bc, hmm.size, settings.segment_tokens
        )
        hmm_bc.destroy()
        hmm = hmm.reestimated(expected_counts, frequencies, settings.prior_tokens)
    return hmm


def _compute_expected_counts(
    encoded: DataFrame, hmm_bc: Broadcast, size: int, segment_tokens: int
) -> np.ndarray:
    def count_chunk(chunk: pa.Array) -> np.ndarray:
        data, offsets = to_bytes_and_offsets(chunk)
        lengths = np.diff(offsets) // _SYMBOL_DTYPE.itemsize
        segment_counts = -(-lengths // segment_tokens)
        remaining = np.repeat(lengths, segment_counts) - segment_tokens * concat_ranges(
            0, segment_counts
        )
        return hmm_bc.value.expected_counts(
            np.frombuffer(data, _SYMBOL_DTYPE), np.minimum(remaining, segment_tokens)
        )

    return sum_over_chunks(encoded, count_chunk, size, "symbols", _TRAINING_CHUNK_BYTES)


@dataclass(frozen=True)
class _DocumentScorer:
    chain: HiddenMarkovModel
    alphabet: Alphabet
    weights: np.ndarray
    frequent: pa.Table

    def score(self, texts: pa.Array) -> dict:
        """Return partial scores from the broadcast counts, plus the rare words that still need a lookup.

        The score is ``log_counts`` (the sum of the tokens' log10 smoothed counts) plus ``log_rest``.
        """
        tokens = TokenizedChunk(texts)
        lengths = np.diff(tokens.bounds)
        starts = tokens.bounds[:-1]
        word_indices = lookup_word_indices(
            tokens.vocabulary, self.frequent["word"].combine_chunks()
        )
        counts = np.append(self.frequent["count"].to_numpy(), 0)[word_indices]
        symbols = self.alphabet.symbols(tokens.vocabulary)[tokens.ids]
        is_rare = (word_indices < 0)[tokens.ids]
        n_rare = segment_sums(is_rare, tokens.bounds)
        log_weights = np.add.reduceat(np.log10(self.weights)[symbols], starts)
        return {
            "n_tokens": lengths,
            "n_known": lengths - n_rare,
            "log_counts": np.add.reduceat(
                np.log10(counts + PSEUDO_COUNT)[tokens.ids], starts
            ),
            "log_rest": self.chain.log_likelihoods(symbols, lengths) - log_weights,
            "rare": to_list_array(tokens.vocabulary.take(tokens.ids[is_rare]), n_rare),
        }
