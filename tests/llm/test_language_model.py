"""Tests for the HMM recursions (against brute-force path sums) and the language model (on held-out texts)."""

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fillcurve.llm import queries
from fillcurve.llm.hidden_markov import HiddenMarkovModel
from fillcurve.llm.language_model import (
    NUM_SUFFIX_CLASSES,
    LanguageModelSettings,
    fit_language_model,
    score_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    lower,
    read_table_rows,
    split_words,
)

SMALL_MODEL_SETTINGS = LanguageModelSettings(
    states=2, own_symbols=12, prior_tokens=5.0, segment_tokens=50, sent_words=20
)
SEQUENCES = [[2], [0, 3, 3, 1, 0], [1, 2], [3, 0, 2, 2, 1]]


@pytest.fixture(scope="module")
def chain():
    rng = np.random.default_rng(0)
    return HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )


def compute_path_probabilities(hmm, sequence):
    """Return the joint probability of the sequence and each state path."""
    return {
        path: np.prod(
            [
                hmm.start[path[0]],
                *hmm.transition[path[:-1], path[1:]],
                *hmm.emission[sequence, path],
            ]
        )
        for path in itertools.product(range(len(hmm.start)), repeat=len(sequence))
    }


def flatten_sequences(sequences):
    return np.concatenate(sequences), np.array(
        [len(sequence) for sequence in sequences]
    )


def tokenize(text):
    return [*split_words(lower(text)), ""]


def expected_base_columns(text, counts):
    tokens = tokenize(text)
    total = counts.total() + 0.5 * (len(counts) + 1)
    base_score = sum(math.log10((counts[token] + 0.5) / total) for token in tokens)
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        pytest.approx(base_score, rel=1e-9, abs=1e-9),
    )


def test_forward_algorithm_matches_sum_over_all_paths(chain):
    expected = [
        math.log10(sum(compute_path_probabilities(chain, sequence).values()))
        for sequence in SEQUENCES
    ]
    assert chain.log_likelihoods(*flatten_sequences(SEQUENCES)) == pytest.approx(
        expected
    )


def test_expected_counts_match_weighted_sum_over_all_paths(chain):
    starts = np.zeros(3)
    transitions = np.zeros((3, 3))
    emissions = np.zeros((4, 3))
    for sequence in SEQUENCES:
        joint_probs = compute_path_probabilities(chain, sequence)
        for path, weight in zip(
            joint_probs,
            np.array(list(joint_probs.values())) / sum(joint_probs.values()),
        ):
            starts[path[0]] += weight
            np.add.at(transitions, (path[:-1], path[1:]), weight)
            np.add.at(emissions, (sequence, path), weight)
    expected = np.concatenate([starts, transitions, emissions], axis=None)
    assert chain.expected_counts(*flatten_sequences(SEQUENCES)) == pytest.approx(
        expected
    )


def make_two_topic_texts(count, seed):
    rng = random.Random(seed)
    return [
        " ".join(f"{topic}{rng.randrange(6)}" for _ in range(80))
        for topic in rng.choices("ab", k=count)
    ]


@pytest.fixture(scope="module")
def training_texts():
    return [
        *make_two_topic_texts(60, 0),
        *EDGE_CASE_TEXTS,
        " ".join(f"rare{i}" for i in range(50)),
    ]


@pytest.fixture(scope="module")
def model(spark, training_texts):
    return fit_language_model(
        make_documents_df(spark, training_texts), SMALL_MODEL_SETTINGS
    )


def test_hidden_states_learn_topics_missed_by_unigram_baseline(spark, model):
    # Upper bound for this model class: pick one of two topics, one of six words per step, and stop with probability 1/81.
    best_possible = math.log10(1 / 2 * (80 / 81 / 6) ** 80 / 81)
    for row in score_documents(
        make_documents_df(spark, make_two_topic_texts(10, 1)), model
    ).collect():
        assert row.score == pytest.approx(best_possible, rel=0.02)
        assert row.base_score < 1.25 * best_possible


def test_training_is_independent_of_partitioning(spark, model, training_texts):
    single_partition_model = fit_language_model(
        make_documents_df(spark, training_texts[::-1]).coalesce(1), SMALL_MODEL_SETTINGS
    )
    np.testing.assert_allclose(
        single_partition_model.chain.emission, model.chain.emission, rtol=1e-9
    )


def test_scores_are_document_log_probabilities(spark, model, training_texts):
    counts = Counter(token for text in training_texts for token in tokenize(text))

    def to_symbols(tokens):
        return model.alphabet.symbols(
            pa.array([token.encode() for token in tokens], pa.large_binary())
        ).tolist()

    weights = Counter(dict.fromkeys(range(NUM_SUFFIX_CLASSES), 0.5))
    for token, symbol in zip(counts, to_symbols(counts)):
        weights[symbol] += counts[token] + 0.5

    texts = [*EDGE_CASE_TEXTS, "A1 rare7 unseen rare7 b2", "a1 b2 rare3 " * 30_000]
    rows = score_documents(
        make_documents_df(spark, texts * 2, [*range(len(texts))] * 2), model
    ).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        tokens = tokenize(texts[row.doc_id])
        assert (row.n_tokens, row.n_known, row.base_score) == expected_base_columns(
            texts[row.doc_id], counts
        )
        assert -math.inf < row.score < 0
        if len(tokens) < 10:
            within_class_prob = math.prod(
                (counts[token] + 0.5) / weights[symbol_id]
                for token, symbol_id in zip(tokens, to_symbols(tokens))
            )
            assert row.score == pytest.approx(
                math.log10(
                    within_class_prob
                    * sum(
                        compute_path_probabilities(
                            model.chain, to_symbols(tokens)
                        ).values()
                    )
                )
            )


def test_model_fitted_on_empty_input_can_score(spark):
    untrained_model = fit_language_model(
        make_documents_df(spark, []), SMALL_MODEL_SETTINGS
    )
    row = score_documents(
        make_documents_df(spark, ["a b"], [None]), untrained_model
    ).first()
    assert (row.n_tokens, row.n_known, row.base_score) == expected_base_columns(
        "a b", Counter()
    )
    assert row.perplexity == pytest.approx(NUM_SUFFIX_CLASSES)
    assert score_documents(make_documents_df(spark, []), untrained_model).count() == 0


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(medium_dir, "documents")
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokenize(texts[doc_id])
    )
    rows = collect_by_id(queries.language_model_scores(spark, medium_dir))
    for doc_id, row in rows.items():
        assert (row["held_out"], row["train_tokens"]) == (
            doc_id in held_out,
            counts.total(),
        )
        assert (
            row["n_tokens"],
            row["n_known"],
            row["base_score"],
        ) == expected_base_columns(texts[doc_id], counts)
    assert sum(
        rows[doc_id]["score"] > rows[doc_id]["base_score"] for doc_id in held_out
    ) > 0.95 * len(held_out)
