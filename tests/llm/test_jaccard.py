"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fillcurve.functions.segments import lengths_to_offsets
from fillcurve.llm import queries
from fillcurve.llm.components import connected_components
from fillcurve.llm.jaccard import (
    JoinTuning,
    choose_min_matches,
    drop_near_duplicates,
    find_jaccard_components,
    find_cross_block_tokens,
)
from fillcurve.llm.prefix_index import (
    PrefixIndex,
    JaccardThreshold,
    find_spanning_edges,
)
from fillcurve.llm.shingles import TokenSets
from fillcurve.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    lower,
    random_words,
    read_table_rows,
    split_words,
)

SMALL_TILE_TUNING = JoinTuning(
    counter_bits=14, tile_documents=12, crowded_level=5, scouts=2
)


def shingles(text, width):
    words = split_words(lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def meets_jaccard_threshold(first, second, percent):
    return bool(first) and 100 * len(first & second) >= percent * len(first | second)


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        if min_label != max_label:
            labels = {
                node: min_label if label == max_label else label
                for node, label in labels.items()
            }
    return labels


def brute_force_similarity_join(texts, width, percent):
    """Return each document's shingle count, component ID and link count, keyed by document ID."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in itertools.combinations(shingle_sets, 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], percent)
    ]
    labels = label_connected_components(shingle_sets, edges)
    endpoints = list(itertools.chain(*edges))
    return {
        doc_id: (len(shingle_sets[doc_id]), labels[doc_id], endpoints.count(doc_id))
        for doc_id in shingle_sets
    }


@pytest.fixture(scope="module")
def tangled_texts():
    """Build clusters near the similarity threshold, a chain of overlapping texts, shared passages and edge cases."""
    rng, texts = random.Random(5), []

    def replace_random_words(words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = rng.choice(
                ["x", "y", f"rare{rng.random()}"]
            )
        return words

    for length, copies in [(120, 130), (40, 40), (400, 15), (7, 12)]:
        base = random_words(rng, length)
        texts += [
            replace_random_words(base, rng.randrange(4))[
                rng.choice([0, 0, 1, length // 8]) :
            ]
            for _ in range(copies)
        ]
    chain_words = random_words(rng, 300)
    shared_passage = random_words(rng, 60)
    texts += [chain_words[start : start + 100] for start in range(0, 200, 6)]
    texts += [
        random_words(rng, rng.choice([1, 4, 6, 90])) + shared_passage for _ in range(50)
    ]
    texts += [random_words(rng, rng.randrange(1, 12), vocabulary=2) for _ in range(60)]
    texts = [" ".join(words) for words in texts]
    texts += [
        texts[0].upper(),
        texts[0].replace(" ", "\n "),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "tuning"), [(4, 85, SMALL_TILE_TUNING), (5, 80, JoinTuning())]
)
def test_components_and_link_counts_match_brute_force(
    spark, tangled_texts, width, percent, tuning
):
    rows = collect_by_id(
        find_jaccard_components(
            make_documents_df(spark, tangled_texts),
            width,
            percent,
            count_links=True,
            tuning=tuning,
        )
    )
    actual = {
        doc_id: (row["n_shingles"], row["component_id"], row["n_links"])
        for doc_id, row in rows.items()
    }
    assert actual == brute_force_similarity_join(
        dict(enumerate(tangled_texts)), width, percent
    )


def test_components_match_brute_force_without_link_counting(spark, tangled_texts):
    rows = collect_by_id(
        find_jaccard_components(
            make_documents_df(spark, tangled_texts), 4, 85, tuning=SMALL_TILE_TUNING
        )
    )
    expected = brute_force_similarity_join(dict(enumerate(tangled_texts)), 4, 85)
    assert {doc_id: row["component_id"] for doc_id, row in rows.items()} == {
        doc_id: values[1] for doc_id, values in expected.items()
    }


def test_cross_block_tokens_exclude_tokens_confined_to_one_block(spark):
    rows = [([1, 2], 10, 1), ([1, 3], 10, 1), ([3, 4], 11, 1), ([5], 12, 2)]
    grouped_df = create_small_df(
        spark, rows, "tokens array<long>, group long, blocks long"
    )
    assert sorted(
        row.token for row in find_cross_block_tokens(grouped_df).collect()
    ) == [3, 5]


def test_near_duplicate_groups_query_matches_brute_force(spark, small_dir):
    expected = brute_force_similarity_join(
        {row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")},
        4,
        85,
    )
    rows = collect_by_id(queries.near_duplicate_groups(spark, small_dir))
    assert any(row["component_size"] > 1 for row in rows.values())
    assert {
        doc_id: (row["n_shingles"], row["component_id"]) for doc_id, row in rows.items()
    } == {doc_id: values[:2] for doc_id, values in expected.items()}
    assert {doc_id: row["n_links"] for doc_id, row in rows.items()} == {
        doc_id: values[2] for doc_id, values in expected.items()
    }


def pack_sets(sets):
    sizes = np.array([len(tokens) for tokens in sets])
    return TokenSets(
        np.concatenate([sorted(tokens) for tokens in sets]),
        lengths_to_offsets(sizes)[:-1],
        sizes,
    )


@given(
    st.integers(1, 90),
    st.lists(st.sets(st.integers(0, 99), max_size=14), min_size=2, max_size=9),
    st.integers(1, 100),
)
@settings(deadline=None, database=None)
def test_prefix_index_finds_all_similar_sets_for_any_min_matches(
    size, changes, percent
):
    sets = [set(range(size)) ^ change or {0} for change in changes]
    threshold = JaccardThreshold(percent)
    index = PrefixIndex(pack_sets(sets), len(sets), threshold)
    for probe_id, probe_set in enumerate(sets):
        expected = [
            candidate_id
            for candidate_id, candidate_set in enumerate(sets)
            if meets_jaccard_threshold(probe_set, candidate_set, percent)
        ]
        for min_matches in range(1, threshold.most_matches(len(probe_set)) + 1):
            assert (
                index.partners(probe_id, min_matches, np.ones(len(sets), bool)).tolist()
                == expected
            )


def test_tile_of_near_duplicates_needs_one_probe():
    index = PrefixIndex(
        pack_sets([{*range(100), 100 + i} for i in range(300)]),
        300,
        JaccardThreshold(85),
    )
    edges = list(
        find_spanning_edges(
            index, 300, np.full(300, 2), np.arange(300), among_hosts=True
        )
    )
    assert len(edges) == 299
    assert len({probe_id for probe_id, _ in edges}) == 1


def test_prefix_is_extended_only_while_it_reduces_candidates(spark):
    def make_shared_token_stats(count):
        return [{"others": 50, "position": position} for position in range(count)]

    schema = "shared array<struct<others: long, position: int>>, slack long, size long, most_matches long"
    profiles_df = create_small_df(
        spark,
        [(make_shared_token_stats(count), 30, 200, 14) for count in (1, 5, 9, 44)],
        schema,
    )
    assert [row[0] for row in profiles_df.select(choose_min_matches()).collect()] == [
        2,
        8,
        14,
        1,
    ]


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(1).sample(range(-50, 200), 120)
    edges = [
        *itertools.pairwise(nodes[:60]),
        *((nodes[60], node) for node in nodes[60:110]),
        (500, 500),
    ]
    expected = {
        node: label
        for node, label in label_connected_components([*nodes, 500], edges).items()
        if node != label
    }
    assert (
        dict(
            connected_components(
                create_small_df(spark, edges, "node long, other long")
            ).collect()
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rng = random.Random(2)
    long_text, duplicate_text, null_id_text, other_text = (
        " ".join(random_words(rng, count)) for count in (150_000, 30, 30, 30)
    )
    rows = [
        (7, long_text),
        (3, f"{long_text} end"),
        (None, long_text),
        (5, duplicate_text),
        (5, duplicate_text),
        (5, other_text),
    ]
    rows += [(None, null_id_text), (None, null_id_text), (8, None), (8, None), (9, "")]
    docs_df = make_documents_df(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [rows[i] for i in (1, 3, 5, 6, 8, 9, 10)]
    assert sorted(
        map(tuple, deduplicated_df.select("doc_id", "text").collect()), key=str
    ) == sorted(expected, key=str)
