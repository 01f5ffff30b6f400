from hypothesis import given, settings
from hypothesis import strategies as st

from fillcurve.llm import queries
from fillcurve.llm.token_counts import (
    UNKNOWN,
    LongestMatchAutomaton,
    count_tokens,
    read_pieces,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    read_table_rows,
    split_words,
)


def count_tokens_greedily(word, pieces):
    remaining, count = b" " + word, 0
    while remaining:
        match_length = max(
            (
                n
                for n in range(1, min(len(remaining), 64) + 1)
                if remaining[:n] in pieces
            ),
            default=0,
        )
        if not match_length:
            return UNKNOWN
        remaining, count = remaining[match_length:], count + 1
    return count


def expected_counts(text, pieces):
    counts = [
        count_tokens_greedily(word.encode(), pieces) for word in split_words(text)
    ]
    return {
        "n_words": len(counts),
        "n_tokens": sum(map(abs, counts)),
        "n_unknown": counts.count(UNKNOWN),
    }


@given(
    st.sets(st.from_regex(rb" ?[abc]{1,4}| ", fullmatch=True), max_size=30),
    st.from_regex(rb"[abc]+", fullmatch=True),
)
@settings(deadline=None, database=None, max_examples=500)
def test_automaton_counts_match_greedy_search(pieces, word):
    for vocabulary in (pieces, pieces | {b" ", b"a", b"b"}):
        assert LongestMatchAutomaton(vocabulary).count(word) == count_tokens_greedily(
            word, vocabulary
        )


def test_repeated_partial_matches_take_linear_time():
    assert (
        LongestMatchAutomaton([b" ", b"a", b"a" * 20_000 + b"b"]).count(b"a" * 300_000)
        == 300_001
    )


def test_supports_wordpiece_continuation_markers(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n")
    pieces = read_pieces("vocab.txt", str(tmp_path))
    counts_df = count_tokens(
        make_documents_df(spark, ["abcdz abcdx", "abcz b a"]), pieces
    )
    assert sorted(counts_df.collect()) == [(0, 2, 5, 0), (1, 3, 3, 2)]


def test_handles_edge_cases_duplicate_rows_and_empty_input(spark):
    pieces = set(read_pieces())
    rows = count_tokens(
        make_documents_df(
            spark, EDGE_CASE_TEXTS * 2, [*range(len(EDGE_CASE_TEXTS))] * 2
        ),
        pieces,
    ).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        assert row.asDict() == {
            "doc_id": row.doc_id,
            **expected_counts(EDGE_CASE_TEXTS[row.doc_id], pieces),
        }
    assert count_tokens(make_documents_df(spark, []), pieces).count() == 0


def test_word_piece_counts_query_matches_reference(spark, small_dir):
    pieces = set(read_pieces())
    assert collect_by_id(queries.word_piece_counts(spark, small_dir)) == {
        row["doc_id"]: {"doc_id": row["doc_id"], **expected_counts(row["text"], pieces)}
        for row in read_table_rows(small_dir, "documents")
    }
