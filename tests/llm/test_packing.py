import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from fillcurve.errors import InputError
from fillcurve.llm import queries
from fillcurve.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    pack_sum_of_squares,
)
from fillcurve.llm.vocabularies import BYTE_LEVEL_FILE, read_vocabulary_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    read_table_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = tokenizers.Tokenizer.from_buffer(read_vocabulary_file(BYTE_LEVEL_FILE))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


def count_excess_sequences(pieces, capacity):
    """Return the number of sequences above the theoretical minimum, asserting that none has gaps or overflows."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths) - math.ceil(sequence_lengths.total() / capacity)


@given(st.lists(st.integers(1, 12), min_size=1, max_size=60))
@settings(deadline=None, database=None)
def test_each_bin_assignment_minimizes_sum_of_squares(lengths):
    def compute_placement_cost(chosen_bin, length):
        counts = Counter(
            gap - length * (bin_id == chosen_bin) for bin_id, gap in gaps.items()
        )
        return sum(count**2 for gap, count in counts.items() if gap)

    gaps = {}
    for length, chosen_bin, offset in zip(
        lengths, *pack_sum_of_squares(np.array(lengths), 12)
    ):
        candidate_costs = [
            compute_placement_cost(bin_id, length)
            for bin_id, gap in gaps.items()
            if gap >= length
        ]
        assert (
            compute_placement_cost(chosen_bin, length) == min(candidate_costs)
            if chosen_bin in gaps
            else not candidate_costs
        )
        assert offset == 12 - gaps.setdefault(chosen_bin, 12) <= 12 - length
        gaps[chosen_bin] -= length


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    texts = [*EDGE_CASE_TEXTS, *(" a" * count for count in (14, 15, 16, 31, 32, 3_000))]
    packed_df = pack_pieces(
        split_into_pieces(make_documents_df(spark, texts), capacity=16),
        capacity=16,
        shard_pieces=100,
    )
    pieces = packed_df.orderBy("doc_id", "piece").collect()
    sequences = collect_by_id(assemble_sequences(packed_df), "sequence_id")
    count_excess_sequences(pieces, 16)
    assert {piece.doc_id for piece in pieces} == set(range(len(texts)))
    for doc_id, doc_pieces in itertools.groupby(pieces, lambda piece: piece.doc_id):
        restored = b""
        for piece_index, piece in enumerate(doc_pieces):
            assert (piece.piece, 4 * piece.start) == (piece_index, len(restored))
            assert piece.length == 16 or piece_index == 0
            restored += sequences[piece.sequence_id]["ids"][4 * piece.offset :][
                : 4 * piece.length
            ]
        assert restored == ids_of(texts[doc_id]).tobytes()


def test_packing_preserves_duplicate_rows_and_extra_columns(spark):
    pieces_df = with_conflicting_columns(
        spark.range(900).selectExpr(
            "null AS doc_id", "3 + id % 3 AS length", "7 AS offset"
        )
    )
    packed_rows = pack_pieces(pieces_df, capacity=8, shard_pieces=500).collect()
    assert len(packed_rows) == 900
    assert {piece.number for piece in packed_rows} == {"extra"}
    assert count_excess_sequences(packed_rows, 8) <= 9
    with pytest.raises(InputError, match="300 pieces"):
        pack_pieces(pieces_df, capacity=4)


def test_packed_pieces_query_is_lossless_and_near_optimal(spark, medium_dir, ids_of):
    pieces = queries.packed_pieces(spark, medium_dir).collect()
    token_ids = {
        row["doc_id"]: ids_of(row["text"])
        for row in read_table_rows(medium_dir, "documents")
    }
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    assert all(
        piece.ids_crc32
        == zlib.crc32(token_ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    assert count_excess_sequences(pieces, 2048) <= 3
