"""Sum-of-squares bin packing (Csirik et al., 2006) of tokenized documents into fixed-length training sequences."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillcurve.errors import ConfigError, InputError
from fillcurve.functions.segments import lengths_to_offsets, to_list_array
from fillcurve.llm.corpus import map_chunks, broadcast_with_code, select_texts
from fillcurve.llm.vocabularies import (
    BYTE_LEVEL_FILE,
    ByteLevelTokenizer,
    read_vocabulary_file,
)
from fillcurve.llm.words import to_binary_array
from fillcurve.session import materialize

SEQUENCE_TOKENS = 2048
PIECES_PER_SHARD = 20_000

_TOKEN_ID_BYTES = 4


def split_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
    tokenizer_file: str = BYTE_LEVEL_FILE,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32) for each piece.
    ``eos_token_id`` is appended to every document, so a null or empty text has length 1. Only documents longer than
    ``capacity`` are split, and only their first piece can be shorter than that. Rows are not deduplicated.
    """
    if capacity < 1:
        raise ConfigError("a sequence needs room for at least one token")
    tokenizer = broadcast_with_code(
        docs.sparkSession,
        ByteLevelTokenizer(read_vocabulary_file(tokenizer_file, tokenizer_dir)),
    )

    def tokenize_and_split(texts: pa.Array) -> dict:
        ids, offsets = tokenizer.value.encode_texts(texts)
        piece_counts = np.diff(offsets) // capacity + 1
        lengths = np.full(piece_counts.sum(), capacity)
        lengths[lengths_to_offsets(piece_counts)[:-1]] = np.diff(offsets) % capacity + 1
        ids_with_eos = np.insert(ids.astype("<u4"), offsets[1:], eos_token_id)
        return {
            "pieces": to_list_array(
                to_binary_array(
                    ids_with_eos, _TOKEN_ID_BYTES * lengths_to_offsets(lengths)
                ),
                piece_counts,
            )
        }

    return (
        map_chunks(select_texts(docs), tokenize_and_split, "pieces array<binary>")
        .withColumn("first_length", F.expr(f"length(pieces[0]) DIV {_TOKEN_ID_BYTES}"))
        .select("doc_id", "first_length", F.posexplode("pieces").alias("piece", "ids"))
        .selectExpr(
            "doc_id",
            "piece",
            f"if(piece = 0, 0, first_length + (piece - 1) * {capacity}L) AS start",
            f"length(ids) DIV {_TOKEN_ID_BYTES} AS length",
            "ids",
        )
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within that sequence, based on its ``length``.

    Rows are hash-partitioned into shards of about ``shard_pieces`` and packed in parallel; each shard wastes about one
    sequence. Only lengths are shuffled to the packing tasks. Existing ``sequence_id`` and ``offset`` columns are
    overwritten, and all other columns are preserved.
    """
    indexed = materialize(
        pieces.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")
        )
    )
    lengths = indexed.selectExpr("number", "bigint(row.length) AS length")
    num_pieces, num_valid = lengths.selectExpr(
        "count(*)", f"count_if(length BETWEEN 1 AND {capacity})"
    ).first()
    if num_valid < num_pieces:
        raise InputError(
            f"{num_pieces - num_valid} pieces do not have a length from 1 to {capacity}"
        )
    num_shards = num_pieces // shard_pieces + 1

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("number", "ascending")])
        bin_ids, offsets = pack_sum_of_squares(shard["length"].to_numpy(), capacity)
        sequence_ids = bin_ids * num_shards + shard["shard"].to_numpy()
        return pa.table(
            {"number": shard["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = (
        lengths.withColumn("shard", F.pmod(F.xxhash64("number"), F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(pack_shard, "number long, sequence_id long, offset long")
    )
    packed_row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        indexed.join(assignments, "number")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded ``ids`` and its pieces' ``doc_ids`` and ``offsets`` in order."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces, binary(''), (ids, piece) -> concat(ids, piece.ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in order with the sum-of-squares heuristic and return each item's bin ID and offset.

    Open bins are counted by gap (remaining capacity), excluding full bins. Each item goes to the bin that minimizes
    the sum of squared counts; balancing the counts keeps suitable gaps available for later items. The online algorithm
    also opens new bins to balance them, but on finite input those end up half empty, so this version only opens a bin
    when an item fits nowhere else.
    """
    gap_counts = np.zeros(capacity + 1, np.int64)
    bins_by_gap = defaultdict(list)
    bin_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    num_bins = 0
    for i, length in enumerate(lengths.tolist()):
        new_gaps = np.flatnonzero(gap_counts[length:])
        if len(new_gaps):
            cost_deltas = (1 - 2 * gap_counts[new_gaps + length]) + (
                2 * gap_counts[new_gaps] + (new_gaps > 0)
            )
            gap = int(new_gaps[cost_deltas.argmin()]) + length
            bin_id = bins_by_gap[gap].pop()
            gap_counts[gap] -= 1
        else:
            bin_id = num_bins
            gap = capacity
            num_bins = num_bins + 1
        bin_ids[i], offsets[i] = bin_id, capacity - gap
        if gap > length:
            bins_by_gap[gap - length].append(bin_id)
            gap_counts[gap - length] += 1
    return bin_ids, offsets
