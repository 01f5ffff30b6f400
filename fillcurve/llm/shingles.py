"""Convert texts to sets of word shingles, sorted in a global order that puts frequent shingles last.

Each shingle is encoded as a token with its frequency level in the high bits and its hash in the low 58 bits, so
tokens sort by level first.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fillcurve.functions.segments import lengths_to_offsets, concat_ranges, segment_sums
from fillcurve.llm.sums import sum_over_chunks
from fillcurve.llm.words import TokenizedTexts, hash_windows

HASH_BITS = 58


class TokenSets(NamedTuple):
    """Sorted token sets stored in one flat array."""

    tokens: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def head(self, index: int, length: int | None = None) -> np.ndarray:
        """Return the first ``length`` tokens of the set at ``index``, or the whole set by default."""
        return self.tokens[self.starts[index] : self.starts[index] + self.sizes[index]][
            :length
        ]


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased ``width``-word shingles and the shingle count per text.

    A text with at least one word but fewer than ``width`` yields a single shingle of all its words.
    """
    words = TokenizedTexts(texts, lower=True)
    padded_offsets = lengths_to_offsets(
        np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    )
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(np.diff(padded_offsets) - width + 1, 0)
    hashes = hash_windows(padded_hashes, width)[
        concat_ranges(padded_offsets[:-1], counts)
    ]
    return (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64), counts


@dataclass(frozen=True)
class ShingleFrequencySketch:
    """Assigns each shingle a frequency level: roughly log2 of its corpus count, or 0 below the noise threshold.

    Levels are estimated from hashed counters. Any levels give a valid order, so accuracy only affects performance.
    """

    width: int
    levels: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame, width: int, counter_bits: int) -> Self:
        """Build the sketch by counting all shingles in ``2 ** counter_bits`` hash buckets."""
        num_buckets = 2**counter_bits

        def count_shingles(chunk: pa.Array) -> np.ndarray:
            return np.bincount(
                hash_shingles(chunk, width)[0] & (num_buckets - 1),
                minlength=num_buckets,
            )

        counters = sum_over_chunks(texts, count_shingles, num_buckets, dtype=np.float32)
        noise_floor = np.median(counters)
        excess = counters - noise_floor
        is_frequent = excess > 1 + 4 * np.sqrt(noise_floor)
        return cls(
            width,
            np.minimum(np.log2(np.where(is_frequent, excess, 1)), 31).astype(np.uint8),
        )

    def sets(self, texts: pa.Array) -> TokenSets:
        """Return the distinct tokens of each text, rarest first."""
        tokens, counts = hash_shingles(texts, self.width)
        tokens |= (
            self.levels[tokens & (len(self.levels) - 1)].astype(np.int64) << HASH_BITS
        )
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            tokens[start:end].sort()
        is_first = np.diff(tokens, prepend=-1) != 0
        is_first[offsets[:-1][counts > 0]] = True
        sizes = segment_sums(is_first, offsets)
        return TokenSets(tokens[is_first], lengths_to_offsets(sizes)[:-1], sizes)
