"""An FM-index over a sequence of integers (Ferragina and Manzini, 2000). All queries are vectorized."""

import numpy as np

_ONE = np.uint64(1)


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._blocks).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.zeros = len(bits) - popcounts.sum()

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._blocks[positions >> 6] >> (positions & 63).view(np.uint64) & _ONE
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        lower_mask = (_ONE << (positions & 63).view(np.uint64)) - _ONE
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._blocks[positions >> 6] & lower_mask
        )


class WaveletTree:
    """A wavelet tree stored level by level, zeros before ones, with the least significant bit at the root.

    This puts the leaves in symbol order, so a traversal yields the count of smaller symbols plus the symbol's rank.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)).astype(bool)
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for level, bits in enumerate(self._levels):
            goes_right = bits.at(positions) if symbols is None else symbols >> level & 1
            ones_before = bits.rank(positions)
            positions = np.where(
                goes_right, bits.zeros + ones_before, positions - ones_before
            )
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``text`` must end with a unique 0 sentinel."""
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_length = 63 // symbol_bits
    padded = np.pad(text.astype(np.int64), (0, prefix_length))
    keys = np.zeros(len(text), np.int64)
    for offset in range(prefix_length):
        keys = keys << symbol_bits | padded[offset : offset + len(text)]

    suffixes = np.arange(len(text))
    ranks = np.empty(len(text), np.int64)
    tied = np.arange(len(text))
    while len(tied):
        order = np.argsort(keys)
        starts = suffixes[tied] = suffixes[tied][order]
        is_boundary = np.diff(keys[order], prepend=-1, append=-1) != 0
        ranks[starts] = np.maximum.accumulate(np.where(is_boundary[:-1], tied, 0))
        still_tied = ~(is_boundary[:-1] & is_boundary[1:])
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = ranks[starts] * len(text) + ranks[starts + prefix_length]
        prefix_length *= 2
    return suffixes


class FMIndex:
    """A phrase search index over positive integers that stores one in every ``sample_rate`` suffix positions."""

    def __init__(self, text: np.ndarray, sample_rate: int = 16) -> None:
        text = np.pad(text.astype(np.int32), (0, 1))
        suffixes = build_suffix_array(text)
        is_sampled = suffixes % sample_rate == 0
        self._length = len(text)
        self._preceding = WaveletTree(text[suffixes - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first suffix array row and the occurrence count of each phrase, using backward search.

        Each phrase is a slice of ``symbols``, and every symbol in the slice must occur in the text.
        """
        rows = np.tile([[0], [self._length]], len(starts))
        active = np.arange(len(starts))
        for n_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > n_matched) & (rows[0, active] < rows[1, active])
            ]
            prev_symbols = symbols[starts[active] + lengths[active] - n_matched - 1]
            rows[:, active] = self._preceding.sorted_rank(rows[:, active], prev_symbols)
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            steps = steps + 1
        return positions
