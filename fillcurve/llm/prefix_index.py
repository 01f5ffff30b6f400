"""Multi-match prefix filter bounds and set similarity search within a single tile of documents.

If two sorted sets share ``o`` tokens, their prefixes of ``size - o + m`` tokens share at least ``m``, for every ``m``
up to ``o`` (Wang, Li and Feng, 2012). Longer prefixes cost more to probe but prune more candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from fillcurve.functions.segments import (
    lengths_to_offsets,
    concat_ranges,
    lengths_to_segment_ids,
    segment_sums,
)
from fillcurve.llm.shingles import TokenSets


@dataclass(frozen=True)
class JaccardThreshold:
    """Two sets are similar when ``100 * intersection >= percent * union``. All bounds use integer arithmetic."""

    percent: int

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap between a set of this size and any similar set."""
        return -(-self.percent * size // 100)

    def pair_overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the overlap required for two sets of these sizes to meet the threshold."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def most_matches(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum number of prefix matches that a set of this size can require.

        This grows more slowly than the overlap, so the longest prefix of a smaller similar set is always long enough.
        """
        overlap = self.least_overlap(size)
        return np.minimum(overlap, 4 + overlap // 16)

    def prefix_length(self, size: np.ndarray, min_matches: np.ndarray) -> np.ndarray:
        """Return the prefix length that guarantees ``min_matches`` shared tokens with every similar set."""
        return size - self.least_overlap(size) + min_matches


class PrefixIndex:
    """An inverted index over the longest prefixes of the first ``num_indexed`` sets. Any of the sets can probe it."""

    def __init__(
        self, sets: TokenSets, num_indexed: int, threshold: JaccardThreshold
    ) -> None:
        distinct_tokens, dense_ids = np.unique(sets.tokens, return_inverse=True)
        self._sets = sets._replace(tokens=dense_ids)
        self._threshold = threshold
        self._sizes = sets.sizes[:num_indexed]
        lengths = threshold.prefix_length(
            self._sizes, threshold.most_matches(self._sizes)
        )
        prefix_tokens = dense_ids[concat_ranges(sets.starts[:num_indexed], lengths)]
        order = np.argsort(prefix_tokens)
        self._hosts = lengths_to_segment_ids(lengths)[order]
        self._positions = concat_ranges(0, lengths)[order]
        self._lists = lengths_to_offsets(
            np.bincount(prefix_tokens, minlength=len(distinct_tokens))
        )
        self._marked = np.zeros(len(distinct_tokens), bool)

    def partners(
        self, probe_id: int, min_matches: int, eligible: np.ndarray
    ) -> np.ndarray:
        """Return the eligible indexed sets that are similar to the probe set.

        Only candidates with at least ``min_matches`` prefix matches are verified with a full comparison.
        """
        size = self._sets.sizes[probe_id]
        min_overlap = self._threshold.pair_overlap(size, self._sizes)
        eligible = eligible & (min_overlap <= np.minimum(size, self._sizes))
        if not eligible.any():
            return np.flatnonzero(eligible)
        prefix = self._sets.head(
            probe_id, self._threshold.prefix_length(size, min_matches)
        )
        lengths = self._lists[prefix + 1] - self._lists[prefix]
        postings = concat_ranges(self._lists[prefix], lengths)
        set_ids = self._hosts[postings]
        in_both_prefixes = (
            lengths_to_segment_ids(lengths)
            < (size - min_overlap + min_matches)[set_ids]
        ) & (
            self._positions[postings]
            < (self._sizes - min_overlap + min_matches)[set_ids]
        )
        candidates = np.flatnonzero(
            eligible
            & (
                np.bincount(set_ids[in_both_prefixes], minlength=len(eligible))
                >= min_matches
            )
        )
        return candidates[
            self._overlaps(probe_id, candidates) >= min_overlap[candidates]
        ]

    def _overlaps(self, probe_id: int, candidates: np.ndarray) -> np.ndarray:
        probe_tokens = self._sets.head(probe_id)
        sizes = self._sizes[candidates]
        self._marked[probe_tokens] = True
        is_shared = self._marked[
            self._sets.tokens[concat_ranges(self._sets.starts[candidates], sizes)]
        ]
        self._marked[probe_tokens] = False
        return segment_sums(is_shared, lengths_to_offsets(sizes))


def find_spanning_edges(
    index: PrefixIndex,
    num_indexed: int,
    min_matches: np.ndarray,
    initial_labels: np.ndarray,
    among_hosts: bool,
) -> Iterator[tuple[int, int]]:
    """Yield enough edges to span the connected components of the similarity graph.

    Edges join a non-indexed set to an indexed set or, if ``among_hosts`` is true, also two indexed sets.
    ``initial_labels`` gives each set's existing component. Sets in the same component are never compared, so a tile of
    near-duplicates needs only one probe.
    """
    labels = np.unique(initial_labels, return_inverse=True)[1]

    def probe(probe_id: int, eligible: np.ndarray | bool) -> Iterator[tuple[int, int]]:
        neighbors = index.partners(
            probe_id,
            min_matches[probe_id],
            eligible & (labels[:num_indexed] != labels[probe_id]),
        )
        if len(neighbors):
            neighbor_labels, first_indices = np.unique(
                labels[neighbors], return_index=True
            )
            labels[np.isin(labels, neighbor_labels)] = labels[probe_id]
            yield from (
                (probe_id, neighbor) for neighbor in neighbors[first_indices].tolist()
            )

    unprobed = np.full(num_indexed, among_hosts)
    while unprobed.any():
        # Skip the largest component: any edge it is missing will be found from the endpoint outside it.
        pending = np.flatnonzero(
            unprobed
            & (
                labels[:num_indexed]
                != np.bincount(labels[:num_indexed][unprobed]).argmax()
            )
        )
        if not len(pending):
            break
        unprobed[pending[0]] = False
        yield from probe(pending[0], unprobed)
    for set_id in range(num_indexed, len(labels)):
        yield from probe(set_id, True)
