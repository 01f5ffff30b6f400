"""Count greedy WordPiece tokens in linear time using a trie with failure links (Song et al., 2021)."""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fillcurve.functions.segments import segment_sums
from fillcurve.llm.corpus import map_chunks, broadcast_with_code, select_texts
from fillcurve.llm.vocabularies import (
    SENTENCE_PIECE_FILE,
    load_vocabulary,
    read_vocabulary_file,
)
from fillcurve.llm.words import WordCache, TokenizedTexts

UNKNOWN = -1

_ROOT, _NOWHERE = 0, -1


class LongestMatchAutomaton:
    """Counts greedy longest-match tokens without materializing them, reading each byte once.

    Word-initial pieces begin with a space. When a node has no edge for the next byte, the automaton counts
    ``pops[node]`` completed tokens and follows the failure link ``fail[node]`` to the node for the remaining suffix.
    """

    def __init__(self, pieces: Iterable[bytes]) -> None:
        edges: list[dict[int, int]] = [{}]
        terminal_nodes = set()
        for piece in pieces:
            node = _ROOT
            for byte in piece:
                if byte not in edges[node]:
                    edges[node][byte] = len(edges)
                    edges.append({})
                node = edges[node][byte]
            terminal_nodes.add(node)

        fail = [_NOWHERE] * len(edges)
        pops = [0] * len(edges)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            queue.extend(edges[parent].values())
            for byte, node in edges[parent].items():
                if node in terminal_nodes:
                    fail[node], pops[node] = _ROOT, 1
                    continue
                suffix_node, num_pops = fail[parent], pops[parent]
                while suffix_node != _NOWHERE and byte not in edges[suffix_node]:
                    suffix_node, num_pops = (
                        fail[suffix_node],
                        num_pops + pops[suffix_node],
                    )
                if suffix_node != _NOWHERE:
                    fail[node], pops[node] = edges[suffix_node][byte], num_pops
        self._edges = edges
        self._fail = fail
        self._pops = pops

    def count(self, word: bytes) -> int:
        """Return the token count of a word, or ``UNKNOWN`` if greedy matching cannot tokenize it."""
        edges = self._edges
        fail = self._fail
        pops = self._pops
        node = num_tokens = 0
        for byte in b" " + word:
            while byte not in edges[node]:
                node, num_tokens = fail[node], num_tokens + pops[node]
                if node == _NOWHERE:
                    return UNKNOWN
            node = edges[node][byte]
        while node > _ROOT:
            node, num_tokens = fail[node], num_tokens + pops[node]
        return num_tokens if node == _ROOT else UNKNOWN

    def count_all(self, words: Iterable[bytes]) -> pa.Array:
        """Apply ``count`` to each word."""
        return pa.array(np.fromiter(map(self.count, words), np.int32))


def read_pieces(
    file: str = SENTENCE_PIECE_FILE, directory: str | None = None
) -> list[bytes]:
    """Read the pieces from a tokenizer file or a WordPiece vocabulary (``.txt``, with ``##`` marking continuations)."""
    if not file.endswith(".txt"):
        return load_vocabulary(file, directory).pieces()
    lines = read_vocabulary_file(file, directory).split()
    return [line[2:] if line.startswith(b"##") else b" " + line for line in lines]


def count_tokens(docs: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for every row, including duplicates.

    Words are split on ASCII whitespace and have no length limit. A word that greedy matching cannot tokenize is
    unknown and counts as one token. Null and empty texts have counts of 0.
    """
    broadcast_counter = broadcast_with_code(
        docs.sparkSession, WordCache(LongestMatchAutomaton(pieces).count_all)
    )

    def count_chunk_tokens(texts: pa.Array) -> dict:
        words = TokenizedTexts(texts)
        vocabulary, word_ids = words.encoded()
        token_counts = broadcast_counter.value(vocabulary).to_numpy()[word_ids]
        return {
            "n_words": words.counts,
            "n_tokens": segment_sums(np.maximum(token_counts, 1), words.bounds),
            "n_unknown": segment_sums(token_counts == UNKNOWN, words.bounds),
        }

    return map_chunks(
        select_texts(docs),
        count_chunk_tokens,
        "n_words long, n_tokens long, n_unknown long",
    )
