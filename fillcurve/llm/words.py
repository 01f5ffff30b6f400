"""Vectorized tokenization of text batches into flat arrays, avoiding per-word Python loops in tasks."""

from collections.abc import Callable, Container

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fillcurve.functions.segments import lengths_to_offsets

# Word separator sets: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([256**length - 1 for length in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class TokenizedTexts:
    """A batch of texts split into words (maximal runs of non-separator bytes). ``lower`` lowercases ASCII only.

    The words of text ``t`` have indices ``bounds[t]`` to ``bounds[t + 1]``. ``starts``, ``ends`` and ``text_bounds``
    are byte offsets into ``data``, the concatenation of all texts.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ) -> None:
        data, self.text_bounds = to_bytes_and_offsets(texts)
        self.data = data.lower() if lower else data
        self._separators = separators
        is_word_byte = ~is_any_of(data, separators)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        word_bytes = self.data.translate(None, self._separators)
        encoded = to_binary_array(
            word_bytes, lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word, stable across tasks. All but very long words are hashed 8 bytes at a time."""
        uint64_windows = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=1
        )
        lengths = self.ends - self.starts
        hashes = combine_hashes(lengths.astype(np.uint64), _HASH_MULTIPLIER)
        pending = slice(None)
        for offset in range(0, _LONG_WORD_BYTES, 8):
            chunk = (
                uint64_windows[self.starts[pending] + offset]
                & _BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            )
            hashes[pending] = combine_hashes(
                combine_hashes(hashes[pending], chunk), _HASH_MULTIPLIER
            )
            pending = np.flatnonzero(lengths > offset + 8)
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes


def is_any_of(data: bytes, byte_values: Container[int]) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that are in ``byte_values``."""
    return np.frombuffer(
        data.translate(bytes(byte in byte_values for byte in range(256))), bool
    )


def to_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of an array of non-null values, and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``to_bytes_and_offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lookup_word_indices(vocabulary: pa.Array, known_words: pa.Array) -> np.ndarray:
    """Return each vocabulary word's index in ``known_words``, or -1 if absent. Neither array may have duplicates."""
    vocab_indices = pc.index_in(known_words, vocabulary).fill_null(-1).to_numpy()
    known_indices = np.full(len(vocabulary), -1)
    known_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
        vocab_indices >= 0
    )
    return known_indices


def to_object_array(values: pa.Array) -> np.ndarray:
    """Convert an Arrow string or binary array to a NumPy array of Python objects."""
    return values.to_numpy(zero_copy_only=False)


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one more value into each running hash."""
    mixed = (hashes + values) * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_windows(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes. The result is indexed by window start."""
    hashes = np.zeros(max(len(values) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        hashes = combine_hashes(hashes, values[offset : offset + len(hashes)])
    return hashes


class WordCache:
    """Memoizes an expensive function over distinct words, caching up to ``max_bytes``.

    When full, the cache evicts its newer half, since frequent words tend to be seen first.
    """

    def __init__(
        self, compute_fn: Callable[[np.ndarray], pa.Array], max_bytes: int = 32 * 2**20
    ) -> None:
        self._compute = compute_fn
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._results: pa.Array | None = None

    def __call__(self, vocabulary: pa.Array) -> pa.Array:
        cache_indices = lookup_word_indices(vocabulary, self._words)
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))

        new_words = vocabulary.take(cache_misses)
        new_results = self._compute(to_object_array(new_words))
        words = pa.concat_arrays([self._words, new_words])
        results = (
            new_results
            if self._results is None
            else pa.concat_arrays([self._results, new_results])
        )
        self._words, self._results = words, results
        while (
            len(self._words)
            and self._words.nbytes + self._results.nbytes > self._max_bytes
        ):
            half = len(self._words) // 2
            self._words, self._results = words[:half], results[:half]
        return results.take(cache_indices)
