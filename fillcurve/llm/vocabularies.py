"""Load public tokenizer files. Each is read once and sent to the executors, which need no local copy."""

import functools
import json
import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken

from fillcurve.errors import ConfigError
from fillcurve.functions.segments import lengths_to_offsets, to_list_array, segment_sums
from fillcurve.llm.words import (
    WHITE_SPACE,
    WordCache,
    to_binary_array,
    is_any_of,
    to_bytes_and_offsets,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"
MAX_FILE_BYTES = 64 * 2**20

# Pre-tokenization pattern that byte-level tokenizers apply before BPE merges.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Contains two split points, so it can never occur within a single part of a split text.
_PART_SEPARATOR = b" | ."


def read_vocabulary_file(file: str, directory: str | None = None) -> bytes:
    """Read ``file`` as bytes. Relative paths are resolved against ``directory``, which defaults to $TOKENIZER_DIR."""
    path = Path(directory or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), file)
    if not path.is_file():
        raise ConfigError(
            f"no tokenizer file at {path}; name its folder or set {TOKENIZER_DIR_ENV_VAR}"
        )
    if path.stat().st_size > MAX_FILE_BYTES:
        raise ConfigError(f"{path} is too large for a tokenizer file")
    return path.read_bytes()


def load_vocabulary(
    file: str, directory: str | None = None
) -> "SentencePieces | ByteLevelPieces":
    """Load a SentencePiece model (``.model``) or a byte-level tokenizer (``.json``)."""
    tokenizer_classes = {".model": SentencePieces, ".json": ByteLevelTokenizer}
    if Path(file).suffix not in tokenizer_classes:
        raise ConfigError(f"{file} is neither a .model nor a .json tokenizer")
    return tokenizer_classes[Path(file).suffix](read_vocabulary_file(file, directory))


class SentencePieces:
    """A SentencePiece tokenizer with byte fallback for out-of-vocabulary characters."""

    def __init__(self, content: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def pieces(self) -> list[bytes]:
        """Return the bytes for each token ID; empty for special tokens."""
        return [
            self._piece(token_id) for token_id in range(self._model.get_piece_size())
        ]

    def fallbacks(self) -> list[bool]:
        """Return a mask of the token IDs that are byte-fallback tokens."""
        return [
            self._model.is_byte(token_id)
            for token_id in range(self._model.get_piece_size())
        ]

    def _piece(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes.fromhex(piece[3:5])
        is_special = self._model.is_control(token_id) or self._model.is_unknown(
            token_id
        )
        return b"" if is_special else piece.replace("▁", " ").encode()

    def encode_words(self, words: Sequence[bytes]) -> pa.Array:
        """Return the token IDs of each word, encoded with a leading space."""
        return pa.array(
            self._model.encode([word.decode() for word in words], num_threads=1),
            pa.list_(pa.int32()),
        )


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer loaded from a Hugging Face ``tokenizers`` file.

    Merges are applied by ``tiktoken``, which produces the same IDs in a fifth of the time. As in ``tokenizers``, a
    special token's string in the input is encoded as that token.
    """

    def __init__(self, content: bytes) -> None:
        config = json.loads(content)
        _validate_byte_level_config(config)
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        # The file stores printable bytes as themselves and maps the rest to code points starting at 256.
        remapped_bytes = [
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        ]
        byte_decoder = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
        id_to_piece = {
            token_id: piece for piece, token_id in config["model"]["vocab"].items()
        }
        id_to_piece |= dict.fromkeys(self._special.values(), "")
        self._pieces = [
            id_to_piece.get(token_id, "").translate(byte_decoder).encode("latin-1")
            for token_id in range(max(id_to_piece) + 1)
        ]

    @functools.cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {
            piece: token_id for token_id, piece in enumerate(self._pieces) if piece
        }
        special_tokens = self._special | {_PART_SEPARATOR.decode(): len(self._pieces)}
        return tiktoken.Encoding(
            "pieces",
            pat_str=_BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    @functools.cached_property
    def _encode_cached(self) -> WordCache:
        return WordCache(self._encode)

    def pieces(self) -> list[bytes]:
        """Return the bytes for each token ID; empty for special tokens."""
        return self._pieces

    def fallbacks(self) -> list[bool]:
        """Return a mask of the token IDs whose bytes contain a partial UTF-8 character."""
        return [
            piece.decode(errors="ignore").encode() != piece for piece in self._pieces
        ]

    def encode_words(self, words: Sequence[bytes]) -> pa.Array:
        """Return the token IDs of each word, encoded with a leading space."""
        return self._encode([b" " + word for word in words])

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text.

        The pre-tokenizer always splits before the last whitespace character preceding a word. Texts are split at those
        positions, and each distinct part is tokenized once.
        """
        data, text_offsets = to_bytes_and_offsets(texts)
        ambiguous_bytes = bytes(
            [
                *range(0x21),
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token.encode()[0] for token in self._special),
            ]
        )
        is_split = np.zeros(len(data) + 1, bool)
        is_split[:-2] = (
            is_any_of(data, WHITE_SPACE)[:-1] & ~is_any_of(data, ambiguous_bytes)[1:]
        )
        is_split[text_offsets] = True
        split_offsets = np.flatnonzero(is_split)
        parts = to_binary_array(data, split_offsets).dictionary_encode()
        ids = self._encode_cached(parts.dictionary).take(parts.indices)
        counts = segment_sums(
            ids.value_lengths().to_numpy(), np.searchsorted(split_offsets, text_offsets)
        )
        return ids.flatten().to_numpy(), lengths_to_offsets(counts)

    def _encode(self, parts: Sequence[bytes]) -> pa.Array:
        ids = self._encoding.encode_to_numpy(
            _PART_SEPARATOR.join([*parts, b""]).decode(), allowed_special="all"
        )
        is_separator = ids == len(self._pieces)
        return to_list_array(
            ids[~is_separator].astype(np.int32),
            np.diff(np.flatnonzero(is_separator), prepend=-1) - 1,
        )


def _validate_byte_level_config(config: dict) -> None:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ConfigError(
            "the tokenizer must split texts by the standard byte-level pattern"
        )
    if config.get("normalizer") or "merges" not in model:
        raise ConfigError("the tokenizer must be a BPE that does not normalise texts")
    for token in config["added_tokens"]:
        if (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["content"].split() != [token["content"]]
        ):
            raise ConfigError(
                f"the added token {token['content']!r} depends on white space"
            )
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)):
        raise ConfigError("the tokenizer's ids must follow the order of its merges")
