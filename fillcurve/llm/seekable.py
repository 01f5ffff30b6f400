"""The seekable Zstandard format: independent frames followed by a skippable frame holding the seek table.

Any Zstandard decoder can read the file sequentially. The seek table lists the frame sizes to allow random access.
"""

import itertools
import struct
from typing import BinaryIO

import zstandard

from fillcurve.errors import InputError

# The layout and magic numbers of the seek table.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_TABLE_HEADER = _ENTRY = "<II"
_CHECKSUM_ENTRY_FORMAT = "<III"
_FOOTER_FORMAT = "<IBI"
_CHECKSUM_FLAG = 0x80


class SeekableWriter:
    """Appends compressed frames to a stream."""

    def __init__(self, stream: BinaryIO, level: int) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._entries: list[bytes] = []

    def write_frame(self, content: bytes) -> int:
        """Write ``content`` as an independently compressed frame and return its index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(content)))
        return len(self._entries) - 1

    def write_table(self) -> None:
        """Finalize the file by writing the seek table."""
        table = b"".join(self._entries) + struct.pack(
            _FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_TABLE_HEADER, _SKIPPABLE_MAGIC, len(table)) + table
        )


class SeekableReader:
    """Reads individual frames from a seekable stream."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = stream.seek(0, 2) - struct.calcsize(_FOOTER_FORMAT)
        num_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, self._read(footer_start, struct.calcsize(_FOOTER_FORMAT))
        )
        if magic != _SEEKABLE_MAGIC:
            raise InputError("the file does not end in a seek table")
        entry_format = _CHECKSUM_ENTRY_FORMAT if flags & _CHECKSUM_FLAG else _ENTRY
        table_bytes = num_frames * struct.calcsize(entry_format)
        entries = struct.iter_unpack(
            entry_format, self._read(footer_start - table_bytes, table_bytes)
        )
        self._bounds = [0, *itertools.accumulate(entry[0] for entry in entries)]

    def __len__(self) -> int:
        return len(self._bounds) - 1

    def frame(self, index: int) -> bytes:
        """Read and decompress the frame at ``index``."""
        start, end = self._bounds[index : index + 2]
        return self._decompressor.decompressobj().decompress(
            self._read(start, end - start)
        )

    def _read(self, offset: int, length: int) -> bytes:
        if offset < 0:
            raise InputError("the file is too short for its seek table")
        self._stream.seek(offset)
        return self._stream.read(length)
