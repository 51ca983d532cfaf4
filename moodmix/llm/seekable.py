"""Bundles in the Zstandard seekable format: independent frames followed by a seek table.

The seek table lists the frame sizes and is stored as a skippable frame, so any Zstandard tool can
read a bundle as a regular stream.
"""

import os
import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = "<II"
_ENTRY = "<II"
_ENTRY_WITH_CHECKSUM = "<II4x"
_FOOTER = "<IBI"
_HAS_CHECKSUMS = 0x80


class BundleWriter:
    """Groups records into frames of about ``frame_bytes``; records never span frames."""

    def __init__(self, file: BinaryIO, frame_bytes: int):
        self._file = file
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._frame = bytearray()
        self._entries = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record, and return its frame index and its offset within that frame."""
        if self._frame and len(self._frame) + len(record) > self._frame_bytes:
            self._end_frame()
        self._frame += record
        return len(self._entries), len(self._frame) - len(record)

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        table = b"".join(self._entries) + footer
        self._file.write(struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(table)) + table)

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._file.write(compressed)
        self._entries.append(struct.pack(_ENTRY, len(compressed), len(self._frame)))
        self._frame.clear()


class BundleReader:
    """Provides random access to records, reading only the seek table and the required frames."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._held = None, b""
        file_size = file.seek(0, os.SEEK_END)
        footer_offset = file_size - struct.calcsize(_FOOTER)
        n_frames, flags, magic = struct.unpack(
            _FOOTER, self._bytes(footer_offset, file_size)
        )
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("The file does not end in a seek table")
        entry_format = _ENTRY_WITH_CHECKSUM if flags & _HAS_CHECKSUMS else _ENTRY
        table = self._bytes(
            footer_offset - n_frames * struct.calcsize(entry_format), footer_offset
        )
        self._starts = [
            0,
            *accumulate(size for size, _ in struct.iter_unpack(entry_format, table)),
        ]

    def read(self, frame: int, offset: int, length: int) -> bytes:
        """Read ``length`` bytes at ``offset`` in a frame. The most recent frame is cached."""
        if self._held[0] != frame:
            compressed = self._bytes(self._starts[frame], self._starts[frame + 1])
            self._held = frame, self._decompressor.decompress(compressed)
        return self._held[1][offset : offset + length]

    def _bytes(self, start: int, stop: int) -> bytes:
        self._file.seek(start)
        return self._file.read(stop - start)
