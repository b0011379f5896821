"""The seekable Zstandard format: independent frames, then a skippable frame that lists their sizes.

Any Zstandard tool can decompress the whole file. The seek table adds random access to individual frames.
"""

from __future__ import annotations

import struct
from typing import NamedTuple

import pyarrow as pa
import zstandard

# Magic numbers and struct layouts from the format spec, for a seek table without checksums.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")


class Frame(NamedTuple):
    start: int
    stored_bytes: int
    content_bytes: int


class BundleWriter:
    """Groups records into frames of about `frame_bytes`. A record never spans two frames."""

    def __init__(self, frame_bytes: int, level: int) -> None:
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._stored = bytearray()
        self._open_frame = bytearray()
        self._entries: list[bytes] = []

    @property
    def stored_bytes(self) -> int:
        return len(self._stored)

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the uncompressed frame."""
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> bytearray:
        """Flush the last frame, append the seek table and return the file contents."""
        if self._open_frame:
            self._end_frame()
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._stored += _HEADER.pack(SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        return self._stored

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._open_frame)
        self._entries.append(_ENTRY.pack(len(frame), len(self._open_frame)))
        self._stored += frame
        self._open_frame.clear()


def read_seek_table(bundle: pa.NativeFile) -> list[Frame]:
    """Read frame offsets and sizes from the seek table at the end of the file."""
    footer_start = bundle.size() - _FOOTER.size
    num_frames, flags, magic = (
        _FOOTER.unpack(bundle.read_at(_FOOTER.size, footer_start))
        if footer_start > 0
        else (0, 0, 0)
    )
    if magic != SEEKABLE_MAGIC or flags:
        raise ValueError("the bundle does not end in a seek table")
    frames = []
    offset = 0
    entries_size = num_frames * _ENTRY.size
    for stored_bytes, content_bytes in _ENTRY.iter_unpack(
        bundle.read_at(entries_size, footer_start - entries_size)
    ):
        frames.append(Frame(offset, stored_bytes, content_bytes))
        offset += stored_bytes
    return frames


def read_frame(bundle: pa.NativeFile, frame: Frame) -> bytes:
    """Read and decompress one frame. The frame's checksum detects corruption."""
    return zstandard.decompress(bundle.read_at(frame.stored_bytes, frame.start))
