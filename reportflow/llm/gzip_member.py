"""A seekable stream over one gzip member of any size, buffering one decompressed block at a time."""

import io
import zlib
from bisect import bisect_right
from typing import Any, BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FORMAT = 31

_READ_BYTES = 16 << 10
_STRETCH_BYTES = 16 << 20


class _SeekPoint(NamedTuple):
    """The uncompressed position, archive offset and decompressor state at the start of a block."""

    position: int
    offset: int
    inflater: Any


class GzipMember(io.RawIOBase):
    """The gzip member at ``offset``, scanned once to find its compressed ``length`` and uncompressed ``size``.

    If it is truncated or corrupt, ``damage`` holds the error and only the data decompressed before it is readable.
    """

    def __init__(self, archive: BinaryIO, offset: int):
        self.damage: str | None = None
        self._archive = archive
        self._position = 0
        self._marks = []
        seek_point = _SeekPoint(0, offset, zlib.decompressobj(GZIP_FORMAT))
        while not (seek_point.inflater.eof or self.damage):
            self._marks.append(seek_point)
            seek_point = self._load(seek_point)
        self.size = seek_point.position
        self.length = seek_point.offset - len(seek_point.inflater.unused_data) - offset

    def content(self) -> BinaryIO:
        return (
            io.BytesIO(self._stretch)
            if len(self._marks) == 1
            else io.BufferedReader(self)
        )

    def offset_of(self, position: int) -> int:
        """Return the archive offset that must be reached to decompress the content before ``position``."""
        current_position, offset, decompressor = self._mark_before(position)
        decompressor = decompressor.copy()
        self._archive.seek(offset)
        while current_position < position:
            current_position += len(
                decompressor.decompress(
                    self._archive.read(_READ_BYTES), position - current_position
                )
            )
        return self._archive.tell() - len(decompressor.unconsumed_tail)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, position: int, whence: int = io.SEEK_SET) -> int:
        self._position = position + (0, self._position, self.size)[whence]
        return self._position

    def readinto(self, buffer) -> int:
        if self._position >= self.size:
            return 0
        if not 0 <= self._position - self._start < len(self._stretch):
            self._load(self._mark_before(self._position))
        data = memoryview(self._stretch)[self._position - self._start :][: len(buffer)]
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def _mark_before(self, position: int) -> _SeekPoint:
        return self._marks[
            bisect_right(
                self._marks, position, key=lambda seek_point: seek_point.position
            )
            - 1
        ]

    def _load(self, seek_point: _SeekPoint) -> _SeekPoint:
        """Decompress the block at ``seek_point`` and return the next block's seek point."""
        decompressor = seek_point.inflater.copy()
        block = bytearray()
        self._archive.seek(seek_point.offset)
        while len(block) < _STRETCH_BYTES and not decompressor.eof:
            if not (chunk := self._archive.read(_READ_BYTES)):
                self.damage = "truncated gzip member"
                break
            try:
                block += decompressor.decompress(chunk)
            except zlib.error:
                self.damage = "corrupt gzip member"
                break
        self._start, self._stretch = seek_point.position, block
        return _SeekPoint(
            seek_point.position + len(block), self._archive.tell(), decompressor
        )
