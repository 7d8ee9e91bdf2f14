"""Locate and parse WARC records by byte offset, in uncompressed files and gzip members."""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

BLANK_LINE = b"\r\n\r\n"

_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MEMBER = re.compile(rb"\x1f\x8b\x08")
_CONTENT_LENGTH = re.compile(
    rb"\r\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")

_MAGIC_BYTES = 10
_READ_BYTES = 1 << 14


@dataclass(frozen=True)
class WarcRecord:
    """A parsed record: header fields keyed by lower-case name, and the content block."""

    fields: dict[str, str]
    block: bytes

    def split_block(self) -> tuple[str | None, bytes]:
        """Split the block into its HTTP header (None if not an HTTP message) and payload."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return None, self.block
        header, _, payload = self.block.partition(BLANK_LINE)
        return header.decode("latin-1"), payload


def _find_block_bounds(prefix: bytes) -> tuple[int, int] | None:
    """Return the block's start and end offsets if ``prefix`` begins with a complete header."""
    if not _VERSION_LINE.match(prefix) or (header_end := prefix.find(BLANK_LINE)) < 0:
        return None
    start = header_end + len(BLANK_LINE)
    length_match = _CONTENT_LENGTH.search(prefix, 0, start)
    return length_match and (start, start + int(length_match[1]))


def _may_be_header(data: bytes) -> bool:
    """Return whether ``data`` could be an incomplete record header, with no limit on length."""
    return (
        len(data) < _MAGIC_BYTES
        or bool(_VERSION_LINE.match(data))
        and BLANK_LINE not in data
    )


def _parse_record(data: bytes) -> WarcRecord:
    start, end = _find_block_bounds(data)
    lines = _HEADER_CONTINUATION.sub(" ", data[:start].decode(errors="replace")).split(
        "\r\n"
    )
    pairs = (line.partition(":") for line in lines[1:-2])
    fields = {name.strip().lower(): value.strip(" \t") for name, _, value in pairs}
    return WarcRecord(fields, data[start:end])


class ArchiveRange:
    """A byte range of an archive. Records that start within the range are read in full.

    An archive that starts with a gzip member is assumed to have one member per record.
    """

    def __init__(self, file: pa.NativeFile, start: int, stop: int):
        self._file = file
        self._start = start
        self._stop = stop
        self._size = file.size()
        self._data = file.read_at(min(stop + _READ_BYTES, self._size) - start, start)
        self._compressed = bool(_GZIP_MEMBER.match(self._read(0, _MAGIC_BYTES)))

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self._size - offset)
        buffer_offset = offset - self._start
        if length <= 0:
            return b""
        if 0 <= buffer_offset <= len(self._data) - length:
            return self._data[buffer_offset : buffer_offset + length]
        return self._file.read_at(length, offset)

    def _plain_end(self, offset: int) -> int | None:
        prefix = self._read(offset, _READ_BYTES)
        while BLANK_LINE not in prefix and offset + len(prefix) < self._size:
            prefix = self._read(offset, 4 * len(prefix))
        bounds = _find_block_bounds(prefix)
        if bounds and self._read(offset + bounds[1], len(BLANK_LINE)) == BLANK_LINE:
            return offset + bounds[1] + len(BLANK_LINE)
        return None

    def _member(self, offset: int) -> tuple[bytes, int | None]:
        """Return a gzip member's data and end offset (None unless it holds exactly one record)."""
        decompressor = zlib.decompressobj(wbits=31)
        data = bytearray()
        bounds = None
        while not decompressor.eof:
            chunk = self._read(offset, _READ_BYTES)
            offset += len(chunk)
            try:
                data += decompressor.decompress(chunk)
            except zlib.error:
                return b"", None
            bounds = bounds or _find_block_bounds(data)
            is_valid = (
                len(data) <= bounds[1] + len(BLANK_LINE)
                if bounds
                else _may_be_header(data)
            )
            if not (chunk and is_valid):
                return b"", None
        is_complete = bounds and data[bounds[1] :] == BLANK_LINE
        return bytes(data), (
            offset - len(decompressor.unused_data) if is_complete else None
        )

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each well-formed candidate record.

        Payloads can contain anything, including entire archives, so false positives are possible.
        """
        magic = _GZIP_MEMBER if self._compressed else _VERSION_LINE
        for match in magic.finditer(self._data):
            if (offset := self._start + match.start()) >= self._stop:
                return
            if end := (
                self._member(offset)[1] if self._compressed else self._plain_end(offset)
            ):
                yield offset, end

    def record(self, offset: int, end: int) -> WarcRecord:
        """Read and parse the record at a pair of offsets from ``candidates``."""
        data = (
            self._member(offset)[0]
            if self._compressed
            else self._read(offset, end - offset)
        )
        return _parse_record(data)
