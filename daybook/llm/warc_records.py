"""Low-level WARC I/O: record serialization, header parsing and streaming archive reads."""

from __future__ import annotations

import io
import re
import struct
import zlib
from collections.abc import Iterable

from daybook.tasks import register_module_by_value

register_module_by_value(__name__)

RECORD_END = b"\r\n\r\n"

# Gzip header up to the "sl" extra field, which stores a member's compressed and uncompressed sizes.
_GZIP_MEMBER_HEADER = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_MEMBER_HEAD_BYTES = len(_GZIP_MEMBER_HEADER) + 8
_MEMBER_TAIL_BYTES = 8
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNK_START = re.compile(rb"\r?\n?([0-9a-fA-F]+)[^\n]*\n")
_HEAD_BYTES, _READ_BYTES = 1 << 10, 1 << 13


def pack_record(headers: Iterable[tuple[str, str]], block: bytes, level: int) -> bytes:
    """Serialize a record as a gzip member with size metadata, or uncompressed if ``level`` is 0."""
    fields = [*headers, ("Content-Length", str(len(block)))]
    lines = [f"{name}: {value}" for name, value in fields if value is not None]
    if any("\r" in line or "\n" in line for line in lines):
        raise ValueError("A WARC header cannot hold a line break")
    record = b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), RECORD_END, block, RECORD_END]
    )
    if not level:
        return record
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    sizes = struct.pack(
        "<II", _MEMBER_HEAD_BYTES + len(compressed) + _MEMBER_TAIL_BYTES, len(record)
    )
    return (
        _GZIP_MEMBER_HEADER
        + sizes
        + compressed
        + struct.pack("<II", zlib.crc32(record), len(record))
    )


def parse_headers(raw_header: bytes) -> tuple[str, dict[str, str]]:
    """Parse a WARC or HTTP header into its first line and its fields, keyed by lower-case name."""
    first_line, *lines = re.sub(
        r"\r?\n[ \t]+", " ", raw_header.decode(errors="replace").strip()
    ).split("\n")
    fields = (line.partition(":") for line in lines)
    return first_line.strip(), {
        name.strip().lower(): value.strip() for name, _, value in fields
    }


def decode_chunked(body: bytes) -> bytes:
    """Decode HTTP chunked transfer encoding. A body that is not chunked is returned unchanged."""
    chunks, offset = [], 0
    while chunk_header := _CHUNK_START.match(body, offset):
        size = int(chunk_header[1], 16)
        if not size:
            return b"".join(chunks)
        offset = min(chunk_header.end() + size, len(body))
        chunks.append(body[chunk_header.end() : offset])
    return body


class ArchiveStream:
    """Buffered reader for uncompressed or gzipped archives that decompresses on demand."""

    def __init__(self, file: io.BufferedReader, size: int):
        self._file = file
        self._size = size
        self._buffer = bytearray()
        self._is_gzipped = file.peek(2).startswith(b"\x1f\x8b")
        self._inflater = None
        self._member_end = None
        self._member_left = 0

    def read_head(self, limit: int) -> bytes:
        """Read through the next blank line, stopping early at ``limit`` bytes or EOF."""
        while not (terminator := _HEADER_END.search(self._buffer, 0, limit)):
            if len(self._buffer) >= limit or not self._fill(
                _HEAD_BYTES + len(self._buffer)
            ):
                return self.read(min(len(self._buffer), limit))
        return self.read(terminator.end())

    def read(self, size: int) -> bytes:
        while len(self._buffer) < size:
            if not self._fill(size - len(self._buffer) + _HEAD_BYTES):
                raise EOFError("The archive ends inside a record")
        data = bytes(self._buffer[:size])
        del self._buffer[:size]
        return data

    def skip(self, size: int) -> None:
        """Skip ``size`` bytes, seeking if the file is uncompressed or the member size is known."""
        while size > len(self._buffer):
            size -= len(self._buffer)
            self._buffer.clear()
            if not self._is_gzipped:
                return self._seek(self._file.tell() + size)
            if self._inflater and self._member_end and size == self._member_left:
                return self._seek(self._member_end)
            if not self._fill(min(size, 1 << 20)):
                raise EOFError("The archive ends inside a record")
        del self._buffer[:size]

    def _seek(self, position: int) -> None:
        if position > self._size:
            raise EOFError("The archive ends inside a record")
        self._file.seek(position)
        self._inflater = None

    def _fill(self, max_bytes: int) -> bool:
        """Add up to ``max_bytes`` bytes to the buffer. Return False at EOF."""
        if not self._is_gzipped:
            data = self._file.read(min(max_bytes, self._size))
            self._buffer += data
            return bool(data)
        if not self._inflater and not self._open_member():
            return False
        compressed = self._inflater.unconsumed_tail or self._file.read(_READ_BYTES)
        data = self._inflater.decompress(compressed, max_bytes)
        if not compressed and not data:
            raise EOFError("The archive ends inside a gzip member")
        self._buffer += data
        self._member_left -= len(data)
        if self._inflater.eof:
            self._seek(self._file.tell() - len(self._inflater.unused_data))
        return True

    def _open_member(self) -> bool:
        start = self._file.tell()
        header = self._file.read(_MEMBER_HEAD_BYTES)
        self._file.seek(start)
        self._member_end = None
        if (
            header[:4] == _GZIP_MEMBER_HEADER[:4]
            and header[10:-8] == _GZIP_MEMBER_HEADER[10:]
        ):
            compressed_size, self._member_left = struct.unpack("<II", header[-8:])
            self._member_end = start + compressed_size
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS) if header else None
        return bool(header)
