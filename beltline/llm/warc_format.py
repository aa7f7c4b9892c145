"""Serialize WARC 1.1 records as gzip members and locate them from any byte offset."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

VERSION = b"WARC/1.1"
HEADER_TERMINATOR = b"\r\n\r\n"
# A gzip member starts with two magic bytes followed by the compression method (8 = deflate).
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS
# Maximum size of a stored (uncompressed) deflate block, in bytes.
MAX_STORED_BLOCK = 0xFFFF
SCAN_BYTES = 1 << 16
INFLATE_BYTES = 1 << 13
READ_AHEAD_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when an archive contains bytes that are not part of a valid record."""


@dataclass(frozen=True)
class Record:
    """A WARC record and the byte range ``[start, end)`` of its gzip member."""

    start: int
    end: int
    headers: dict[str, str]  # keyed by lowercase header name
    block: bytes


def sha1_base32(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 of ``payload``, the conventional WARC digest format."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_gzip_member(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a gzip member, omitting headers whose value is ``None``."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        _format_header_line(name, value)
        for name, value in fields.items()
        if value is not None
    ]
    record = (
        b"\r\n".join([VERSION, *lines]) + HEADER_TERMINATOR + block + HEADER_TERMINATOR
    )
    return zlib.compress(record, compression_level, GZIP_WBITS)


def _format_header_line(name: str, value: object) -> bytes:
    return f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A").encode()


def split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into header fields and body, skipping the first line."""
    raw_headers, _, body = message.partition(HEADER_TERMINATOR)
    lines = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


class RangeReader:
    """Reads the records that start within a byte range of an archive of ``size`` bytes."""

    def __init__(self, file: BinaryIO, size: int, skip_damaged: bool = False):
        self._file = file
        self._size = size
        self._skip_damaged = skip_damaged
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield the records that start in ``[start, end)``, even if they extend past ``end``."""
        position = self._first_start(start, end) if start else 0
        while position is not None and position < self._size:
            # Also validate the first member past this split: the next reader would silently
            # skip it if it were corrupt.
            record = self._record_at(position)
            if record is None and not self._skip_damaged:
                raise CorruptArchiveError(f"no valid record at byte {position}")
            if position >= end:
                return
            if record:
                yield record
            position = record.end if record else self._first_start(position + 1, end)

    def _first_start(self, start: int, end: int) -> int | None:
        """Scan for the gzip magic bytes and return the offset of the first valid record, if any."""
        for chunk_start in range(start, end, SCAN_BYTES):
            chunk = self._read(
                chunk_start, min(SCAN_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1
            )
            for match in re.finditer(re.escape(GZIP_MAGIC), chunk):
                if self._starts_record(chunk_start + match.start()):
                    return chunk_start + match.start()
        return None

    def _starts_record(self, offset: int) -> bool:
        """Check that a valid member starts at ``offset`` and is not nested in another's payload.

        A payload that is itself an archive may be stored uncompressed. Its chain of members
        ends within one stored block, whereas top-level members are contiguous to the end of the
        file. Corruption also breaks the chain, so ``skip_damaged`` accepts any valid member.
        """
        position = offset
        while record := self._record_at(position):
            position = record.end
            if self._skip_damaged or position >= min(
                self._size, offset + MAX_STORED_BLOCK + 1
            ):
                return True
        return False

    def _record_at(self, start: int) -> Record | None:
        """Return the record at ``start`` if its checksum, version line and length are valid."""
        decompressor = zlib.decompressobj(GZIP_WBITS)
        content = bytearray()
        end = start
        while not decompressor.eof:
            compressed = self._read(end, INFLATE_BYTES)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not b"WARC/".startswith(content[:5]):
                return None
            end += len(compressed) - len(decompressor.unused_data)
        headers, body = split_headers(bytes(content))
        length = headers.get("content-length", "")
        if (
            not length.isdecimal()
            or body[int(length) :] != HEADER_TERMINATOR
            or "warc-type" not in headers
        ):
            return None
        return Record(start, end, headers, body[: int(length)])

    def _read(self, start: int, num_bytes: int) -> bytes:
        end = min(start + num_bytes, self._size)
        if start < self._buffer_start or end > self._buffer_start + len(self._buffer):
            self._file.seek(start)
            self._buffer, self._buffer_start = self._file.read(READ_AHEAD_BYTES), start
        return self._buffer[start - self._buffer_start : end - self._buffer_start]
