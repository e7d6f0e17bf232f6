"""Serialize and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3
_READ_CHUNK_BYTES = 1 << 14


@dataclass(frozen=True)
class WarcRecord:
    """A parsed WARC record: its header fields, keyed by lowercase name, and its content block.

    `offset` and `length` locate the compressed record in the archive.
    """

    fields: dict[str, str]
    block: bytes
    offset: int
    length: int


def format_message(start_line: str, fields: Mapping[str, object], body: bytes) -> bytes:
    """Serialize a WARC record or an HTTP message, omitting fields whose value is None."""
    header_lines = [
        f"{name}: {value}" for name, value in fields.items() if value is not None
    ]
    return "\r\n".join([start_line, *header_lines]).encode() + _BLANK_LINE + body


def parse_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Parse a message into its start line, header fields (keyed by lowercase name) and body."""
    header, _, body = message.partition(_BLANK_LINE)
    start_line, *header_lines = header.decode(errors="replace").split("\r\n")
    pairs = (line.partition(":") for line in header_lines)
    return start_line, {name.lower(): value.strip() for name, _, value in pairs}, body


def compress_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record and compress it as a single gzip member."""
    record = format_message("WARC/1.1", {**fields, "Content-Length": len(block)}, block)
    return zlib.compress(record + _BLANK_LINE, _COMPRESSION_LEVEL, _GZIP_WBITS)


def read_records(archive: memoryview) -> Iterator[WarcRecord]:
    """Yield the records of an archive, raising `ValueError` if one is truncated or malformed."""
    offset = 0
    while offset < len(archive):
        content, end = _inflate_member(archive, offset)
        version, fields, body = parse_message(content)
        content_length = int(fields.get("content-length", len(body)))
        if not version.startswith("WARC/") or body[content_length:] != _BLANK_LINE:
            raise ValueError(f"no single WARC record at offset {offset}")
        yield WarcRecord(fields, body[:content_length], offset, end - offset)
        offset = end


def _inflate_member(archive: memoryview, offset: int) -> tuple[bytes, int]:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    position = offset
    while not decompressor.eof:
        chunk = archive[position : position + _READ_CHUNK_BYTES]
        if not chunk:
            raise ValueError(f"the record at offset {offset} is cut off")
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error as error:
            raise ValueError(f"the record at offset {offset} is damaged") from error
        position += len(chunk)
    return b"".join(parts), position - len(decompressor.unused_data)
