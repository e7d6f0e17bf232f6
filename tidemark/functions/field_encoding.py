"""Canonical binary encoding of a document's fields.

Fields are JSON objects of tagged values, such as ``{"n": {"integerValue": "7"}}``, nested to any
depth. Spark has no recursive expressions, so this traversal is the only per-row Python step.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime

# Defines the content hash format by mapping each JSON type key to its type name and tag byte.
KINDS = {
    None: ("unset", b"\x00"),
    "stringValue": ("string", b"\x01"),
    "integerValue": ("integer", b"\x02"),
    "doubleValue": ("double", b"\x03"),
    "booleanValue": ("boolean", b"\x04"),
    "timestampValue": ("timestamp", b"\x05"),
    "nullValue": ("null", b"\x06"),
    "referenceValue": ("reference", b"\x07"),
    "geoPointValue": ("geopoint", b"\x08"),
    "arrayValue": ("array", b"\x09"),
    "mapValue": ("map", b"\x0a"),
    "bytesValue": ("bytes", b"\x0b"),
}

_UNSET = {None: None}
_TIMESTAMP = re.compile(r"(.{19})(?:\.(\d{1,9}))?(Z|[+-]\d\d:\d\d)")


def _encode_double(number: float | str) -> bytes:
    return struct.pack(">d", float(number))


def _encode_timestamp(text: str) -> bytes:
    date_time, fraction, utc_offset = _TIMESTAMP.fullmatch(text).groups("")
    seconds = int(datetime.fromisoformat(date_time + utc_offset).timestamp())
    return struct.pack(">qi", seconds, int(fraction.ljust(9, "0")))


_SCALAR_BYTES = {
    None: lambda _: b"",
    "stringValue": str.encode,
    "integerValue": lambda digits: struct.pack(">q", int(digits)),
    "doubleValue": _encode_double,
    "booleanValue": lambda flag: b"\x01" if flag else b"\x00",
    "timestampValue": _encode_timestamp,
    "nullValue": lambda _: b"",
    "referenceValue": str.encode,
    "geoPointValue": lambda point: _encode_double(point.get("latitude", 0))
    + _encode_double(point.get("longitude", 0)),
    "bytesValue": lambda text: base64.urlsafe_b64decode(text + "=="),
}


def _encode_fields(
    fields: dict, chunks: list[bytes], container_sizes: list[int]
) -> None:
    names = sorted(fields)
    if not "".join(names).isascii():
        names.sort(key=lambda name: name.encode("utf-16-be"))
    container_sizes.append(len(names))
    for name in names:
        chunks.append(name.encode())
        _encode_value(fields[name], chunks, container_sizes)


def _encode_value(value: dict, chunks: list[bytes], container_sizes: list[int]) -> None:
    ((type_key, payload),) = (value or _UNSET).items()
    tag = KINDS[type_key][1]
    if type_key == "mapValue":
        chunks.append(tag)
        _encode_fields(payload.get("fields") or {}, chunks, container_sizes)
    elif type_key == "arrayValue":
        elements = payload.get("values") or ()
        chunks.append(tag)
        container_sizes.append(len(elements))
        for element in elements:
            _encode_value(element, chunks, container_sizes)
    else:
        chunks.append(tag + _SCALAR_BYTES[type_key](payload))


def content_hash(fields: dict) -> bytes:
    """Compute only the content hash of a document's fields. See `digests`."""
    chunks: list[bytes] = []
    _encode_fields(fields, chunks, [])
    return hashlib.sha256(b"".join(chunks)).digest()


def digests(fields: dict) -> tuple[bytes, bytes]:
    """Compute the content hash and fingerprint of a document's fields.

    The content hash concatenates names, tags and values without delimiters, so different documents
    can collide. The fingerprint adds chunk lengths and container sizes, so only equal fields match.
    """
    chunks: list[bytes] = []
    container_sizes: list[int] = []
    _encode_fields(fields, chunks, container_sizes)
    content_digest = hashlib.sha256(b"".join(chunks)).digest()
    lengths = [len(chunks), *map(len, chunks), *container_sizes]
    fingerprint = hashlib.sha256(
        content_digest + struct.pack(f">{len(lengths)}I", *lengths)
    ).digest()
    return content_digest, fingerprint


def walk_fields(fields: dict, parent: str = "") -> Iterator[tuple[str, str, dict]]:
    """Yield each field's JSON pointer, type name and value, recursing into maps but not arrays."""
    for name, value in fields.items():
        ((type_key, payload),) = (value or _UNSET).items()
        pointer = f"{parent}/{name.replace('~', '~0').replace('/', '~1')}"
        yield pointer, KINDS[type_key][0], value
        if type_key == "mapValue":
            yield from walk_fields(payload.get("fields") or {}, pointer)
