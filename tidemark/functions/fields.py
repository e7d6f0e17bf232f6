"""Column functions over ``fields_json``, a document's type-tagged fields as a JSON string.

Key order, whitespace and escaping are ignored, and null is treated as having no fields. Malformed
input fails the job, so no document is silently excluded from a checksum.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tidemark.functions import field_encoding
from tidemark.functions.columns import ColumnOrName, as_column, or_default
from tidemark.functions.field_encoding import content_hash, digests, walk_fields

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(field_encoding)

# In compact JSON this can only match a reference: quotes inside strings are escaped, and a field
# that happens to be called "referenceValue" holds an object rather than a string.
_REFERENCE_PATTERN = r'\{"referenceValue":"((?:[^"\\]++|\\.)*+)"\}'
# Matches from the end of the previous match through the next -0 outside a string literal.
_NEGATIVE_ZERO_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"-]++|(?<=[eE])-|-(?!0[\s,}\]]))*+)-0'
)


def _apply_document_udf(
    func: Callable[[dict], object], return_type: pa.DataType, fields_json: ColumnOrName
) -> Column:
    def read_fields(texts: pa.Array) -> pa.Array:
        # Parse integers as strings so that the double -0 keeps its sign.
        parse = json.JSONDecoder(parse_int=str).decode
        results = []
        for text in texts.to_numpy(zero_copy_only=False):
            try:
                results.append(func({} if text is None else parse(text)))
            except (
                ValueError,
                KeyError,
                TypeError,
                AttributeError,
                struct.error,
            ) as error:
                raise ValueError(f"unreadable document fields: {text:.200}") from error
        return pa.array(results, return_type)

    return F.arrow_udf(read_fields, from_arrow_type(return_type))(fields_json)


def field_digests(fields_json: ColumnOrName) -> Column:
    """Compute two 32-byte digests in one pass, as ``struct<content_hash, fingerprint>``.

    ``content_hash`` is the portable hash used in shard checksums and reports. ``fingerprint``
    matches if and only if the fields have the same names, kinds and values at every depth.
    """
    return_type = pa.struct({"content_hash": pa.binary(), "fingerprint": pa.binary()})
    return _apply_document_udf(digests, return_type, fields_json)


def content_digest(fields_json: ColumnOrName) -> Column:
    """Compute only the ``content_hash`` of `field_digests`."""
    return _apply_document_udf(content_hash, pa.binary(), fields_json)


def field_kinds(fields_json: ColumnOrName) -> Column:
    """List all fields as ``array<struct<field_path, kind>>``, recursing into maps, not arrays."""

    def extract_kinds(fields: dict) -> list[tuple]:
        return [(pointer, kind) for pointer, kind, _ in walk_fields(fields)]

    entry_type = pa.struct({"field_path": pa.string(), "kind": pa.string()})
    return _apply_document_udf(extract_kinds, pa.list_(entry_type), fields_json)


def field_values(fields_json: ColumnOrName) -> Column:
    """Like `field_kinds`, plus each value's ``fingerprint`` (null for a map, not its entries)."""

    def extract_values(fields: dict) -> list[tuple]:
        return [
            (pointer, kind, None if kind == "map" else digests({"": value})[1])
            for pointer, kind, value in walk_fields(fields)
        ]

    entry_type = pa.struct(
        {"field_path": pa.string(), "kind": pa.string(), "fingerprint": pa.binary()}
    )
    return _apply_document_udf(extract_values, pa.list_(entry_type), fields_json)


def references(fields_json: ColumnOrName) -> Column:
    """Extract referenced document names at any depth as ``array<string>``, keeping duplicates."""
    compact_json = F.get_json_object(or_default(fields_json, "{}"), "$")
    return F.transform(
        F.regexp_extract_all(compact_json, F.lit(_REFERENCE_PATTERN), 1), _unescape
    )


def retargeted(fields_json: ColumnOrName, old_prefix: str, new_prefix: str) -> Column:
    """Replace ``old_prefix`` with ``new_prefix`` in references and return compact JSON."""

    def build_reference_prefix(prefix: str) -> Column:
        return F.lit('{"referenceValue":' + json.dumps(prefix, ensure_ascii=False)[:-1])

    compact_json = F.get_json_object(
        preserve_signed_zeros(or_default(fields_json, "{}")), "$"
    )
    return F.replace(
        compact_json,
        build_reference_prefix(old_prefix),
        build_reference_prefix(new_prefix),
    )


def preserve_signed_zeros(json_text: ColumnOrName) -> Column:
    """Rewrite each JSON number ``-0`` as ``-0.0`` so that Spark's parser preserves the sign."""
    text = as_column(json_text)
    rewritten = F.regexp_replace(text, _NEGATIVE_ZERO_PATTERN, "$1-0.0")
    return F.when(text.rlike(r"-0[\s,}\]]"), rewritten).otherwise(text)


def _unescape(text: Column) -> Column:
    parsed = F.get_json_object(F.concat(F.lit('["'), text, F.lit('"]')), "$[0]")
    return F.when(text.contains("\\"), parsed).otherwise(text)
