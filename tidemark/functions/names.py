"""Parse document names and derive paths, keys and shards from them.

A name is ``projects/<project>/databases/<database>/documents/<relative path>``. The relative
path alternates collection ids and document ids, and is the join key across databases.
Names are never trimmed, case-folded or normalised.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.columns import ColumnOrName, as_column

# The delimiter after the database part of a name, the id of the collection that stores
# migration metadata, and the number of verification shards.
DOCUMENTS_MARKER = "/documents/"
JOURNAL_COLLECTION = "_ShadowJournal"
SHARD_COUNT = 100


@dataclass(frozen=True)
class Database:
    """The source or destination database of a migration."""

    project: str
    database: str

    @classmethod
    def parse(cls, text: str) -> Database:
        """Parse ``projects/<project>/databases/<database>``."""
        match = re.fullmatch(r"projects/([^/]+)/databases/([^/]+)", text)
        if match is None:
            raise ValueError(
                f"{text!r} is not of the form projects/<project>/databases/<database>"
            )
        return cls(*match.groups())

    def __str__(self) -> str:
        return f"projects/{self.project}/databases/{self.database}"

    @property
    def prefix(self) -> str:
        """The prefix shared by all document names in this database."""
        return f"{self}{DOCUMENTS_MARKER}"

    def name_of(self, rel_path: ColumnOrName) -> Column:
        """Build the full document name for a relative path in this database."""
        return F.concat(F.lit(self.prefix), rel_path)


def relative_path(name: ColumnOrName) -> Column:
    """Return the substring after the first ``/documents/``, or an empty string if it is absent."""
    # Slice by byte offset so Spark does not count characters, which is several times slower.
    database_bytes = F.octet_length(F.substring_index(name, DOCUMENTS_MARKER, 1))
    start = database_bytes + (len(DOCUMENTS_MARKER) + 1)
    return F.substr(as_column(name).cast("binary"), start).cast("string")


def required_relative_path(name: ColumnOrName) -> Column:
    """Like `relative_path`, but an invalid name fails the job."""
    error_message = F.concat_ws(": ", F.lit("invalid document name"), name)
    is_valid = as_column(name).contains(DOCUMENTS_MARKER)
    return F.when(is_valid, relative_path(name)).otherwise(F.raise_error(error_message))


def root_collection(rel_path: ColumnOrName) -> Column:
    """Return the first segment of a relative path."""
    return F.substring_index(rel_path, "/", 1)


def collection_id(path: ColumnOrName) -> Column:
    """Return the second-to-last segment of a name or relative path."""
    return F.substring_index(F.substring_index(path, "/", -2), "/", 1)


def in_collection(name: ColumnOrName, collection: str) -> Column:
    """Check whether a full name belongs to a collection group, at any depth.

    The substring predicate is logically redundant, but unlike the exact match it can be pushed
    down to a Parquet scan.
    """
    return as_column(name).contains(f"/{collection}/") & (
        collection_id(name) == collection
    )


def parent_path(rel_path: ColumnOrName) -> Column:
    """Return the relative path of the parent document, or null for a top-level document."""
    length = F.length(rel_path) - F.length(F.substring_index(rel_path, "/", -2)) - 1
    return F.when(length > 0, F.left(rel_path, length))


def is_journal_document(name: ColumnOrName) -> Column:
    """Check whether the document is a direct child of a journal collection."""
    return collection_id(name) == JOURNAL_COLLECTION


def has_journal_segment(name: ColumnOrName) -> Column:
    """Check whether any segment of the name equals the journal collection id."""
    return F.concat(F.lit("/"), name, F.lit("/")).contains(f"/{JOURNAL_COLLECTION}/")


def mentions_journal(name: ColumnOrName) -> Column:
    """Check whether the name contains the journal collection id, even in a user's document id."""
    return as_column(name).contains(JOURNAL_COLLECTION)


def journal_key(source_name: ColumnOrName) -> Column:
    """Compute a document's journal key: the unpadded base64url SHA-256 of its source name."""
    unpadded = F.substring_index(F.base64(F.unhex(F.sha2(source_name, 256))), "=", 1)
    return F.replace(
        F.replace(unpadded, F.lit("+"), F.lit("-")), F.lit("/"), F.lit("_")
    )


def path_hash(rel_path: ColumnOrName) -> Column:
    """Compute the signed 32-bit, base-31 hash of a path's UTF-16 code units, as a bigint."""

    def add_code_point(acc: Column, code_point: Column) -> Column:
        # A code point above U+FFFF is encoded as a surrogate pair.
        high = F.shiftright(code_point - 0x10000, 10) + 0xD800
        low = code_point.bitwiseAND(0x3FF) + 0xDC00
        surrogate_hash = (acc * 31 + high) * 31 + low
        next_hash = F.when(code_point <= 0xFFFF, acc * 31 + code_point).otherwise(
            surrogate_hash
        )
        return next_hash.bitwiseAND(0xFFFFFFFF)

    code_points = F.transform(
        F.split(rel_path, ""), lambda character: F.ascii(character)
    )
    unsigned_hash = F.aggregate(code_points, F.lit(0).cast("long"), add_code_point)
    return F.shiftright(F.shiftleft(unsigned_hash, 32), 32)


def shard(rel_path: ColumnOrName) -> Column:
    """Return the verification shard of a relative path, which is the same in every database."""
    return (F.abs(path_hash(rel_path)) % SHARD_COUNT).cast("int")
