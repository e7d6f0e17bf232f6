"""Backfill the data that existed in the source before the live sync started."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from tidemark.functions import names
from tidemark.sinks.destination import Destination
from tidemark.sources.changes import (
    FILTERED,
    decode_export,
    decode_ranges,
    decode_scan,
    mark_unusable,
)


def exclude_journal(df: DataFrame, *, whole_segment: bool = False) -> DataFrame:
    """Filter out journal documents left in the source by an earlier migration.

    By default, any ``doc_name`` containing the journal's collection id is dropped.
    ``whole_segment`` requires a full path segment match, which keeps user documents whose id only
    contains it as a substring.
    """
    return df.filter(~_is_journal(whole_segment))


def scan_responses_to_changes(
    scan_responses: DataFrame, *, whole_segment: bool = False
) -> DataFrame:
    """Convert every scan response to a change, so that each key range can be fully reconciled.

    Rows that `exclude_journal` would drop are marked as filtered instead.
    """
    return mark_unusable(
        decode_ranges(scan_responses), _is_journal(whole_segment), FILTERED
    )


def backfill(
    scan_responses: DataFrame,
    destination: Destination,
    run_id: str | None = None,
    *,
    whole_segment: bool = False,
) -> int:
    """Merge a bulk scan into a destination and return the number of documents written.

    A scanned version is written only if it is newer than the document's high-water mark, so it
    never overwrites live changes or restores deleted documents, and a rerun writes nothing.
    Pass a ``run_id`` to also avoid double-counting operations on retry.
    """
    changes = exclude_journal(decode_scan(scan_responses), whole_segment=whole_segment)
    return destination.apply(changes, run_id)


def copy_export(
    documents: DataFrame,
    destination: Destination,
    run_id: str | None = None,
    *,
    whole_segment: bool = True,
) -> int:
    """Merge an export like `backfill`. A full export also covers collections that a scan misses.

    Document names are unique in an export, so loading into an empty destination needs no shuffle.
    """
    changes = exclude_journal(decode_export(documents), whole_segment=whole_segment)
    return destination.apply(changes, run_id, unique=True)


def _is_journal(whole_segment: bool) -> Column:
    return (names.has_journal_segment if whole_segment else names.mentions_journal)(
        "doc_name"
    )
