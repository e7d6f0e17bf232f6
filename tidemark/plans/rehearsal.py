"""Dry-run a full migration on archived input and verify it against a source export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import names
from tidemark.functions.instants import Instant, instant
from tidemark.operators.comparison import (
    union_sides,
    key_by_path,
    diff_documents,
    hash_string_columns,
    difference_counts,
)
from tidemark.operators.marks import apply_sync_start_cutoff
from tidemark.plans.backfill import exclude_journal
from tidemark.plans.report import difference_line
from tidemark.sinks.destination import Destination
from tidemark.sinks.store import Store
from tidemark.sources.changes import combine, decode_feed, decode_scan


def rehearse_migration(
    scan_responses: DataFrame,
    change_events: DataFrame,
    source: DataFrame,
    destination: Destination,
    report_store: Store,
    *,
    sync_start: Instant,
    exported_at: Instant,
) -> DataFrame:
    """Apply the changes received by ``exported_at`` and compare the result with ``source``.

    Writes every difference to the ``differences`` table in ``report_store``. Returns, per
    collection, the document count on each side and the missing, extra and mismatched counts.
    """
    live_changes = apply_sync_start_cutoff(decode_feed(change_events), sync_start)
    changes = combine(live_changes, exclude_journal(decode_scan(scan_responses)))
    destination.apply(changes.filter(F.col("received_at") <= instant(exported_at)))

    migrated = destination.documents()
    unioned = union_sides(
        key_by_path(exclude_journal(source)), key_by_path(exclude_journal(migrated))
    )
    collection = names.collection_id("rel_path").alias("collection_id")
    doc_diffs = diff_documents(unioned, keep=["content_hash"]).select(
        "*", *hash_string_columns()
    )
    report_lines = doc_diffs.select(
        collection, "kind", "rel_path", difference_line().alias("line_text")
    )
    differences = report_store.publish("differences", report_lines)

    in_source = F.col("in_source")
    doc_counts = F.count_if(in_source).alias("src_docs"), F.count_if(~in_source).alias(
        "dst_docs"
    )
    docs_and_diffs = unioned.select(collection, in_source).unionByName(
        differences, allowMissingColumns=True
    )
    return docs_and_diffs.groupBy("collection_id").agg(
        *doc_counts, *difference_counts()
    )
