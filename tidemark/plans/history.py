"""Reconstruct the source database's history from its scan and change feed."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.files.scratch import materialize
from tidemark.functions import names
from tidemark.functions.instants import HOUR, Instant, floor_time, instant
from tidemark.operators.marks import COMBINED_ORDER, FEED_ORDER
from tidemark.operators.running import next_value, preceding_sum, with_window_columns
from tidemark.operators.versions import VersionOrder, get_latest_per_key
from tidemark.sources.changes import (
    DELETE,
    LIVE,
    WRITE,
    combine,
    decode_feed,
    mutations,
    get_valid_scan_documents,
)


def get_known_versions(
    scan_responses: DataFrame, change_events: DataFrame
) -> DataFrame:
    """Return every source document version in the scan or change feed, including deletes."""
    return combine(
        mutations(decode_feed(change_events)), get_valid_scan_documents(scan_responses)
    )


def snapshot(versions: DataFrame, read_time: Instant) -> DataFrame:
    """Return the source snapshot as of ``read_time``: ``rel_path, fields_json, version_time``."""
    documents = _get_documents_as_of(versions, read_time, "fields_json")
    return documents.selectExpr(
        "rel_path", "fields_json", "commit_time AS version_time"
    )


def had_arrived(read_time: Instant, sync_start: Instant) -> Column:
    """Check whether a version reached a writer by ``read_time`` and passes that writer's filter."""
    is_after_sync_start = F.col("commit_time") > instant(sync_start)
    is_backfill_eligible = ~names.mentions_journal("doc_name")
    is_accepted = F.when(F.col("origin") == LIVE, is_after_sync_start).otherwise(
        is_backfill_eligible
    )
    return is_accepted & (F.col("received_at") <= instant(read_time))


def get_snapshots_as_of(
    versions: DataFrame, read_time: Instant, sync_start: Instant
) -> tuple[DataFrame, DataFrame]:
    """Return source and destination snapshots as of ``read_time`` for any verification job.

    Both use the source's document names, which is safe because the join key is the relative path.
    """

    def build_export(visible_versions: DataFrame) -> DataFrame:
        columns = ["doc_name", "fields_json", "create_time"]
        return _get_documents_as_of(visible_versions, read_time, *columns).selectExpr(
            *columns, "commit_time AS update_time"
        )

    return build_export(versions), build_export(
        versions.filter(had_arrived(read_time, sync_start))
    )


def compact_log(changes: DataFrame, period: timedelta = HOUR) -> DataFrame:
    """Keep the latest mutation per document and arrival period, counting the rest as ``dropped``.

    Deletes are retained like writes, so replaying the compacted log produces the same destination.
    """
    projected = changes.select(
        floor_time("received_at", period).alias("period_start"),
        *FEED_ORDER.columns,
        "deleted",
        "fields_json",
    )
    period_order = replace(FEED_ORDER, keys=["period_start", "rel_path"])
    return get_latest_per_key(
        projected, period_order, (F.count("*") - 1).alias("dropped")
    ).select(
        "period_start",
        "rel_path",
        F.col("seq").alias("delivery_id"),
        F.col("commit_time").alias("event_time"),
        "deleted",
        "fields_json",
        "dropped",
    )


def build_version_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per written version.

    Each row is valid from its commit until the document's next commit, so a point-in-time query
    needs only a filter. Deliveries are deduplicated by document and commit time, keeping the first.
    """
    commits = get_latest_per_key(
        changes.select("rel_path", "commit_time", "seq", "deleted", "fields_json"),
        VersionOrder(keys=["rel_path", "commit_time"], newest=[], ties=["seq"]),
    )
    is_write = ~F.col("deleted")
    with_successor = with_window_columns(
        materialize(commits, "versions"),
        ["rel_path"],
        ["commit_time"],
        earlier_writes=preceding_sum(is_write.cast("long")),
        successor=next_value(F.struct("commit_time", "deleted")),
    )
    ended_by_delete = F.col("successor.deleted")
    return with_successor.filter(is_write).select(
        "rel_path",
        F.col("commit_time").alias("valid_from"),
        F.col("successor.commit_time").alias("valid_to"),
        F.when(ended_by_delete, DELETE).when(~ended_by_delete, WRITE).alias("ended_by"),
        (F.col("earlier_writes") + 1).alias("version_no"),
        "fields_json",
    )


def _get_documents_as_of(
    versions: DataFrame, read_time: Instant, *columns: str
) -> DataFrame:
    """Return the latest version, with ``columns``, of each document existing at ``read_time``."""
    committed = versions.filter(F.col("commit_time") <= instant(read_time))
    projected = committed.select(*COMBINED_ORDER.columns, "deleted", *columns)
    return get_latest_per_key(projected, COMBINED_ORDER).filter(~F.col("deleted"))
