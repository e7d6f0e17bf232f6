"""Inspect the high-water mark journal and the stale writes it blocks at the destination."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.files.scratch import materialize
from tidemark.functions import names
from tidemark.functions.instants import Instant, instant
from tidemark.functions.names import Database
from tidemark.operators.comparison import get_user_documents
from tidemark.operators.marks import COMBINED_ARRIVAL_ORDER, FEED_ORDER, is_newer
from tidemark.operators.running import preceding_max, with_window_columns
from tidemark.operators.skew import join_dimension
from tidemark.operators.versions import get_latest_per_key
from tidemark.sources.changes import BACKFILL, LIVE, combine


def look_up_high_water_marks(pending: DataFrame, journal: DataFrame) -> DataFrame:
    """Compare each pending mutation with its stored high-water mark, ignoring other mutations."""
    entries = journal.withColumn("in_journal", F.lit(True))
    lookups = pending.select("seq", "journal_key", "commit_time")
    return join_dimension(lookups, entries, ["journal_key"], spread_by=["seq"]).select(
        "seq",
        "journal_key",
        F.isnotnull("in_journal").alias("in_journal"),
        F.col("hwm").alias("stored_hwm"),
        is_newer("commit_time", "hwm").alias("is_newer"),
    )


def audit_journal(
    documents: DataFrame,
    journal: DataFrame,
    source_database: Database,
    exported_at: Instant,
) -> DataFrame:
    """Reconcile a destination's journal with its documents, returning only inconsistencies.

    ``finding`` is the first that applies: ``no_entry`` or ``no_mark``, where a stale change could
    overwrite the document; ``future_mark``, which blocks valid changes; or ``no_document``.
    """
    join_key = names.journal_key(source_database.name_of("rel_path"))
    document_keys = get_user_documents(documents).select(
        join_key.alias("journal_key"), "rel_path"
    )
    finding = (
        F.when(F.isnull("has_entry"), "no_entry")
        .when(F.isnull("hwm"), "no_mark")
        .when(F.col("hwm") > instant(exported_at), "future_mark")
        .when(F.isnull("rel_path"), "no_document")
    )
    return (
        document_keys.join(
            journal.withColumn("has_entry", F.lit(True)), "journal_key", "full"
        )
        .select("journal_key", finding.alias("finding"), "rel_path", "hwm")
        .filter(F.isnotnull("finding"))
    )


def tombstones(changes: DataFrame, scanned: DataFrame) -> DataFrame:
    """Find documents whose latest change is a delete, and count the stale writes each one blocks.

    ``blocked_live`` counts live writes that arrived after the delete. ``blocked_backfill`` counts
    scanned versions that are no newer than the delete.
    """
    latest = get_latest_per_key(
        changes.select(*FEED_ORDER.columns, "deleted"), FEED_ORDER
    )
    columns = ["rel_path", "commit_time AS deleted_at", "seq AS deleted_by"]
    deletes = materialize(latest.filter("deleted").selectExpr(*columns), "tombstones")
    writes = combine(changes.filter(~F.col("deleted")), scanned)
    joined = join_dimension(
        writes,
        deletes,
        ["rel_path"],
        spread_by=["origin", "seq"],
        how="inner",
        likely_small=True,
    )
    origin = F.col("origin")
    is_blocked_live = (origin == LIVE) & (F.col("seq") > F.col("deleted_by"))
    is_blocked_backfill = (origin == BACKFILL) & (
        F.col("commit_time") <= F.col("deleted_at")
    )
    # Union the deletes back in to retain tombstones that have no matching writes.
    return (
        joined.unionByName(deletes, allowMissingColumns=True)
        .groupBy("rel_path", "deleted_at")
        .agg(
            F.count_if(is_blocked_live).alias("blocked_live"),
            F.count_if(is_blocked_backfill).alias("blocked_backfill"),
        )
    )


def find_backfill_races(changes: DataFrame, scanned: DataFrame) -> DataFrame:
    """Find scanned documents that arrived after a live change, with the high-water mark outcome.

    This is an as-of join, implemented as a running maximum over both inputs in arrival order to
    avoid a many-to-many join for documents with many scans and many changes.
    """
    # The maximum of this struct is the latest commit, with ties broken by earliest delivery.
    change = F.struct("commit_time", F.bitwise_not("seq").alias("earliness"), "deleted")
    arrivals = combine(changes, scanned).withColumn(
        "change", F.when(F.col("origin") == LIVE, change)
    )
    windowed = with_window_columns(
        arrivals, ["rel_path"], COMBINED_ARRIVAL_ORDER, leader=preceding_max("change")
    )
    scan_time = F.col("commit_time")
    live_time = F.col("leader.commit_time")
    outcome = (
        F.when(scan_time > live_time, "scan_newer")
        .when(scan_time == live_time, "same_version")
        .when(F.col("leader.deleted"), "revival_blocked")
        .otherwise("overwrite_blocked")
    )
    return windowed.filter(
        (F.col("origin") == BACKFILL) & F.isnotnull("leader")
    ).select(
        F.col("seq").alias("response_id"),
        "rel_path",
        scan_time.alias("scan_time"),
        live_time.alias("live_time"),
        outcome.alias("outcome"),
    )
