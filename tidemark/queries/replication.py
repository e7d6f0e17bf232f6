"""Queries that replicate data to a destination."""

from __future__ import annotations

from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import names
from tidemark.functions.checksums import digest_to_hex
from tidemark.functions.columns import or_default
from tidemark.functions.fields import content_digest
from tidemark.functions.instants import instant, seconds_and_nanos
from tidemark.plans import cutover, ingest, links
from tidemark.plans.backfill import backfill, copy_export
from tidemark.plans.inventory import scan_root_collections
from tidemark.plans.ledgers import build_range_ledger
from tidemark.plans.rehearsal import rehearse_migration
from tidemark.plans.repair import repair, repair_live
from tidemark.plans.tabulate import Field, tabulate
from tidemark.plans.typed_replica import TypedReplica
from tidemark.queries import scenario
from tidemark.queries.scenario import EXPORTED_AT, SYNC_START
from tidemark.sinks.destination import Destination
from tidemark.sources import tables
from tidemark.sources.changes import BACKFILL
from tidemark.streaming.replay import (
    replay_scan,
    replay_feed_with_crash,
    restore_event_files,
)
from tidemark.streaming.sync import (
    start_event_line_sync,
    start_live_sync,
    start_migration,
)


def backfill_database(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill an empty destination and return the latest versions with their high-water marks."""
    destination = scenario.create_empty_destination(spark)
    backfill(tables.SCAN_RESPONSES.load(spark, sf_dir), destination)
    return destination.live_rows().select(
        "doc_name", "fields_json", "journal_key", "hwm"
    )


def backfill_rerun(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the scan into the existing destination and return all documents, flagging rewrites."""
    destination = scenario.load_existing_destination(spark, sf_dir)
    backfill(tables.SCAN_RESPONSES.load(spark, sf_dir), destination)
    is_rewritten = (F.col("origin") == BACKFILL).alias("rewritten")
    return destination.live_rows().select("doc_name", "fields_json", is_rewritten)


def resumable_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill in batches with mid-scan restarts and report response outcomes per key range."""
    destination = scenario.create_empty_destination(spark)
    replay_scan(tables.SCAN_RESPONSES.load(spark, sf_dir), destination)
    return build_range_ledger(destination)


def copy_all_collections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the source export into an empty destination, regardless of collection name."""
    destination = scenario.create_empty_destination(spark)
    copy_export(tables.SOURCE_DOCS.load(spark, sf_dir), destination)
    collection_id = names.collection_id("doc_name").alias("collection_id")
    return destination.live_rows().select(
        "doc_name", collection_id, "fields_json", "hwm"
    )


def copy_root_collections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the source's root collections and copy their collection groups, as a backfill does."""
    destination = scenario.create_empty_destination(spark)
    scan_df = scan_root_collections(tables.SOURCE_DOCS.load(spark, sf_dir))
    copy_export(scan_df, destination, whole_segment=False)
    return destination.live_rows().select("doc_name", "fields_json", "hwm")


def live_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the change feed into an empty destination.

    Return its documents and tombstones with their high-water marks.
    """
    destination = scenario.create_empty_destination(spark)
    feed_stream = tables.CHANGE_EVENTS.load_stream(spark, sf_dir)
    start_live_sync(feed_stream, destination, SYNC_START).awaitTermination()
    return destination.rows().select("doc_name", "deleted", "fields_json", "hwm")


def live_sync_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the change feed into the existing destination.

    Only changes newer than the stored high-water marks are applied.
    """
    destination = scenario.load_existing_destination(spark, sf_dir)
    feed_stream = tables.CHANGE_EVENTS.load_stream(spark, sf_dir)
    start_live_sync(feed_stream, destination, SYNC_START).awaitTermination()
    return destination.live_rows().select("doc_name", "fields_json", "hwm")


def live_sync_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run live sync with restarts and a simulated crash.

    Return each document's latest change and its exact counts of applied and skipped changes.
    """
    destination = scenario.create_empty_destination(spark, tally_documents=True)
    replay_feed_with_crash(
        tables.CHANGE_EVENTS.load(spark, sf_dir), destination, SYNC_START
    )
    return (
        destination.rows()
        .join(destination.tallies(), "journal_key")
        .select(
            names.relative_path("doc_name").alias("rel_path"),
            "hwm",
            F.col("seq").alias("delivery_id"),
            "deleted",
            "applied",
            "skipped",
        )
    )


def migration_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run live sync and backfill concurrently and return non-deleted documents with their origin."""
    return (
        _build_migrated_destination(spark, sf_dir)
        .live_rows()
        .select("doc_name", "fields_json", "hwm", "origin")
    )


def migration_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deliveries and scan responses quarantined in a full migration, with reasons."""
    quarantine_df = _build_migrated_destination(spark, sf_dir).quarantine()
    return quarantine_df.select("origin", F.col("seq").alias("record_id"), "reason")


def decode_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode each delivery into a destination write or delete, or report why it was rejected."""
    store = scenario.create_scratch_store(spark)
    ingest.ingest_feed(
        tables.CHANGE_EVENTS.load(spark, sf_dir), scenario.DESTINATION, store
    )
    return ingest.read_ingested_records(store)


def event_files_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each archived event line into a change with its exact time, or a rejection reason."""
    store = scenario.create_scratch_store(spark)
    ingest.ingest_event_lines(tables.EVENT_LINES.load(spark, sf_dir), store)
    return ingest.read_ingested_records(store).drop("file_name", "fields_json")


def event_files_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the archived event lines into an empty destination.

    Return its high-water marks with nanosecond precision.
    """
    destination = scenario.create_empty_destination(spark)
    lines_stream = tables.EVENT_LINES.load_stream(spark, sf_dir)
    start_event_line_sync(lines_stream, destination, SYNC_START).awaitTermination()
    seconds, nanos = seconds_and_nanos("hwm", "hwm_nanos")
    return destination.rows().select(
        names.relative_path("doc_name").alias("rel_path"),
        "deleted",
        seconds.alias("hwm_seconds"),
        nanos.alias("hwm_nanos"),
        F.col("seq").alias("line_id"),
    )


def event_folder_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay archived event files through a watched directory and report the changes per file."""
    lines_df = tables.EVENT_LINES.load(spark, sf_dir)
    return restore_event_files(
        lines_df, scenario.create_empty_destination(spark), SYNC_START
    )


def op_requests_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each text batch's first validation error, or its insert, update and delete counts."""
    return ingest.validate_requests(tables.OP_REQUESTS.load(spark, sf_dir))


def op_requests_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply valid text batches to an empty table and return the latest write per remaining ID."""
    return ingest.load_requests(
        tables.OP_REQUESTS.load(spark, sf_dir), scenario.create_scratch_store(spark)
    )


def typed_table_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``events`` as the change log of a users table, treating error events as deletes."""
    value_cols = ["event_type", "value", "props"]
    store = scenario.create_scratch_store(spark)
    replica = TypedReplica(
        store, ["user_id"], "ts", value_cols, ties=["event_id", *value_cols]
    )
    replica.apply(
        spark.read.parquet(f"{sf_dir}/events.parquet"), F.col("event_type") == "error"
    )
    return replica.rows()


def repair_destination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile a copy of the destination with the source.

    Return the creates, overwrites and deletes that were applied.
    """
    source_df, destination_df = scenario.exports(spark, sf_dir)
    destination = scenario.create_empty_destination(spark)
    destination.load(destination_df)
    return repair(source_df, destination)


def repair_live_destination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair a destination with post-export changes and return each mismatch and its outcome."""
    destination = scenario.load_existing_destination(spark, sf_dir)
    feed_df = scenario.load_feed_with_cutoff(spark, sf_dir)
    destination.apply(feed_df.filter(F.col("received_at") > instant(EXPORTED_AT)))
    return repair_live(tables.SOURCE_DOCS.load(spark, sf_dir), destination, EXPORTED_AT)


def migrate_and_verify(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a trial migration up to the export time and diff it against the export per collection."""
    return rehearse_migration(
        tables.SCAN_RESPONSES.load(spark, sf_dir),
        tables.CHANGE_EVENTS.load(spark, sf_dir),
        tables.SOURCE_DOCS.load(spark, sf_dir),
        scenario.create_empty_destination(spark),
        scenario.create_scratch_store(spark),
        sync_start=SYNC_START,
        exported_at=EXPORTED_AT,
    )


def finalize_cutover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attempt two cutovers, each verifying a different collection, and return their outcomes."""
    outcomes = [
        cutover.finalize(
            tables.SOURCE_DOCS.load(spark, sf_dir),
            scenario.load_existing_destination(spark, sf_dir),
            scenario.load_sink_log(spark, sf_dir),
            collection=collection,
            now=EXPORTED_AT,
            report_path=scenario.new_scratch_path(spark, "report.txt"),
            cautious=False,
        )
        for collection in ("parcels", "depots")
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist([asdict(outcome) for outcome in outcomes]).drop_columns(
            "obstacles"
        ),
        "collection_id string, recent_ops bigint, src_docs bigint, dst_docs bigint, "
        "mismatching_shards int, finished boolean, journal_entries bigint",
    )


def cleanup_journal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Purge all migration metadata from the destination and return the remaining documents."""
    destination = scenario.load_existing_destination(spark, sf_dir)
    destination.purge_journal()
    return destination.documents()


def retarget_references(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rewrite source database references to point to the destination and return all documents."""
    destination = scenario.create_empty_destination(spark)
    destination.load(tables.DEST_DOCS.load(spark, sf_dir))
    retargeted_df = links.retarget_references(
        destination, scenario.SOURCE, scenario.DESTINATION
    )
    return (
        destination.documents()
        .join(retargeted_df, "doc_name", "left")
        .select(
            "doc_name",
            or_default("retargeted", 0).alias("retargeted"),
            "fields_json",
            digest_to_hex(content_digest("fields_json")).alias("content_hash"),
        )
    )


def collection_to_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert migrated ``parcels`` to a typed table, reporting type mismatches and extra fields."""
    schema = [
        Field("owner", "reference"),
        Field("state", "string"),
        Field("courier", "string"),
        Field("grams", "integer"),
        Field("fee", "double"),
        Field("seen_at", "timestamp", ["seenAt"]),
        Field("volume_depth", "integer", ["volume", "depth"]),
    ]
    documents_df = tables.DEST_DOCS.load(spark, sf_dir)
    return tabulate(
        documents_df, "parcels", schema, scenario.create_scratch_store(spark)
    )


def _build_migrated_destination(spark: SparkSession, sf_dir: str) -> Destination:
    destination = scenario.create_empty_destination(spark)
    start_migration(
        tables.SCAN_RESPONSES.load_stream(spark, sf_dir),
        tables.CHANGE_EVENTS.load_stream(spark, sf_dir),
        destination,
        SYNC_START,
        backfill_start=scenario.BACKFILL_START,
    ).awaitTermination()
    return destination
