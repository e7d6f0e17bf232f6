"""Configuration and input loaders for the migration scenario used by the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.files.scratch import create_scratch_dir
from tidemark.functions.names import Database
from tidemark.operators.marks import apply_sync_start_cutoff
from tidemark.plans.history import get_known_versions
from tidemark.sinks.destination import Destination
from tidemark.sinks.store import Store
from tidemark.sources import tables
from tidemark.sources.changes import decode_feed, mutations, get_valid_scan_documents
from tidemark.sources.logs import filter_sink_entries

SOURCE = Database("oldhome", "main")
DESTINATION = Database("newhome", "main")
VERIFIED_COLLECTION = "parcels"

MONITORING_START = "2026-03-10T08:00:00Z"
SYNC_START = "2026-03-10T08:10:00Z"
BACKFILL_START = "2026-03-10T08:12:00Z"
EXPORTED_AT = "2026-03-10T12:00:00Z"
MONITORING_END = "2026-03-10T16:00:00Z"


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in a scratch directory."""
    return str(create_scratch_dir(spark, "output") / name)


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in a scratch directory."""
    return Store(spark, create_scratch_dir(spark, "store"))


def create_empty_destination(
    spark: SparkSession, *, tally_documents: bool = False, keep_log: bool = False
) -> Destination:
    """Create an empty destination in a scratch directory."""
    dest_dir = create_scratch_dir(spark, "destination")
    return Destination.create(
        spark,
        dest_dir,
        SOURCE,
        DESTINATION,
        tally_documents=tally_documents,
        keep_log=keep_log,
    )


def load_existing_destination(spark: SparkSession, sf_dir: str) -> Destination:
    """Create a writable copy of the exported destination and its journal."""
    destination = create_empty_destination(spark)
    documents_df = tables.DEST_DOCS.load(spark, sf_dir)
    destination.load(documents_df, tables.DEST_JOURNAL.load(spark, sf_dir))
    return destination


def exports(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the source and destination document exports, in that order."""
    return tables.SOURCE_DOCS.load(spark, sf_dir), tables.DEST_DOCS.load(spark, sf_dir)


def load_feed_with_cutoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and decode the full change feed, flagging events at or before the sync start."""
    return apply_sync_start_cutoff(
        decode_feed(tables.CHANGE_EVENTS.load(spark, sf_dir)), SYNC_START
    )


def load_all_mutations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all change feed mutations, regardless of commit time."""
    return mutations(decode_feed(tables.CHANGE_EVENTS.load(spark, sf_dir)))


def load_synced_mutations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the change feed mutations committed after the sync start."""
    return mutations(
        decode_feed(tables.CHANGE_EVENTS.load(spark, sf_dir)), after=SYNC_START
    )


def scanned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the valid documents from the backfill scan, including entries from old journals."""
    return get_valid_scan_documents(tables.SCAN_RESPONSES.load(spark, sf_dir))


def load_source_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load every source document version found in the backfill scan or the change feed."""
    return get_known_versions(
        tables.SCAN_RESPONSES.load(spark, sf_dir),
        tables.CHANGE_EVENTS.load(spark, sf_dir),
    )


def load_sink_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the live sink's log entries."""
    return filter_sink_entries(tables.SINK_LOGS.load(spark, sf_dir))
