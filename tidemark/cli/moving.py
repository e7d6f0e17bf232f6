"""Commands that write to a destination or ingest raw input."""

from __future__ import annotations

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import SparkSession

from tidemark.cli import options
from tidemark.cli.options import (
    command,
    get_or_create_destination,
    mutually_exclusive,
    optional,
    required,
    seconds,
)
from tidemark.functions.instants import parse_instant
from tidemark.plans import ingest
from tidemark.plans.backfill import backfill, copy_export
from tidemark.plans.cutover import BackfillTooEarlyError, get_scan_start
from tidemark.plans.links import retarget_references
from tidemark.sinks.destination import Destination
from tidemark.sinks.store import Store
from tidemark.sources import tables
from tidemark.sources.event_files import read_line_files
from tidemark.sources.op_requests import read_request_files
from tidemark.streaming import sync
from tidemark.streaming.runner import StreamOptions

_EVENT_LINES = optional("--event-lines", "Parquet table of JSON event lines")
_EVENT_FILES = optional("--event-files", "folder of JSON-lines event files")
_RUN_ID = optional(
    "--run-id", "a name for this run; a run of the same name is not repeated"
)


@command(
    "migrate",
    *options.MIGRATION_OPTIONS,
    options.SCAN,
    options.FEED,
    options.SYNC_START,
    optional(
        "--backfill-start", "default: the scan's first read time", type=parse_instant
    ),
    optional(
        "--every",
        "seconds between batches",
        type=seconds,
        default=timedelta(seconds=10),
    ),
    optional(
        "--until-caught-up", "stop once no more files are waiting", action="store_true"
    ),
)
def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Stream the change feed and scan into the destination, resuming from the last checkpoint."""
    backfill_start = args.backfill_start or get_scan_start(
        tables.SCAN_RESPONSES.read(spark, args.scan)
    )
    if backfill_start is None:
        raise BackfillTooEarlyError(
            "the scan has no responses yet, so give its --backfill-start"
        )
    sync.start_migration(
        tables.SCAN_RESPONSES.read_stream(spark, args.scan),
        tables.CHANGE_EVENTS.read_stream(spark, args.feed),
        get_or_create_destination(spark, args),
        args.sync_start,
        StreamOptions(None if args.until_caught_up else args.every),
        backfill_start=backfill_start,
    ).awaitTermination()


@command(
    "backfill",
    *options.MIGRATION_OPTIONS,
    mutually_exclusive(
        optional("--scan", "Parquet scan responses, copied in one commit"),
        optional("--scan-folder", "the same, copied in batches that outlast a stop"),
        optional("--export", "Parquet export of the source"),
    ),
    optional(
        "--whole-segment",
        "keep ids that merely mention the journal",
        action="store_true",
    ),
    _RUN_ID,
)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Copy a scan or an export into the destination without overwriting newer data."""
    destination = get_or_create_destination(spark, args)
    if args.scan_folder:
        stream_df = tables.SCAN_RESPONSES.read_stream(spark, args.scan_folder)
        query = sync.start_backfill(
            stream_df, destination, whole_segment=args.whole_segment
        )
        query.awaitTermination()
        return
    if args.scan:
        scan_df = tables.SCAN_RESPONSES.read(spark, args.scan)
        written_count = backfill(
            scan_df, destination, args.run_id, whole_segment=args.whole_segment
        )
    else:
        written_count = copy_export(
            tables.SOURCE_DOCS.read(spark, args.export), destination, args.run_id
        )
    print(f"{written_count} documents written")


@command(
    "sync",
    *options.MIGRATION_OPTIONS,
    mutually_exclusive(
        optional("--feed", "Parquet change feed"), _EVENT_LINES, _EVENT_FILES
    ),
    options.SYNC_START,
    options.TRIGGER_INTERVAL,
    optional(
        "--checkpoint", "folder for the progress; default: inside the destination"
    ),
)
def _sync(spark: SparkSession, args: Namespace) -> None:
    """Apply the changes that have arrived since the last run."""
    destination = get_or_create_destination(spark, args)
    sync_start = args.sync_start
    stream_options = StreamOptions(args.every, args.checkpoint)
    if args.feed:
        feed_df = tables.CHANGE_EVENTS.read_stream(spark, args.feed)
        query = sync.start_live_sync(feed_df, destination, sync_start, stream_options)
    elif args.event_lines:
        lines_df = tables.EVENT_LINES.read_stream(spark, args.event_lines)
        query = sync.start_event_line_sync(
            lines_df, destination, sync_start, stream_options
        )
    else:
        query = sync.start_event_file_sync(
            args.event_files, destination, sync_start, stream_options
        )
    query.awaitTermination()


@command(
    "adopt",
    *options.MIGRATION_OPTIONS,
    required("--dest-docs", "Parquet export of the existing destination"),
    optional("--journal", "Parquet export of its journal"),
)
def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Initialize a writable destination from an export of an existing one."""
    journal_df = tables.DEST_JOURNAL.read(spark, args.journal) if args.journal else None
    get_or_create_destination(spark, args).load(
        tables.DEST_DOCS.read(spark, args.dest_docs), journal_df
    )


@command("compact", options.PATH)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the destination's segments and list the directories that are no longer in use."""
    destination = Destination.open(spark, args.path)
    destination.compact()
    print(*destination.store.retired_folders(), sep="\n")


@command("cleanup", options.PATH)
def _cleanup(spark: SparkSession, args: Namespace) -> None:
    """Remove all high-water marks, tombstones and journal documents without safety checks."""
    Destination.open(spark, args.path).purge_journal()


@command("retarget", options.PATH)
def _retarget(spark: SparkSession, args: Namespace) -> None:
    """Rewrite references to the source database so they point to the destination."""
    destination = Destination.open(spark, args.path)
    rewritten_df = retarget_references(
        destination, destination.source, destination.database
    )
    print(f"{rewritten_df.count()} documents rewritten")


@command(
    "ingest-events", mutually_exclusive(_EVENT_LINES, _EVENT_FILES), options.OUTPUT
)
def _ingest_events(spark: SparkSession, args: Namespace) -> None:
    """Parse archived events into a table of changes and a table of invalid lines."""
    if args.event_files:
        lines_df = read_line_files(spark, args.event_files)
    else:
        lines_df = tables.EVENT_LINES.read(spark, args.event_lines)
    store = Store(spark, args.output)
    ingest.ingest_event_lines(lines_df, store)
    ingest.read_ingested_records(store).groupBy("status").count().show()


@command(
    "load-requests",
    mutually_exclusive(
        optional("--requests", "Parquet table of text batches"),
        optional("--request-files", "folder with one text batch per file"),
    ),
    options.OUTPUT,
    _RUN_ID,
)
def _load_requests(spark: SparkSession, args: Namespace) -> None:
    """Apply text batches of insert, update and delete operations to a table."""
    if args.request_files:
        requests_df = read_request_files(spark, args.request_files)
    else:
        requests_df = tables.OP_REQUESTS.read(spark, args.requests)
    store = Store(spark, args.output)
    id_count = ingest.load_requests(requests_df, store, args.run_id).count()
    print(
        f"{id_count} ids in the table, {ingest.read_rejected_requests(store).count()} requests rejected"
    )


COMMANDS = (
    _migrate,
    _backfill,
    _sync,
    _adopt,
    _compact,
    _cleanup,
    _retarget,
    _ingest_events,
    _load_requests,
)
