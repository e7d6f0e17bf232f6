"""Streaming jobs for live sync and online migration (live sync with a concurrent backfill).

These streams have no watermark, so late changes are never dropped. The destination's high-water
marks are the only state; late, duplicate and out-of-order changes converge on the latest version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.files.scratch import cached
from tidemark.functions.columns import quoted
from tidemark.functions.instants import Instant, lag_ms, parse_instant
from tidemark.operators.marks import apply_sync_start_cutoff
from tidemark.plans.backfill import scan_responses_to_changes
from tidemark.plans.cutover import validate_backfill_start
from tidemark.plans.typed_replica import TypedReplica
from tidemark.sinks.destination import Destination, drop_unused_columns
from tidemark.sources.changes import LIVE, combine, decode_feed
from tidemark.sources.event_files import (
    decode_event_lines,
    assign_line_positions,
    stream_line_files,
)
from tidemark.streaming.runner import (
    UNTIL_CAUGHT_UP,
    MicroBatch,
    StreamOptions,
    start_stream,
)


def start_change_sync(
    name: str,
    changes: DataFrame,
    destination: Destination,
    options: StreamOptions = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Apply a stream of decoded changes. Each writer to a destination needs a unique ``name``.

    Each batch's progress event reports observed metrics under that name for a listener to export:
    counts of ``records``, ``mutations`` and ``too_early`` changes, and the live ``max_lag_ms``.
    """
    is_live = F.col("usable") & (F.col("origin") == LIVE)
    observed_changes = drop_unused_columns(changes).observe(
        name,
        F.count("*").alias("records"),
        F.count_if("usable").alias("mutations"),
        F.count_if("too_early").alias("too_early"),
        F.max(F.when(is_live, lag_ms("received_at", "commit_time"))).alias(
            "max_lag_ms"
        ),
    )

    def commit_batch(batch: MicroBatch) -> None:
        _apply_batch(batch.rows, destination, batch.commit_id)

    return start_stream(
        name, observed_changes, destination.store, commit_batch, options
    )


def start_live_sync(
    change_events: DataFrame,
    destination: Destination,
    sync_start: Instant | None,
    options: StreamOptions = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Apply a stream of change feed events. If ``sync_start`` is None, all events are discarded."""
    changes = apply_sync_start_cutoff(decode_feed(change_events), sync_start)
    return start_change_sync("live", changes, destination, options)


def start_backfill(
    scan_responses: DataFrame,
    destination: Destination,
    options: StreamOptions = UNTIL_CAUGHT_UP,
    *,
    whole_segment: bool = False,
) -> StreamingQuery:
    """Start a streaming version of `backfill` that retains committed batches if interrupted."""
    changes = scan_responses_to_changes(scan_responses, whole_segment=whole_segment)
    return start_change_sync("backfill", changes, destination, options)


def start_event_line_sync(
    event_lines: DataFrame,
    destination: Destination,
    sync_start: Instant | None,
    options: StreamOptions = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Apply a stream of numbered JSON event lines, ordering changes with nanosecond precision."""
    changes = apply_sync_start_cutoff(decode_event_lines(event_lines), sync_start)
    return start_change_sync("lines", changes, destination, options)


def start_event_file_sync(
    input_dir: str,
    destination: Destination,
    sync_start: Instant | None,
    options: StreamOptions = UNTIL_CAUGHT_UP,
    *,
    batch_bytes: int | None = None,
) -> StreamingQuery:
    """Sync JSON Lines files as they arrive in a directory, like `start_event_line_sync`.

    Timestamp ties are broken by earliest file modification time, then lowest path, then lowest line
    number.
    """
    cutoff = None if sync_start is None else parse_instant(sync_start)

    def commit_batch(batch: MicroBatch) -> None:
        changes = apply_sync_start_cutoff(
            decode_event_lines(assign_line_positions(batch.rows)), cutoff
        )
        _apply_batch(drop_unused_columns(changes), destination, batch.commit_id)

    lines = stream_line_files(destination.store.spark, input_dir, batch_bytes)
    return start_stream("files", lines, destination.store, commit_batch, options)


def start_typed_sync(
    changes: DataFrame,
    replica: TypedReplica,
    is_delete: Column,
    options: StreamOptions = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Apply a typed table's change stream to its replica."""

    def commit_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            replica.apply(batch_df, is_delete, batch.commit_id)

    return start_stream("typed", changes, replica.store, commit_batch, options)


def start_typed_migration(
    snapshot: DataFrame,
    changes: DataFrame,
    replica: TypedReplica,
    is_delete: Column,
    sync_start: Column,
    options: StreamOptions = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Stream a table's changes after ``sync_start`` while backfilling its snapshot.

    The snapshot must be taken after ``sync_start``, which is a literal of the time column's type.
    Returns the query once the backfill is committed. Call again after an interruption to resume
    the stream; a committed backfill is not repeated.
    """
    changes_after_start = changes.filter(F.col(quoted(replica.time)) > sync_start)
    query = start_typed_sync(changes_after_start, replica, is_delete, options)
    try:
        replica.backfill(snapshot, commit_id="snapshot")
    except BaseException:
        query.stop()
        raise
    return query


def start_migration(
    scan_responses: DataFrame,
    change_events: DataFrame,
    destination: Destination,
    sync_start: Instant,
    options: StreamOptions = UNTIL_CAUGHT_UP,
    *,
    backfill_start: Instant,
) -> StreamingQuery:
    """Stream the change feed and the scan together into one destination.

    Each batch checks new records from both sources against the same journal, so a version present
    in both counts as applied once. If interrupted mid-scan, committed batches are retained and
    calling this again resumes. ``backfill_start`` is the scan's start time; a value too close to
    ``sync_start`` is rejected before anything is written.
    """
    validate_backfill_start(sync_start, backfill_start)
    live_changes = apply_sync_start_cutoff(decode_feed(change_events), sync_start)
    changes = combine(live_changes, scan_responses_to_changes(scan_responses))
    return start_change_sync("migration", changes, destination, options)


def _apply_batch(changes: DataFrame, destination: Destination, commit_id: str) -> None:
    with cached(changes) as cached_changes:
        destination.apply(cached_changes, commit_id)
