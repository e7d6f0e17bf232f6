"""Replay archived input as a stream in its original arrival order.

Arrival order does not affect the destination's documents, but it does affect the counts of applied
and skipped changes, and archive files may store records in any order. Each job delivers its input
in consecutive chunks, stopping after each one and resuming from its checkpoint for the next.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.files.paths import microsecond_writer
from tidemark.files.scratch import materialize, create_scratch_dir
from tidemark.functions.columns import count_at_most, or_default
from tidemark.functions.instants import SECOND, Instant
from tidemark.plans.ledgers import build_file_ledger
from tidemark.sinks.destination import Destination
from tidemark.sources.tables import CHANGE_EVENTS, SCAN_RESPONSES, Table
from tidemark.streaming.runner import MicroBatch, StreamOptions
from tidemark.streaming.sync import (
    start_backfill,
    start_event_file_sync,
    start_live_sync,
    start_migration,
)

MIN_PARTS = 3
PART_ROWS = 100_000_000


class PlannedStop(Exception):
    """Injected failure that stops a stream after a batch is written but before checkpointing."""


def replay_in_order(
    archives: Mapping[Table, DataFrame], order_col: Column
) -> Iterator[list[DataFrame]]:
    """Range-partition tables on an integer ``order_col`` with shared bounds and replay the chunks.

    Each iteration adds the next chunk to a scratch directory and yields one stream per table.
    """
    order_values = reduce(
        DataFrame.union, (df.select(order_col.alias("at")) for df in archives.values())
    )
    spark = order_values.sparkSession
    num_chunks = max(MIN_PARTS, math.ceil(order_values.count() / PART_ROWS))
    percentiles = [index / num_chunks for index in range(num_chunks)]
    lower_bounds = order_values.agg(F.percentile_approx("at", percentiles)).first()[
        0
    ] or [0]

    scratch_dir = create_scratch_dir(spark, "replay")
    staging_dir = scratch_dir / "waiting"
    input_dir = scratch_dir / "delivered"
    chunk_names = set()
    for table, df in archives.items():
        chunked = df.withColumn(
            "part", count_at_most(F.lit(lower_bounds), len(lower_bounds), order_col)
        )
        microsecond_writer(chunked).partitionBy("part").parquet(
            str(staging_dir / table.name)
        )
        chunk_names.update((staging_dir / table.name).names())
        (input_dir / table.name).make_folder()
    for chunk_name in sorted(
        chunk_names, key=lambda name: int(name.removeprefix("part="))
    ):
        for table in archives:
            (staging_dir / table.name / chunk_name).move_if_present(
                input_dir / table.name / chunk_name
            )
        # A chunk's files are unordered, so it must not be split across micro-batches.
        yield [
            table.read_stream(
                spark, str(input_dir / table.name), batch_bytes=sys.maxsize
            )
            for table in archives
        ]


def replay_feed(
    change_events: DataFrame,
    destination: Destination,
    sync_start: Instant,
    *,
    marks_only: bool = False,
) -> None:
    """Run the live sync over an archived feed, resuming from the checkpoint for each chunk.

    ``marks_only`` skips reading document fields. High-water marks and counts are unaffected.
    """
    for [stream] in _replay_feed_parts(change_events, with_fields=not marks_only):
        start_live_sync(stream, destination, sync_start).awaitTermination()


def replay_scan(scan_responses: DataFrame, destination: Destination) -> None:
    """Run the streaming backfill over an archived scan."""
    for [stream] in replay_in_order(
        {SCAN_RESPONSES: scan_responses}, F.col("response_id")
    ):
        start_backfill(stream, destination).awaitTermination()


def replay_migration(
    scan_responses: DataFrame,
    change_events: DataFrame,
    destination: Destination,
    sync_start: Instant,
    *,
    backfill_start: Instant,
) -> None:
    """Run a full migration over an archived scan and feed, interleaved by arrival time."""
    feed = _prune_feed_columns(change_events, with_fields=True)
    archives = {SCAN_RESPONSES: scan_responses, CHANGE_EVENTS: feed}
    for streams in replay_in_order(archives, F.unix_micros("received_at")):
        query = start_migration(
            *streams, destination, sync_start, backfill_start=backfill_start
        )
        query.awaitTermination()


def restore_event_files(
    event_lines: DataFrame, destination: Destination, sync_start: Instant
) -> DataFrame:
    """Restore archived lines to a watched directory, sync it, and return `build_file_ledger` rows.

    Files are processed newest first, so most older changes are stale and cause no writes.
    Archived file names can be arbitrary strings, so each file is restored under a hash of its name.
    """
    scratch_dir = create_scratch_dir(event_lines.sparkSession, "restore")
    staging_dir = scratch_dir / "waiting"
    input_dir = scratch_dir / "watched"
    lines = event_lines.withColumn("restored", F.sha2("file_name", 256))
    single_line_text = F.translate(or_default("line_text", ""), "\r\n", "  ")
    sorted_lines = lines.repartition("restored").sortWithinPartitions(
        "restored", "line_id"
    )
    writer = sorted_lines.select("restored", single_line_text).write.option(
        "maxRecordsPerFile", 0
    )
    writer.partitionBy("restored").text(str(staging_dir), compression="none")
    files = lines.groupBy("restored", "file_name").agg(
        F.min("line_id").alias("first_line")
    )
    files = materialize(files, "files")

    input_dir.make_folder()
    num_files, now = files.count(), datetime.now(UTC)
    for file_number, file_row in enumerate(
        files.orderBy(F.desc("first_line")).toLocalIterator(), 1
    ):
        partition_dir = staging_dir / f"restored={file_row.restored}"
        [part_file] = partition_dir.names()
        # The sync orders files by modification time, which a move preserves, so set it explicitly.
        (partition_dir / part_file).set_modified(
            now - (num_files - file_number) * SECOND
        )
        (partition_dir / part_file).move_to(input_dir / file_row.restored)
        if (
            file_number == num_files
            or file_number % math.ceil(num_files / MIN_PARTS) == 0
        ):
            start_event_file_sync(
                str(input_dir), destination, sync_start
            ).awaitTermination()
    ledger = build_file_ledger(destination).withColumnRenamed("file_name", "restored")
    return files.join(ledger, "restored").drop("restored", "first_line")


def replay_feed_with_crash(
    change_events: DataFrame, destination: Destination, sync_start: Instant
) -> int:
    """Replay a feed like `replay_feed`, injecting a crash, and return the number of crashes.

    The sync normally stops cleanly after each chunk. The second batch fails after its commit but
    before checkpointing, so Spark redelivers that batch on restart.
    Use this to verify crash recovery on a new storage backend before running a migration on it.
    """

    def crash_in_second_batch(batch: MicroBatch) -> None:
        if batch.number == 1:
            raise PlannedStop(f"after committing {batch.commit_id}")

    crash_options = StreamOptions(after_commit=crash_in_second_batch)
    num_crashes = 0
    for [stream] in _replay_feed_parts(change_events, with_fields=True):
        try:
            start_live_sync(
                stream, destination, sync_start, crash_options
            ).awaitTermination()
        except StreamingQueryException as exc:
            if PlannedStop.__name__ not in str(exc):
                raise
            num_crashes += 1
            start_live_sync(stream, destination, sync_start).awaitTermination()
    return num_crashes


def _replay_feed_parts(
    change_events: DataFrame, with_fields: bool
) -> Iterator[list[DataFrame]]:
    feed = _prune_feed_columns(change_events, with_fields)
    return replay_in_order({CHANGE_EVENTS: feed}, F.col("delivery_id"))


def _prune_feed_columns(change_events: DataFrame, with_fields: bool) -> DataFrame:
    """Select only the columns the sync reads. Before images alone are half of the feed's size."""
    new_value = (
        "payload.new_value" if with_fields else "struct(payload.new_value.doc_name)"
    )
    payload = f"struct({new_value} AS new_value, struct(payload.old_value.doc_name) AS old_value)"
    return change_events.selectExpr(
        "delivery_id", "event_id", "event_time", "received_at", f"{payload} AS payload"
    )
