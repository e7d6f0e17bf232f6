"""Streaming queries that process all available input and return the final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import names
from tidemark.operators.marks import is_applied
from tidemark.plans import dashboard
from tidemark.plans.log_metrics import migration_timeline
from tidemark.queries import scenario
from tidemark.queries.scenario import (
    SYNC_START,
    VERIFIED_COLLECTION,
    create_scratch_store,
)
from tidemark.sources import tables
from tidemark.sources.changes import decode_feed, mutations
from tidemark.sources.logs import filter_sink_entries
from tidemark.streaming.checksums import ChecksumMonitor
from tidemark.streaming.monitors import (
    FirstSeenMonitor,
    PanelMonitor,
    QuietMonitor,
    process_available,
)
from tidemark.streaming.replay import replay_feed, replay_migration


def monitored_migration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a migration with restarts and return per-minute rates, lag and progress from its log."""
    destination = scenario.create_empty_destination(spark, keep_log=True)
    replay_migration(
        tables.SCAN_RESPONSES.load(spark, sf_dir),
        tables.CHANGE_EVENTS.load(spark, sf_dir),
        destination,
        SYNC_START,
        backfill_start=scenario.BACKFILL_START,
    )
    return migration_timeline(destination.metric_log())


def live_commit_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the delivery lag and commit lag of each change applied by the live sync."""
    destination = scenario.create_empty_destination(spark, keep_log=True)
    replay_feed(tables.CHANGE_EVENTS.load(spark, sf_dir), destination, SYNC_START)
    applied_df = destination.applied_changes().drop("origin")
    return applied_df.withColumnsRenamed(
        {"seq": "delivery_id", "commit_time": "event_time"}
    )


def stream_operation_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the change feed in order and return per-minute operation counts and total lag."""
    destination = scenario.create_empty_destination(spark)
    feed_df = tables.CHANGE_EVENTS.load(spark, sf_dir)
    replay_feed(feed_df, destination, SYNC_START, marks_only=True)
    lag_sum = F.when(is_applied(), F.col("sum_ms").try_cast("long")).alias("lag_sum_ms")
    return destination.operations().select("minute_start", "op", "n", lag_sum)


def stream_shard_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the shard manifest for the live-synced ``parcels`` collection."""
    feed_df = decode_feed(tables.CHANGE_EVENTS.load_stream(spark, sf_dir))
    parcels_df = feed_df.filter(names.in_collection("doc_name", VERIFIED_COLLECTION))
    return process_available(
        ChecksumMonitor(create_scratch_store(spark)),
        mutations(parcels_df, after=SYNC_START),
    )


def stream_live_throughput(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the dashboard panel for live sync throughput, in operations per second."""
    monitor = PanelMonitor(create_scratch_store(spark), dashboard.LIVE_THROUGHPUT)
    return process_available(monitor, _stream_sink_log(spark, sf_dir))


def stream_throughput_sliding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute live operations per second over a one-minute window sliding every ten seconds."""
    monitor = PanelMonitor(create_scratch_store(spark), dashboard.sliding_throughput())
    return process_available(monitor, _stream_sink_log(spark, sf_dir))


def stream_mean_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the dashboard panel for mean live sync lag."""
    return process_available(
        PanelMonitor(create_scratch_store(spark), dashboard.MEAN_LAG),
        _stream_sink_log(spark, sf_dir),
    )


def stream_backfill_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the dashboard panel for documents copied per backfill job."""
    monitor = PanelMonitor(create_scratch_store(spark), dashboard.BACKFILL_PROGRESS)
    return process_available(monitor, tables.METRIC_POINTS.load_stream(spark, sf_dir))


def stream_probe_first_seen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first observation of each lag probe."""
    polls_df = tables.PROBE_POLLS.load_stream(spark, sf_dir)
    return process_available(FirstSeenMonitor(create_scratch_store(spark)), polls_df)


def stream_quiet_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps of more than two minutes with no live sync operations."""
    return process_available(
        QuietMonitor(create_scratch_store(spark)), _stream_sink_log(spark, sf_dir)
    )


def _stream_sink_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return filter_sink_entries(tables.SINK_LOGS.load_stream(spark, sf_dir))
