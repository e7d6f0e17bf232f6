"""Queries that analyze the change feed and backfill scan, and how a sink would process them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.instants import HOUR, MINUTE, Schedule
from tidemark.operators.marks import NOOP_TIMEDELAY, classify
from tidemark.plans import accounting, cutover, estimates, feed_health, history, journal
from tidemark.plans.backfill import exclude_journal
from tidemark.queries import scenario
from tidemark.queries.scenario import (
    SYNC_START,
    load_all_mutations,
    load_synced_mutations,
)
from tidemark.sources import tables
from tidemark.sources.changes import decode_scan


def sync_start_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the events the live sink would accept, discard or fail on for three sync starts."""
    settings = {"unset": None} | {
        ts: ts for ts in (SYNC_START, "2026-03-10T11:00:00+02:00")
    }
    return cutover.preview_sync_start_cutoffs(
        tables.CHANGE_EVENTS.load(spark, sf_dir), settings
    )


def cutover_guard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate four candidate sync starts against the scan and count stale documents for each."""
    return cutover.check_sync_starts(
        tables.SCAN_RESPONSES.load(spark, sf_dir),
        scenario.load_source_versions(spark, sf_dir),
        [f"2026-03-10T{time}:00Z" for time in ("08:10", "08:11", "08:30", "09:30")],
    )


def journal_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up each mutation's stored high-water mark and flag whether the mutation is newer."""
    journal_df = tables.DEST_JOURNAL.load(spark, sf_dir)
    enriched_df = journal.look_up_high_water_marks(
        load_all_mutations(spark, sf_dir), journal_df
    )
    return enriched_df.withColumnRenamed("seq", "delivery_id")


def classify_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each delivery as applied, stale or pre-cutoff, with its prior high-water mark."""
    rel_path = F.when(F.col("op") != NOOP_TIMEDELAY, F.col("rel_path")).alias(
        "rel_path"
    )
    classified_df = classify(scenario.load_feed_with_cutoff(spark, sf_dir))
    return classified_df.select(
        F.col("seq").alias("delivery_id"), "op", rel_path, "prior_hwm"
    )


def operation_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count applied and skipped operations per source when sync and backfill share a journal."""
    scan_df = exclude_journal(decode_scan(tables.SCAN_RESPONSES.load(spark, sf_dir)))
    return accounting.count_operations(
        scenario.load_feed_with_cutoff(spark, sf_dir), scan_df
    )


def apply_lag_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize lag for applied changes and potential lag for skipped changes, per source."""
    scan_df = exclude_journal(scenario.scanned(spark, sf_dir))
    return accounting.compute_lag_distribution(
        load_synced_mutations(spark, sf_dir), scan_df
    )


def emit_metric_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the sink's metric lines for the change feed to log files and read them back."""
    lines_df = accounting.metric_lines(
        classify(scenario.load_feed_with_cutoff(spark, sf_dir))
    )
    written_df = accounting.write_log_files(
        lines_df, scenario.new_scratch_path(spark, "logs")
    )
    return written_df.withColumnRenamed("seq", "delivery_id")


def tombstones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return deleted documents with counts of the stale writes their tombstones block."""
    return journal.tombstones(
        load_synced_mutations(spark, sf_dir), scenario.scanned(spark, sf_dir)
    )


def backfill_live_races(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find scanned documents that arrived after a live change and classify each conflict."""
    scan_df = exclude_journal(scenario.scanned(spark, sf_dir))
    return journal.find_backfill_races(load_synced_mutations(spark, sf_dir), scan_df)


def snapshot_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a point-in-time snapshot of the source as of 10:00 UTC."""
    return history.snapshot(
        scenario.load_source_versions(spark, sf_dir), "2026-03-10T10:00:00Z"
    )


def compact_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the change log compacted to the latest change per document and arrival hour."""
    compacted_df = history.compact_log(load_synced_mutations(spark, sf_dir), HOUR)
    hourly_df = compacted_df.withColumnRenamed("period_start", "hour_start")
    return scenario.create_scratch_store(spark).publish("changes", hourly_df)


def document_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish every document version with its validity interval (SCD Type 2)."""
    versions_df = history.build_version_history(load_all_mutations(spark, sf_dir))
    return scenario.create_scratch_store(spark).publish("versions", versions_df)


def lost_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find commits that the change feed references but never delivered."""
    return feed_health.find_lost_commits(load_all_mutations(spark, sf_dir), SYNC_START)


def delivery_disorder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count duplicate and out-of-order deliveries per root collection."""
    return feed_health.count_duplicate_and_late_deliveries(
        load_all_mutations(spark, sf_dir)
    )


def hot_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 most frequently changed documents."""
    return feed_health.hot_documents(load_all_mutations(spark, sf_dir), top=100)


def replication_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the commits that had not yet reached the sink at each minute."""
    schedule = Schedule(scenario.MONITORING_START, scenario.MONITORING_END, MINUTE)
    return feed_health.compute_backlog(load_synced_mutations(spark, sf_dir), schedule)


def approx_lag_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate delivery lag percentiles per hour."""
    return estimates.estimate_lag_percentiles(load_synced_mutations(spark, sf_dir))


def approx_changed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate hourly and cumulative distinct counts of changed documents per root collection."""
    return estimates.estimate_changed_documents(load_synced_mutations(spark, sf_dir))


def approx_hot_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find documents with approximately 0.2% or more of their root collection's deliveries."""
    return estimates.find_heavy_hitters(load_all_mutations(spark, sf_dir), share=0.002)
