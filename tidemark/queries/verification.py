"""Queries that compare the destination with the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import diffs, journal, verify
from tidemark.plans.drilldown import drill_down
from tidemark.plans.repair import explain_differences
from tidemark.plans.report import write_report
from tidemark.plans.verify import Verification
from tidemark.queries import scenario
from tidemark.queries.scenario import (
    EXPORTED_AT,
    SYNC_START,
    VERIFIED_COLLECTION,
    exports,
)
from tidemark.sources import tables


def content_hashes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the shard and content hash of every source document."""
    return verify.content_hashes(tables.SOURCE_DOCS.load(spark, sf_dir))


def verify_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verify in hash mode and publish the source and destination counts and checksums per shard."""
    manifest_df = verify.verify(
        *exports(spark, sf_dir), VERIFIED_COLLECTION, verify.HASH_MODE
    )
    return scenario.create_scratch_store(spark).publish("manifest", manifest_df)


def verify_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a two-pass verification and publish the differences found in mismatching shards."""
    diff_df = verify.verify(*exports(spark, sf_dir), VERIFIED_COLLECTION)
    return scenario.create_scratch_store(spark).publish("differences", diff_df)


def verify_listed_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verify a fixed list of ten shards in diff mode and return the differences."""
    shards = "1,23,45,8,16,52,67,70,88,99"
    return verify.verify(
        *exports(spark, sf_dir), VERIFIED_COLLECTION, verify.DIFF_MODE, shards
    )


def verify_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the text report for a two-pass verification and return its data lines by section."""
    verification = Verification(*exports(spark, sf_dir), VERIFIED_COLLECTION)
    return write_report(verification, scenario.new_scratch_path(spark, "report.txt"))


def verify_all_collections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the checksum verification result for each collection."""
    return verify.collection_verdicts(*exports(spark, sf_dir))


def verify_at_read_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a point-in-time diff during a pause in change feed deliveries."""
    versions_df = scenario.load_source_versions(spark, sf_dir)
    read_time = "2026-03-10T10:25:00Z"
    return diffs.diff_at_read_time(
        versions_df, VERIFIED_COLLECTION, read_time, SYNC_START
    )


def strict_shard_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the shard manifest with strict checksums, which also cover names and structure."""
    manifest_df = verify.shard_manifest(
        *exports(spark, sf_dir), VERIFIED_COLLECTION, strict=True
    )
    return manifest_df.withColumnsRenamed(
        {"src_hash": "src_checksum", "dst_hash": "dst_checksum"}
    )


def checksum_blind_spots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the differences that the standard checksums fail to detect (false negatives)."""
    return Verification(*exports(spark, sf_dir), VERIFIED_COLLECTION).blind_spots()


def sample_mismatching_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the differences in a random sample of five mismatching shards."""
    return Verification(*exports(spark, sf_dir), VERIFIED_COLLECTION).sample(size=5)


def checksum_drilldown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Narrow the differences down to the smallest hash buckets using only checksums."""
    return drill_down(*exports(spark, sf_dir), VERIFIED_COLLECTION)


def full_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all missing, extra and mismatched user documents."""
    return diffs.full_diff(*exports(spark, sf_dir))


def field_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return field-level differences for documents present in both source and destination."""
    return diffs.field_diff(*exports(spark, sf_dir))


def estimate_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The share of differing documents, estimated from a tenth of the paths."""
    return diffs.estimate_drift(*exports(spark, sf_dir), fraction=0.1)


def diff_evidence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each difference with diagnostics from the backfill scan, change feed and journal."""
    return explain_differences(
        *exports(spark, sf_dir),
        tables.DEST_JOURNAL.load(spark, sf_dir),
        scenario.load_source_versions(spark, sf_dir),
        source_database=scenario.SOURCE,
        sync_start=SYNC_START,
        exported_at=EXPORTED_AT,
    )


def journal_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find documents without a journal entry, invalid high-water marks and orphaned entries."""
    documents_df = tables.DEST_DOCS.load(spark, sf_dir)
    journal_df = tables.DEST_JOURNAL.load(spark, sf_dir)
    return journal.audit_journal(documents_df, journal_df, scenario.SOURCE, EXPORTED_AT)
