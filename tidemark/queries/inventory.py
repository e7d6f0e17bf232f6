"""Queries that profile the contents of a database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import inventory, links
from tidemark.queries import scenario
from tidemark.sources.tables import DEST_DOCS, SOURCE_DOCS


def root_collections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the source's root collections with their sizes and subcollections."""
    return inventory.root_collections(SOURCE_DOCS.load(spark, sf_dir))


def backfill_coverage_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find user documents that a standard backfill would not copy."""
    return inventory.find_coverage_gaps(SOURCE_DOCS.load(spark, sf_dir))


def collection_group_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all ``parcels`` documents at any depth, numbered in document name order."""
    export_dir = scenario.new_scratch_path(spark, "export")
    return inventory.export_collection(
        SOURCE_DOCS.load(spark, sf_dir), "parcels", export_dir
    )


def scan_key_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Partition each collection group into equal-sized key ranges for parallel scanning."""
    return inventory.compute_key_ranges(SOURCE_DOCS.load(spark, sf_dir))


def field_type_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the fields and value types in each source collection."""
    return inventory.profile_field_types(SOURCE_DOCS.load(spark, sf_dir))


def reference_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each migrated reference's target database and whether its target was migrated."""
    documents_df = DEST_DOCS.load(spark, sf_dir)
    return links.audit_references(documents_df, scenario.SOURCE, scenario.DESTINATION)


def reference_closure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ``notes`` documents and every document they transitively reference."""
    return links.compute_transitive_closure(SOURCE_DOCS.load(spark, sf_dir), "notes")
