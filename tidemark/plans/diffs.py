"""Document-level comparisons that do not use shard checksums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.files.scratch import materialize
from tidemark.functions import names
from tidemark.functions.instants import Instant, instant
from tidemark.operators.comparison import (
    MISMATCH,
    union_sides,
    key_by_path,
    diff_digests,
    diff_documents,
    diff_fields,
    union_exports,
    pair_documents,
    with_digests,
)
from tidemark.operators.marks import COMBINED_ORDER
from tidemark.operators.versions import latest_row_agg
from tidemark.plans.history import had_arrived


def full_diff(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Return ``rel_path, collection_id, kind`` for user documents that differ between exports."""
    differences = diff_documents(union_exports(source, destination))
    collection = names.collection_id("rel_path").alias("collection_id")
    return differences.select("rel_path", collection, "kind")


def field_diff(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Diff the fields of documents present on both sides, flattening only mismatched documents."""
    sides = union_sides(key_by_path(source), key_by_path(destination))
    mismatched_paths = (
        diff_documents(sides).filter(F.col("kind") == MISMATCH).select("rel_path")
    )
    return diff_fields(
        sides.join(materialize(mismatched_paths, "paths"), "rel_path", "left_semi")
    )


def estimate_drift(
    source: DataFrame, destination: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate drift from a sample of paths. Returns one row: ``sampled, differing, drift_share``.

    Sampling uses a seeded hash of the path, so both sides select the same paths without exchanging
    data, and only the sampled documents are parsed.
    """
    num_buckets = 1 << 32
    hash_bucket = F.pmod(F.xxhash64(F.lit(seed), "rel_path"), F.lit(num_buckets))
    sampled = union_exports(source, destination).filter(
        hash_bucket < int(fraction * num_buckets)
    )
    return (
        pair_documents(with_digests(sampled))
        .agg(F.count("*").alias("sampled"), F.count("kind").alias("differing"))
        .withColumn("drift_share", F.try_divide("differing", "sampled"))
    )


def diff_at_read_time(
    versions: DataFrame, collection: str, read_time: Instant, sync_start: Instant
) -> DataFrame:
    """Compare both databases as of ``read_time``, using the output of `get_known_versions`.

    The source includes every version committed by then. The destination includes only those that
    had also arrived and that its writers accept. Returns ``rel_path, kind, src_time, dst_time``.
    """
    arrived = had_arrived(read_time, sync_start).alias("arrived")
    committed = versions.filter(F.col("commit_time") <= instant(read_time))
    collection_versions = committed.filter(names.in_collection("doc_name", collection))
    candidates = collection_versions.select(
        *COMBINED_ORDER.columns, "deleted", "fields_json", arrived
    )
    latest_versions = candidates.groupBy("rel_path").agg(
        latest_row_agg(candidates, COMBINED_ORDER).alias("src"),
        latest_row_agg(candidates, COMBINED_ORDER, among=F.col("arrived")).alias("dst"),
    )
    # If the latest source version had arrived, it is the latest on both sides and needs no diff.
    out_of_sync = (
        latest_versions.filter("NOT src.arrived")
        .selectExpr(
            "rel_path", "explode(map(true, src, false, dst)) AS (in_source, version)"
        )
        .filter("NOT version.deleted")
        .selectExpr(
            "rel_path",
            "in_source",
            "version.fields_json",
            "version.commit_time AS time",
        )
    )
    differences = diff_digests(with_digests(out_of_sync), keep=["time"])
    return differences.select("rel_path", "kind", "src_time", "dst_time")
