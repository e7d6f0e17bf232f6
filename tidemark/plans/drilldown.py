"""Locate differences using only checksums, so the two databases need not exchange documents.

Level 1 buckets are the shards. Each subsequent level splits a bucket into ten using one more
decimal digit of the path hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.files.scratch import materialize
from tidemark.functions import checksums, names
from tidemark.operators.comparison import (
    union_exports,
    compute_side_checksums,
    with_digests,
)
from tidemark.operators.skew import join_dimension

# A 32-bit path hash has no digits left to split by beyond this level.
LAST_LEVEL = 8


def drill_down(
    source: DataFrame,
    destination: DataFrame,
    collection: str | None,
    split_threshold: int = 2,
) -> DataFrame:
    """Return ``level, bucket, src_count, dst_count`` for each mismatching leaf bucket.

    A mismatching bucket is split until it has at most ``split_threshold`` documents per side or
    reaches `LAST_LEVEL`. Matching buckets are pruned along with their descendants.
    """
    level = F.col("level")
    sides = union_exports(source, destination, collection)
    mismatching = materialize(_find_mismatching_buckets(sides), "buckets")
    is_split = (level < LAST_LEVEL) & (
        F.greatest("src_count", "dst_count") > split_threshold
    )

    # A bucket is reachable only if all of its ancestors were split.
    split_buckets = mismatching.filter(is_split).selectExpr(
        "level", "bucket", "true AS was_split"
    )
    leaf_paths = (
        mismatching.filter(~is_split)
        .selectExpr(
            "struct(*) AS last", "bucket", "explode(sequence(1, level)) AS level"
        )
        .withColumn("bucket", _bucket_at_level())
    )
    return (
        join_dimension(
            leaf_paths,
            split_buckets,
            ["level", "bucket"],
            spread_by=["last"],
            likely_small=True,
        )
        .groupBy("last")
        .agg(F.count("was_split").alias("splits_above"))
        .filter("splits_above = last.level - 1")
        .select("last.*")
    )


def _find_mismatching_buckets(sides: DataFrame) -> DataFrame:
    """Find mismatching buckets at every level.

    Checksums are mergeable, so all levels roll up from each side's finest buckets without a loop.
    """
    hashed = with_digests(sides).withColumn(
        "bucket", F.abs(names.path_hash("rel_path"))
    )
    base_checksums = compute_side_checksums(hashed, ["bucket"], F.col("content_hash"))
    buckets = (
        base_checksums.withColumn(
            "level", F.explode(F.sequence(F.lit(1), F.lit(LAST_LEVEL)))
        )
        .groupBy("level", _bucket_at_level().alias("bucket"))
        .agg(
            F.expr("sum(if(in_source, docs, 0)) AS src_count"),
            F.expr("sum(if(in_source, 0, docs)) AS dst_count"),
            *checksums.xor_checksum_columns(),
        )
    )
    # The XOR across both sides is zero if and only if their checksums match.
    checksums_differ = " OR ".join(
        f"{column} <> 0" for column in checksums.CHECKSUM_COLUMNS
    )
    return buckets.filter(f"src_count <> dst_count OR {checksums_differ}").drop(
        *checksums.CHECKSUM_COLUMNS
    )


def _bucket_at_level() -> Column:
    bucket_counts = [names.SHARD_COUNT * 10**depth for depth in range(LAST_LEVEL)]
    return F.col("bucket") % F.element_at(F.lit(bucket_counts), F.col("level"))
