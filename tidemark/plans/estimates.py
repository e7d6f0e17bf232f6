"""Approximate change feed statistics that scan once and shuffle only mergeable sketches.

Every function takes the feed's decoded mutations.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import names
from tidemark.functions.instants import HOUR, floor_time, lag_ms

# A HyperLogLog sketch with 2**15 registers has a standard error of 0.6% and uses at most 32 KiB.
_HLL_BITS = 15


def estimate_lag_percentiles(
    changes: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Compute delivery lag per arrival hour: exact ``n`` and ``p100``, approximate p50/p90/p99."""
    lag = lag_ms("received_at", "commit_time")
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        lag, [p / 100 for p in percentiles], math.ceil(1 / rank_error)
    )
    return changes.groupBy(floor_time("received_at", HOUR).alias("hour_start")).agg(
        F.count("*").alias("n"),
        *[
            estimates[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ],
        F.max(lag).alias("p100"),
    )


def estimate_changed_documents(changes: DataFrame) -> DataFrame:
    """Estimate distinct changed documents per root collection and commit hour.

    Also returns the cumulative distinct count, which tracks journal growth.
    """
    hourly = changes.groupBy(
        names.root_collection("rel_path").alias("root"),
        floor_time("commit_time", HOUR).alias("hour_start"),
    ).agg(
        F.count("*").alias("deliveries"),
        F.hll_sketch_agg("doc_name", _HLL_BITS).alias("sketch"),
    )
    # Each window partition has only one row per hour, regardless of change volume.
    cumulative_window = Window.partitionBy("root").orderBy("hour_start")
    return hourly.select(
        "root",
        "hour_start",
        "deliveries",
        F.hll_sketch_estimate("sketch").alias("documents"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "documents_so_far"
        ),
    )


def find_heavy_hitters(changes: DataFrame, share: float = 0.002) -> DataFrame:
    """Find documents that account for a large share of their root collection's deliveries.

    Reports every document with at least ``share`` and none with less than half of it. These bounds
    are deterministic: a frequent-items sketch with m counters overcounts by at most 3.5 / m of the
    total, and m is chosen to keep that error below a quarter of ``share``.
    """
    k = math.ceil(2 / share)
    num_counters = math.ceil(16 / share)
    top_k = F.call_function(
        "approx_top_k", F.col("rel_path"), F.lit(k), F.lit(num_counters)
    )
    return (
        changes.groupBy(names.root_collection("rel_path").alias("root"))
        .agg(F.count("*").alias("root_deliveries"), top_k.alias("frequent"))
        .select(
            "root",
            "root_deliveries",
            F.inline("frequent").alias("rel_path", "deliveries"),
        )
        .filter(F.col("deliveries") >= F.col("root_deliveries") * (0.75 * share))
        .select("rel_path", "root", "root_deliveries", "deliveries")
    )
