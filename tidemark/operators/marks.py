"""Use high-water marks to decide which changes to apply, and account for the skipped ones.

A document's high-water mark is the commit time of the last change applied to it. A change is
applied only if it is strictly newer, and both writes and deletes advance the mark. Input rows use
the schema of `tidemark.sources.changes`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import ColumnOrName, as_column, widen_for_sum
from tidemark.functions.instants import EPOCH, Instant, instant, lag_ms
from tidemark.functions.metric_lines import DOC_COUNT, LAG, format_metric
from tidemark.operators.running import preceding_max, with_window_columns
from tidemark.operators.versions import VersionOrder

# Operation labels used to count changes by outcome.
WRITE = "WRITE"
DELETE = "DELETE"
NOOP_WRITE = "NOOP_WRITE"
NOOP_DELETE = "NOOP_DELETE"
NOOP_TIMEDELAY = "NOOP_TIMEDELAY"
OPERATIONS = (WRITE, DELETE, NOOP_WRITE, NOOP_DELETE, NOOP_TIMEDELAY)

# Orderings that select a document's latest mutation, within one origin and across both origins.
FEED_ORDER = VersionOrder(["rel_path"], ["commit_time"], ["seq"])
COMBINED_ORDER = VersionOrder(["rel_path"], ["commit_time"], ["origin_rank", "seq"])
COMBINED_ARRIVAL_ORDER = ("received_at", "origin_rank", "seq")


def apply_sync_start_cutoff(
    changes: DataFrame, sync_start: Instant | None
) -> DataFrame:
    """Flag changes committed at or before the sync start as ``too_early`` and not ``usable``.

    The backfill covers those changes, regardless of their payload. If no sync start is set, every
    change with a commit time is too early.
    """
    is_after_cutoff = F.lit(False)
    if sync_start is not None:
        commit_time = F.col("commit_time")
        cutoff = instant(sync_start)
        is_after_cutoff = commit_time > cutoff
        if _has_nanos(changes):
            is_after_cutoff |= (commit_time == cutoff) & (F.col("commit_nanos") > 0)
    return changes.withColumn("_passes", is_after_cutoff).selectExpr(
        "* EXCEPT (usable, too_early, _passes)",
        "usable AND _passes AS usable",
        "commit_time IS NOT NULL AND NOT _passes AS too_early",
    )


def is_newer(commit_time: ColumnOrName, hwm: ColumnOrName) -> Column:
    """Check whether a commit is strictly after the high-water mark, or the epoch if that is null."""
    return as_column(commit_time) > F.coalesce(hwm, instant(EPOCH))


def is_applied() -> Column:
    """Check whether a classified change modified the destination."""
    return F.col("op").isin(WRITE, DELETE)


def classify(
    changes: DataFrame,
    *,
    key: str = "rel_path",
    marks: DataFrame | None = None,
    unique: bool = False,
    n_rows: float = math.inf,
) -> DataFrame:
    """Classify changes exactly as a sink would when processing them one by one in arrival order.

    Mutations and too-early changes get an ``op``; other rows are dropped. ``prior_hwm`` is the
    high-water mark in effect when a mutation arrived. ``marks`` holds each key's initial ``hwm`` and
    ``hwm_nanos``. These are unioned in as seed rows that sort first, avoiding a join on hot keys.

    Changes from a single origin are ordered by file, if any, and then by ``seq``. Changes from
    combined origins are interleaved by arrival time, with live changes first on ties. If keys are
    known to be ``unique`` and there are no marks, order is irrelevant and no shuffle is needed.
    ``n_rows`` is the estimated number of mutations, if known.
    """
    feed_order = [name for name in ("file_order", "seq") if name in changes.columns]
    arrival_order = (
        COMBINED_ARRIVAL_ORDER if "origin_rank" in changes.columns else feed_order
    )
    if _has_nanos(changes):
        version_template = "struct({time} AS time, {nanos} AS nanos)"
        hwm_time = "_mark.time"
    else:
        version_template, hwm_time = "{time}", "_mark"
    commit_version = version_template.format(time="commit_time", nanos="commit_nanos")
    hwm_version = version_template.format(time="hwm", nanos="hwm_nanos")
    epoch_version = version_template.format(time="timestamp_micros(0)", nanos="0")

    mutations = changes.filter("usable").selectExpr(
        "*", f"{commit_version} AS _version"
    )
    prior_hwm = preceding_max("_version")
    if marks is not None:
        seeds = marks.selectExpr(key, f"{hwm_version} AS _version", "false AS usable")
        seeded = mutations.unionByName(seeds, allowMissingColumns=True)
        with_hwm = with_window_columns(
            seeded, [key], arrival_order, n_rows, _mark=prior_hwm
        ).filter("usable")
    elif unique:
        with_hwm = mutations.withColumn(
            "_mark", F.lit(None).cast(mutations.schema["_version"].dataType)
        )
    else:
        with_hwm = with_window_columns(
            mutations, [key], arrival_order, n_rows, _mark=prior_hwm
        )
    classified = with_hwm.selectExpr(
        "* EXCEPT (_version, _mark)",
        f"""CASE WHEN _version > greatest(_mark, {epoch_version}) THEN if(deleted, '{DELETE}', '{WRITE}')
                 ELSE if(deleted, '{NOOP_DELETE}', '{NOOP_WRITE}') END AS op""",
        f"{hwm_time} AS prior_hwm",
    )
    early_changes = changes.filter("too_early").selectExpr(
        "*", f"'{NOOP_TIMEDELAY}' AS op"
    )
    return classified.unionByName(early_changes, allowMissingColumns=True)


def metric_messages() -> Column:
    """Build the metric log lines for a classified change: its count, plus its lag if applied."""
    count_line = format_metric(DOC_COUNT, source="origin", op="op")
    lag_line = format_metric(
        LAG, source="origin", lag=lag_ms("received_at", "commit_time")
    )
    return F.when(is_applied(), F.array(count_line, lag_line)).otherwise(
        F.array(count_line)
    )


def compute_operation_statistics(
    classified: DataFrame, *group_cols: ColumnOrName, also: Sequence[Column] = ()
) -> DataFrame:
    """Compute the change count ``n`` and the lag's ``sum_ms``, ``min_ms`` and ``max_ms`` per group.

    For a skipped change, this is the lag it would have had if applied. For a backfill, it is the
    document's age rather than a delay, so do not aggregate it together with live lag.
    """
    lag = lag_ms("received_at", "commit_time")
    return classified.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        F.sum(widen_for_sum(lag)).alias("sum_ms"),
        F.min(lag).alias("min_ms"),
        F.max(lag).alias("max_ms"),
        *also,
    )


def _has_nanos(changes: DataFrame) -> bool:
    return "commit_nanos" in changes.columns
