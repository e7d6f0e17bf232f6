"""Extract metric records from the live sink's log.

The log contains duplicate entries. These functions also support streams, so they do not
deduplicate. They project each entry to a few small columns to make downstream deduplication cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import or_default
from tidemark.functions.metric_lines import (
    DOC_COUNT,
    LAG,
    METRIC_MARKER,
    METRICS,
    extract_metric_label,
    matches_metric,
)
from tidemark.sources.changes import LIVE

SINK_SERVICE = "live-sink"
BACKFILL_SERVICE = "backfill"


def filter_sink_entries(logs: DataFrame, service: str = SINK_SERVICE) -> DataFrame:
    """Filter logs to the sink service, since other services may log identical messages."""
    return logs.filter(F.col("service_name") == service)


def extract_metric_records(
    entries: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Return one row per log entry and matching metric. Missing or invalid labels are null."""
    matched_metrics = F.array(
        *[F.when(matches_metric("message", metric), metric) for metric in metrics]
    )
    parsed_entries = entries.filter(F.col("message").contains(METRIC_MARKER)).select(
        "entry_id",
        matched_metrics.alias("metric"),
        "logged_at",
        "instance_id",
        extract_metric_label("message", "source").alias("source"),
        extract_metric_label("message", "op").alias("op"),
        extract_metric_label("message", "lag").try_cast("long").alias("lag_ms"),
    )
    return parsed_entries.withColumn("metric", F.explode("metric")).filter(
        F.isnotnull("metric")
    )


def live_operations(entries: DataFrame) -> DataFrame:
    """Return ``entry_id, logged_at, op`` per live sync operation. A missing op becomes ``""``."""
    is_live = matches_metric("message", DOC_COUNT) & (
        extract_metric_label("message", "source") == LIVE
    )
    op = or_default(extract_metric_label("message", "op"), "")
    return entries.filter(is_live).select("entry_id", "logged_at", op.alias("op"))


def applied_lags(entries: DataFrame) -> DataFrame:
    """Return ``entry_id, logged_at, lag_ms`` per applied change. An invalid lag becomes null."""
    lag = extract_metric_label("message", "lag").try_cast("long")
    lag_entries = entries.filter(matches_metric("message", LAG))
    return lag_entries.select("entry_id", "logged_at", lag.alias("lag_ms"))
