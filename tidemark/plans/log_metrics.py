"""Metrics computed from the live sink's log.

Every function takes the sink's own log entries, deduplicates them, and uses event time
(``logged_at``), including for late-arriving entries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.files.scratch import cached, materialize
from tidemark.functions.columns import or_default, integer_divide, widen_for_sum
from tidemark.functions.instants import (
    HOUR,
    MINUTE,
    Instant,
    Schedule,
    floor_time,
    instant,
    parse_instant,
    count_exact_steps,
)
from tidemark.functions.metric_lines import DOC_COUNT, LAG, POTENTIAL_LAG
from tidemark.operators import gaps
from tidemark.operators.marks import is_applied
from tidemark.operators.percentiles import exact_percentiles
from tidemark.operators.running import preceding_sum, with_window_columns
from tidemark.sinks.store import Store
from tidemark.sources.changes import BACKFILL, LIVE
from tidemark.sources.logs import applied_lags, live_operations, extract_metric_records

# Propagation counts as stopped after QUIET_SPAN without a live operation. Metrics count as
# reporting if there was a live operation within REPORTING_SPAN.
QUIET_SPAN = timedelta(minutes=2)
REPORTING_SPAN = timedelta(minutes=5)


@dataclass(frozen=True)
class BucketLayout:
    """Linear histogram layout: underflow (0), ``finite`` buckets of ``width``, then overflow."""

    name: str
    offset: int
    width: int
    finite: int

    def bucket_of(self, lag: Column) -> Column:
        """Return the bucket index for a lag."""
        linear_index = (
            F.least(integer_divide(lag - self.offset, self.width), F.lit(self.finite))
            + 1
        )
        return F.when(lag < self.offset, 0).otherwise(linear_index).cast("int")

    def buckets(self, spark: SparkSession) -> DataFrame:
        """Return ``layout, bucket, lower_ms`` for every bucket."""
        index = F.col("id")
        return spark.range(0, self.finite + 2, numPartitions=1).select(
            F.lit(self.name).alias("layout"),
            index.cast("int").alias("bucket"),
            F.when(index > 0, (index - 1) * self.width + self.offset).alias("lower_ms"),
        )


# The bucket layout used in the lag metric definitions.
STANDARD_LAYOUT = BucketLayout("standard", offset=0, width=1_000_000_000, finite=1)


def publish_metric_series(entries: DataFrame, store: Store) -> DataFrame:
    """Write the per-minute ``series`` table for the three metrics and return the stored result.

    Lag lines without a valid value are excluded from the series and counted in the
    ``unusable_lags`` table. Both tables are overwritten in one commit, so reruns are idempotent.
    """
    is_count = F.col("metric") == DOC_COUNT
    labels = [
        or_default(F.when(is_count, F.col(name)), "").alias(name)
        for name in ("source", "op")
    ]
    lag = F.when(~is_count, F.col("lag_ms"))
    is_valid = is_count | lag.isNotNull()
    per_minute = (
        extract_metric_records(entries)
        .drop("instance_id")
        .distinct()
        .groupBy(
            floor_time("logged_at", MINUTE).alias("minute_start"), "metric", *labels
        )
        .agg(
            F.count_if(is_valid).alias("n"),
            F.sum(widen_for_sum(lag)).try_cast("long").alias("lag_sum_ms"),
            F.count_if(~is_valid).alias("unusable"),
        )
    )
    with cached(per_minute):
        invalid_counts = per_minute.filter("unusable > 0")
        tables = {
            "series": per_minute.filter("n > 0").drop("unusable"),
            "unusable_lags": invalid_counts.select(
                "minute_start", "metric", "unusable"
            ),
        }
        store.commit(tables, replace=tables, in_parallel=True)
    return store.read("series")


def migration_timeline(entries: DataFrame) -> DataFrame:
    """Build a per-minute migration timeline from the live sync and backfill log entries.

    ``live_applied``, ``live_skipped`` and the live ``mean_lag_ms`` are per-minute values, while
    ``backfill_applied`` and ``backfill_skipped`` are running totals including that minute.
    ``goes_quiet`` flags minutes with a live operation not followed by another within `QUIET_SPAN`.
    """
    is_count = F.col("metric") == DOC_COUNT
    is_live = F.col("source") == LIVE
    counts = {
        f"{source}_{outcome}": F.count_if(
            is_count & (F.col("source") == source) & condition
        )
        for source in (LIVE, BACKFILL)
        for outcome, condition in (
            ("applied", is_applied()),
            ("skipped", ~is_applied()),
        )
    }
    live_lag = F.when(is_live & (F.col("metric") == LAG), F.col("lag_ms"))
    live_time = F.when(is_live, F.col("logged_at"))
    per_minute = (
        extract_metric_records(entries, [DOC_COUNT, LAG])
        .drop("instance_id")
        .distinct()
        .groupBy(floor_time("logged_at", MINUTE).alias("minute_start"))
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            F.avg(live_lag).alias("mean_lag_ms"),
            F.min(live_time).alias("first_seen"),
            F.max(live_time).alias("last_seen"),
        )
    )
    per_minute = materialize(per_minute, "minutes")
    prior_totals = {
        outcome: preceding_sum(f"backfill_{outcome}")
        for outcome in ("applied", "skipped")
    }
    quiet_gaps = gaps.spells(per_minute.filter(F.isnotnull("first_seen")), QUIET_SPAN)
    gap_starts = quiet_gaps.select(
        floor_time("last_seen", MINUTE).alias("minute_start"), F.lit(True)
    )
    return (
        with_window_columns(per_minute, [], ["minute_start"], **prior_totals)
        .join(gap_starts.toDF("minute_start", "quiet"), "minute_start", "left")
        .selectExpr(
            "minute_start",
            "live_applied",
            "live_skipped",
            "applied + backfill_applied AS backfill_applied",
            "skipped + backfill_skipped AS backfill_skipped",
            "mean_lag_ms",
            "quiet IS NOT NULL AS goes_quiet",
        )
    )


def count_recent_operations(
    entries: DataFrame, now: Instant, span: timedelta = QUIET_SPAN
) -> int:
    """Count the live operations logged in the interval ``(now - span, now]``."""
    logged_at = F.col("logged_at")
    is_recent = (logged_at > instant(parse_instant(now) - span)) & (
        logged_at <= instant(now)
    )
    return live_operations(entries.filter(is_recent)).distinct().count()


def check_propagation(entries: DataFrame, schedule: Schedule) -> DataFrame:
    """Report whether propagation is ``quiet`` and metrics are ``reporting`` at each check."""
    quiet_steps = count_exact_steps(QUIET_SPAN, schedule.step)
    reporting_steps = count_exact_steps(REPORTING_SPAN, schedule.step)
    tick_offset = F.col("later")
    per_check = (
        live_operations(entries)
        .distinct()
        .groupBy(schedule.tick_at_or_after("logged_at").alias("first_tick"))
        .count()
        .withColumn(
            "later", F.explode(F.sequence(F.lit(0), F.lit(reporting_steps - 1)))
        )
        .groupBy((F.col("first_tick") + tick_offset).alias("tick"))
        .agg(
            F.sum(F.when(tick_offset < quiet_steps, F.col("count"))).alias("ops_2min"),
            F.sum("count").alias("ops_5min"),
        )
    )
    return (
        schedule.checks(entries.sparkSession)
        .join(per_check, "tick", "left")
        .drop("tick")
        .fillna(0)
        .withColumns(
            {"quiet": F.col("ops_2min") == 0, "reporting": F.col("ops_5min") > 0}
        )
    )


def lag_histogram(
    entries: DataFrame, layouts: Sequence[BucketLayout] = (STANDARD_LAYOUT,)
) -> DataFrame:
    """Return ``metric, layout, bucket, lower_ms, n`` per lag metric, including empty buckets."""
    metrics = [LAG, POTENTIAL_LAG]
    records = extract_metric_records(entries, metrics).select(
        "entry_id", "metric", "lag_ms"
    )
    lags = records.dropna().distinct()
    lag = F.col("lag_ms")
    bucket_structs = [
        F.struct(
            F.lit(layout.name).alias("layout"), layout.bucket_of(lag).alias("bucket")
        )
        for layout in layouts
    ]
    keys = ["metric", "layout", "bucket"]
    counts = (
        lags.select("metric", F.inline(F.array(*bucket_structs))).groupBy(*keys).count()
    )
    buckets = reduce(
        DataFrame.union, [layout.buckets(entries.sparkSession) for layout in layouts]
    )
    return (
        buckets.withColumn("metric", F.explode(F.lit(metrics)))
        .join(counts, keys, "left")
        .select(*keys, "lower_ms", or_default("count", 0).alias("n"))
    )


def compute_lag_percentiles(entries: DataFrame) -> DataFrame:
    """Compute exact percentiles of applied lags per hour, plus an overall row with a null hour."""
    lags = (
        applied_lags(entries)
        .distinct()
        .withColumn("hour_start", floor_time("logged_at", HOUR))
    )
    return exact_percentiles(lags, "lag_ms", by="hour_start", pooled=True)
