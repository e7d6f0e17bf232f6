"""Panel definitions for the migration dashboard.

Each `Panel` is defined once and used for both batch refreshes and streaming.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import or_default, widen_for_sum
from tidemark.functions.instants import (
    MINUTE,
    SECOND,
    ceil_time,
    floor_time,
    to_micros,
    count_exact_steps,
)
from tidemark.operators.rollup import Rollup
from tidemark.sources.logs import applied_lags, live_operations

# Monitoring metrics read by the dashboard. Backfill counters are cumulative per worker;
# database operation counts are deltas since the previous data point.
BACKFILL_JOB_PREFIX = "backfill"
BACKFILL_COUNTERS = ("doc_count_write", "doc_count_noop_write")
WRITE_OPS = "write_ops_count"
DELETE_OPS = "delete_ops_count"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Panel:
    """Transformations from raw rows to chart data that can run incrementally per micro-batch.

    ``records`` projects the input to narrow rows that are equal only if they are duplicates.
    ``time`` is the name of their event-time column.
    ``contribution`` returns the per-record columns that ``rollup`` aggregates.
    ``readings`` converts the aggregated measures into the displayed metrics.
    """

    name: str
    records: Transform
    time: str
    contribution: Callable[[], dict[str, Column]]
    rollup: Rollup
    readings: Transform

    def partial(self, distinct_records: DataFrame) -> DataFrame:
        """Compute partial aggregates that can be merged with those of other batches."""
        columns = {"minute_start": floor_time(self.time, MINUTE), **self.contribution()}
        return self.rollup(distinct_records.withColumns(columns))

    def compute(self, df: DataFrame) -> DataFrame:
        """Compute the panel's metrics over a full table."""
        return self.readings(self.partial(self.records(df).distinct()))


def _mean(sum_col: str, count_col: str) -> Column:
    return F.try_divide(F.col(sum_col).cast("double"), count_col)


def _with_rate(counts: DataFrame, interval: timedelta) -> DataFrame:
    return counts.withColumn("per_second", F.col("n") / interval.total_seconds())


def _lag_measures() -> dict[str, Column]:
    return {
        "n": F.isnotnull("lag_ms").cast("long"),
        "unmatched": F.isnull("lag_ms").cast("long"),
        "sum_ms": widen_for_sum("lag_ms"),
        "max_ms": F.col("lag_ms"),
    }


def _finalize_lag_metrics(measures: DataFrame) -> DataFrame:
    mean = _mean("sum_ms", "n").alias("mean_ms")
    return measures.select("minute_start", "n", "unmatched", mean, "max_ms")


def _filter_backfill_points(points: DataFrame) -> DataFrame:
    return points.filter(
        F.col("job_name").startswith(BACKFILL_JOB_PREFIX)
        & F.col("metric_type").isin(*BACKFILL_COUNTERS)
        & F.isnotnull("point_value")
    ).drop("database_id")


def _sum_of_series_means(measures: DataFrame, *group_cols: str) -> DataFrame:
    return measures.groupBy("minute_start", *group_cols).agg(
        F.count("*").alias("series_count"),
        F.sum(_mean("total", "points")).alias("documents"),
    )


# Live operations per second, by outcome.
LIVE_THROUGHPUT = Panel(
    name="live_throughput",
    records=live_operations,
    time="logged_at",
    contribution=lambda: {"n": F.lit(1)},
    rollup=Rollup(["minute_start", "op"], {"n": F.sum}),
    readings=lambda measures: _with_rate(measures, MINUTE),
)

# Mean lag is total lag divided by total count across all instances, to avoid averaging averages.
MEAN_LAG = Panel(
    name="mean_lag",
    records=applied_lags,
    time="logged_at",
    contribution=_lag_measures,
    rollup=Rollup(
        ["minute_start"],
        {"n": F.sum, "unmatched": F.sum, "sum_ms": F.sum, "max_ms": F.max},
    ),
    readings=_finalize_lag_metrics,
)

# Documents copied per job: average each worker's counter per minute, then sum across workers.
BACKFILL_PROGRESS = Panel(
    name="backfill_progress",
    records=_filter_backfill_points,
    time="point_time",
    contribution=lambda: {"total": widen_for_sum("point_value"), "points": F.lit(1)},
    rollup=Rollup(
        ["minute_start", "job_name", "metric_type", "series_id"],
        {"total": F.sum, "points": F.sum},
    ),
    readings=lambda measures: _sum_of_series_means(measures, "job_name", "metric_type"),
)


def sliding_throughput(
    window: timedelta = MINUTE, step: timedelta = 10 * SECOND
) -> Panel:
    """Build a panel of live operations per second over a sliding ``window``.

    Each window ends at a multiple of ``step``, inclusive. Entries are pre-aggregated per step, so
    only the counts are exploded across overlapping windows.
    """
    last_offset = (count_exact_steps(window, step) - 1) * to_micros(step)

    def compute_window_rates(per_step: DataFrame) -> DataFrame:
        first_end = F.unix_micros("step_end")
        window_ends = F.sequence(
            first_end, first_end + last_offset, F.lit(to_micros(step))
        )
        per_window = (
            per_step.withColumn("end", F.explode(window_ends))
            .groupBy(F.timestamp_micros("end").alias("window_end"), "op")
            .agg(F.sum("n").alias("n"))
        )
        return _with_rate(per_window, window)

    return Panel(
        name="sliding_throughput",
        records=live_operations,
        time="logged_at",
        contribution=lambda: {"step_end": ceil_time("logged_at", step), "n": F.lit(1)},
        rollup=Rollup(["step_end", "op"], {"n": F.sum}),
        readings=compute_window_rates,
    )


def count_backfilled_documents(points: DataFrame) -> DataFrame:
    """Compute `BACKFILL_PROGRESS` aggregated across all backfill jobs."""
    relabeled_points = _filter_backfill_points(points).withColumn(
        "job_name", F.lit(BACKFILL_JOB_PREFIX)
    )
    return BACKFILL_PROGRESS.compute(relabeled_points).drop("job_name")


def compute_database_rates(
    points: DataFrame, interval: timedelta = MINUTE
) -> DataFrame:
    """Compute writes and deletes per second for each database and interval.

    ``shown_rate`` is the write rate, or the delete rate if there are no write data points.
    """

    def compute_rate(metric_type: str) -> Column:
        value = F.when(
            F.col("metric_type") == metric_type, widen_for_sum("point_value")
        )
        return F.sum(value).cast("double") / interval.total_seconds()

    return (
        points.filter(
            F.col("metric_type").isin(WRITE_OPS, DELETE_OPS)
            & F.isnotnull("point_value")
        )
        .drop("job_name")
        .distinct()
        .groupBy(
            floor_time("point_time", interval).alias("interval_start"),
            or_default("database_id", "").alias("database_id"),
        )
        .agg(
            compute_rate(WRITE_OPS).alias("write_rate"),
            compute_rate(DELETE_OPS).alias("delete_rate"),
        )
        .withColumn("shown_rate", F.coalesce("write_rate", "delete_rate"))
    )


def build_all_panels(log_entries: DataFrame, points: DataFrame) -> DataFrame:
    """Union the four panels into one table: ``panel, series, minute_start, reading``."""
    rates = compute_database_rates(points).withColumnRenamed(
        "interval_start", "minute_start"
    )
    panels = {
        "live_qps": (LIVE_THROUGHPUT.compute(log_entries), F.col("op"), "per_second"),
        "live_lag": (
            MEAN_LAG.compute(log_entries).filter("n > 0"),
            F.lit("all"),
            "mean_ms",
        ),
        "backfilled": (
            count_backfilled_documents(points),
            F.col("metric_type"),
            "documents",
        ),
        "database_ops": (rates, F.col("database_id"), "shown_rate"),
    }
    panel_dfs = [
        df.select(F.lit(panel_name), series, "minute_start", value_col)
        for panel_name, (df, series, value_col) in panels.items()
    ]
    return reduce(DataFrame.union, panel_dfs).toDF(
        "panel", "series", "minute_start", "reading"
    )
