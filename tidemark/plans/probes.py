"""End-to-end lag, measured with probe documents.

Each cycle writes probes to the source and then polls the destination until they have all arrived.
"""

from __future__ import annotations

import logging
import uuid
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.files.scratch import cached, materialize
from tidemark.functions.columns import or_default
from tidemark.functions.instants import gap_us, lag_ms, to_micros
from tidemark.operators.percentiles import exact_percentiles
from tidemark.operators.running import preceding_sum, with_window_columns
from tidemark.operators.skew import join_dimension
from tidemark.sinks.store import Store
from tidemark.sinks.text import write_text_parts

log = logging.getLogger(__name__)

CYCLE_TIMEOUT = timedelta(minutes=10)

_TIMEOUT_WARNING = "cycle %d timed out: found %d of %d probes"


def get_probe_observations(polls: DataFrame) -> DataFrame:
    """Map poll rows to ``cycle_id, probe_id, first_seen, lag_ms``.

    The lag is null if either the write or the update timestamp is missing.
    """
    lag = lag_ms("update_time", "written_at").alias("lag_ms")
    return polls.select(
        "cycle_id", "probe_id", F.col("polled_at").alias("first_seen"), lag
    )


def earliest(seen: DataFrame) -> DataFrame:
    """Return the earliest observation of each probe, for batch or streaming input.

    Later rewrites of a probe do not affect its lag.
    """
    return seen.groupBy("cycle_id", "probe_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.min_by("lag_ms", "first_seen").alias("lag_ms"),
    )


def lag_report(
    cycles: DataFrame,
    polls: DataFrame,
    store: Store,
    timeout: timedelta = CYCLE_TIMEOUT,
) -> DataFrame:
    """Write and return lag percentiles per cycle, plus an overall row with a null cycle.

    Only probes observed before the timeout are counted. Each timed-out cycle is recorded in the
    ``warnings`` table and in a new directory of text files, whose path is logged in one warning.
    """
    probes = _join_cycles(
        earliest(get_probe_observations(polls)), cycles, spread_by="probe_id"
    )
    with cached(
        probes.filter(_is_within_timeout(timeout)).select("cycle_id", "lag_ms")
    ) as on_time_lags:
        per_cycle = (
            cycles.join(on_time_lags.groupBy("cycle_id").count(), "cycle_id", "left")
            .withColumn("received", or_default("count", 0))
            .withColumn("timed_out", F.col("received") < F.col("docs_written"))
        )
        warning = F.format_string(
            _TIMEOUT_WARNING, "cycle_id", "received", "docs_written"
        ).alias("warning")
        tables = {
            "statistics": _compute_cycle_statistics(per_cycle, on_time_lags),
            "warnings": per_cycle.filter("timed_out").select("cycle_id", warning),
        }
        row_counts = store.commit(tables, replace=tables, in_parallel=True)
    if row_counts["warnings"]:
        warnings_dir = str(store.root / "warnings" / uuid.uuid4().hex)
        write_text_parts(store.read("warnings"), "warning", ["cycle_id"], warnings_dir)
        log.warning(
            "%d cycles timed out; each has a warning in %s",
            row_counts["warnings"],
            warnings_dir,
        )
    return store.read("statistics")


def compute_completeness(
    cycles: DataFrame, polls: DataFrame, timeout: timedelta = CYCLE_TIMEOUT
) -> DataFrame:
    """Count on-time, late and unseen probes per cycle, and report when each cycle completed."""
    per_poll = (
        earliest(get_probe_observations(polls))
        .groupBy("cycle_id", "first_seen")
        .count()
    )
    running_counts = with_window_columns(
        materialize(per_poll, "polls"),
        ["cycle_id"],
        ["first_seen"],
        earlier=preceding_sum("count"),
    )
    cycle_polls = _join_cycles(running_counts, cycles, spread_by="first_seen")
    probe_count = F.col("count")
    is_on_time = _is_within_timeout(timeout)
    is_complete = is_on_time & (F.col("earlier") + probe_count >= F.col("docs_written"))
    # Union with the cycles so that those without any polls still get a row.
    per_cycle = (
        cycle_polls.unionByName(cycles, allowMissingColumns=True)
        .groupBy("cycle_id", F.col("docs_written").alias("expected"))
        .agg(
            F.sum(F.when(is_on_time, probe_count).otherwise(0))
            .cast("int")
            .alias("on_time"),
            F.sum(F.when(~is_on_time, probe_count).otherwise(0))
            .cast("int")
            .alias("late"),
            F.min(F.when(is_complete, F.col("first_seen"))).alias("completed_at"),
        )
    )
    return per_cycle.selectExpr(
        "cycle_id",
        "expected",
        "on_time",
        "late",
        "greatest(expected - on_time - late, 0) AS unseen",
        "on_time >= expected AS complete",
        "completed_at",
    )


def _compute_cycle_statistics(per_cycle: DataFrame, lags: DataFrame) -> DataFrame:
    totals = per_cycle.selectExpr(
        "NULL", "coalesce(sum(received), 0)", "coalesce(bool_or(timed_out), false)"
    )
    arrivals = per_cycle.select("cycle_id", "received", "timed_out").union(totals)
    percentiles = exact_percentiles(
        lags.toDF("cycle", "lag_ms"), "lag_ms", "cycle", pooled=True
    )
    join_condition = F.col("cycle_id").eqNullSafe(F.col("cycle"))
    return (
        arrivals.join(percentiles, join_condition, "left")
        .drop("cycle")
        .fillna(0, ["n"])
    )


def _join_cycles(df: DataFrame, cycles: DataFrame, spread_by: str) -> DataFrame:
    return join_dimension(
        df, cycles, ["cycle_id"], spread_by=[spread_by], how="inner", likely_small=True
    )


def _is_within_timeout(timeout: timedelta) -> Column:
    return gap_us("first_seen", "started_at") < to_micros(timeout)
