"""Detect inactivity gaps in a stream of event timestamps."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.instants import floor_time, gap_us, to_micros
from tidemark.operators.running import next_value, with_window_columns


def summarize_activity(
    events: DataFrame, time_col: str, gap_threshold: timedelta
) -> DataFrame:
    """Return the first and last event time in each tumbling window of length ``gap_threshold``.

    Supports batch and streaming input. A gap longer than the threshold cannot fit inside one
    window, so this summary is all that `spells` needs. Its size grows with the time range covered,
    not with the number of events.
    """
    return events.groupBy(
        floor_time(time_col, gap_threshold).alias("period_start")
    ).agg(F.min(time_col).alias("first_seen"), F.max(time_col).alias("last_seen"))


def spells(periods: DataFrame, gap_threshold: timedelta) -> DataFrame:
    """Return ``last_seen, next_seen, gap_us`` for gaps over the threshold and the final open gap."""
    with_next = with_window_columns(
        periods, [], ["first_seen"], next_seen=next_value("first_seen")
    )
    gaps = with_next.select(
        "last_seen", "next_seen", gap_us("next_seen", "last_seen").alias("gap_us")
    )
    return gaps.filter(
        F.isnull("next_seen") | (F.col("gap_us") > to_micros(gap_threshold))
    )
