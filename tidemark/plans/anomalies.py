"""Detect the periods and instances in which the sink deviated from its baseline.

===================  ==============================================================================
signal               ``observed`` vs. ``expected``
===================  ==============================================================================
throughput           operations per second in a minute vs. the median across minutes
silence              zero operations for one or more whole minutes vs. the same baseline
lag                  median lag in ms in a minute vs. the load model's prediction for that load
instance_throughput  an instance's hourly operation count vs. its usual share of the total
instance_lag         an instance's hourly median lag vs. the fleet-wide median at the time
===================  ==============================================================================

Baselines and scales are estimated from the same log using medians, so they are robust to outages.
An instance is expected in every hour after it first appears, so a dead one keeps being reported.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.files.scratch import materialize
from tidemark.functions.columns import or_default
from tidemark.functions.instants import (
    HOUR,
    MINUTE,
    SECOND,
    Instant,
    floor_time,
    gap_us,
    instant,
    to_micros,
)
from tidemark.functions.metric_lines import DOC_COUNT, LAG
from tidemark.operators.gaps import spells
from tidemark.operators.skew import join_dimension
from tidemark.plans.load_model import (
    fit_load_model,
    is_steady,
    parse_minute_records,
    aggregate_minute_records,
)

# Converts the median absolute deviation to a standard deviation, assuming normal data.
_MAD_TO_SIGMA = 1.4826
# Lower bound on the log-scale spread, so a very stable sink is not flagged for minor fluctuations.
_MIN_LOG_SPREAD = 0.05


def find_anomalies(
    entries: DataFrame,
    threshold: float = 3.5,
    min_ratio: float = 1.5,
    now: Instant | None = None,
) -> DataFrame:
    """Return anomalies as ``signal, period_start, period_end, instance_id, observed, expected, score``.

    ``score`` is a z-score, negative when the observation is low. A row is reported only if its
    absolute score exceeds ``threshold`` and the two values differ by a factor of at least
    ``min_ratio``, since at high volume even a harmless difference is statistically significant.
    An ongoing silence is measured up to ``now``, which defaults to the last log entry of any kind.
    """
    records = parse_minute_records(entries)
    profile = materialize(aggregate_minute_records(records), "minutes")
    if now is None:
        last_entry_us = entries.agg(F.unix_micros(F.max("logged_at"))).first()[0]
        end = F.timestamp_micros(F.lit(last_entry_us).cast("long"))
    else:
        end = instant(now)
    minute_scores = _score_volume(profile, end).union(_score_minute_lags(profile))
    scores = minute_scores.union(_score_instance_volume(records)).union(
        _score_instance_lags(records, profile)
    )
    meets_ratio = (
        F.greatest("observed", "expected")
        >= F.least("observed", "expected") * min_ratio
    )
    return scores.filter((F.abs("score") > threshold) & meets_ratio)


def _score_volume(profile: DataFrame, end: Column) -> DataFrame:
    rate = F.col("ops_per_second")
    location, scale = _estimate_location_and_scale(profile, F.log(rate))
    baseline = F.lit(math.exp(location))
    throughput_scores = _format_scores(
        profile, "throughput", rate, baseline, (F.log(rate) - location) / scale
    )

    active_minutes = profile.filter(rate.isNotNull()).selectExpr(
        "minute_start AS first_seen", "minute_start AS last_seen"
    )
    period = F.col("last_seen") + MINUTE, F.coalesce(
        "next_seen", floor_time(end, MINUTE)
    )
    expected_ops = baseline * gap_us(period[1], period[0]) / to_micros(SECOND)
    gaps = spells(active_minutes, MINUTE).filter(period[0] < period[1])
    gap_scores = _format_scores(
        gaps,
        "silence",
        F.lit(0),
        baseline,
        _poisson_deviance_residual(F.lit(0), expected_ops),
        period,
    )
    return throughput_scores.union(gap_scores)


def _score_minute_lags(profile: DataFrame) -> DataFrame:
    slope = fit_load_model(profile).first().slope or 0.0
    log_lag = F.log1p("median_ms")
    load = or_default("ops_per_second", 0.0)
    aggregates = F.percentile_approx(load, 0.99), F.percentile_approx("lags", 0.5)
    p99_load, median_sample_size = profile.filter(is_steady()).agg(*aggregates).first()
    # Cap the load to avoid extrapolating beyond the model's steady-state range.
    trend = F.least(load, F.lit(p99_load or 0.0)) * slope
    location, scale = _estimate_location_and_scale(profile, log_lag - trend)
    # Down-weight minutes with few samples: the median's standard error scales with 1 / sqrt(n).
    weight = F.sqrt(F.least(F.col("lags") / (median_sample_size or 1), F.lit(1.0)))
    score = (log_lag - trend - location) / scale * weight
    return _format_scores(
        profile, "lag", F.col("median_ms"), F.expm1(trend + location), score
    )


def _score_instance_volume(records: DataFrame) -> DataFrame:
    """Score changes in each instance's share of operations. A consistently high share is normal."""
    operations = records.filter(F.col("metric") == DOC_COUNT).dropna(
        subset="instance_id"
    )
    counts_df = materialize(
        operations.groupBy(*_instance_hour_keys()).count(), "instances"
    )
    totals_df = counts_df.groupBy("hour").agg(F.sum("count").alias("in_all"))
    last_hour = F.lit(counts_df.agg(F.unix_micros(F.max("hour"))).first()[0]).cast(
        "long"
    )
    hour_range = F.sequence(
        F.unix_micros(F.min("hour")), last_hour, F.lit(to_micros(HOUR))
    )
    hour_spine = counts_df.groupBy("instance_id").agg(
        F.explode(hour_range).alias("hour")
    )
    hour_spine = hour_spine.withColumn("hour", F.timestamp_micros("hour"))
    hourly_df = hour_spine.join(counts_df, ["instance_id", "hour"], "left").fillna(
        0, "count"
    )

    observed = F.col("count")
    total_ops = F.col("in_all")
    expected = F.col("typical")
    # The window is safe from skew: each instance has one row per hour, regardless of volume.
    active_share = F.when(observed > 0, observed / total_ops)
    median_share = F.percentile_approx(active_share, 0.5).over(
        Window.partitionBy("instance_id")
    )
    joined_df = join_dimension(
        hourly_df, totals_df, ["hour"], spread_by=["instance_id"], likely_small=True
    )
    comparison_df = materialize(
        joined_df.withColumn("typical", median_share * total_ops), "shares"
    )
    residual = _poisson_deviance_residual(observed, expected)
    # Even healthy instances can show overdispersion, so estimate the scale from the data too.
    _, scale = _estimate_location_and_scale(
        comparison_df.filter(observed > 0), residual
    )
    return _format_instance_scores(
        comparison_df,
        "instance_throughput",
        observed,
        expected,
        residual / max(scale, 1),
    )


def _score_instance_lags(records: DataFrame, profile: DataFrame) -> DataFrame:
    """Run a sign test: a healthy instance's lags split evenly around the per-minute median."""
    lags = records.filter(F.col("metric") == LAG).dropna()
    medians = profile.select("minute_start", "median_ms")
    sign = F.signum(F.col("lag_ms") - F.col("median_ms"))
    hourly_df = (
        join_dimension(
            lags, medians, ["minute_start"], spread_by=["entry_id"], likely_small=True
        )
        .groupBy(*_instance_hour_keys())
        .agg(
            F.percentile_approx("lag_ms", 0.5).alias("own"),
            F.percentile_approx("median_ms", 0.5).alias("fleet"),
            (F.sum(sign) / F.sqrt(F.count("*"))).alias("excess"),
        )
    )
    return _format_instance_scores(
        hourly_df, "instance_lag", F.col("own"), F.col("fleet"), F.col("excess")
    )


def _instance_hour_keys() -> list[Column]:
    return [F.col("instance_id"), floor_time("minute_start", HOUR).alias("hour")]


def _poisson_deviance_residual(count: Column, expected: Column) -> Column:
    """Return the Poisson deviance residual, which is approximately normal even for small counts."""
    log_term = F.when(count > 0, count * F.log(count / expected)).otherwise(0)
    return F.signum(count - expected) * F.sqrt(2 * F.abs(log_term - (count - expected)))


def _estimate_location_and_scale(df: DataFrame, value: Column) -> tuple[float, float]:
    def approx_median(col: Column) -> float:
        return df.agg(F.percentile_approx(col, 0.5)).first()[0] or 0.0

    location = approx_median(value)
    return location, max(
        _MAD_TO_SIGMA * approx_median(F.abs(value - location)), _MIN_LOG_SPREAD
    )


def _format_scores(
    df: DataFrame,
    signal: str,
    observed: Column,
    expected: Column,
    score: Column,
    period: tuple[Column, Column] | None = None,
    instance_id: Column | None = None,
) -> DataFrame:
    """Project scores to the output schema. By default a row covers its minute and all instances."""
    start, end = period or (F.col("minute_start"), F.col("minute_start") + MINUTE)
    return df.select(
        F.lit(signal).alias("signal"),
        start.alias("period_start"),
        end.alias("period_end"),
        F.lit(instance_id).cast("string").alias("instance_id"),
        observed.cast("double").alias("observed"),
        expected.cast("double").alias("expected"),
        score.alias("score"),
    )


def _format_instance_scores(
    hourly_df: DataFrame, signal: str, observed: Column, expected: Column, score: Column
) -> DataFrame:
    period = (F.col("hour"), F.col("hour") + HOUR)
    return _format_scores(
        hourly_df, signal, observed, expected, score, period, F.col("instance_id")
    )
